import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from starwright.llm.decontamination import drop_contaminated, find_contamination
from starwright.llm.positional_index import PositionalIndex
from starwright.llm.queries import benchmark_contamination
from tests.llm.made_up import read_corpus_rows
from tests.support import assert_same_rows, run_spec_query


def reference_tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(corpus_dir):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_corpus_rows(corpus_dir, "benchmark"):
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text, _ in read_corpus_rows(corpus_dir, "documents"):
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := items_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), len(item_ids), sha256(
            ",".join(sorted(item_ids)).encode()
        ).hexdigest(), bool(hit_positions)


def reference_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining[0]:
                del remaining[0]
            if not remaining:
                yield start, end
                break


def test_contamination_matches_brute_force_reference(spark, corpus):
    assert_same_rows(
        benchmark_contamination(spark, corpus), reference_contamination(corpus)
    )


def test_contamination_matches_spec_query(spark, sample):
    assert_same_rows(
        benchmark_contamination(spark, sample),
        run_spec_query(sample, "benchmark_contamination"),
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
@pytest.mark.usefixtures("as_if_large")
def test_search_matches_reference_across_segments_and_blocks(spark, docs_of, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaabbcd", k=rng.randint(0, 30))) for _ in range(60)]
    phrases = {" ".join(rng.choices("aabbcde", k=rng.randint(1, 5))) for _ in range(60)}
    index = PositionalIndex.build(docs_of(texts), segment_bytes=150)
    matches_df = index.search(
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase STRING"),
        slop,
        block_size=20,
    )
    expected = [
        (doc_id, phrase, *match)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for match in reference_phrase_matches(text.split(), phrase.split(), slop)
    ]
    assert_same_rows(
        matches_df.select("doc.doc_id", "phrase", "start", "end"), expected
    )


def test_slop_matches_benchmark_item_with_inserted_word(frame, docs_of):
    index = PositionalIndex.build(
        docs_of(["so: One, two (really) three", "three two one"])
    )
    report = (
        find_contamination(index, frame("benchmark", [(7, "one two three")]), slop=1)
        .orderBy("doc")
        .collect()
    )
    assert [(row.spans, row["items"]) for row in report] == [
        ([(1, 5)], ["7"]),
        ([], []),
    ]


def test_empty_benchmark_drops_no_documents(frame, docs_of):
    assert (
        drop_contaminated(docs_of(["one two", None]), frame("benchmark", [])).count()
        == 2
    )
