import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from starwright.llm.queries import repeated_passages
from starwright.llm.repeats import remove_repeats
from starwright.llm.suffix_sort import sort_suffixes
from tests.llm.made_up import generate_text, read_corpus_rows
from tests.support import assert_same_rows


def reference_repeat_removal(texts, length):
    """Yield (original bytes, removed spans, retained bytes) for each text by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield text, [tuple(span) for span in spans.tolist()], np.frombuffer(
            text, np.uint8
        )[~repeat_mask].tobytes()


def assert_matches_reference(docs_of, texts, length, **options):
    actual = remove_repeats(docs_of(texts), length, **options).orderBy("doc").collect()
    assert [(row.spans, row.kept) for row in actual] == [
        result[1:] for result in reference_repeat_removal(texts, length)
    ]


def test_repeated_passages_match_brute_force_reference(spark, corpus):
    docs = read_corpus_rows(corpus, "documents")
    expected = [
        (
            doc[0],
            len(text),
            len(text) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc, (text, spans, retained) in zip(
            docs, reference_repeat_removal([doc[1] for doc in docs], 200), strict=True
        )
    ]
    assert_same_rows(repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(
    ("length", "group_size"), [(1, 1000), (5, 1000), (13, 1000), (13, 20), (40, 5)]
)
def test_remove_repeats_handles_small_alphabets(docs_of, length, group_size):
    rng = random.Random(length)
    alphabet = ["a", "b", "\x00"] if length < 20 else ["abaab" * 2, "ab" * 4, "é"]
    texts = [
        "".join(rng.choices(alphabet, (5, 5, 1), k=rng.randint(0, 90)))
        for _ in range(40)
    ]
    assert_matches_reference(docs_of, texts, length, group_size=group_size)


def test_remove_repeats_handles_min_length_overlaps_and_document_boundaries(docs_of):
    rng = random.Random(2)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += ["x" * 200, "y" * 201, "<" + "xyz" * 100_000 + ">"]
    assert_matches_reference(docs_of, texts, 200)


@pytest.mark.usefixtures("as_if_large")
def test_remove_repeats_handles_skew_from_common_line(docs_of):
    rng = random.Random(4)
    common_line = generate_text(rng, 26)
    contexts = [generate_text(rng, 12) for _ in range(150)]
    texts = [
        f"{rng.choice(contexts)} {common_line} {rng.choice(contexts)}"
        for _ in range(120)
    ]
    assert_matches_reference(
        docs_of, texts + [generate_text(rng, 80)] * 60, 200, group_size=8
    )


def test_sort_suffixes_retries_on_hash_collision():
    symbols = np.random.default_rng(0).integers(1, 3, (300, 12), np.uint16)
    symbols[:, -1] = 0
    group_sizes = np.array([1, 2, 97, 200])
    # With base 1, all permutations of a prefix have the same hash.
    with pytest.raises(ValueError, match="collide"):
        sort_suffixes(symbols, group_sizes, bases=[1])
    order, lcp = sort_suffixes(symbols, group_sizes, bases=[1, 257])
    groups = [
        sorted(group.tolist())
        for group in np.split(symbols, np.cumsum(group_sizes)[:-1])
    ]
    assert symbols[order].tolist() == [row for group in groups for row in group]
    expected_lcp = [
        [-1] + [np.count_nonzero(commonprefix(pair)) for pair in zip(group, group[1:])]
        for group in groups
    ]
    assert lcp.tolist() == [length for group in expected_lcp for length in group]
