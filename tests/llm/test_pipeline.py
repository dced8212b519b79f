import random
from collections import Counter

import pytest

import corpus_pipeline
from starwright.llm.corpus import read_table
from tests.llm.made_up import INSULTS, generate_text, write_corpus
from tests.support import to_tuples


def test_stages_remove_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    rng = random.Random(9)
    benchmark_text = generate_text(rng, 25)
    clean = {doc_id: generate_text(rng, 40) for doc_id in range(300)}
    toxic = {
        doc_id: f"{generate_text(rng, 40)} {' '.join(rng.sample(INSULTS, 3))}"
        for doc_id in range(300, 380)
    }
    duplicates = {
        doc_id: clean[doc_id % 10].replace(" ", "\n") for doc_id in range(400, 430)
    }
    contaminated = {
        doc_id: f"{generate_text(rng, 60)} {benchmark_text}"
        for doc_id in range(500, 505)
    }
    documents = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (clean | toxic | duplicates | contaminated).items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(380)]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean | duplicates | contaminated, clean | contaminated, clean],
    ):
        docs_df = stage(spark, docs_df, corpus_dir)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(expected)

    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in result} <= set(clean)
    assert Counter(row.source for row in result) == pytest.approx(
        {"a": 187.5, "b": 75, "c": 37.5}, abs=0.5
    )
    assert len({(row.shard, row.slot) for row in result}) == len(result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_passes_through_edge_case_rows_and_extra_columns(spark, odd_corpus, name):
    docs_df = read_table(spark, odd_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.columns == docs_df.columns
    overwritten_columns = ["shard", "slot"] if name == "sharding" else []
    rows = to_tuples(result_df.drop(*overwritten_columns))
    assert len(rows) > 30 and set(rows) <= set(
        to_tuples(docs_df.drop(*overwritten_columns))
    )


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns == ["doc_id", "text", "source", "shard", "slot"]
        and result_df.isEmpty()
    )
