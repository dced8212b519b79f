"""Tests for the toxicity classifier. The insults and threats are synthetic test data."""

import random

import pytest

from starwright.llm.queries import toxicity_scores
from starwright.llm.toxicity import fit_toxicity
from tests.llm.made_up import (
    INSULTS,
    assign_fold,
    generate_text,
    read_corpus_rows,
    write_corpus,
)
from tests.support import assert_same_rows


def generate_labelled_texts(count, toxic_phrases, clean_phrases=("",)):
    rng = random.Random(count)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]
    phrases = (
        rng.choice(toxic_phrases if label else clean_phrases) for _, label in labels
    )
    return [
        f"{generate_text(rng, 30)} {phrase} {generate_text(rng, 30)}"
        for phrase in phrases
    ], labels


def test_every_row_gets_a_probability(spark, corpus):
    scores = toxicity_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:2] for row in scores],
        [
            (n, assign_fold(n, 5) == 0)
            for n, *_ in read_corpus_rows(corpus, "documents")
        ],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_held_out_recall_and_precision(spark, large_sample):
    labels = dict(read_corpus_rows(large_sample, "labels"))
    scores = toxicity_scores(spark, large_sample).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.8
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts, labels = generate_labelled_texts(300, INSULTS)
    flipped_labels = [
        (doc_id, toxic ^ (assign_fold(doc_id, 5) == 0)) for doc_id, toxic in labels
    ]
    folders = [
        write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=list(enumerate(texts)),
            labels=corpus_labels,
        )
        for corpus_labels in (labels, flipped_labels)
    ]
    assert_same_rows(*(toxicity_scores(spark, folder) for folder in folders))


@pytest.mark.parametrize("skipped", [0, 1, 2])
def test_learns_word_order_across_skipped_words(frame, docs_of, skipped):
    rng = random.Random(0)
    toxic, clean = (
        [f"{a} {generate_text(rng, skipped)} {b}" for _ in range(500)]
        for a, b in ("xy", "yx")
    )
    texts, labels = generate_labelled_texts(600, toxic, clean)
    model = fit_toxicity(
        docs_of(texts), frame("labels", labels[:400]), shard_bytes=60_000
    )
    clean_ids = {row.doc_id for row in model.keep_clean(docs_of(texts)).collect()}
    assert clean_ids == {doc_id for doc_id, is_toxic in labels if not is_toxic}
    assert len(model.weights.value) < 50


def test_model_is_bounded_and_independent_of_partitioning(frame, docs_of):
    texts, labels = generate_labelled_texts(400, INSULTS)
    options = {
        "labels": frame("labels", labels),
        "max_examples": 300,
        "max_weights": 4,
        "shard_bytes": 50_000,
    }
    first, second = (
        fit_toxicity(docs_of(texts).repartition(n), **options).weights.value
        for n in (1, 5)
    )
    assert first.equals(second) and len(first) <= 5


def test_learns_rare_term_spread_across_shards(frame, docs_of):
    texts, labels = generate_labelled_texts(200, INSULTS)
    rare_texts = [f"before{i} grobnik after{i}" for i in range(6)]
    docs_df = docs_of(texts + rare_texts)
    labels = frame("labels", labels + [(200 + i, 1) for i in range(6)])
    sharded_model = fit_toxicity(docs_df, labels, shard_bytes=500)
    assert sharded_model.keep_clean(docs_of(["unseen grobnik"])).count() == 0
    assert sharded_model.weights.value.equals(
        fit_toxicity(docs_df, labels).weights.value
    )


def test_keeps_all_documents_when_labels_are_empty(frame, docs_of):
    docs_df = docs_of([INSULTS[0], "", None])
    assert fit_toxicity(docs_df, frame("labels", [])).keep_clean(docs_df).count() == 3
