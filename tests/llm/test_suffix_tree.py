import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starwright.llm import suffix_tree
from starwright.llm.queries import language_model_scores
from starwright.llm.suffix_tree import fit_suffix_tree
from starwright.llm.tasks import hash_spans
from starwright.session import session_settings
from starwright.sources import folders
from tests.llm.made_up import assign_fold, read_corpus_rows
from tests.support import assert_same_rows


def tokens_of(text):
    return (*(text or "").encode().lower().split(), None)


class ReferenceSuffixTree:
    """Reference suffix tree model that uses raw tokens as keys and computes probabilities recursively."""

    def __init__(self, texts, max_depth=3, min_gain=0.5):
        self.counts = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for position, token in enumerate(tokens):
                for depth in range(min(position, max_depth) + 1):
                    self.counts[tokens[position - depth : position]][token] += 1
        self.visits = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.counts.items()
            }
        )
        selected_contexts = [
            context
            for context in list(self.counts)
            if context and self.gain(context) >= min_gain
        ]
        self.states = {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        }
        self.max_depth = max_depth

    def probability(self, token, context=()):
        token_counts = self.counts[context]
        total = self.visits[context]
        if not context:
            return (token_counts[token] + 1) / (total + len(token_counts) + 1)
        return (
            max(token_counts[token] - 1, 0)
            + len(token_counts) * self.probability(token, context[1:])
        ) / total

    def gain(self, context):
        repeated = [token for token, count in self.counts[context].items() if count > 1]
        pairs = [
            (self.probability(token, context), self.probability(token, context[1:]))
            for token in repeated
        ]
        pairs.append(
            (
                1 - sum(prob for prob, _ in pairs),
                1 - sum(parent_prob for _, parent_prob in pairs),
            )
        )
        kl_divergence = sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in pairs
        )
        return self.visits[context] * kl_divergence / len(repeated) if repeated else -1

    def score(self, text):
        tokens, score = tokens_of(text), 0
        for position, token in enumerate(tokens):
            context = tokens[max(position - self.max_depth, 0) : position]
            while context and context not in self.states:
                context = context[1:]
            score += math.log10(self.probability(token, context))
        return score


def test_scores_match_reference_tree(spark, corpus):
    docs = [
        (doc_id, assign_fold(doc_id, 7) == 2, text)
        for doc_id, text, _ in read_corpus_rows(corpus, "documents")
    ]
    reference = ReferenceSuffixTree(text for _, held_out, text in docs if not held_out)
    expected = []
    for doc_id, held_out, text in docs:
        tokens = tokens_of(text)
        num_in_vocab = sum(token in reference.counts[()] for token in tokens)
        unigram_score = sum(
            math.log10(reference.probability(token)) for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                num_in_vocab,
                reference.visits[()],
                unigram_score,
                reference.score(text),
            )
        )
    assert_same_rows(language_model_scores(spark, corpus), expected)


def test_hashes_of_similar_words_are_distinct_and_position_independent():
    words = [
        bytes(word)
        for size in range(1, 18)
        for word in itertools.product(b"\x00a", repeat=size)
    ]
    hashes = []
    for separator in (b"", b"xyz"):
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes + len(separator)) - len(separator)
        hashes.append(hash_spans(separator.join(words), ends - sizes, ends))
    assert np.array_equal(*hashes) and len(np.unique(hashes[0])) == len(words)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample):
    held_out_df = language_model_scores(spark, sample).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.05
    )


def test_long_contexts_are_retained_only_with_sufficient_gain(docs_of):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a x y b", "c x y d", "e", "f"], k=40))
        for _ in range(100)
    ]
    tree = fit_suffix_tree(docs_of(texts), min_gain=5)
    assert tree.states.where("depth = 3").count() == 2
    eval_texts = ["a x y b", "a x y d"]
    reference = ReferenceSuffixTree(texts, min_gain=5)
    for common_grams in (1, 20, 1_000_000):
        scores = [
            row.score
            for row in tree.score(docs_of(eval_texts), common_grams)
            .orderBy("doc")
            .collect()
        ]
        assert scores == pytest.approx([reference.score(text) for text in eval_texts])
    assert scores[0] > scores[1] + 2
    tokens = [*reference.counts[()], b"unseen"]
    assert sum(
        reference.probability(token, (b"a", b"x", b"y")) for token in tokens
    ) == pytest.approx(1)


def test_context_seen_twice_is_learned_regardless_of_corpus_size(docs_of):
    texts = [
        " ".join(random.Random(4).choices("efg", k=50_000)),
        *["a x y b", "c x y d"] * 2,
    ]
    eval_texts = ["a x y b", "a x y d"]
    tree = fit_suffix_tree(docs_of(texts), min_gain=0.2)
    reference = ReferenceSuffixTree(texts, min_gain=0.2)
    scores = [
        row.score
        for row in tree.score(docs_of(eval_texts), common_grams=100)
        .orderBy("doc")
        .collect()
    ]
    assert scores[0] > scores[1] + 0.5
    assert scores == pytest.approx([reference.score(text) for text in eval_texts])


def test_saturated_prefilters_do_not_affect_scores(docs_of, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_MAX_SIEVE_CELLS", 1)
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abcdefghij", k=rng.randrange(40))) for _ in range(60)
    ]
    scores = (
        fit_suffix_tree(docs_of(texts[:50]))
        .score(docs_of(texts), common_grams=200)
        .orderBy("doc")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(ReferenceSuffixTree(texts[:50]).score, texts))
    )


def test_join_scoring_matches_default_scoring_for_duplicate_rows(frame):
    docs_df = frame(
        "documents", [(1, "a b a b c"), (1, "a b a b c"), (1, "b"), (None, "a b d")]
    )
    tree = fit_suffix_tree(docs_df)
    assert_same_rows(
        tree.score(docs_df, common_grams=1).drop("doc"), tree.score(docs_df).drop("doc")
    )


def test_multi_partition_fit_matches_reference_and_removes_intermediate_files(
    docs_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_PART", 30)
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(60)]
    tree = fit_suffix_tree(docs_of(texts))
    assert {path.name.split("-")[1] for path in tmp_path.glob("starwright-*")} == {
        "token",
        "nodes",
    }
    scores = tree.score(docs_of(texts * 2), common_grams=1).orderBy("doc").collect()
    assert [row.score for row in scores] == pytest.approx(
        list(map(ReferenceSuffixTree(texts).score, texts * 2))
    )


def max_python_operators_per_stage(plan, parent_count=0):
    """Return the maximum number of chained Python operators between shuffle boundaries in a physical plan."""
    name, children = plan.nodeName(), plan.children()
    count = (
        0
        if "Exchange" in name
        else parent_count + any(kind in name for kind in ("Arrow", "Pandas", "Python"))
    )
    return max(
        [
            count,
            *(
                max_python_operators_per_stage(children.apply(i), count)
                for i in range(children.size())
            ),
        ]
    )


def test_tasks_use_at_most_one_python_worker(spark, docs_of, monkeypatch):
    worker_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        worker_counts.append(
            max_python_operators_per_stage(
                writer._df._jdf.queryExecution().executedPlan()
            )
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        docs_df = docs_of(["a x y b", "c x y d"] * 2)
        fit_suffix_tree(docs_df).score(docs_df)
    assert max(worker_counts) == 1


@pytest.mark.parametrize("max_depth", [0, 1, 2, 4])
def test_rare_ngrams_are_counted_once_for_any_max_depth(docs_of, max_depth):
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["a x y z b", "c x y z d", "e", "f"], k=size))
        for size in range(30)
    ]
    tree = fit_suffix_tree(docs_of(texts[:25]), max_depth)
    reference = ReferenceSuffixTree(texts[:25], max_depth)
    assert tree.states.count() == len(reference.states)
    assert tree.weights.where("depth = 0").count() == len(reference.counts[()])
    scores = tree.score(docs_of(texts), common_grams=1).orderBy("doc").collect()
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_stored_tree_packs_many_nodes_per_row(docs_of, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    rng = random.Random(8)
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(200)) for _ in range(40)
    ] * 2
    tree = fit_suffix_tree(docs_of(texts))
    reference = ReferenceSuffixTree(texts)
    num_ngrams = sum(
        count > 1
        for state in reference.states
        for count in reference.counts[state].values()
    )
    assert (tree.states.count(), tree.weights.where("depth > 0").count()) == (
        len(reference.states),
        num_ngrams,
    )
    num_stored_rows = sum(
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("starwright-nodes-*/**/*.parquet")
    )
    assert 0 < num_stored_rows < (len(reference.states) + num_ngrams) / 50


def test_contexts_do_not_cross_document_boundaries(docs_of):
    texts = ["", "a", "", "", "a b", "b", "a b a b"] * 12
    docs_df = docs_of(texts).coalesce(1).sortWithinPartitions("doc_id")
    scores = (
        fit_suffix_tree(docs_df).score(docs_df, common_grams=8).orderBy("doc").collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(ReferenceSuffixTree(texts).score, texts))
    )
