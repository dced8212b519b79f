import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from starwright.llm.mixing import cyclic_weights, plan_mix
from starwright.llm.queries import source_mix
from tests.llm.made_up import read_corpus_rows
from tests.support import assert_same_rows


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * sizes[source], weights.pop(source) * budget_per_weight
            )
    return targets


def test_source_allocation_is_within_one_document_of_target(spark, corpus):
    docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in read_corpus_rows(corpus, "documents")
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_targets(sizes)

    mix = source_mix(spark, corpus).collect()
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) + 0.5
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.usefixtures("as_if_large")
def test_samples_are_nested_across_budgets_and_thresholds_are_exact_for_large_source(
    spark, frame
):
    rng = random.Random(1)
    docs_df = frame(
        "documents",
        [
            (doc_id, "w " * rng.randint(1, 4), "ab"[doc_id % 10 == 0])
            for doc_id in range(30_000)
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE"
    )
    mix = plan_mix(docs_df, weights_df, budgets=(0.1, 0.5, 2.0))
    copies, residuals = defaultdict(dict), {}
    for row in mix.allocations().collect():
        copies[row.budget][row.doc.doc_id] = row.copies
        residuals[row.source, row.budget] = (
            residuals.get((row.source, row.budget), row.target) - row.copies * row.size
        )
    assert len(residuals) == 6 and max(map(abs, residuals.values())) <= 2.5
    assert all(
        copies[0.1][doc_id] <= copies[0.5][doc_id] <= copies[2.0][doc_id]
        for doc_id in range(30_000)
    )

    resampled_df = plan_mix(docs_df.repartition(5), weights_df, budgets=(0.5,)).take(
        docs_df, budget=0.5
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(copies[0.5])


def test_sources_without_weight_are_excluded(spark, frame):
    docs_df = frame("documents", [(1, "w w", "a"), (2, "w " * 50, "b"), (3, "w", None)])
    weights_df = spark.createDataFrame(
        [("a", 1.0), (None, None)], "source STRING, weight DOUBLE"
    )
    assert [
        row.doc_id for row in plan_mix(docs_df, weights_df).take(docs_df).collect()
    ] == [1, 1, 1]


@pytest.mark.usefixtures("as_if_large")
def test_weights_cycle_across_partitions(frame):
    sources = [*sorted(f"site{i}" for i in range(500)), "é", "😀", None]
    docs_df = frame("documents", [(1, "", source) for source in reversed(sources)])
    assert_same_rows(
        cyclic_weights(docs_df, (5, 2, 1)), zip(sources, cycle((5.0, 2.0, 1.0)))
    )
