import math
import random

import pytest

from starwright.llm.max_score import top_k
from starwright.llm.queries import nearest_vectors
from tests.llm.made_up import read_corpus_rows
from tests.support import assert_same_rows, run_spec_query


def reference_top_k(queries, vectors, k, skip_own_id):
    for query_id, query in queries.items():
        candidate_ids = [
            vec_id for vec_id in vectors if vec_id != query_id or not skip_own_id
        ]
        scores = {
            vec_id: sum(left * right for left, right in zip(query, vectors[vec_id]))
            for vec_id in candidate_ids
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_nearest_vectors_match_brute_force_reference(spark, corpus):
    vectors = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in read_corpus_rows(corpus, "embeddings")
        if None not in (vec_id, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert_same_rows(
        nearest_vectors(spark, corpus),
        reference_top_k(queries, vectors, 20, skip_own_id=True),
    )


def test_nearest_vectors_match_spec_query(spark, large_sample):
    assert_same_rows(
        nearest_vectors(spark, large_sample),
        run_spec_query(large_sample, "nearest_vectors"),
    )


@pytest.mark.parametrize(
    "values",
    [
        range(-30, 30),
        (-1, 0, 1),
        (0,) * 12 + (1, 50),
        (3,),
        (-(2**28), 1, 2**28 + 1),
        (0,) * 40 + (1, 2**30),
    ],
    ids=["dense", "ties", "sparse", "copies", "wide", "near-overflow"],
)
def test_pruning_preserves_exact_top_k(spark, values):
    rng = random.Random(5)
    vectors = {
        vec_id: rng.choices(values, k=12) for vec_id in rng.sample(range(10**6), 6000)
    }
    queries = {
        vec_id: [rng.choice((1, 1, -1)) * value for value in vectors[vec_id]]
        for vec_id in list(vectors)[:12]
    }
    input_dfs = (
        spark.createDataFrame(list(rows.items()), "id LONG, vector ARRAY<LONG>")
        for rows in (queries, vectors)
    )
    result_df = top_k(*input_dfs, k=5, shard_size=4000, block_size=5)
    assert_same_rows(result_df, reference_top_k(queries, vectors, 5, skip_own_id=False))
