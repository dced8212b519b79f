"""Exact top-k search by inner product with MaxScore (Turtle and Flood, "Query evaluation", 1995).

Each dimension is a term, and its postings are the vectors' values in id order. Once there are k results, terms whose
combined upper bounds can't exceed the k-th score are non-essential: only the essential terms' postings are traversed,
and the non-essential ones are probed for a vector only while it can still reach the top k. Each vector shard is
searched independently, one block of queries at a time, and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.llm.corpus import explode_range, hash_partition_id, stored
from starwright.llm.tasks import expand_group_indices

# Shards are scanned in geometrically growing windows. The essential terms are recomputed after each window.
_INITIAL_WINDOW_SIZE = 512
_WINDOW_GROWTH_FACTOR = 4

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null where x is null or not finite."""
    finite = F.transform(
        vector, lambda value: F.when(F.abs(value) < math.inf, value.cast("double"))
    )
    return F.transform(finite, lambda value: F.floor(value * scale))


def _to_padded_matrix(vectors: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `num_terms` columns."""
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    matrix[expand_group_indices(pc.list_value_length(vectors).to_numpy())] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _overflow_safe_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the narrowest dtype in which inner products between rows of `left` and `right` cannot overflow."""
    max_magnitudes = [
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = math.prod(max_magnitudes) * left.shape[1]
    return next(
        (dtype for dtype in (np.int32, np.int64) if bound <= np.iinfo(dtype).max),
        object,
    )


def _find_above_threshold(
    postings: np.ndarray, weights: np.ndarray, bounds: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the vectors in `postings` (terms by vectors) that score above `threshold`."""
    terms = np.argsort(bounds)
    cumulative_bounds = np.cumsum(bounds[terms])
    split = int(np.count_nonzero(cumulative_bounds <= threshold))
    essential = terms[split:]
    scores = np.einsum("t,tv->v", weights[essential], postings[essential])
    indices = np.arange(len(scores))
    for term, remaining_bound in zip(
        terms[:split][::-1], cumulative_bounds[:split][::-1], strict=True
    ):
        competitive = np.flatnonzero(scores > threshold - remaining_bound)
        indices = indices[competitive]
        scores = scores[competitive] + weights[term] * postings[term][indices]
        if not len(indices):
            break
    return indices[scores > threshold], scores[scores > threshold]


def _query_top_k(
    postings: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top k vectors for one query. Ties go to the lower index."""
    offset = max(k, _INITIAL_WINDOW_SIZE)
    scores = np.einsum("t,tv->v", weights, postings[:, :offset])
    indices = np.arange(len(scores))
    while True:
        top = np.argsort(-scores, kind="stable")[:k]
        indices, scores = indices[top], scores[top]
        if offset >= postings.shape[1]:
            return indices, scores
        new_indices, new_scores = _find_above_threshold(
            postings[:, offset : offset * _WINDOW_GROWTH_FACTOR],
            weights,
            bounds,
            scores[-1],
        )
        indices = np.append(indices, offset + new_indices)
        scores = np.append(scores, new_scores)
        offset *= _WINDOW_GROWTH_FACTOR


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    num_terms = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, shard)
    )
    weights, vectors = _to_padded_matrix(
        queries["vector"], num_terms
    ), _to_padded_matrix(shard["vector"], num_terms)
    dtype = _overflow_safe_dtype(weights, vectors)
    weights, postings = weights.astype(dtype), np.ascontiguousarray(vectors.T, dtype)
    bounds = np.maximum(
        np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)), 0
    )
    indices, scores = zip(
        *(
            _query_top_k(postings, *query, k)
            for query in zip(weights, bounds, strict=True)
        ),
        strict=True,
    )
    query_ids = np.repeat(queries["id"].to_numpy(), len(indices[0]))
    return pa.table(
        [query_ids, shard["id"].take(np.concatenate(indices)), np.concatenate(scores)],
        schema=_HITS_SCHEMA,
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    valid_rows = rows.where(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    return stored(
        valid_rows.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_size: int = 32_768,
    block_size: int = 8192,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `id` and `score` for each query's top k vectors by inner product.

    Both inputs have an integer `id` and an integer `vector`. `skip_own_id` excludes the vector with the same id as
    the query. Each task holds about `shard_size` vectors and at most about `block_size` queries.

    Ties go to the smaller id. If there are fewer than k vectors, all are returned. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. A score that overflows 64 bits raises an error.
    """
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    num_shards = vectors.count() // shard_size + 1
    num_blocks = max(
        queries.count() // block_size + 1,
        queries.sparkSession.sparkContext.defaultParallelism // num_shards,
    )
    query_blocks = queries.withColumn(
        "block", hash_partition_id(num_blocks, "id")
    ).withColumn("shard", explode_range(num_shards))
    vector_shards = vectors.withColumn(
        "shard", hash_partition_id(num_shards, "id")
    ).withColumn("block", explode_range(num_blocks))
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        vector_shards.groupBy("shard", "block")
    )
    k_per_shard = k + 1 if skip_own_id else k
    hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k_per_shard),
        from_arrow_schema(_HITS_SCHEMA),
    )
    if skip_own_id:
        hits = hits.where("id <> query_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
