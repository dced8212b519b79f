"""Connected components by iterative graph contraction.

In each iteration, every task computes the local components of its edges, and each node then merges into
the node with the lowest hash rank across its local components. Edges are relabelled with the merged nodes.
Ranks are reseeded each time, so an iteration is expected to remove at least a quarter of the nodes even on
a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No step needs
all edges of a node, or all nodes of a component, in a single partition.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.skew import join_lookup
from starwright.sources.folders import materialize

# Arrow batches of edges that a task buffers at a time: two million edges with Spark's defaults.
_BATCHES_PER_MERGE = 200

_EDGES_SCHEMA = StructType().add("left", "long").add("right", "long")
_MERGE_CANDIDATES_SCHEMA = "node LONG, component LONG, rank LONG"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_connected_node(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to `num_nodes` - 1."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        # Pandas hashes 64-bit integers without collisions, so a rank uniquely identifies its node.
        ranks, indices, inverse = np.unique(
            pd.util.hash_array(endpoints ^ seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[indices]
        roots = min_connected_node(len(nodes), *np.split(inverse, 2))
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[roots],
                "rank": (ranks[roots] >> 1).astype(np.int64),
            }
        )


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, origin: DataFrame
) -> DataFrame:
    """Replace each node id in `column` with the id of the node it was merged into."""
    lookup = merges.selectExpr(f"node AS {column}", "component AS _merged")
    joined = join_lookup(df, lookup, [column], origin=origin)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given an edge list with two integer id columns.

    The label is the id of an arbitrary node in the component and may differ between runs.
    """
    edges = materialize(edges.toDF("left", "right").to(_EDGES_SCHEMA), "edges")
    contractions = []
    while not contractions or not edges.isEmpty():
        candidates = edges.mapInArrow(
            partial(_merge_locally, seed=len(contractions)), _MERGE_CANDIDATES_SCHEMA
        )
        merges = materialize(
            candidates.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            ),
            "merges",
        )
        contractions.append(merges)
        contracted = _relabel(
            _relabel(edges, "left", merges, edges), "right", merges, edges
        ).where("left <> right")
        undirected = contracted.withColumns(
            {"left": F.least("left", "right"), "right": F.greatest("left", "right")}
        )
        edges = materialize(undirected.distinct(), "edges")

    labels = contractions.pop()
    for merges in reversed(contractions):
        labels = materialize(_relabel(merges, "component", labels, merges), "labels")
    return labels
