"""Near-duplicate detection with SimHash (Charikar, 2002), using per-segment bit counts as the join key.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a bit moves that
point by one step, so the Manhattan distance between points is a lower bound on the fingerprints' Hamming distance.
Two points within distance d share a grid cell within ceil(d / 2) of both. Each fingerprint is therefore replicated to
the cells around its point, and fingerprints that share a cell are compared exactly. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    document_key,
    explode_range,
    select_keyed_rows,
    hash_partition_id,
    stored,
    text_bytes,
    use_small_batches,
    exclude_documents,
)
from starwright.llm.tasks import tokenize_whitespace
from starwright.operators.components import connected_components, min_connected_node
from starwright.operators.skew import join_lookup

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = tokenize_whitespace(text)
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SHINGLE_SEED),
    )
    bit_votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for hash_batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hash_batch, ">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def simhash(shingle_words: int) -> Column:
    """Return the 64-bit fingerprint of `text`: the bits that are set in over half of its shingles' XXH64 hashes."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text_bytes())


def _explode_neighbour_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per `cell` within Manhattan distance `radius` of its grid point.

    A cell is encoded as a single integer, with each segment's popcount packed into that segment's bit range.
    """
    shifts = f"sequence(0, {_FINGERPRINT_BITS - 1}, {segment_bits})"
    mask = f"{(1 << segment_bits) - 1}L"
    popcount = f"bigint(bit_count(shiftrightunsigned(fingerprint, shift) & {mask}))"
    cells = f"array(aggregate({shifts}, 0L, (cell, shift) -> cell | shiftleft({popcount}, shift)))"
    count = f"(shiftrightunsigned(cell, shift) & {mask})"
    new_counts = (f"greatest({count} - 1, 0)", f"least({count} + 1, {segment_bits})")
    adjacent_cells = ", ".join(
        f"cell ^ shiftleft({count} ^ {new_count}, shift)" for new_count in new_counts
    )
    neighbours = f"array_append(flatten(transform({shifts}, shift -> array({adjacent_cells}))), cell)"
    for _ in range(radius):
        cells = f"array_distinct(flatten(transform({cells}, cell -> {neighbours})))"
    return fingerprints.selectExpr("fingerprint", f"explode({cells}) AS cell")


def _build_candidate_groups(cells: DataFrame, block_size: int) -> DataFrame:
    """Collect the fingerprints that share a cell into `members` arrays.

    To limit skew, oversized cells are split into blocks, with one group for each pair of blocks.
    """
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    skewed_cells = stored(block_counts.filter("blocks > 1"), "crowded-cells")
    return (
        join_lookup(cells, skewed_cells, ["cell"])
        .fillna({"blocks": 1})
        .withColumn("own", hash_partition_id(F.col("blocks"), "fingerprint"))
        .withColumn("other", explode_range(F.col("blocks")))
        .groupBy("cell", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check exact Hamming distances within each candidate group and yield just enough edges to connect the matches."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        group_ids = np.append(pc.list_parent_indices(batch["members"]).to_numpy(), -1)
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        left, offset = np.arange(len(members)), 1
        while len(left := left[group_ids[left] == group_ids[left + offset]]):
            matches = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            if len(matches):
                roots = min_connected_node(
                    len(roots),
                    roots[node_ids[matches]],
                    roots[node_ids[matches + offset]],
                )[roots]
            offset += 1
        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "left": fingerprints[roots[is_non_root]],
                "right": fingerprints[is_non_root],
            }
        )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segment_bits: int = 2,
    block_size: int = 1000,
) -> DataFrame:
    """Assign a connected `component` to each `fingerprint` within `max_distance` bits of a different fingerprint.

    Narrower segments are more selective: with two bits per segment, a grid point retains about 45 bits of information,
    so random collisions stay rare across billions of documents. Each fingerprint expands to about 50 cells for a
    distance of 1 or 2, and about 1,200 for 3 or 4. Neither `segment_bits` nor `block_size` affects the components.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segments must have 2, 4, 8, 16 or 32 bits")
    # Each row explodes into dozens, so set the partition count explicitly instead of relying on the input size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    candidates = _build_candidate_groups(
        _explode_neighbour_cells(repartitioned, (max_distance + 1) // 2, segment_bits),
        block_size,
    )
    edges = candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "left LONG, right LONG"
    )
    return connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `fingerprint` and `leader`, the `doc` key of its group's representative.

    A group is a connected component of near-duplicates, and its leader is the document with the smallest id. Text is
    split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms one shingle.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. A bit set in exactly half the
    hashes is 0. Null ids sort last when choosing the leader, and ties on id are broken by digest.
    Fingerprints are deduplicated before the similarity join, so exact duplicates don't add to its cost.
    """
    use_small_batches(docs.sparkSession)
    fingerprints = stored(
        docs.select(document_key(), simhash(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("nameless"), "doc")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    clustered = stored(
        distinct.join(cluster_fingerprints(distinct, max_distance), "fingerprint"),
        "linked",
    )
    component_leaders = clustered.groupBy("component").agg(
        F.min("first").alias("first_of_group")
    )
    leader_lookup = join_lookup(clustered, component_leaders, ["component"]).select(
        "fingerprint", "first_of_group"
    )
    leader = F.coalesce("first_of_group", "first")["doc"].alias("leader")
    leaders = distinct.join(leader_lookup, "fingerprint", "left").select(
        "fingerprint", leader
    )
    return join_lookup(fingerprints, leaders, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the leader of each group from `near_duplicate_groups`, deduplicating repeated leader rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = stored(
        groups.groupBy("doc", "leader").count().filter("doc <> leader OR count > 1"),
        "surplus",
    )
    repeated_leaders = stored(
        duplicates.filter("doc = leader").select("doc"), "repeated-leaders"
    )
    deduped_leaders = join_lookup(
        select_keyed_rows(docs), repeated_leaders, ["doc"], "left_semi"
    ).dropDuplicates(["doc"])
    return exclude_documents(docs, duplicates).union(deduped_leaders.select("row.*"))
