"""Sharding by jump consistent hashing (Lamping and Veach, "A fast, minimal memory, consistent hash algorithm", 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Going from n to n + 1
shards moves 1/(n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import select_keyed_rows, hash_partition_id, stored

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Total number of buckets used to number slots across all shards. Each shard gets at least one bucket.
_NUM_BUCKETS = 65_536


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Takes about ln(num_shards) iterations per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1) * (
            float(1 << 31) / ((keys >> 33) + 1)
        )
        in_range = next_shards < num_shards
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so widening their type moves no rows; nulls share a shard."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump(F.xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard`, derived from the `key` column, and `slot`, its position within the shard.

    Slots are consecutive from 0 in a deterministic pseudo-random order. Rows are numbered within buckets and offset
    by the cumulative size of the preceding buckets, so no task has to hold an entire shard.

    Rows with equal or null keys share a shard but not a slot, and duplicate rows get consecutive slots. Input
    columns named `shard` or `slot` are replaced.
    """
    rows = select_keyed_rows(docs, shard_for_key(F.col(key), num_shards).alias("shard"))
    rows = rows.withColumn(
        "bucket", hash_partition_id(max(1, _NUM_BUCKETS // num_shards), "doc")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    offsets = stored(
        rows.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", bucket_offset.alias("before")),
        "slots",
    )
    slot = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc"))
        - 1
    )
    # Use a left join: an inner join would infer a filter on `shard` and re-evaluate the UDF in another Python worker.
    assigned_rows = rows.join(
        F.broadcast(offsets), ["shard", "bucket"], "left"
    ).withColumn("slot", slot)
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned_rows.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(location, partitionBy="shard")
