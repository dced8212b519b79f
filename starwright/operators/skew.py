"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come straight from a shuffle, and lookups
rarely do: they usually end in an aggregation on the join key. `join_lookup` therefore handles hot keys
itself. These optimizations affect only how the work is distributed, never the result.
"""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row count above which a key is hot. Salting a key unnecessarily is cheap, so the threshold is low.
HOT_KEY_ROWS_SETTING = "spark.starwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key right at the hot key threshold.
_PROBE_HITS = 100
# Keys outside the top 1,000 hold under 0.1% of the rows each and are joined without salting.
_MAX_HOT_KEYS = 1000
# Salted keys are hash-partitioned, so an even distribution needs several salt buckets per task.
_SPLITS_PER_TASK = 4

# Prefiltering a table by key costs a broadcast, which is only worthwhile above this size ratio and table size.
_MIN_TABLE_TO_KEYS_RATIO = 8
_MIN_FILTERED_BYTES = 1 << 20


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a query plan's inputs, without executing it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def _estimate_bytes(df: DataFrame) -> int:
    """Return the smaller of Catalyst's size estimate and `get_input_bytes`.

    Catalyst assumes that every join multiplies the row count, so it never considers a derived dimension small.
    The input size is a tighter bound for the plans passed here, none of which fan out.
    """
    return min(
        df._jdf.queryExecution().analyzed().stats().sizeInBytes(), get_input_bytes(df)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_bytes(df) <= threshold


def should_broadcast_keys(keys_df: DataFrame, table_df: DataFrame) -> bool:
    """Return whether prefiltering is worthwhile: the keys are broadcastable and the table is much larger."""
    table_bytes = _estimate_bytes(table_df)
    return (
        table_bytes > _MIN_FILTERED_BYTES
        and table_bytes > _MIN_TABLE_TO_KEYS_RATIO * _estimate_bytes(keys_df)
        and is_broadcastable(keys_df)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `filter_df` when worthwhile. The result may still contain other keys.

    If the keys are small enough to broadcast, a semi join drops all other rows during the scan, so that a small
    delta never causes a large table to be shuffled.
    """
    keys_df = filter_df.select(*on)
    return (
        df.join(F.broadcast(keys_df), list(on), "left_semi")
        if should_broadcast_keys(keys_df, df)
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys in a set of columns, and the number of salt buckets per key."""

    columns: Sequence[str]
    hashes: Sequence[int]
    splits: int

    @property
    def matches(self) -> Column:
        return F.expr(
            f"{_key_hash_sql(self.columns)} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column to distribute hot keys. It is a row hash, so task retries are deterministic."""
        salt = F.pmod(F.hash(*df.columns), F.lit(self.splits))
        return df.withColumn("_salt", F.when(self.matches, salt).otherwise(0))

    def repeated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every `_salt` value that its key can have."""
        max_salt = F.when(self.matches, self.splits - 1).otherwise(0)
        return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def _key_hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'CAST(`{name}` AS STRING)' for name in columns)})"


class HotKeySampler:
    """Lazily estimates the hot values, including null, for several keys of a DataFrame in a single scan.

    The sample only affects how work is distributed. No result is computed from it.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = [tuple(key) for key in keys]
        self._found: list[HotKeys | None] = []
        self._scanning = threading.Lock()

    def hot(self, on: Sequence[str]) -> HotKeys | None:
        """Return the hot values of one key, or None if there are none or the data is too small for skew to matter."""
        with self._scanning:
            self._found = self._found or (
                [None] * len(self._keys)
                if is_broadcastable(self._rows)
                else self._scan()
            )
        return self._found[self._keys.index(tuple(on))]

    def _scan(self) -> list[HotKeys | None]:
        conf = self._rows.sparkSession.conf
        row_threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        hit_threshold = min(_PROBE_HITS, row_threshold)
        top_keys = (
            self._rows.select(*{name for key in self._keys for name in key})
            .sample(fraction=hit_threshold / row_threshold, seed=0)
            .selectExpr(
                f"posexplode(array({', '.join(map(_key_hash_sql, self._keys))})) AS (key, key_hash)"
            )
            .groupBy("key", "key_hash")
            .agg(F.count("*").alias("hits"))
            .filter(F.col("hits") > hit_threshold)
            .orderBy(F.desc("hits"))
            .take(_MAX_HOT_KEYS * len(self._keys))
        )

        def build_hot_keys(key_index: int, on: Sequence[str]) -> HotKeys | None:
            if not (key_rows := [row for row in top_keys if row.key == key_index]):
                return None
            num_tasks = min(
                math.ceil(key_rows[0].hits / hit_threshold),
                int(conf.get("spark.sql.shuffle.partitions")),
            )
            return HotKeys(
                on, [row.key_hash for row in key_rows], _SPLITS_PER_TASK * num_tasks
            )

        return [
            build_hot_keys(key_index, on) for key_index, on in enumerate(self._keys)
        ]


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys | None:
    """Sample the DataFrame to detect the hot values of a single key."""
    return HotKeySampler(df, on).hot(on)


def deduplicate_if_skewed(df: DataFrame) -> DataFrame:
    """Deduplicate only if a row has enough exact duplicates to cause skew, since duplicates get the same salt.

    For callers that deduplicate later anyway, this avoids a full shuffle in the common case.
    """
    return df.distinct() if find_hot_keys(df, df.columns) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: str = "true",
    origin: DataFrame | None = None,
    skewed: bool | HotKeySampler = True,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using a left, inner, semi or anti join.

    If `df` is small, the lookup is prefiltered to its keys during the scan. A small lookup is
    broadcast. Otherwise hot keys are salted and their lookup rows are replicated.

    `condition` is an additional SQL join predicate. `origin` is a DataFrame that is cheaper to
    compute than `df`, contains all its keys and has similar skew: typically its source scan.
    Pass `skewed=False` to skip hot key detection when the row count per key is known to be bounded, or
    pass a `HotKeySampler` to share one sample across several joins.
    """
    origin = df if origin is None else origin
    join_keys = list(on)
    sampler = HotKeySampler(origin, join_keys) if skewed is True else skewed
    should_broadcast = is_broadcastable(lookup_df)
    lookup_df = prefilter_by_keys(lookup_df, origin, join_keys)
    if should_broadcast:
        lookup_df = F.broadcast(lookup_df)
    elif sampler and (hot_keys := sampler.hot(join_keys)):
        df = hot_keys.salted(df)
        lookup_df = hot_keys.repeated(lookup_df)
        join_keys.append("_salt")
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    key_match_sql = " AND ".join(
        f"`{name}` = `{alias}`" for name, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        F.expr(f"{key_match_sql} AND ({condition})"),
        how,
    )
    return joined_df.drop("_salt", *key_aliases.values())
