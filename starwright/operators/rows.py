"""DataFrame helpers for unions, deduplication, semi and anti joins, upserts and row numbering."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.skew import is_broadcastable, should_broadcast_keys

_NUMBERING_BUCKETS = 65_536


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this doesn't start a Python worker."""
    structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(columns, row, strict=True)
            )
        )
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def keep_last(df: DataFrame, key: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` value, which must not be null.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return df.groupBy(*key).agg(
        *(
            F.max_by(name, order_by).alias(name)
            for name in df.columns
            if name not in key
        )
    )


def keep_first(df: DataFrame, key: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` value, which must not be null."""
    return df.groupBy(*key).agg(
        *(
            F.min_by(name, order_by).alias(name)
            for name in df.columns
            if name not in key
        )
    )


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join. Use a shuffle join, on deduplicated right keys, only if both sides are large."""
    right_keys = right_df.selectExpr(*(f"`{name}` AS `_other_{name}`" for name in key))
    equality_op = "=" if len(key) == 1 else "<=>"
    condition = F.expr(
        " AND ".join(f"`{name}` {equality_op} `_other_{name}`" for name in key)
    )
    left_keys = left_df.select(*key)
    if should_broadcast_keys(left_keys, right_keys):
        matched_keys = right_keys.join(
            F.broadcast(left_keys), condition, "left_semi"
        ).distinct()
        return left_df.join(F.broadcast(matched_keys), condition, how)
    if is_broadcastable(right_keys):
        return left_df.join(F.broadcast(right_keys), condition, how)
    return left_df.join(right_keys.distinct(), condition, how)


def semi_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left_df` with a matching key in `right_df`. Only composite keys use null-safe equality."""
    return _filter_by_keys(left_df, right_df, key, "left_semi")


def anti_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left_df` with no matching key in `right_df`. Nulls are handled as in `semi_join`."""
    return _filter_by_keys(left_df, right_df, key, "left_anti")


def overlay(
    base: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert patches in order. Each key's rows come from the last patch containing it, or from `base` if none does."""
    if not patches:
        return base
    if len(patches) == 1:
        return anti_join(base, patches[0], key).unionByName(patches[0])
    updates = union_all(
        patch.withColumn("_patch", F.lit(index)) for index, patch in enumerate(patches)
    )
    latest_updates = (
        updates.withColumn(
            "_age", F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_patch")))
        )
        .filter("_age = 1")
        .drop("_patch", "_age")
    )
    return anti_join(base, updates, key).unionByName(latest_updates)


def number_rows(df: DataFrame, unique_column: str, output_column: str) -> DataFrame:
    """Add deterministic, consecutive row numbers starting at 1.

    Rows are numbered within hash buckets of `unique_column` and offset by the total size of the preceding buckets,
    so no single task processes every row. The bucket count is fixed, so the offsets are small enough to broadcast.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(unique_column), F.lit(_NUMBERING_BUCKETS))
    )
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.count("*").alias("_size"))
        .selectExpr("_bucket", "sum(_size) OVER (ORDER BY _bucket) - _size AS _offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(unique_column)
    )
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        output_column, F.col("_offset") + row_number
    )
    return numbered.drop("_bucket", "_offset")
