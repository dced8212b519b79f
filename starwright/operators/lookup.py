"""Surrogate key lookups for fact rows, and high-water mark filtering for incremental loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.keys import DEFAULT_KEY
from starwright.operators.scd import VersionedDimension
from starwright.operators.skew import HotKeySampler, join_lookup


def with_member_key(
    rows: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    surrogate_key: str,
    origin: DataFrame | None = None,
    skewed: bool | HotKeySampler = True,
) -> DataFrame:
    """Add the surrogate key from an unversioned dimension. Unmatched rows get the default key.

    See `join_lookup` for `origin` and `skewed`.
    """
    members = dimension.select(natural_key, surrogate_key).filter(
        f"{surrogate_key} <> '{DEFAULT_KEY}'"
    )
    return join_lookup(
        rows, members, [natural_key], origin=origin, skewed=skewed
    ).fillna(DEFAULT_KEY, surrogate_key)


def with_version_key(
    rows: DataFrame,
    dimension: DataFrame,
    history: VersionedDimension,
    date_expr: str,
    origin: DataFrame | None = None,
    skewed: bool | HotKeySampler = True,
) -> DataFrame:
    """Add the surrogate key using a point-in-time join on `date_expr`. Unmatched rows get the default key.

    The dimension's keys may be packed. See `join_lookup` for `origin` and `skewed`.
    """
    versions = dimension.select(
        history.natural_key, history.surrogate_key, "valid_from", "valid_to"
    )
    condition = f"{date_expr} BETWEEN valid_from AND valid_to"
    joined = join_lookup(
        rows,
        versions,
        [history.natural_key],
        condition=condition,
        origin=origin,
        skewed=skewed,
    )
    key = history.surrogate_key
    default_key = F.lit(DEFAULT_KEY).cast(versions.schema[key].dataType)
    return joined.drop("valid_from", "valid_to").withColumn(
        key, F.coalesce(key, default_key)
    )


def with_version_key_or_first(
    rows: DataFrame,
    dimension: DataFrame,
    history: VersionedDimension,
    date_expr: str,
    origin: DataFrame | None = None,
    skewed: bool | HotKeySampler = True,
) -> DataFrame:
    """Like `with_version_key`, but dates before a member's first version fall back to that version.

    Also adds the key that `with_version_key` would return, in a column prefixed with `strict_`.
    """
    key = history.surrogate_key
    first_start = F.min("valid_from").over(Window.partitionBy(history.natural_key))
    versions = dimension.select(
        history.natural_key,
        key,
        "valid_from",
        "valid_to",
        first_start.alias("first_start"),
    )
    condition = f"{date_expr} <= valid_to AND ({date_expr} >= valid_from OR valid_from = first_start)"
    joined = join_lookup(
        rows,
        versions,
        [history.natural_key],
        condition=condition,
        origin=origin,
        skewed=skewed,
    )
    return (
        joined.withColumn(
            f"strict_{key}",
            F.expr(f"IF({date_expr} >= valid_from, {key}, '{DEFAULT_KEY}')"),
        )
        .drop("valid_from", "valid_to", "first_start")
        .fillna(DEFAULT_KEY, key)
    )


def remap_keys(rows: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Remap `column` using an `old_key` to `new_key` mapping. Unmapped keys are left unchanged."""
    joined = join_lookup(
        rows, key_map.selectExpr(f"old_key AS {column}", "new_key"), [column]
    )
    return joined.withColumn(column, F.coalesce("new_key", column)).drop("new_key")


def high_water_mark(target_df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum value of `column` in the target, or 0 if it is empty."""
    return target_df.selectExpr(f"coalesce(max({column}), 0)").scalar()


def filter_above_high_water_mark(
    rows: DataFrame, target_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows strictly above the high-water mark.

    Late-arriving rows and rows dated exactly at the mark are dropped, which makes the load idempotent.
    """
    return rows.filter(F.col(column) > high_water_mark(target_df, column))
