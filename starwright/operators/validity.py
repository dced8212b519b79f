"""Query, validate and repair the validity ranges of a possibly corrupt SCD Type 2 dimension.

A corrupt dimension can hold any number of versions per member. Pairwise self-joins are therefore avoided, and
where the version count is unbounded, versions are aggregated by start date before any window sorts them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import END_OF_TIME
from starwright.operators.scd import VersionedDimension
from starwright.operators.skew import find_hot_keys, join_lookup
from starwright.sources.folders import materialize


def get_versions_as_of(
    versions_df: DataFrame, scd: VersionedDimension, as_of: date
) -> DataFrame:
    """Return each member's version as of a date, with the number of versions valid on it in `valid_versions`.

    Ties are broken by the latest `valid_from`, then the highest surrogate key. A null `valid_to` is open-ended.
    """
    valid_df = versions_df.filter(
        f"valid_from <= DATE '{as_of}' AND (valid_to IS NULL OR valid_to >= DATE '{as_of}')"
    )
    latest = F.max_by(F.struct(*scd.columns), F.struct("valid_from", scd.surrogate_key))
    members_df = valid_df.groupBy(scd.natural_key).agg(
        latest.alias("version"), F.count("*").alias("valid_versions")
    )
    return members_df.select("version.*", "valid_versions")


def current_but_ended(versions_df: DataFrame, scd: VersionedDimension) -> DataFrame:
    """Return the versions that are marked current but have an end date other than 9999-12-31."""
    return versions_df.filter(scd.is_current & (F.col("valid_to") != END_OF_TIME))


def find_current_version_violations(
    versions_df: DataFrame, scd: VersionedDimension
) -> DataFrame:
    """Return the members that don't have exactly one current version."""
    members_df = versions_df.groupBy(scd.natural_key).agg(
        F.count_if(scd.is_current).alias("current_versions"),
        F.count("*").alias("versions"),
        F.max("valid_from").alias("last_valid_from"),
    )
    return members_df.filter("current_versions <> 1")


def _compute_coverage(versions_df: DataFrame, scd: VersionedDimension) -> DataFrame:
    """Return the version count (`starting`) and latest prior end date (`covered_to`) per member and start date."""
    natural_key = scd.natural_key
    df = versions_df.selectExpr(
        natural_key,
        "valid_from",
        f"coalesce(valid_to, DATE '{END_OF_TIME}') AS valid_to",
    )
    starts_df = df.filter("valid_from <= valid_to").withColumn("starting", F.lit(1))
    if scd.unbounded_versions:
        by_start_date = starts_df.groupBy(natural_key, "valid_from")
        starts_df = by_start_date.agg(
            F.count("*").alias("starting"), F.max("valid_to").alias("valid_to")
        )
    preceding_window = (
        Window.partitionBy(natural_key)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return starts_df.withColumn("covered_to", F.max("valid_to").over(preceding_window))


def find_validity_gaps(versions_df: DataFrame, scd: VersionedDimension) -> DataFrame:
    """Return the date ranges within a member's history that no version covers."""
    return (
        _compute_coverage(versions_df, scd)
        .selectExpr(
            scd.natural_key,
            "date_add(covered_to, 1) AS gap_from",
            "date_sub(valid_from, 1) AS gap_to",
            "datediff(valid_from, covered_to) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def find_overlapping_starts(
    versions_df: DataFrame, scd: VersionedDimension
) -> DataFrame:
    """Return the start dates covered by multiple versions of a member, where a fact join would fan out."""
    overlaps_df = _compute_coverage(versions_df, scd).filter(
        "starting > 1 OR valid_from <= covered_to"
    )
    return overlaps_df.select(scd.natural_key, "valid_from")


def overlapping_versions(versions_df: DataFrame, scd: VersionedDimension) -> DataFrame:
    """Return each version whose validity range overlaps another of the same member, with inclusive bounds.

    Each version is compared with one candidate (`rival`): the latest-ending version that starts on or before its
    end date. A version that is its own candidate isn't missed, as it is also the candidate of whatever it overlaps.
    """
    natural_key = scd.natural_key
    surrogate_key = scd.surrogate_key
    version = F.struct("valid_to", surrogate_key, "valid_from", scd.flag.name)
    ranges_df = versions_df.filter("valid_to IS NOT NULL").select(
        natural_key, "valid_to", version.alias("version")
    )
    endpoints_df = ranges_df.selectExpr(
        natural_key,
        "inline(array(named_struct('day', version.valid_from, 'starter', version), "
        "named_struct('day', valid_to, 'starter', NULL)))",
    )
    candidates_df = (
        endpoints_df.groupBy(natural_key, "day")
        .agg(F.max("starter").alias("starter"))
        .selectExpr(
            natural_key,
            "day AS valid_to",
            f"max(starter) OVER (PARTITION BY {natural_key} ORDER BY day) AS rival",
        )
    )
    overlap_sql = f"rival.{surrogate_key} <> version.{surrogate_key} AND rival.valid_to >= version.valid_from"
    pairs_df = join_lookup(
        ranges_df,
        candidates_df,
        [natural_key, "valid_to"],
        "inner",
        condition=overlap_sql,
    )
    overlaps_df = pairs_df.select(natural_key, F.inline(F.array("version", "rival")))
    return overlaps_df.select(
        surrogate_key, natural_key, "valid_from", "valid_to", scd.flag.name
    ).distinct()


def repair(versions_df: DataFrame, scd: VersionedDimension) -> DataFrame:
    """Close each version the day before the next one starts, and flag modified rows as `repaired`.

    Versions are ordered by `valid_from`, then surrogate key. The last one becomes current and open-ended if it
    was either. Otherwise it stays closed, since its member may have been retired intentionally.
    """
    natural_key = scd.natural_key
    surrogate_key = scd.surrogate_key
    flag = scd.flag
    last_per_day_df = (
        versions_df.groupBy(natural_key, "valid_from")
        .agg(F.max(surrogate_key).alias(surrogate_key))
        .selectExpr(
            surrogate_key,
            "true AS _ends_day",
            f"lead(valid_from) OVER (PARTITION BY {natural_key} ORDER BY valid_from) AS _next",
        )
    )
    next_valid_from = F.when(F.col("_ends_day"), F.col("_next")).otherwise(
        F.col("valid_from")
    )
    is_open = (
        scd.is_current | F.col("valid_to").isNull() | (F.col("valid_to") == END_OF_TIME)
    )

    def repair_column(name: str, if_superseded: Column, if_open: object) -> Column:
        return (
            F.when(next_valid_from.isNotNull(), if_superseded)
            .when(is_open, F.lit(if_open))
            .otherwise(F.col(name))
        )

    valid_to = repair_column("valid_to", F.date_sub(next_valid_from, 1), END_OF_TIME)
    flag_value = repair_column(flag.name, F.lit(flag.closed), flag.current)
    is_unchanged = valid_to.eqNullSafe(F.col("valid_to")) & flag_value.eqNullSafe(
        F.col(flag.name)
    )
    repaired_df = versions_df.join(last_per_day_df, surrogate_key, "left").withColumns(
        {"repaired": ~is_unchanged, "valid_to": valid_to, flag.name: flag_value}
    )
    return repaired_df.select(*scd.columns, "repaired")


def build_version_merge_map(
    versions_df: DataFrame, scd: VersionedDimension, state: Column
) -> DataFrame:
    """Map each version to the merged version of its run: a sequence of contiguous versions with the same `state`.

    The merged version takes the key of the run's last version (`surviving_key`) and the start date of its first.
    """
    natural_key = scd.natural_key
    surrogate_key = scd.surrogate_key
    run = F.struct(
        "valid_from", "valid_to", F.col(surrogate_key).alias("surviving_key")
    )
    sort_key = F.struct("valid_from", surrogate_key)
    df = versions_df.select(
        surrogate_key,
        natural_key,
        sort_key.alias("place"),
        state.alias("state"),
        run.alias("run"),
    )
    hot_keys = find_hot_keys(versions_df, [natural_key])
    if hot_keys:
        unskewed_df = _merge_runs(df.filter(~hot_keys.matches), [natural_key])
        merged_df = unskewed_df.unionByName(
            _merge_in_blocks(df.filter(hot_keys.matches), natural_key)
        )
    else:
        merged_df = _merge_runs(df, [natural_key])
    return merged_df.select(
        surrogate_key,
        natural_key,
        "run.surviving_key",
        "run.valid_from",
        "run.valid_to",
    )


def _merge_runs(
    df: DataFrame, partition_cols: Sequence[str], only_across: str | None = None
) -> DataFrame:
    """Extend each row's `run` over contiguous rows with the same `state`, ordered by `place` (gaps and islands).

    Adjacent rows with the same value in the `only_across` column are never merged.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY place)"
    same_run_sql = f"datediff(run.valid_from, lag(run.valid_to) {over_clause}) = 1 AND state <=> lag(state) {over_clause}"
    if only_across:
        same_run_sql += f" AND {only_across} <> lag({only_across}) {over_clause}"
    flagged_df = df.selectExpr("*", f"({same_run_sql}) IS NOT TRUE AS _starts")
    numbered_df = flagged_df.selectExpr(
        "*", f"count_if(_starts) {over_clause} AS _number"
    )
    run_window = Window.partitionBy(*partition_cols, "_number")
    first = F.min_by("run", "place").over(run_window)
    last = F.max_by("run", "place").over(run_window)
    return numbered_df.withColumn(
        "run", last.withField("valid_from", first["valid_from"])
    ).drop("_starts", "_number")


def _merge_in_blocks(df: DataFrame, key: str) -> DataFrame:
    """Merge runs for keys too large for one task: first within range partitions, then across their boundaries."""
    blocks_df = df.repartitionByRange(key, "place").withColumn(
        "block", F.spark_partition_id()
    )
    runs_df = materialize(_merge_runs(blocks_df, ["block", key]), "runs").withColumn(
        "piece", F.col("run.surviving_key")
    )
    # Only the first and last run of a partition can continue in another partition.
    row = F.struct("place", "state", "run", "piece")
    bounds_df = runs_df.groupBy("block", key).agg(
        F.min(row).alias("head"), F.max(row).alias("tail")
    )
    edges_df = bounds_df.selectExpr(
        "block",
        key,
        "inline(IF(head.piece = tail.piece, array(head), array(head, tail)))",
    )
    merged_df = _merge_runs(edges_df, [key], only_across="block").selectExpr(
        "piece", "run AS whole"
    )
    # Safe to broadcast: at most two rows per shuffle partition and hot key, regardless of data size.
    result_df = runs_df.join(F.broadcast(merged_df), "piece", "left").withColumn(
        "run", F.coalesce("whole", "run")
    )
    return result_df.select(*df.columns)
