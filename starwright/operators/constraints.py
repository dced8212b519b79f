"""Primary key, not-null and foreign key checks, since Parquet doesn't enforce these constraints."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.keys import packed_key, unpacked_key
from starwright.operators.rows import union_all, semi_join
from starwright.operators.scd import VersionedDimension
from starwright.operators.screening import Screen
from starwright.operators.skew import is_broadcastable, prefilter_by_keys
from starwright.operators.validity import current_but_ended, find_overlapping_starts
from starwright.sources.folders import materialize
from starwright.sources.tables import Star, Table

# Maps each check name to its violations.
Checks = dict[str, DataFrame]


class ConstraintViolation(RuntimeError):
    """Raised when a table violates its constraints. `examples` holds one violation per failed check."""

    def __init__(self, table: Table, examples: dict[str, str]):
        super().__init__(f"{table.name} breaks its constraints: {examples}")
        self.examples = examples


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their counts. For large tables, only keys with a duplicate 64-bit hash are shuffled."""
    keys = df.select(*key)
    if not is_broadcastable(keys):
        hashed = keys.withColumn("_hash", F.xxhash64(*key))
        duplicate_hashes = materialize(
            hashed.groupBy("_hash").count().filter("count > 1"), "repeated-hashes"
        )
        keys = (
            keys.limit(0)
            if duplicate_hashes.isEmpty()
            else semi_join(hashed, duplicate_hashes, ["_hash"])
        )
    return keys.groupBy(*key).count().filter("count > 1")


def row_checks(table: Table, df: DataFrame) -> Checks:
    """Build checks for duplicate keys and missing required values."""
    return {
        "duplicate_key": _find_duplicate_keys(df, table.key),
        "missing_value": Screen.requiring(*table.required_columns).rejected(df),
    }


def _find_orphan_keys(fact_keys: DataFrame, dim_keys: DataFrame, key: str) -> DataFrame:
    if is_broadcastable(dim_keys):
        return fact_keys.join(F.broadcast(dim_keys), key, "left_anti")
    # Before the shuffle, prefilter the dimension if the fact side is small, and deduplicate to avoid hot-key skew.
    dim_keys = prefilter_by_keys(dim_keys, fact_keys, [key])
    pack, unpack = (
        (packed_key, unpacked_key)
        if fact_keys.dtypes == dim_keys.dtypes == [(key, "string")]
        else (F.col, F.col)
    )
    fact_keys, dim_keys = (
        df.withColumn(key, pack(key)) for df in (fact_keys, dim_keys)
    )
    return (
        fact_keys.distinct()
        .join(dim_keys, key, "left_anti")
        .withColumn(key, unpack(key))
    )


def foreign_key_checks(
    df: DataFrame, dimensions: Iterable[Table], star: Star
) -> Checks:
    """Build one check per dimension for foreign keys with no matching dimension row."""
    checks = {}
    for dimension in dimensions:
        (key,) = dimension.key
        checks[f"orphan_{key}"] = _find_orphan_keys(
            df.select(key), star.read(dimension).select(key), key
        )
    return checks


def history_checks(history: VersionedDimension, versions: DataFrame) -> Checks:
    """Build checks for current versions with an end date and for overlapping validity periods."""
    return {
        "current_but_ended": current_but_ended(versions, history),
        "overlapping_versions": find_overlapping_starts(versions, history),
    }


def violations(checks: Checks) -> DataFrame:
    """Return all violations as rows of `check` name and JSON `finding`. The result may contain duplicates."""
    finding_expr = "to_json(struct(*)) AS finding"
    return union_all(
        df.selectExpr(f"'{name}' AS check", finding_expr) for name, df in checks.items()
    )


def enforce_checks(table: Table, checks: Checks) -> None:
    """Run the checks as a single query and raise ConstraintViolation if any fail."""
    if examples := dict(
        violations(checks).groupBy("check").agg(F.min("finding")).collect()
    ):
        raise ConstraintViolation(table, examples)
