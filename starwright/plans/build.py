"""Build the full star schema: four dimensions, then three fact tables, each validated before it is published."""

import dataclasses
import json
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_CONTENTS,
    DIMENSIONS,
    FACTS,
    HISTORIES,
    LOAD_ORDER,
    has_default_key,
    rejects_of,
)
from starwright.operators.constraints import (
    Checks,
    history_checks,
    foreign_key_checks,
    enforce_checks,
    row_checks,
)
from starwright.operators.rows import union_all
from starwright.plans.accounts import rejected_accounts
from starwright.plans.contents import get_rejected_contents
from starwright.plans.facts import FACT_LOADS, DerivedFacts
from starwright.plans.star import DerivedStar
from starwright.session import run_in_parallel
from starwright.sources import catalog
from starwright.sources.extracts import Extracts
from starwright.sources.folders import Folder
from starwright.sources.ledgers import APPLIED_FILES, LOAD_LOG
from starwright.sources.tables import Star, Table
from starwright.sources.warehouse import Release, Snapshot, Warehouse

logger = logging.getLogger(__name__)

_REJECT_BUILDERS = {
    DIM_ACCOUNTS: rejected_accounts,
    **{table: load.rejected for table, load in FACT_LOADS.items()},
}


@dataclasses.dataclass(frozen=True)
class TableBuildResult:
    """A table's build status: 'published', 'skipped' (already built), 'failed', or 'blocked' (a dimension failed)."""

    table: str
    status: str
    error: str | None = None


class BuildFailed(RuntimeError):
    """Raised when some tables fail to build. The others are published, and rerunning the build resumes it."""

    def __init__(self, outcomes: Sequence[TableBuildResult]):
        super().__init__(
            "; ".join(
                f"{result.table} {result.status}: {result.error}"
                for result in outcomes
                if result.error
            )
        )
        self.outcomes = outcomes


def get_declared_checks(star: Star, table: Table) -> Checks:
    """Return the checks for all constraints declared on a table."""
    df = star.read(table)
    checks = {**row_checks(table, df), **foreign_key_checks(df, table.references, star)}
    return (
        {**checks, **history_checks(HISTORIES[table], df)}
        if table in HISTORIES
        else checks
    )


def _stage_table(
    warehouse: Warehouse, extracts: Extracts, facts: DerivedFacts, table: Table
) -> Release | Exception:
    """Stage and validate a table and write its rejects. Exceptions are returned so that other tables can continue."""
    release = warehouse.begin()

    def validate() -> None:
        enforce_checks(table, get_declared_checks(release, table))

    def write_rejects() -> None:
        if table is DIM_CONTENTS:
            release.replace(
                rejects_of(table), get_rejected_contents(extracts, release.read(table))
            )
        elif table in _REJECT_BUILDERS:
            release.replace(rejects_of(table), _REJECT_BUILDERS[table](extracts))

    try:
        release.replace(
            table, (facts if table in FACTS else DerivedStar(extracts)).read(table)
        )
        run_in_parallel(warehouse.spark, validate, write_rejects)
    except Exception as error:
        logger.exception("%s could not be built", table.name)
        return error
    return release


def _build_in_parallel(
    warehouse: Warehouse, extracts: Extracts, tables: list[Table], stamp: dict
) -> dict[Table, TableBuildResult]:
    """Stage independent tables in parallel, then publish the successful ones in the given order."""
    facts = DerivedFacts(extracts, warehouse.snapshot())
    staged = run_in_parallel(
        warehouse.spark,
        *(partial(_stage_table, warehouse, extracts, facts, table) for table in tables),
    )
    outcomes = {}
    for table, result in zip(tables, staged, strict=True):
        if isinstance(result, Exception):
            outcomes[table] = TableBuildResult(
                table.name, "failed", f"{type(result).__name__}: {result}"
            )
        else:
            result.note(table, build=stamp, built_files=result.files(table))
            warehouse.publish(result)
            outcomes[table] = TableBuildResult(table.name, "published")
    return outcomes


def _get_reports_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.root / "build_reports")


def _get_latest_stamp(snapshot: Snapshot) -> dict:
    stamps = [snapshot.notes(table).get("build", {"number": 0}) for table in LOAD_ORDER]
    return max(stamps, key=lambda stamp: stamp["number"])


def _completion_marker_name(stamp: dict) -> str:
    return f"build-{stamp['number']}.complete"


def is_built(warehouse: Warehouse) -> bool:
    """Return whether the latest build has published all its tables."""
    return _get_reports_folder(warehouse).has(
        _completion_marker_name(_get_latest_stamp(warehouse.snapshot()))
    )


def _resolve_build_stamp(warehouse: Warehouse, extracts: Extracts) -> dict:
    """Return the stamp of an incomplete build from the same extracts, or a new stamp if there is none to resume."""
    latest_stamp = _get_latest_stamp(warehouse.snapshot())
    if latest_stamp.get("extracts") == extracts.version and not is_built(warehouse):
        return latest_stamp
    return {"number": latest_stamp["number"] + 1, "extracts": extracts.version}


def _is_table_built(snapshot: Snapshot, table: Table, stamp: dict) -> bool:
    """Return whether a table and the dimensions it references were published by this build and are unchanged."""
    metadata = snapshot.notes(table)
    is_unchanged = metadata.get("build") == stamp and metadata.get(
        "built_files"
    ) == snapshot.files(table)
    return is_unchanged and all(
        _is_table_built(snapshot, dimension, stamp) for dimension in table.references
    )


def _write_build_report(
    warehouse: Warehouse, build_number: int, outcomes: Sequence[TableBuildResult]
) -> None:
    for outcome in outcomes:
        logger.info("build %d: %s %s", build_number, outcome.table, outcome.status)
    report = json.dumps([dataclasses.asdict(outcome) for outcome in outcomes], indent=1)
    _get_reports_folder(warehouse).write_new_text(
        f"build-{build_number}-{uuid.uuid4().hex}.json", report
    )


def _mark_build_complete(warehouse: Warehouse, extracts: Extracts, stamp: dict) -> None:
    """Reset the applied-files log to this build's input files and write the completion marker."""
    with warehouse.release() as release:
        if extracts.loaded:
            release.replace(APPLIED_FILES, extracts.loaded.read(LOAD_LOG))
        elif release.has(APPLIED_FILES):
            release.clear(APPLIED_FILES)
    _get_reports_folder(warehouse).write_new_text(_completion_marker_name(stamp), "")


def build_star(
    warehouse: Warehouse, extracts: Extracts, schema: str | None = None
) -> list[TableBuildResult]:
    """Run or resume the star schema build and return each table's result; raise BuildFailed if any isn't built.

    Each table is published together with its build stamp, which lets a restart skip completed tables.
    The published tables can then be queried under `schema`, and under any schema registered by an earlier run.
    """
    snapshot = warehouse.snapshot()
    stamp = _resolve_build_stamp(warehouse, extracts)
    outcomes = {
        table: TableBuildResult(table.name, "skipped")
        for table in LOAD_ORDER
        if _is_table_built(snapshot, table, stamp)
    }
    for layer in (DIMENSIONS, FACTS):
        for table in layer:
            if failed_dimensions := [
                dimension.name
                for dimension in table.references
                if outcomes[dimension].error
            ]:
                outcomes[table] = TableBuildResult(
                    table.name, "blocked", f"needs {', '.join(failed_dimensions)}"
                )
        outcomes |= _build_in_parallel(
            warehouse,
            extracts,
            [table for table in layer if table not in outcomes],
            stamp,
        )
    ordered_outcomes = [outcomes[table] for table in LOAD_ORDER]
    _write_build_report(warehouse, stamp["number"], ordered_outcomes)
    catalog.register_table_views(warehouse, LOAD_ORDER, schema)
    if any(outcome.error for outcome in ordered_outcomes):
        raise BuildFailed(ordered_outcomes)
    _mark_build_complete(warehouse, extracts, stamp)
    return ordered_outcomes


def _key_checksum_sql(table: Table) -> str:
    """Return SQL that sums a table's keys, using date keys as is and the first six hex digits of hash keys."""
    terms = (
        (
            name
            if name in DIM_CALENDAR.key
            else f"IF({name} = '{DEFAULT_KEY}', 0, BIGINT(conv(left({name}, 6), 16, 10)))"
        )
        for name in table.key
    )
    return f"coalesce(sum({' + '.join(terms)}), 0) AS key_total"


def compute_star_inventory(star: Star, key_totals: bool = False) -> DataFrame:
    """Count each table's total rows and rows with a default key, optionally adding a key checksum."""

    def count_rows(load_order: int, table: Table) -> DataFrame:
        return star.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{load_order} AS load_order",
            "count(*) AS row_count",
            f"count_if({has_default_key(table)}) AS default_rows",
            *([_key_checksum_sql(table)] if key_totals else []),
        )

    return union_all(
        count_rows(load_order, table)
        for load_order, table in enumerate(LOAD_ORDER, start=1)
    )


def _build_data_dictionary(table_name: str, df: DataFrame) -> DataFrame:
    """Return the metadata, row count and null count for each column of a table in a single scan."""
    columns = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(column.metadata["comment"]).alias("comment"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column.name)).alias("null_rows"),
        )
        for position, column in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


@job
def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the full star schema from the extracts, or resume an interrupted build, and return the row counts.

    If `schema` is given, the tables can be queried under that name, including after later builds and refreshes.
    """
    warehouse = Warehouse(spark, target)
    build_star(warehouse, Extracts.at(spark, source), schema)
    return compute_star_inventory(warehouse.snapshot())


@job
def warehouse_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Register the star schema in the catalog and list its columns with their types, comments and null counts.

    `schema` defaults to `starwright_star`. An incomplete star schema is first built from `source`.
    """
    warehouse = Warehouse(spark, target)
    schema = schema or catalog.default_schema(warehouse, "star")
    if is_built(warehouse):
        catalog.register_table_views(warehouse, LOAD_ORDER, schema)
    else:
        build_star(warehouse, Extracts.at(spark, source), schema)
    names = [table.name for table in LOAD_ORDER]
    return union_all(
        _build_data_dictionary(
            name, spark.table(catalog.qualify_table_name(schema, name))
        )
        for name in names
    )
