"""Load CSV files from the landing zone into typed base tables, and quarantine invalid records.

For these jobs, `source` is the landing folder, which is treated as read-only.
"""

import dataclasses
import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.model import DIM_ACCOUNTS
from starwright.operators.rows import keep_last
from starwright.plans.accounts import ACCOUNT_COLUMNS, derive_accounts, merge_accounts
from starwright.session import run_in_parallel
from starwright.sources.csv_files import LandingZone, decode_csv_files, table_name
from starwright.sources.csv_inference import (
    INFERRED_TYPES,
    infer_column_types,
    parse_with_detected_dialects,
)
from starwright.sources.csv_records import (
    get_declared_types,
    rejection_reason,
    split_records,
    cast_valid_records,
)
from starwright.sources.extracts import DELIVERED_COLUMNS, Extracts, base_table
from starwright.sources.file_tasks import copy_as_utf8
from starwright.sources.folders import materialize
from starwright.sources.ledgers import LOAD_DATES, LOAD_LOG, QUARANTINE
from starwright.sources.tables import Table
from starwright.sources.warehouse import Release, Warehouse

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5

CONVERSIONS = "csv_conversions"
LANDED_ACCOUNTS = "landed_accounts"
REJECTED_ACCOUNT_RECORDS = "landed_accounts_rejects"

# Table name -> column name -> SQL type.
TableTypes = dict[str, dict[str, str]]


def validate_records(
    files: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse CSV files into records and add a rejection `reason`, which is null for valid records."""
    records = split_records(decode_csv_files(files).select("file_path", "text"))
    return records.withColumn("reason", rejection_reason(required_columns))


def _get_declared_table_types(records: DataFrame) -> TableTypes:
    """Return each table's schema: its declared columns, followed by any extra columns in its file headers.

    A file whose records are all rejected, such as one with no header, contributes no columns.
    """
    headers = records.selectExpr(
        "table_name",
        "posexplode_outer(IF(reason IS NULL, header, NULL)) AS (position, name)",
    )
    fields = (
        headers.groupBy("table_name", "name")
        .agg(F.min("position").alias("position"))
        .collect()
    )
    columns = {
        row.table_name: list(DELIVERED_COLUMNS.get(row.table_name, ()))
        for row in fields
    }
    for _, name, table in sorted(
        (row.position, row.name, row.table_name)
        for row in fields
        if row.name is not None
    ):
        columns[table].append(name)
    return {table: get_declared_types(names) for table, names in columns.items()}


def _infer_table_types(records: DataFrame) -> TableTypes:
    """Infer a lossless type for each column across all of a table's files. Empty columns are typed by name."""
    schemas = _get_declared_table_types(records)
    inferred = infer_column_types(
        records.filter("reason IS NULL"), ["table_name", "column_name"]
    )
    for row in inferred.filter("filled_values > 0").collect():
        schemas[row.table_name][row.column_name] = (
            INFERRED_TYPES[row.inferred_type] if row.is_lossless else "string"
        )
    return schemas


def inferred_table(name: str) -> str:
    """Return the name of a table with inferred types. The star schema needs declared types, so it never reads these."""
    return f"inferred_{name}"


@dataclasses.dataclass(frozen=True)
class LoadDestination:
    """Table naming, schema resolution, quarantine table and log table for a load."""

    table: Callable[[str], str]
    types: Callable[[DataFrame], TableTypes]
    quarantine: Table
    log: Table


BASE_TABLES = LoadDestination(
    base_table, _get_declared_table_types, QUARANTINE, LOAD_LOG
)
INFERRED_TABLES = LoadDestination(
    inferred_table,
    _infer_table_types,
    dataclasses.replace(QUARANTINE, name="csv_inferred_quarantine"),
    dataclasses.replace(LOAD_LOG, name="csv_inferred_load_log"),
)


def _load_records(
    validated_df: DataFrame,
    write: Callable[[Table | str, DataFrame], DataFrame],
    destination: LoadDestination,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the tables, quarantine and load log, and return the rows written to each table and to the log.

    `write` is a release's `replace` or `append`. Records are parsed once and partitioned by target table, so
    each table reads only its own partition. Only column names and types are collected to the driver.
    """
    routed_df = validated_df.withColumn("table_name", table_name()).withColumns(
        {
            "record": F.expr("IF(reason IS NULL, NULL, record)"),
            "shelf": F.expr("IF(reason IS NULL, md5(table_name), 'rejected')"),
        }
    )
    records = materialize(routed_df, "records", partition_by="shelf")
    counts_by_file = records.groupBy("file_path", "table_name").agg(
        F.expr("count(fields) - count(reason) AS rows_loaded"),
        F.expr("count(reason) AS rows_rejected"),
    )

    def write_table(name: str, column_types: dict[str, str]) -> DataFrame:
        partition_df = records.filter(
            F.col("shelf") == hashlib.md5(name.encode()).hexdigest()
        )
        return write(
            destination.table(name), cast_valid_records(partition_df, column_types)
        )

    schemas = destination.types(records)
    *table_dfs, _, log_df = run_in_parallel(
        validated_df.sparkSession,
        *(
            partial(write_table, name, column_types)
            for name, column_types in schemas.items()
        ),
        partial(write, destination.quarantine, records.filter("shelf = 'rejected'")),
        partial(write, destination.log, counts_by_file),
    )
    return dict(zip(schemas, table_dfs, strict=True)), log_df


def _record_load_dates(
    release: Release, files: DataFrame, load_date: date | None
) -> None:
    if load_date:
        release.upsert(LOAD_DATES, files.withColumn("load_date", F.lit(load_date)))


def read_load_log(release: Release) -> DataFrame:
    """Return the log of files loaded so far."""
    release.declare(LOAD_LOG)
    return release.read(LOAD_LOG)


def append_files(
    release: Release, files: DataFrame, load_date: date | None = None
) -> dict[str, DataFrame]:
    """Append files to their base tables, and return the rows added to each."""
    tables, log_df = _load_records(validate_records(files), release.append, BASE_TABLES)
    _record_load_dates(release, log_df, load_date)
    return tables


def replace_tables(
    warehouse: Warehouse,
    validated_df: DataFrame,
    destination: LoadDestination = BASE_TABLES,
    load_date: date | None = None,
) -> DataFrame:
    """Overwrite and publish the tables, log a preview of each, and return file and record counts per table."""

    def log_preview(name: str, df: DataFrame) -> None:
        logger.info(
            "first rows of %s:%s",
            name,
            "".join(f"\n  {row.asDict()}" for row in df.take(PREVIEW_ROWS)),
        )

    with warehouse.release() as release:
        tables, log_df = _load_records(validated_df, release.replace, destination)
        _record_load_dates(release, log_df, load_date)
        # Preserve log and quarantine entries for tables outside this load, or their files would be loaded twice.
        for audit_table in filter(
            release.base.has, (destination.log, destination.quarantine)
        ):
            release.append(
                audit_table,
                release.base.read(audit_table).filter(~table_name().isin(list(tables))),
            )
    run_in_parallel(
        warehouse.spark,
        *(partial(log_preview, name, df) for name, df in tables.items()),
    )
    sums = (F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected"))
    return log_df.groupBy("table_name").agg(F.count("*").alias("files"), *sums)


def _get_table_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    return LandingZone(spark, source).parts().filter(table_name() == table)


@job
def csv_reencode_utf8(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy every CSV file as UTF-8 with a byte order mark and LF line endings, and return a conversion report.

    The copies keep their relative paths in a new folder, whose location is published in the report's `folder` note.
    """
    with Warehouse(spark, target).release() as release:
        folder = release.root / f"utf8_files/{uuid.uuid4().hex}"
        conversions = release.replace(
            CONVERSIONS, copy_as_utf8(LandingZone(spark, source).texts(), folder)
        )
        release.note(CONVERSIONS, folder=folder)
    logger.info("the converted files are in %s", folder)
    return conversions


@job
def csv_folder_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load all CSV files into one typed base table per file name, and return file and record counts per table.

    The target can then serve as the `source` of other jobs. They take a file's extract date from its path, falling
    back to `load_date`. Files with neither sort before all others.
    """
    records = validate_records(LandingZone(spark, source).parts())
    return replace_tables(Warehouse(spark, target), records, load_date=load_date)


@job
def csv_inferred_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV files from unknown producers, detecting each file's dialect and inferring each table's schema.

    Tables are named `inferred_<file name>`. Types are widened to fit every value, so a record is rejected only for
    a wrong field count, or for an ambiguous date whose day/month order can't be inferred from any file.
    """
    return replace_tables(
        Warehouse(spark, target),
        parse_with_detected_dialects(LandingZone(spark, source)),
        INFERRED_TABLES,
    )


@job
def csv_contents_read(spark: SparkSession, source: str) -> DataFrame:
    """Read the daily content files into typed rows, regardless of each file's encoding and column order."""
    records = validate_records(_get_table_files(spark, source, "contents_daily"))
    return cast_valid_records(
        records, get_declared_types(DELIVERED_COLUMNS["contents_daily"])
    )


@job
def csv_rejected_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid records, and return counts by file and reason for the data producers."""
    rejected = validate_records(LandingZone(spark, source).parts()).filter(
        "reason IS NOT NULL"
    )
    quarantined = Warehouse(spark, target).store(QUARANTINE, rejected)
    return quarantined.groupBy("file_path", "reason").agg(F.count("*").alias("records"))


@job
def landing_accounts_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the latest record per account from the daily account files into the stored account dimension.

    Records no newer than the current version are skipped, so the merge is idempotent. If the target has
    no dimension yet, it is first loaded from the extracts in `source`.
    """
    records = validate_records(
        _get_table_files(spark, source, "accounts_daily"), ACCOUNT_COLUMNS
    )
    sort_key = F.struct("updated_at", "account_name", "email", "created_at")
    staged_tables = {
        LANDED_ACCOUNTS: keep_last(
            cast_valid_records(records, get_declared_types(ACCOUNT_COLUMNS)),
            ["account_id"],
            sort_key,
        ),
        REJECTED_ACCOUNT_RECORDS: QUARANTINE.conform(
            records.filter("reason IS NOT NULL")
        ),
    }
    with Warehouse(spark, target).release() as release:
        if not release.has(DIM_ACCOUNTS):
            staged_tables[DIM_ACCOUNTS] = derive_accounts(Extracts.at(spark, source))
        release.replace_all(staged_tables)
        merge_accounts(release, release.read(LANDED_ACCOUNTS), skip_stale=True)
    return release.read(DIM_ACCOUNTS)
