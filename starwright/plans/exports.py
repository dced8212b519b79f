"""End-to-end pipeline that builds the star schema from a folder of raw CSV exports in mixed dialects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import BEGINNING_OF_TIME
from starwright.jobs import job
from starwright.operators.rows import keep_last
from starwright.plans.build import build_star, compute_star_inventory
from starwright.plans.landing import replace_tables
from starwright.plans.subscriptions import PLAN_COLUMNS
from starwright.sources.csv_files import LandingZone, table_name
from starwright.sources.csv_inference import parse_with_detected_dialects
from starwright.sources.csv_records import rejection_reason
from starwright.sources.extracts import (
    DELIVERED_COLUMNS,
    ENTITY_ID_COLUMNS,
    Extracts,
    read_base_table,
    get_entity_tables,
)
from starwright.sources.warehouse import Snapshot, Warehouse

PACKED_EXPORTS = "csv_exports"


def _as_extracts(snapshot: Snapshot) -> Extracts:
    """Expose the base tables as extracts with a single daily extract, keeping the latest record per ID in each table."""

    def read_table(name: str) -> DataFrame:
        (entity, load_type), columns = name.rsplit("_", 1), DELIVERED_COLUMNS[name]
        df = read_base_table(snapshot, name).select(*columns)
        if entity in ENTITY_ID_COLUMNS:
            df = keep_last(
                df,
                [ENTITY_ID_COLUMNS[entity]],
                F.struct("updated_at", F.struct(*columns)),
            )
        return (
            df.withColumn("extract_date", F.lit(BEGINNING_OF_TIME))
            if load_type == "daily"
            else df
        )

    return Extracts(snapshot.spark, read_table, loaded=snapshot)


@job
def csv_to_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load a folder of historical and daily CSV exports into typed base tables, and build the star schema from them.

    Each file's dialect is detected, and records that don't match the declared types are quarantined. The result has
    a row count and a key control total per table. If `schema` is set, the tables are registered in that schema.
    """
    warehouse = Warehouse(spark, target)
    records = parse_with_detected_dialects(
        LandingZone(spark, source, packed=PACKED_EXPORTS)
    )
    is_plan_table = table_name().isin(get_entity_tables("subscriptions"))
    validation_error = F.when(is_plan_table, rejection_reason(PLAN_COLUMNS)).otherwise(
        rejection_reason()
    )
    replace_tables(
        warehouse, records.withColumn("reason", F.coalesce("reason", validation_error))
    )
    build_star(warehouse, _as_extracts(warehouse.snapshot()), schema)
    return compute_star_inventory(warehouse.snapshot(), key_totals=True)
