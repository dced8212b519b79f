"""Star schema constraint checks and source-to-fact reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    DIMENSIONS,
    FACTS,
    LOAD_ORDER,
)
from starwright.operators.constraints import Checks, violations
from starwright.operators.rows import literal_rows, union_all
from starwright.plans.build import get_declared_checks
from starwright.plans.facts import CONTENT_CREATION, CALENDAR_DATE_RULES
from starwright.plans.star import DerivedStar, get_reporting_star
from starwright.sources.extracts import LOAD_TYPES, Extracts, get_entity_tables
from starwright.sources.tables import Star, Table
from starwright.sources.warehouse import Warehouse


def _unpivot_keys(star: Star, table: Table, label: str) -> DataFrame:
    """Unpivot a table's key columns into rows of `label`, `column_name` and `value`."""
    pairs = ", ".join(f"'{name}', STRING({name})" for name in table.key)
    stack_expr = f"stack({len(table.key)}, {pairs}) AS (column_name, value)"
    return star.read(table).selectExpr(f"'{label}' AS label", stack_expr)


def _aggregate_orphan_counts(state: str, fact: Table) -> Column:
    """Aggregate a key column's orphan counts for one fact and dimension state; null if the fact lacks the column."""
    reference_count = F.col(fact.name)
    is_orphan = F.col(state) == 0
    counts = F.struct(
        F.lit(state).alias("state"),
        F.lit(fact.name).alias("table_name"),
        "column_name",
        F.sum(reference_count).alias("rows_checked"),
        F.sum(F.when(is_orphan, reference_count).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan & (reference_count > 0)).alias("orphan_keys"),
    )
    return F.when(F.col("column_name").isin(*fact.key), counts)


def count_orphans_by_state(fact_star: Star, states: Mapping[str, Star]) -> DataFrame:
    """Count orphan rows and keys per dimension state, fact table and key column.

    Foreign keys and the dimension keys of all states are unioned into one aggregation, so each table is read once.
    """
    fact_keys = [_unpivot_keys(fact_star, fact, fact.name) for fact in FACTS]
    dim_keys = [
        _unpivot_keys(star, dimension, state)
        for state, star in states.items()
        for dimension in DIMENSIONS
    ]
    labels = [*(fact.name for fact in FACTS), *states]
    key_counts = (
        union_all(fact_keys + dim_keys)
        .groupBy("column_name", "value")
        .agg(*(F.expr(f"count_if(label = '{label}') AS `{label}`") for label in labels))
    )
    findings = F.array_compact(
        F.array(
            *(
                _aggregate_orphan_counts(state, fact)
                for state in states
                for fact in FACTS
            )
        )
    )
    return (
        key_counts.groupBy("column_name")
        .agg(findings.alias("findings"))
        .select(F.inline("findings"))
    )


@job
def check_star_foreign_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check the facts' referential integrity against both the final and the initial-load dimensions.

    With a target, check the published tables; a missing table is an error.
    """
    extracts = Extracts.at(spark, source)
    lookup_dimensions = (DIM_SUBSCRIPTIONS, DIM_ACCOUNTS, DIM_CONTENTS)
    star = (
        Warehouse(spark, target).snapshot()
        if target
        else DerivedStar(extracts).pin(*lookup_dimensions)
    )
    return count_orphans_by_state(
        star, {"final": star, "first_load": DerivedStar(extracts.historical_only())}
    )


def _get_published_checks(warehouse: Warehouse) -> dict[str, Checks]:
    """Return the checks for each published table. A missing table fails `missing_table` and is treated as empty."""
    star = warehouse.begin()
    for table in LOAD_ORDER:
        star.declare(table)
    missing = {
        table: warehouse.spark.range(0 if star.base.has(table) else 1)
        for table in LOAD_ORDER
    }
    return {
        table.name: {
            "missing_table": missing[table],
            **get_declared_checks(star, table),
        }
        for table in LOAD_ORDER
    }


def _get_derived_checks(extracts: Extracts) -> dict[str, Checks]:
    star = DerivedStar(extracts)
    star.pin(
        *DIMENSIONS,
        attributes={name for table in DIMENSIONS for name in table.required_columns},
    ).pin(*FACTS)
    return {table.name: get_declared_checks(star, table) for table in LOAD_ORDER}


@job
def check_star_constraints(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count distinct violations of each primary key, not-null, foreign key and validity constraint in the star schema.

    With a target, audit the published tables and report missing ones. Otherwise, do a dry run to check whether a
    build would pass, without publishing.
    """
    checks = (
        _get_published_checks(Warehouse(spark, target))
        if target
        else _get_derived_checks(Extracts.at(spark, source))
    )
    findings = (
        violations(table_checks).withColumn("table_name", F.lit(name))
        for name, table_checks in checks.items()
    )
    check_names = [
        (name, check) for name, table_checks in checks.items() for check in table_checks
    ]
    results = union_all(
        [*findings, literal_rows(spark, check_names, "table_name", "check")]
    )
    violation_counts = results.groupBy("table_name", "check").agg(
        F.count_distinct("finding").alias("violations")
    )
    return violation_counts.orderBy(F.desc("violations"), "table_name", "check")


@job
def check_fact_key_collisions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find content fact key collisions caused by multiple contents resolving to the default member."""
    events = CONTENT_CREATION.loaded_events(Extracts.at(spark, source))
    keyed_events = CONTENT_CREATION.with_keys(
        events, get_reporting_star(spark, source, target)
    )
    defaults_by_key = keyed_events.filter(f"content_key = '{DEFAULT_KEY}'").groupBy(
        *CONTENT_CREATION.table.key
    )
    return defaults_by_key.agg(F.count_distinct("content_id").alias("contents")).filter(
        "contents > 1"
    )


@job
def fact_load_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the content fact's source rows by status: rejected, below the high-water mark, merged or loaded."""
    extracts = Extracts.at(spark, source)
    high_water_mark = CONTENT_CREATION.historical_mark(extracts)
    load_status = (
        F.when(CALENDAR_DATE_RULES.reason.isNotNull(), "bad_date")
        .when(
            (F.col("source_table") == "contents_daily")
            & (date_key("day") <= high_water_mark),
            "below_mark",
        )
        .otherwise("passed")
    )
    events = union_all(
        CONTENT_CREATION.events(extracts, load_type) for load_type in LOAD_TYPES
    )
    source_rows = events.select("source_table", load_status.alias("fate"))
    # Derive the fact rows, since the stored table may contain rows from other extracts. Historical rows have date
    # keys at or below the high-water mark, and daily rows above it.
    source_table = F.when(
        F.col("date_key") > high_water_mark, "contents_daily"
    ).otherwise("contents_historical")
    fact = CONTENT_CREATION.derive(extracts, get_reporting_star(spark, source, target))
    loaded_rows = fact.select(
        source_table.alias("source_table"), F.lit(True).alias("is_fact")
    )
    tables = literal_rows(
        spark, [(name,) for name in get_entity_tables("contents")], "source_table"
    )
    return (
        union_all([source_rows, loaded_rows, tables])
        .groupBy("source_table")
        .agg(
            F.expr("count(fate) AS source_rows"),
            F.expr("count_if(fate = 'bad_date') AS bad_date_rows"),
            F.expr("count_if(fate = 'below_mark') AS below_mark_rows"),
            F.expr("count_if(fate = 'passed') - count(is_fact) AS merged_rows"),
            F.expr("count(is_fact) AS loaded_rows"),
        )
    )
