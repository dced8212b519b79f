"""Daily activity report based on the calendar dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
    has_default_key,
)
from starwright.operators.rows import union_all
from starwright.plans.star import get_reporting_star

_FACT_COUNT_COLUMNS = {
    FACT_CONTENT_CREATION: "creations",
    FACT_SUBSCRIPTION_SNAPSHOT: "snapshot_rows",
    FACT_SUBSCRIPTION_FIRST_SEEN: "first_seen_rows",
}


@job
def calendar_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the rows in each fact table for every calendar date, to detect missing or duplicate deliveries.

    `default_rows` counts the date's fact rows that reference a default member.
    """
    star = get_reporting_star(spark, source, target).pin(
        DIM_SUBSCRIPTIONS, DIM_ACCOUNTS
    )
    facts = union_all(
        star.read(fact).selectExpr(
            "date_key", f"'{name}' AS fact", f"{has_default_key(fact)} AS is_default"
        )
        for fact, name in _FACT_COUNT_COLUMNS.items()
    )
    daily_counts = facts.groupBy("date_key").agg(
        *(
            F.expr(f"count_if(fact = '{name}') AS {name}")
            for name in _FACT_COUNT_COLUMNS.values()
        ),
        F.expr("count_if(is_default) AS default_rows"),
    )
    return star.read(DIM_CALENDAR).join(daily_counts, "date_key", "left").fillna(0)
