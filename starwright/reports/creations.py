"""Reports on the content creation fact table.

Each report reads the star schema published in `target`, or derives it from the extracts if there is no target.
Facts are pre-aggregated by key before dimension joins, so that a high-volume account or the default member
does not skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import is_weekend, date_from_key, month_start
from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import (
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    FACT_CONTENT_CREATION,
)
from starwright.operators.rows import literal_rows, union_all
from starwright.operators.skew import broadcast_if_small
from starwright.operators.timeline import compute_rolling_distinct
from starwright.plans.contents import content_outline
from starwright.plans.star import get_reporting_star
from starwright.sources.tables import Star

MOVING_AVERAGE_DAYS = 7
ACTIVE_WINDOW_DAYS = 28
TOP_N = 10


def with_account_id(df: DataFrame, star: Star) -> DataFrame:
    """Look up `account_id` by `account_key` (null for the default member). Expects few rows per key."""
    accounts = star.read(DIM_ACCOUNTS).select("account_key", "account_id")
    return df.join(broadcast_if_small(accounts), "account_key", "left")


def _count_creations_by_account(
    star: Star, period: Column, *measures: Column
) -> DataFrame:
    """Count `creations` per account version and period, where the period is an expression over `day`."""
    facts = star.read(FACT_CONTENT_CREATION).withColumn(
        "day", date_from_key("date_key")
    )
    return with_account_id(
        facts.groupBy("account_key", period).agg(
            F.count("*").alias("creations"), *measures
        ),
        star,
    )


def _count_creations_by_content(
    spark: SparkSession, source: str, target: str | None, *attributes: str
) -> DataFrame:
    """Count `creations` per content version and add SQL expressions over the dimension's versioned attributes."""
    star = get_reporting_star(spark, source, target, content_outline)
    star.pin(DIM_CONTENTS, attributes=(*CONTENT_HISTORY.versioned, "is_current"))
    counts = (
        star.read(FACT_CONTENT_CREATION)
        .groupBy("content_key")
        .agg(F.count("*").alias("creations"))
    )
    return counts.join(
        star.read(DIM_CONTENTS).selectExpr("content_key", *attributes), "content_key"
    )


def _compute_subtotals(
    counts: DataFrame, levels: Mapping[str, list[str]], *measures: str
) -> DataFrame:
    """Aggregate `creations` and SQL measures per named grouping set. The first set must list every grouping column."""
    columns = next(iter(levels.values()))
    level_names = [
        F.when(
            F.expr(
                " AND ".join(
                    f"grouping({name}) = {int(name not in grouping_set)}"
                    for name in columns
                )
            ),
            level,
        )
        for level, grouping_set in levels.items()
    ]
    # Spark omits even the grand total for empty input, so add a zero-count row to guarantee one.
    padded = union_all([counts, literal_rows(counts.sparkSession, [(0,)], "creations")])
    totals = padded.groupingSets(list(levels.values()), *columns).agg(
        F.sum("creations").alias("creations"),
        *map(F.expr, measures),
        F.coalesce(*level_names).alias("level"),
    )
    return totals.filter("creations > 0 OR level = 'total'").select(
        "level", *totals.columns[:-1]
    )


@job
def content_creation_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report creations, weekend creations and distinct creators by month, quarter, year and in total."""
    star = get_reporting_star(spark, source, target)
    weekend_count = F.count_if(is_weekend("day")).alias("on_weekends")
    monthly = _count_creations_by_account(
        star, month_start("day").alias("start"), weekend_count
    )
    return _compute_subtotals(
        monthly.selectExpr(
            "*",
            "year(start) AS year",
            "quarter(start) AS quarter",
            "month(start) AS month",
        ),
        {
            "month": ["year", "quarter", "month"],
            "quarter": ["year", "quarter"],
            "year": ["year"],
            "total": [],
        },
        "coalesce(sum(on_weekends), 0) AS weekend_creations",
        "count(DISTINCT account_id) AS creators",
    )


@job
def content_type_category_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report creations and their duration in minutes by type and category as of creation, with all subtotals."""
    totals = _compute_subtotals(
        _count_creations_by_content(
            spark, source, target, "content_type", "category", "duration"
        ),
        {
            "both": ["content_type", "category"],
            "type": ["content_type"],
            "category": ["category"],
            "total": [],
        },
        "sum(IF(duration IS NULL, 0, creations)) AS timed_creations",
        "sum(duration * creations) AS total_minutes",
    )
    return totals.withColumn(
        "mean_minutes", F.try_divide("total_minutes", "timed_creations")
    )


@job
def category_as_was_as_is(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count creations by the content's category at creation (as-was) and its current category (as-is)."""
    current_category = "max(IF(is_current, category, NULL)) OVER (PARTITION BY content_id) AS category_now"
    return (
        _count_creations_by_content(
            spark, source, target, "category AS category_then", current_category
        )
        .filter(f"content_key <> '{DEFAULT_KEY}'")
        .groupBy("category_then", "category_now")
        .agg(F.sum("creations").alias("creations"))
    )


@job
def daily_creation_trend(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report gap-filled daily creations with a 7-day moving average, running total and 28-day distinct creators."""
    active_days = _count_creations_by_account(
        get_reporting_star(spark, source, target), F.col("day")
    )
    # Unpartitioned windows are safe here because there is at most one row per calendar day.
    return compute_rolling_distinct(
        active_days, "account_id", "creations", ACTIVE_WINDOW_DAYS
    ).selectExpr(
        "day AS calendar_date",
        "creations",
        f"sum(creations) OVER (ORDER BY day ROWS {MOVING_AVERAGE_DAYS - 1} PRECEDING) / {MOVING_AVERAGE_DAYS} AS mean_7d",
        "sum(creations) OVER (ORDER BY day) AS running_total",
        "active_keys AS creators_28d",
    )


@job
def top_creators_by_month(
    spark: SparkSession, source: str, target: str | None = None, places: int = TOP_N
) -> DataFrame:
    """Rank each month's top accounts by creations, with their current names and share of the monthly total."""
    star = get_reporting_star(spark, source, target)
    # Rank the monthly total as an extra row ahead of the accounts, so the fact table is scanned only once.
    counts = (
        _count_creations_by_account(star, month_start("day").alias("month_start"))
        .groupingSets(
            [["month_start", "account_id"], ["month_start"]],
            "month_start",
            "account_id",
        )
        .agg(
            F.sum("creations").alias("creations"),
            F.expr("grouping(account_id) = 1 AS is_total"),
        )
        .filter("is_total OR account_id IS NOT NULL")
    )
    rank_window = "OVER (PARTITION BY month_start ORDER BY is_total DESC, creations DESC, account_id)"
    # Spark applies the row number limit within each task before the shuffle.
    top_rows = counts.selectExpr("*", f"row_number() {rank_window} AS rank").filter(
        f"rank <= {places + 1}"
    )
    ranked = top_rows.selectExpr(
        "*", f"creations / first(creations) {rank_window} AS share"
    ).filter("NOT is_total")
    account_names = (
        star.read(DIM_ACCOUNTS)
        .filter("is_current")
        .select("account_id", "account_name")
    )
    # Safe to broadcast: there are at most `places` rows per calendar month.
    top_creators = account_names.join(F.broadcast(ranked), "account_id")
    return top_creators.selectExpr(
        "month_start",
        "rank - 1 AS place",
        "account_id",
        "account_name",
        "creations",
        "share",
    )
