"""Account reports. Jobs that accept a `target` read the star schema published there, or derive it if none is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import month_index, month_start
from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import (
    DIM_ACCOUNTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
)
from starwright.operators.rows import union_all
from starwright.plans.activity import creations
from starwright.plans.star import get_reporting_star
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Star

LAST_REPORTED_MONTH = date(2025, 1, 1)


def _aggregate_facts_by_version(star: Star) -> DataFrame:
    """Aggregate each fact table separately by account key, then union the results to avoid join fan-out."""
    creations_by_version = star.read(FACT_CONTENT_CREATION).groupBy("account_key")
    first_seen_by_version = star.read(FACT_SUBSCRIPTION_FIRST_SEEN).groupBy(
        "account_key"
    )
    known_plans = star.read(FACT_SUBSCRIPTION_SNAPSHOT).filter(
        f"subscription_key <> '{DEFAULT_KEY}'"
    )
    return union_all(
        [
            creations_by_version.agg(
                F.count("*").alias("creations"), F.max("date_key").alias("last_created")
            ),
            first_seen_by_version.agg(F.min("date_key").alias("first_started")),
            known_plans.select("account_key", "subscription_key").distinct(),
        ]
    )


@job
def accounts_with_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the full history of accounts with multiple versions, ordered by account and start date."""
    return (
        get_reporting_star(spark, source, target)
        .read(DIM_ACCOUNTS)
        .selectExpr("*", "count(account_id) OVER (PARTITION BY account_id) AS versions")
        .filter("versions > 1")
        .select(
            "account_id",
            "account_key",
            "account_name",
            "email",
            "valid_from",
            "valid_to",
            "is_current",
        )
        .orderBy("account_id", "valid_from")
    )


@job
def account_drill_across(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate the three fact tables into one row per account, across all its versions."""
    star = get_reporting_star(spark, source, target)
    star.pin(DIM_SUBSCRIPTIONS, DIM_ACCOUNTS, attributes=("account_name", "is_current"))
    return (
        star.read(DIM_ACCOUNTS)
        .filter("account_id IS NOT NULL")
        .selectExpr(
            "account_key",
            "account_id",
            "max(IF(is_current, account_name, NULL)) OVER (PARTITION BY account_id) AS account_name",
            "count(*) OVER (PARTITION BY account_id) AS versions",
        )
        .join(_aggregate_facts_by_version(star), "account_key", "left")
        .groupBy("account_id", "account_name", "versions")
        .agg(
            F.expr("coalesce(sum(creations), 0) AS creations"),
            F.expr("max(last_created) AS last_creation_key"),
            F.expr("min(first_started) AS first_plan_key"),
            F.expr("count(DISTINCT subscription_key) AS snapshot_plans"),
        )
    )


@job
def signup_cohort_retention(
    spark: SparkSession, source: str, last_month: date = LAST_REPORTED_MONTH
) -> DataFrame:
    """Compute retention as the share of each monthly signup cohort that creates content in each month since signup."""
    extracts = Extracts.at(spark, source)
    signups = extracts.pooled("accounts").filter("created_at IS NOT NULL")
    cohorts = signups.groupBy("account_id").agg(
        month_start(F.min("created_at")).alias("cohort_month")
    )
    active_months = (
        creations(extracts)
        .select("account_id", month_start("created_at").alias("month"))
        .distinct()
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    active_counts = (
        active_months.join(cohorts, "account_id")
        .filter(f"month BETWEEN cohort_month AND DATE '{last_month}'")
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_accounts"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_accounts",
        "active_accounts / cohort_size AS retention",
    )
