"""Account activity derived from the extracts: content creation and subscription plan history.

These transformations are shared by summaries, reports, streams and models.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.rows import keep_first
from starwright.operators.timeline import collapse_to_periods, with_value_as_of
from starwright.sources.extracts import PLAN_LISTS, Extracts, delivery_order

_COMPLETE_START_FILTER = "subscription_id IS NOT NULL AND start_date IS NOT NULL"


def get_first_deliveries(contents_df: DataFrame) -> DataFrame:
    """Return each content item's creator and creation time from its earliest extract, so edits aren't recounted."""
    df = contents_df.select(
        "content_id", "account_id", "created_at", delivery_order().alias("delivery")
    )
    return keep_first(df, ["content_id"], "delivery").drop("delivery")


def creations(extracts: Extracts) -> DataFrame:
    """Return `get_first_deliveries` for all content extracts, excluding rows with a null `created_at`."""
    return get_first_deliveries(extracts.pooled("contents")).filter(
        "created_at IS NOT NULL"
    )


def get_plan_starts(subscriptions_df: DataFrame) -> DataFrame:
    """Return one plan per account and start date, breaking ties by the highest `subscription_id`."""
    valid_df = subscriptions_df.filter(_COMPLETE_START_FILTER)
    return valid_df.groupBy("account_id", "start_date").agg(
        F.max("subscription_id").alias("subscription_id")
    )


def get_latest_plans(subscriptions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest plan start for each account, optionally also grouped by `group_cols`."""
    latest = F.max(F.struct("start_date", "subscription_id")).alias("latest")
    keys = ("account_id", *group_cols)
    return (
        subscriptions_df.filter(_COMPLETE_START_FILTER)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def get_plan_periods(subscriptions_df: DataFrame) -> DataFrame:
    """Return each account's continuous periods on the same plan. See `collapse_to_periods`."""
    return collapse_to_periods(
        get_plan_starts(subscriptions_df),
        "account_id",
        "start_date",
        ["subscription_id"],
    )


def with_plan_as_of(
    df: DataFrame, date_col: str, subscriptions_df: DataFrame
) -> DataFrame:
    """Add the account's `subscription_id` as of `date_col`. Rows must be unique by account and date."""
    return with_value_as_of(
        df,
        date_col,
        get_plan_starts(subscriptions_df),
        "start_date",
        "account_id",
        "subscription_id",
    )


def count_monthly_plan_transitions(
    subscriptions_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count the `accounts` that moved from `from_plan` to `to_plan` between month ends, by `month_start`.

    `from_plan` is null for an account's first plan. Plans already active when `first_month` begins appear as first
    plans in the preceding month. Only changes are counted, so accounts aren't repeated for every month.
    """
    month = F.expr(
        f"greatest(trunc(start_date, 'month'), add_months(trunc(DATE '{first_month}', 'month'), -1))"
    )
    starts_df = subscriptions_df.filter(
        f"start_date <= last_day(DATE '{last_month}')"
    ).withColumn("month_start", month)
    transitions_df = get_latest_plans(starts_df, "month_start").selectExpr(
        "month_start",
        "lag(subscription_id) OVER (PARTITION BY account_id ORDER BY month_start) AS from_plan",
        "subscription_id AS to_plan",
    )
    changes_df = transitions_df.filter("from_plan IS DISTINCT FROM to_plan")
    return changes_df.groupBy("month_start", "from_plan", "to_plan").agg(
        F.count("*").alias("accounts")
    )


def get_latest_quotas(extracts: Extracts) -> DataFrame:
    """Return each plan's monthly `quota` from the latest plan list that contains it."""
    quota = F.max_by("max_contents_per_month", "extract_date")
    return extracts[PLAN_LISTS].groupBy("subscription_id").agg(quota.alias("quota"))
