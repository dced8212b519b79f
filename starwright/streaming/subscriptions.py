"""Streaming loads for subscription plans: live subscriber counts and quota alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from starwright.functions.dates import month_start
from starwright.jobs import job
from starwright.operators.rows import union_all, semi_join
from starwright.operators.skew import join_lookup
from starwright.plans.activity import get_latest_plans, get_latest_quotas
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Table, optional, required
from starwright.sources.warehouse import Release, Warehouse
from starwright.streaming.loader import StreamLoad

LAST_COUNTED_START = date(2025, 1, 7)

_ACCOUNT_ID = required("account_id", LongType(), "The account, known or not")
_MONTH_START = required("month_start", DateType(), "First day of the month of creation")
_QUOTA = required(
    "quota", IntegerType(), "Contents that the account's plan allows per month"
)

ACCOUNT_PLANS = Table(
    "account_plans",
    (
        _ACCOUNT_ID,
        required(
            "subscription_id", LongType(), "The plan of the account's latest start"
        ),
        required("start_date", DateType(), "The day of that start"),
        optional(
            "previous_plan",
            LongType(),
            "Its plan before the batch that brought that start",
        ),
        optional("opening_plan", LongType(), "Its plan when the stream began"),
    ),
    key=("account_id",),
    clustered_by="account_id",
)

PLAN_SUBSCRIBERS = Table(
    "plan_subscribers",
    (
        required("subscription_id", LongType(), "The plan, known or not"),
        required("subscribers", LongType(), "Accounts that are on it now"),
        required(
            "gained", LongType(), "Those of them that weren't when the stream began"
        ),
        required(
            "lost", LongType(), "Accounts that were on it then and are on another now"
        ),
    ),
    key=("subscription_id",),
)

ACCOUNT_QUOTAS = Table("account_quotas", (_ACCOUNT_ID, _QUOTA), key=("account_id",))

COUNTED_CONTENTS = Table(
    "quota_usage_ledger",
    (
        _ACCOUNT_ID,
        _MONTH_START,
        required("content_id", LongType(), "A content that counts towards that month"),
    ),
    key=("account_id", "month_start", "content_id"),
    clustered_by="content_id",
)

QUOTA_USAGE = Table(
    "quota_usage",
    (
        _ACCOUNT_ID,
        _MONTH_START,
        required("opening_contents", LongType(), "Contents when the stream began"),
        required(
            "previous_contents",
            LongType(),
            "Contents before the last batch that added any",
        ),
        required("contents", LongType(), "Contents now"),
    ),
    key=("account_id", "month_start"),
)

QUOTA_ALERTS = Table(
    "quota_alerts",
    (_ACCOUNT_ID, _MONTH_START, _QUOTA),
    key=("account_id", "month_start"),
)


def _plan_count_deltas(accounts_df: DataFrame, plan_col: str, sign: int) -> DataFrame:
    """Return the count deltas for accounts joining (`sign=1`) or leaving (`sign=-1`) the plan in `plan_col`."""
    change_expr = f"IF({plan_col} <=> opening_plan, 0, {sign})"
    stack_expr = f"""stack(2,
        {plan_col}, {sign}, {change_expr}, 0,
        opening_plan, 0, 0, {change_expr}
    ) AS (subscription_id, subscribers, gained, lost)"""
    return (
        accounts_df.filter(f"{plan_col} IS NOT NULL")
        .selectExpr(stack_expr)
        .filter("subscription_id IS NOT NULL")
    )


def _aggregate_plan_counts(*count_dfs: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("subscribers", "gained", "lost"))
    return (
        union_all(count_dfs)
        .groupBy("subscription_id")
        .agg(*sum_exprs)
        .filter("subscribers > 0 OR lost > 0")
    )


class PlanSubscribersStream(StreamLoad):
    """Tracks each account's current plan and incrementally updates subscriber counts from plan changes."""

    table = ACCOUNT_PLANS

    def __init__(self, warehouse: Warehouse, extracts: Extracts, last_day: date):
        super().__init__(warehouse, extracts)
        self._has_begun = f"start_date <= DATE '{last_day}'"

    def initialize(self, release: Release) -> None:
        opening_plans_df = get_latest_plans(
            self.extracts["accounts_subscription_historical"].filter(self._has_begun)
        )
        initial_state_df = opening_plans_df.selectExpr(
            "*", "NULL AS previous_plan", "subscription_id AS opening_plan"
        )
        accounts_df = release.replace(self.table, initial_state_df)
        release.replace(
            PLAN_SUBSCRIBERS,
            _aggregate_plan_counts(
                _plan_count_deltas(accounts_df, "subscription_id", 1)
            ),
        )

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        existing_df = release.read(self.table).selectExpr(
            "account_id",
            "opening_plan",
            "subscription_id AS previous_plan",
            "start_date AS previous_start",
        )
        joined_df = join_lookup(
            get_latest_plans(batch_df.filter(self._has_begun)),
            existing_df,
            ["account_id"],
            skewed=False,
        )
        is_newer = "(struct(start_date, subscription_id) <= struct(previous_start, previous_plan)) IS NOT TRUE"
        updated_df = release.upsert(self.table, joined_df.filter(is_newer))
        delta_dfs = _plan_count_deltas(
            updated_df, "previous_plan", -1
        ), _plan_count_deltas(updated_df, "subscription_id", 1)
        release.replace(
            PLAN_SUBSCRIBERS,
            _aggregate_plan_counts(release.read(PLAN_SUBSCRIBERS), *delta_dfs),
        )


def _to_quota_ledger_rows(contents_df: DataFrame) -> DataFrame:
    valid_df = contents_df.filter("account_id IS NOT NULL AND created_at IS NOT NULL")
    return valid_df.select(
        "account_id", month_start("created_at").alias("month_start"), "content_id"
    )


class QuotaAlertStream(StreamLoad):
    """Counts content items per account and month, and writes an alert in the batch that first exceeds the quota.

    Quotas are fixed when the stream is initialized, so an account can cross its quota only once per month.
    """

    table = QUOTA_USAGE

    def initialize(self, release: Release) -> None:
        subscriptions_df = self.extracts["accounts_subscription_historical"]
        plans_df = get_latest_plans(subscriptions_df)
        quotas_df = join_lookup(
            plans_df,
            get_latest_quotas(self.extracts),
            ["subscription_id"],
            "inner",
            origin=subscriptions_df,
        )
        historical_df = _to_quota_ledger_rows(
            self.extracts["contents_historical"]
        ).dropDuplicates(["content_id"])
        opening_counts_df = (
            release.replace(COUNTED_CONTENTS, historical_df)
            .groupBy(*self.table.key)
            .count()
        )
        usage_df = opening_counts_df.selectExpr(
            "*",
            "count AS opening_contents",
            "count AS previous_contents",
            "count AS contents",
        )
        release.replace_all({self.table: usage_df, ACCOUNT_QUOTAS: quotas_df})
        release.clear(QUOTA_ALERTS)

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        new_contents_df = _to_quota_ledger_rows(batch_df).subtract(
            semi_join(release.read(COUNTED_CONTENTS), batch_df, ["content_id"])
        )
        deltas_df = (
            release.append(COUNTED_CONTENTS, new_contents_df)
            .groupBy(*self.table.key)
            .count()
        )
        totals_df = join_lookup(
            deltas_df, release.read(self.table), self.table.key, skewed=False
        ).selectExpr(
            *self.table.key,
            "coalesce(opening_contents, 0) AS opening_contents",
            "coalesce(contents, 0) AS previous_contents",
            "coalesce(contents, 0) + count AS contents",
        )
        usage_df = release.upsert(self.table, totals_df)
        crosses_quota = "previous_contents <= quota AND contents > quota"
        alerts_df = join_lookup(
            usage_df,
            release.read(ACCOUNT_QUOTAS),
            ["account_id"],
            "inner",
            crosses_quota,
            skewed=False,
        )
        release.append(QUOTA_ALERTS, alerts_df)


@job
def stream_plan_subscribers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_day: date = LAST_COUNTED_START,
) -> DataFrame:
    """Maintain subscriber counts, gains and losses per plan, ignoring subscriptions that start after `last_day`."""
    extracts = Extracts.at(spark, source)
    loader = PlanSubscribersStream(Warehouse(spark, target), extracts, last_day)
    return loader.catch_up("accounts_subscription_daily").read(PLAN_SUBSCRIBERS)


@job
def stream_quota_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Emit one alert per account and month when streamed creations push usage over its historical plan's quota."""
    snapshot = QuotaAlertStream(
        Warehouse(spark, target), Extracts.at(spark, source)
    ).catch_up("contents_daily")
    usage_df = snapshot.read(QUOTA_USAGE).drop("previous_contents")
    return join_lookup(
        snapshot.read(QUOTA_ALERTS), usage_df, QUOTA_USAGE.key, "inner", skewed=False
    )
