"""Materialized tables that speed up common star schema queries: aggregates, snapshots and a denormalized export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starwright.functions.dates import END_OF_TIME, date_key, month_start
from starwright.jobs import job
from starwright.model import (
    ACCOUNT_HISTORY,
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    in_calendar,
)
from starwright.operators.lookup import with_member_key, with_version_key
from starwright.operators.rows import union_all, semi_join, anti_join
from starwright.operators.skew import broadcast_if_small, is_broadcastable, join_lookup
from starwright.plans.activity import get_first_deliveries, get_plan_periods
from starwright.plans.star import DerivedStar
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize
from starwright.sources.tables import Star, Table, optional, required
from starwright.sources.warehouse import Release, Warehouse

FIRST_SNAPSHOT_DAY = date(2024, 12, 31)
LAST_SNAPSHOT_DAY = date(2025, 1, 7)

WIDE_CREATIONS = "content_creation_wide"

MONTHLY_CREATIONS = Table(
    "monthly_creation_summary",
    (
        optional(
            "account_id",
            LongType(),
            "The creator, known or not; null for contents without one",
        ),
        required("month_start", DateType(), "First day of the month of creation"),
        required("contents", LongType(), "Contents created"),
        required(
            "added_contents",
            LongType(),
            "Those of them that first came in a daily extract",
        ),
        required(
            "last_created_at", TimestampNTZType(), "When the last of them was created"
        ),
    ),
    key=("account_id", "month_start"),
)

SUMMARIZED_CONTENTS = Table(
    "monthly_creation_summary_ledger",
    (
        required(
            "content_id", LongType(), "A daily content that the summary has dealt with"
        ),
        optional("account_id", LongType(), "Its creator as first delivered"),
        optional(
            "created_at", TimestampNTZType(), "Its time of creation as first delivered"
        ),
    ),
    key=("content_id",),
)

ACCOUNT_MILESTONES = Table(
    "fact_account_milestones",
    (
        required("account_id", LongType(), "The account's id in the source system"),
        optional(
            "signup_date",
            DateType(),
            "Earliest day of creation that was sent for the account",
        ),
        optional(
            "first_plan_date", DateType(), "Day on which it started its first plan"
        ),
        optional("first_subscription_id", LongType(), "That plan"),
        optional(
            "first_content_date",
            DateType(),
            "Day on which it created its first content",
        ),
        optional(
            "first_change_date",
            DateType(),
            "Day on which it first started another plan",
        ),
        optional(
            "days_to_first_content",
            IntegerType(),
            "Days from signup to first content; may be negative",
        ),
    ),
    key=("account_id",),
    clustered_by="account_id",
)

DAILY_PLANS = Table(
    "fact_subscription_daily",
    (
        required("account_id", LongType(), "The account, known or not"),
        required("date_key", IntegerType(), "The snapshot's day in dim_calendar"),
        required(
            "subscription_id",
            LongType(),
            "The plan that the account held on that day, known or not",
        ),
        required(
            "account_key",
            StringType(),
            "The version in dim_accounts that held on that day",
        ),
        required("subscription_key", StringType(), "The plan in dim_subscriptions"),
    ),
    key=("account_id", "date_key"),
)


def _as_summary_rows(contents: DataFrame, added: bool) -> DataFrame:
    return contents.filter(in_calendar("DATE(created_at)")).select(
        "account_id",
        month_start("created_at").alias("month_start"),
        F.lit(1).alias("contents"),
        F.lit(int(added)).alias("added_contents"),
        F.col("created_at").alias("last_created_at"),
    )


def _aggregate_summary_rows(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy(*MONTHLY_CREATIONS.key).agg(
        F.sum("contents").alias("contents"),
        F.sum("added_contents").alias("added_contents"),
        F.max("last_created_at").alias("last_created_at"),
    )


def merge_monthly_creations(release: Release, extracts: Extracts) -> None:
    """Merge unprocessed daily contents into the stored summary, rewriting only the affected months."""
    release.declare(SUMMARIZED_CONTENTS)
    processed_contents = union_all(
        [extracts["contents_historical"], release.read(SUMMARIZED_CONTENTS)]
    )
    new_contents = anti_join(
        get_first_deliveries(extracts["contents_daily"]),
        processed_contents,
        ["content_id"],
    )
    new_rows = _as_summary_rows(
        release.append(SUMMARIZED_CONTENTS, new_contents), added=True
    )
    affected_rows = semi_join(
        release.read(MONTHLY_CREATIONS), new_rows, MONTHLY_CREATIONS.key
    )
    release.upsert(
        MONTHLY_CREATIONS, _aggregate_summary_rows(affected_rows.unionByName(new_rows))
    )


def compute_milestones(extracts: Extracts) -> DataFrame:
    """Compute milestones for every account in the account extracts, using a single aggregation."""
    first_periods = get_plan_periods(extracts.pooled("accounts_subscription")).filter(
        "is_first"
    )
    events = union_all(
        [
            extracts.pooled("accounts").selectExpr(
                "account_id", "true AS is_known", "DATE(created_at) AS signup_date"
            ),
            extracts.pooled("contents").selectExpr(
                "account_id", "DATE(created_at) AS first_content_date"
            ),
            first_periods.selectExpr(
                "account_id",
                "start_date AS first_plan_date",
                "subscription_id AS first_subscription_id",
                f"date_add(nullif(last_day, DATE '{END_OF_TIME}'), 1) AS first_change_date",
            ),
        ]
    )
    min_exprs = (
        F.min(name).alias(name) for name in events.columns if name != "account_id"
    )
    accounts = events.groupBy("account_id").agg(*min_exprs).filter("is_known")
    return accounts.withColumn(
        "days_to_first_content", F.datediff("first_content_date", "signup_date")
    )


def expand_daily_plans(
    subscriptions: DataFrame, star: Star, first_day: date, last_day: date
) -> DataFrame:
    """Return each account's plan for each day in a range. Periods are exploded only after the window functions."""
    started = subscriptions.filter(F.col("start_date") <= last_day)
    periods = get_plan_periods(started).filter(F.col("last_day") >= first_day)
    keyed = with_member_key(
        periods,
        star.read(DIM_SUBSCRIPTIONS),
        "subscription_id",
        "subscription_key",
        subscriptions,
    )
    days = F.expr(
        f"explode(sequence(greatest(start_date, DATE '{first_day}'), least(last_day, DATE '{last_day}')))"
    )
    daily = keyed.select(
        "account_id", "subscription_id", "subscription_key", days.alias("day")
    )
    with_account = with_version_key(
        daily,
        star.read(DIM_ACCOUNTS),
        ACCOUNT_HISTORY,
        "day",
        subscriptions,
        skewed=False,
    )
    return with_account.withColumn("date_key", date_key("day"))


def denormalize_creations(star: Star) -> DataFrame:
    """Join the content creation fact to the attributes of its three dimensions."""
    fact = star.read(FACT_CONTENT_CREATION)
    contents = star.read(DIM_CONTENTS).select(
        "content_key", "content_id", "title", *CONTENT_HISTORY.versioned
    )
    accounts = star.read(DIM_ACCOUNTS).selectExpr(
        "account_key",
        "account_id",
        "account_name",
        "max(IF(is_current, account_name, NULL)) OVER (PARTITION BY account_id) AS current_account_name",
    )
    calendar = star.read(DIM_CALENDAR).select("date_key", "calendar_date", "is_weekend")
    joined = join_lookup(
        join_lookup(fact, accounts, ["account_key"]),
        contents,
        ["content_key"],
        origin=fact,
    )
    return joined.join(broadcast_if_small(calendar), "date_key", "left").select(
        *fact.columns,
        *contents.columns[1:],
        *accounts.columns[1:],
        *calendar.columns[1:],
    )


@job
def monthly_creation_summary_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh content counts per account and month; late-arriving rows count in their creation month."""
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        if not release.has(MONTHLY_CREATIONS):
            historical = (
                extracts["contents_historical"]
                .select(*SUMMARIZED_CONTENTS.columns)
                .distinct()
            )
            release.replace(
                MONTHLY_CREATIONS,
                _aggregate_summary_rows(_as_summary_rows(historical, added=False)),
            )
        merge_monthly_creations(release, extracts)
    return release.read(MONTHLY_CREATIONS)


@job
def account_milestones(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the accumulating snapshot of each account's signup, first plan, first content and first plan change.

    A late-arriving plan start can move a milestone earlier or later, so affected accounts are fully recomputed.
    """
    extracts = Extracts.at(spark, source)
    daily_tables = ("accounts_daily", "contents_daily", "accounts_subscription_daily")
    affected_ids = materialize(
        union_all(
            extracts[name].select("account_id") for name in daily_tables
        ).distinct(),
        "touched",
    )
    if is_broadcastable(affected_ids):
        updates = compute_milestones(
            extracts.altered(
                lambda _, df: df.join(F.broadcast(affected_ids), "account_id", "semi")
            )
        )
    else:
        updates = semi_join(compute_milestones(extracts), affected_ids, ["account_id"])
    with Warehouse(spark, target).release() as release:
        if not release.has(ACCOUNT_MILESTONES):
            release.replace(
                ACCOUNT_MILESTONES, compute_milestones(extracts.historical_only())
            )
        release.upsert(ACCOUNT_MILESTONES, updates)
    return release.read(ACCOUNT_MILESTONES)


@job
def subscription_daily_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = FIRST_SNAPSHOT_DAY,
    last_day: date = LAST_SNAPSHOT_DAY,
) -> DataFrame:
    """Write a full daily snapshot of every account's plan for a date range, preserving dates outside the range."""
    if last_day < first_day:
        raise ValueError(
            f"the range of days ends on {last_day}, before it starts on {first_day}"
        )
    extracts = Extracts.at(spark, source)
    date_keys = [
        int(f"{first_day + timedelta(offset):%Y%m%d}")
        for offset in range((last_day - first_day).days + 1)
    ]
    with Warehouse(spark, target).release() as release:
        star = DerivedStar(extracts, release.base)
        plans = expand_daily_plans(
            extracts.pooled("accounts_subscription"), star, first_day, last_day
        )
        release.replace_slices(DAILY_PLANS, plans, "date_key", date_keys)
    return release.read(DAILY_PLANS)


@job
def content_creation_wide(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the content creation fact and its dimensions as one denormalized table, for tools that can't join."""
    attributes = ("title", *CONTENT_HISTORY.versioned, "account_name", "is_current")
    with Warehouse(spark, target).release() as release:
        star = DerivedStar(Extracts.at(spark, source), release.base)
        star.pin(DIM_CONTENTS, DIM_ACCOUNTS, attributes=attributes).pin(
            FACT_CONTENT_CREATION
        )
        return release.replace(WIDE_CREATIONS, denormalize_creations(star))
