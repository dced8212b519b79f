"""Subscription plan dimension (SCD Type 1): a changed plan is overwritten and gets a new surrogate key."""

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.keys import DEFAULT_KEY, hash_key
from starwright.jobs import job
from starwright.model import DIM_SUBSCRIPTIONS
from starwright.operators.rows import keep_last
from starwright.operators.scd import apply_scd_type1
from starwright.sources.extracts import Extracts
from starwright.sources.warehouse import Release, Warehouse

PLAN_COLUMNS = (
    "subscription_id",
    "subscription_name",
    "max_contents_per_month",
    "created_at",
    "updated_at",
)
# A change to `created_at` alone does not trigger an update.
COMPARED_COLUMNS = ("subscription_name", "max_contents_per_month", "updated_at")


def _with_subscription_key(plans: DataFrame) -> DataFrame:
    return plans.select(
        hash_key(*PLAN_COLUMNS).alias("subscription_key"), *PLAN_COLUMNS
    )


def exclude_default_plan(dimension: DataFrame) -> DataFrame:
    """Filter out the default member by surrogate key, since a source row could share its id."""
    return dimension.filter(f"subscription_key <> '{DEFAULT_KEY}'")


def build_initial_plans(extracts: Extracts) -> DataFrame:
    """Deduplicate the plans in the historical extract and add surrogate keys."""
    return _with_subscription_key(
        extracts["subscriptions_historical"].dropDuplicates(["subscription_id"])
    )


def upsert_plans(plans: DataFrame, daily_plans: DataFrame) -> DataFrame:
    """Upsert the latest daily row for each plan, retaining plans that are absent from the daily extracts."""
    updates = _with_subscription_key(
        keep_last(daily_plans, ["subscription_id"], "extract_date")
    )
    return DIM_SUBSCRIPTIONS.with_default_member(
        apply_scd_type1(plans, updates, "subscription_id", COMPARED_COLUMNS)
    )


def derive_subscriptions(extracts: Extracts) -> DataFrame:
    """Build the dimension from the historical and daily extracts without writing it."""
    return upsert_plans(build_initial_plans(extracts), extracts["subscriptions_daily"])


def write_initial_plans(release: Release, extracts: Extracts) -> None:
    release.replace(
        DIM_SUBSCRIPTIONS,
        DIM_SUBSCRIPTIONS.with_default_member(build_initial_plans(extracts)),
    )


def merge_plans(release: Release, daily_plans: DataFrame) -> DataFrame:
    """Upsert daily extracts into the stored dimension and return the result."""
    plans = upsert_plans(
        exclude_default_plan(release.read(DIM_SUBSCRIPTIONS)), daily_plans
    )
    return release.replace(DIM_SUBSCRIPTIONS, plans, keep_notes=True)


@job
def dim_subscriptions_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the plan dimension from the historical extract, then upsert the daily extracts."""
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        write_initial_plans(release, extracts)
        return merge_plans(release, extracts["subscriptions_daily"])
