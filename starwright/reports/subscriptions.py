"""Reports on plan subscribers, plan changes and quota usage.

Reports that accept a `target` read the star schema published there, or derive it if none is given. The others
read the extracts because they need the actual start dates, which the snapshot fact table doesn't store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_from_key, month_start
from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import (
    DIM_SUBSCRIPTIONS,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
)
from starwright.operators.skew import broadcast_if_small, join_lookup
from starwright.plans.activity import (
    creations,
    get_latest_quotas,
    count_monthly_plan_transitions,
    get_plan_periods,
    get_plan_starts,
    with_plan_as_of,
)
from starwright.plans.star import get_reporting_star
from starwright.reports.accounts import LAST_REPORTED_MONTH
from starwright.reports.creations import with_account_id
from starwright.sources.extracts import Extracts

FIRST_REPORTED_MONTH = date(2023, 1, 1)


@job
def accounts_changing_subscription(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the account keys with more than one plan in the snapshot fact table.

    Each account version is counted separately, and default members are included.
    """
    snapshot = get_reporting_star(spark, source, target).read(
        FACT_SUBSCRIPTION_SNAPSHOT
    )
    plan_counts = snapshot.groupBy("account_key").agg(
        F.count_distinct("subscription_key").alias("plans")
    )
    return plan_counts.selectExpr("count_if(plans > 1) AS accounts_with_changes")


@job
def accounts_changing_subscription_by_id(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the accounts with more than one known plan across all their versions.

    Where `within_one_version` is false, a count by account key misses the change.
    """
    star = get_reporting_star(spark, source, target)
    matched_facts = star.read(FACT_SUBSCRIPTION_SNAPSHOT).filter(
        f"'{DEFAULT_KEY}' NOT IN (account_key, subscription_key)"
    )
    account_plans = with_account_id(
        matched_facts.select("account_key", "subscription_key").distinct(), star
    )
    accounts = account_plans.groupBy("account_id").agg(
        F.expr("count(DISTINCT subscription_key) AS plans"),
        F.expr("count(DISTINCT account_key) AS versions"),
        F.expr("count(*) > count(DISTINCT account_key) AS within_one_version"),
    )
    return accounts.filter("plans > 1")


@job
def new_accounts_by_plan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count new accounts by month and initial plan, with a running total per plan."""
    star = get_reporting_star(spark, source, target)
    plans = star.read(DIM_SUBSCRIPTIONS).select(
        "subscription_key", "subscription_id", "subscription_name"
    )
    first_seen = star.read(FACT_SUBSCRIPTION_FIRST_SEEN).filter(
        f"account_key <> '{DEFAULT_KEY}'"
    )
    plan_starts = with_account_id(
        join_lookup(first_seen, plans, ["subscription_key"]), star
    )
    earliest_start = F.expr(
        "max(struct(-date_key, subscription_id, subscription_name, date_key)) AS first"
    )
    initial_plans = (
        plan_starts.groupBy("account_id").agg(earliest_start).select("first.*")
    )
    month = month_start(date_from_key("date_key")).alias("month_start")
    monthly = initial_plans.groupBy(month, "subscription_id", "subscription_name")
    return monthly.agg(F.count("*").alias("new_accounts")).selectExpr(
        "*",
        "sum(new_accounts) OVER (PARTITION BY subscription_id ORDER BY month_start) AS total_accounts",
    )


@job
def subscription_periods(spark: SparkSession, source: str) -> DataFrame:
    """Convert plan starts into contiguous periods per account, merging renewals and deriving end dates."""
    return get_plan_periods(
        Extracts.at(spark, source).pooled("accounts_subscription")
    ).selectExpr(
        "account_id",
        "start_date AS period_start",
        "last_day AS period_end",
        "subscription_id",
        "repeats AS renewals",
    )


@job
def monthly_quota_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compare each account's monthly content count with the current quota of the plan it held at month end."""
    extracts = Extracts.at(spark, source)
    subscriptions = extracts.pooled("accounts_subscription")
    usage = (
        creations(extracts)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id", month_start("created_at").alias("month_start"))
        .agg(F.count("*").alias("contents"))
    )
    with_plan = with_plan_as_of(usage, "last_day(month_start)", subscriptions)
    with_quota = join_lookup(
        with_plan,
        get_latest_quotas(extracts),
        ["subscription_id"],
        origin=subscriptions,
    )
    return with_quota.withColumn(
        "excess", F.expr("IF(contents < quota, 0, contents - quota)")
    )


@job
def creations_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Count contents and distinct creators by month and by the account's plan as of the creation date."""
    extracts = Extracts.at(spark, source)
    dated_creations = creations(extracts).withColumn("day", F.to_date("created_at"))
    daily_counts = dated_creations.groupBy("account_id", "day").agg(
        F.count("*").alias("contents")
    )
    return (
        with_plan_as_of(daily_counts, "day", extracts.pooled("accounts_subscription"))
        .groupBy(month_start("day").alias("month_start"), "subscription_id")
        .agg(
            F.sum("contents").alias("contents"),
            F.count_distinct("account_id").alias("creators"),
        )
    )


@job
def subscription_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between plans and classify their direction by comparing current quotas."""
    extracts = Extracts.at(spark, source)
    transitions = get_plan_starts(extracts.pooled("accounts_subscription")).selectExpr(
        "account_id",
        "lag(subscription_id) OVER (PARTITION BY account_id ORDER BY start_date) AS from_subscription_id",
        "subscription_id AS to_subscription_id",
    )
    matrix = (
        transitions.filter("from_subscription_id <> to_subscription_id")
        .groupBy("from_subscription_id", "to_subscription_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    quotas = broadcast_if_small(get_latest_quotas(extracts))
    for side in ("from", "to"):
        matrix = matrix.join(
            quotas.toDF(f"{side}_subscription_id", f"{side}_quota"),
            f"{side}_subscription_id",
            "left",
        )
    direction = (
        "CASE WHEN to_quota > from_quota THEN 'up' WHEN to_quota < from_quota THEN 'down' "
        "WHEN to_quota = from_quota THEN 'level' ELSE 'unknown' END AS direction"
    )
    return matrix.selectExpr(
        "from_subscription_id", "to_subscription_id", direction, "moves", "accounts"
    )


@job
def plan_movements_monthly(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_REPORTED_MONTH,
    last_month: date = LAST_REPORTED_MONTH,
) -> DataFrame:
    """Break down each plan's month-over-month change in subscribers into new accounts and plan transitions."""
    transitions = count_monthly_plan_transitions(
        Extracts.at(spark, source).pooled("accounts_subscription"),
        first_month,
        last_month,
    )
    flows = transitions.selectExpr(
        "month_start AS flow_month",
        "stack(2, to_plan, IF(from_plan IS NULL, 'joined', 'moved_in'), accounts, from_plan, 'moved_out', -accounts) "
        "AS (subscription_id, flow, change)",
    ).filter("subscription_id IS NOT NULL")
    # Each flow contributes to the balance of its own month and every later month.
    balance_months = F.expr(
        f"sequence(flow_month, DATE '{last_month}', INTERVAL 1 MONTH)"
    )
    carried_forward = flows.withColumn("month_start", F.explode(balance_months))
    balances = (
        carried_forward.filter(f"last_day(month_start) >= DATE '{first_month}'")
        .groupBy("month_start", "subscription_id")
        .agg(
            F.expr("sum(IF(flow_month < month_start, change, 0)) AS opening"),
            *(
                F.expr(
                    f"sum(IF(flow_month = month_start AND flow = '{flow}', abs(change), 0)) AS {flow}"
                )
                for flow in ("joined", "moved_in", "moved_out")
            ),
            F.expr("sum(change) AS closing"),
        )
    )
    return balances.filter("opening > 0 OR closing > 0")
