"""Project the number of accounts per plan using a Markov chain fitted to observed monthly transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import month_index
from starwright.jobs import job
from starwright.operators.skew import broadcast_if_small, is_broadcastable
from starwright.plans.activity import count_monthly_plan_transitions
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize

FIRST_TRANSITION_MONTH = date(2023, 2, 1)
LAST_TRANSITION_MONTH = date(2024, 12, 1)
PROJECTED_MONTHS = 12


def transition_rates(transitions_df: DataFrame, last_month: date) -> DataFrame:
    """Compute the monthly plan-to-plan transition `rate` from the output of `count_monthly_plan_transitions`.

    Every plan gets a self-transition row, which also holds its account count (`holders`) at the end of the last month.
    The input omits self-transitions, so they are derived as months since an account joined minus months since it left.
    """
    spans_df = transitions_df.withColumn(
        "months_left", month_index(F.lit(last_month)) - month_index("month_start")
    )
    deltas_df = spans_df.selectExpr("""stack(3,
            from_plan, to_plan, accounts, 0L,
            to_plan, to_plan, accounts * months_left, accounts,
            from_plan, from_plan, -accounts * (months_left + 1), -accounts
        ) AS (from_plan, to_plan, observations, holders)""")
    probability = F.expr(
        "try_divide(observations, sum(observations) OVER (PARTITION BY from_plan))"
    )
    return (
        deltas_df.filter("from_plan IS NOT NULL")
        .groupBy("from_plan", "to_plan")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("holders").alias("holders"),
        )
        .withColumn("rate", F.coalesce(probability, F.lit(1)))
    )


def project_plan_mix(rates_df: DataFrame, months: int) -> DataFrame:
    """Project account counts per plan by applying the transition rates once per month.

    Each plan's series is carried on its self-transition row, so each iteration reads the previous result only once.
    """
    series_df = rates_df.filter("from_plan = to_plan").selectExpr(
        "from_plan", "array(DOUBLE(holders)) AS amounts"
    )
    if is_broadcastable(rates_df):
        # With few plans, a single partition lets every iteration run without a shuffle.
        series_df = series_df.coalesce(1)
    previous_series = F.expr("any_value(IF(from_plan = to_plan, amounts, NULL), true)")
    extended_series = F.array_append(
        previous_series, F.expr("sum(rate * element_at(amounts, -1))")
    )
    rate_lookup_df = broadcast_if_small(rates_df)
    for _ in range(months):
        series_df = (
            series_df.join(rate_lookup_df, "from_plan")
            .groupBy("to_plan")
            .agg(extended_series)
            .toDF("from_plan", "amounts")
        )
    monthly_df = series_df.select(
        "from_plan", F.posexplode("amounts").alias("months_ahead", "expected_accounts")
    )
    return monthly_df.selectExpr(
        "months_ahead", "from_plan AS subscription_id", "expected_accounts"
    )


@job
def plan_mix_projection(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_TRANSITION_MONTH,
    last_month: date = LAST_TRANSITION_MONTH,
    months: int = PROJECTED_MONTHS,
) -> DataFrame:
    """Project monthly account counts per plan using the transition rates observed in the given months."""
    transitions_df = count_monthly_plan_transitions(
        Extracts.at(spark, source)["accounts_subscription_historical"],
        first_month,
        last_month,
    )
    return project_plan_mix(
        materialize(transition_rates(transitions_df, last_month), "rates"), months
    )
