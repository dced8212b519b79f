"""Score each account's propensity to upgrade to a higher-quota plan within a quarter."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.operators.skew import join_lookup
from starwright.plans.activity import get_plan_periods
from starwright.plans.facts import get_creation_events
from starwright.plans.subscriptions import build_initial_plans
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize

SCORING_DAY = date(2024, 9, 30)
TRAINING_QUARTERS = 6
USAGE_DAYS = 365

# `pressure` is the log of quota utilization per 30 days, smoothed for new and inactive accounts. `tenure` is the
# log of the days since the account's first plan. Both are rounded to limit the number of distinct feature vectors.
FEATURES = {
    "pressure": f"round(ln((contents + 0.5D) * 30 / (least(age, {USAGE_DAYS}) + 15) / greatest(quota, 1)), 1)",
    "tenure": "round(ln(age + 1) * 2) / 2",
}


def _plans_as_of(
    cutoffs: Column, subscriptions_df: DataFrame, quotas_df: DataFrame
) -> DataFrame:
    """Return each account's plan, quota and age as of each cutoff, and whether it `upgraded` by the next cutoff."""
    periods_df = get_plan_periods(subscriptions_df).selectExpr(
        "*", "min(start_date) OVER (PARTITION BY account_id) AS joined"
    )
    active_plans_df = periods_df.withColumn("cutoff", F.explode(cutoffs)).filter(
        "cutoff BETWEEN start_date AND last_day"
    )
    return join_lookup(
        active_plans_df, quotas_df, ["subscription_id"], origin=subscriptions_df
    ).selectExpr(
        "account_id",
        "cutoff",
        "subscription_id",
        "quota",
        "datediff(cutoff, joined) AS age",
        "(lead(quota) OVER (PARTITION BY account_id ORDER BY cutoff) > quota) IS TRUE AS upgraded",
    )


def _usage_before(cutoffs: Column, contents_df: DataFrame) -> DataFrame:
    """Count the content items each account created in the year ending at each cutoff."""
    events_df = (
        get_creation_events(contents_df)
        .distinct()
        .withColumn("cutoff", F.explode(cutoffs))
    )
    recent_df = events_df.filter(
        f"datediff(cutoff, day) BETWEEN 0 AND {USAGE_DAYS - 1}"
    )
    return recent_df.groupBy("account_id", "cutoff").agg(F.count("*").alias("contents"))


def build_quarterly_features(
    extracts: Extracts, scoring_day: date, training_quarters: int
) -> DataFrame:
    """Return each account's plan, features and label as of the scoring date and each preceding quarterly cutoff."""
    quarter_offsets = range(-training_quarters, 2)
    cutoffs = F.array(
        *(
            F.last_day(F.add_months(F.lit(scoring_day), 3 * offset))
            for offset in quarter_offsets
        )
    )
    quotas_df = build_initial_plans(extracts).selectExpr(
        "subscription_id", "max_contents_per_month AS quota"
    )
    return (
        _plans_as_of(cutoffs, extracts["accounts_subscription_historical"], quotas_df)
        .filter(f"quota IS NOT NULL AND cutoff <= last_day(DATE '{scoring_day}')")
        .join(
            _usage_before(cutoffs, extracts["contents_historical"]),
            ["account_id", "cutoff"],
            "left",
        )
        .fillna(0, "contents")
        .withColumns({name: F.expr(feature) for name, feature in FEATURES.items()})
        .withColumn(
            "can_upgrade", F.col("quota") < quotas_df.selectExpr("max(quota)").scalar()
        )
    )


def fit_upgrade_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression of `upgraded` on the features and return the predicted probability as a Column.

    Examples with identical features are aggregated first, so fitting cost is independent of the number of accounts.
    The aggregates are sorted to make the floating-point sums, and therefore the scores, deterministic. If either
    class is missing from the training data, the smoothed base rate is returned instead.
    """
    num_positive, num_negative = train_df.selectExpr(
        "count_if(upgraded)", "count_if(NOT upgraded)"
    ).first()
    if not (num_positive and num_negative):
        return F.lit((num_positive + 1) / (num_positive + num_negative + 2))
    rates_df = train_df.groupBy(*FEATURES).agg(
        F.count("*").alias("examples"), F.expr("avg(INT(upgraded)) AS label")
    )
    sorted_df = rates_df.repartition(1).sortWithinPartitions(*FEATURES)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="examples", regParam=1e-4, tol=1e-3
    )
    model = regression.fit(
        sorted_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-model.intercept - sum(terms)))


@job
def upgrade_propensity(
    spark: SparkSession,
    source: str,
    scoring_day: date = SCORING_DAY,
    training_quarters: int = TRAINING_QUARTERS,
) -> DataFrame:
    """Score each account at month end on its probability of a higher quota in three months, with the actual outcome.

    The model is trained on all accounts in the preceding `training_quarters` and uses no data after the scoring date.
    """
    features_df = materialize(
        build_quarterly_features(
            Extracts.at(spark, source), scoring_day, training_quarters
        ),
        "quarters",
    )
    is_scoring_row = F.col("cutoff") >= scoring_day
    probability = fit_upgrade_probability(
        features_df.filter(~is_scoring_row & F.col("can_upgrade"))
    )
    score = F.when(F.col("can_upgrade"), probability).otherwise(0.0)
    return features_df.filter(is_scoring_row).select(
        "account_id", "subscription_id", "upgraded", score.alias("score")
    )
