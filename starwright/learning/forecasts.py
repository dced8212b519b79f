"""Forecast daily content creation volume."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.operators.calendar import build_calendar
from starwright.plans.facts import get_creation_events
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize

logger = logging.getLogger(__name__)

FIRST_OBSERVED_DAY = date(2023, 1, 1)
LAST_OBSERVED_DAY = date(2024, 12, 3)
FORECAST_DAYS = 28
BASELINE_DAYS = 28
# Decay half-lives in weeks. The trend should track recent weeks, while day-of-week seasonality is more stable.
TREND_HALF_LIFE = 4
WEEKDAY_HALF_LIFE = 26


def _exponentially_weighted_mean(
    value: Column, half_life: int, *partition_cols: Column
) -> Column:
    """Return the exponentially weighted mean over the observed days, summing in date order for determinism."""
    frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("calendar_date")
        .rowsBetween(*frame_bounds)
    )
    weight = F.expr(f"IF(week < 0, pow(2, week / {half_life}), NULL)")
    return F.sum(weight * value).over(window) / F.sum(weight).over(window)


def forecast_days(series_df: DataFrame, last_observed: date) -> DataFrame:
    """Return `baseline` and `forecast` for dates after `last_observed`, given a gap-free series of `actual` counts.

    The forecast is a weekly linear trend, fitted by discounted least squares, multiplied by a day-of-week
    seasonal factor. The series has only one row per day, so unpartitioned windows are safe.
    """
    actual = F.col("actual")
    week = F.col("week")
    offset = F.col("offset")

    def trend_mean(value: Column) -> Column:
        return _exponentially_weighted_mean(value, TREND_HALF_LIFE)

    slope = F.try_divide(trend_mean(offset * actual), trend_mean(offset * offset))
    trend = trend_mean(actual) + F.coalesce(slope, F.lit(0)) * offset
    weekday_mean = _exponentially_weighted_mean(
        actual, WEEKDAY_HALF_LIFE, F.weekday("calendar_date")
    )
    seasonal_factor = F.try_divide(
        weekday_mean, _exponentially_weighted_mean(actual, WEEKDAY_HALF_LIFE)
    )
    return (
        series_df.withColumn("ahead", F.datediff("calendar_date", F.lit(last_observed)))
        .withColumn("week", F.expr("floor((ahead - 1) / 7)"))
        .withColumn("offset", week - trend_mean(week))
        .withColumn(
            "baseline",
            F.expr(
                f"avg(IF(ahead BETWEEN {1 - BASELINE_DAYS} AND 0, actual, NULL)) OVER ()"
            ),
        )
        .withColumn(
            "forecast",
            F.greatest(trend * F.coalesce(seasonal_factor, F.lit(1)), F.lit(0)),
        )
        .filter("ahead > 0")
        .select("calendar_date", "actual", "baseline", "forecast")
    )


@job
def creation_volume_forecast(
    spark: SparkSession,
    source: str,
    first_observed: date = FIRST_OBSERVED_DAY,
    last_observed: date = LAST_OBSERVED_DAY,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily creation volume alongside actuals and a flat baseline, and log forecast and baseline errors."""
    events_df = get_creation_events(Extracts.at(spark, source)["contents_historical"])
    daily_counts_df = events_df.groupBy(F.col("day").alias("calendar_date")).agg(
        F.count_distinct("content_id").alias("actual")
    )
    date_spine_df = build_calendar(
        spark, first_observed, last_observed + timedelta(days)
    ).select("calendar_date")
    series_df = date_spine_df.join(daily_counts_df, "calendar_date", "left").fillna(
        0, "actual"
    )
    forecast_df = materialize(forecast_days(series_df, last_observed), "forecast")
    errors = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    ).first()
    logger.info(
        "summed absolute error of the forecast: %s, of the baseline: %s", *errors
    )
    return forecast_df
