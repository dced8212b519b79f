"""Calendar dimension generation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, is_weekend


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive.

    `weekday` is a single-digit string, from '0' for Sunday to '6' for Saturday.
    """
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS calendar_date"
    )
    return dates.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day"),
        (F.dayofweek("calendar_date") - 1).cast("string").alias("weekday"),
        is_weekend("calendar_date").alias("is_weekend"),
        F.quarter("calendar_date").alias("quarter"),
    )
