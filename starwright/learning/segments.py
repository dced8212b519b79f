"""Segment creators by volume and recency, for use as an account attribute."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.plans.facts import get_creation_events
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize

FIRST_ACTIVE_DAY = date(2023, 1, 1)
LAST_ACTIVE_DAY = date(2024, 12, 31)
NUM_SEGMENTS = 4

MEASURES = ("contents", "active_days", "idle_days")


def account_activity(
    contents_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return activity measures for each account that created content in the date range."""
    return (
        get_creation_events(contents_df)
        .filter(
            F.col("account_id").isNotNull() & F.col("day").between(first_day, last_day)
        )
        .distinct()
        .groupBy("account_id")
        .agg(
            F.count("*").alias("contents"),
            F.count_distinct("day").alias("active_days"),
            F.datediff(F.lit(last_day), F.max("day")).alias("idle_days"),
        )
    )


def fit_centroids(activity_df: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means on the log-transformed measures and return the centroids in ascending order of content count.

    Accounts are first aggregated into fine-grained bins, so iteration cost is independent of the number of
    accounts. The bins are sorted to make the centroids deterministic.
    """
    bins_df = activity_df.groupBy(
        *(F.round(F.log1p(name), 1).alias(name) for name in MEASURES)
    ).count()
    sorted_df = bins_df.repartition(1).sortWithinPartitions(*MEASURES)
    features_df = sorted_df.withColumn("features", array_to_vector(F.array(*MEASURES)))
    model = KMeans(k=segments, weightCol="count", seed=0, tol=0.02).fit(features_df)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to an account's log-transformed measures."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.log1p(name) - value) ** 2
            for name, value in zip(MEASURES, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@job
def account_activity_segments(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_ACTIVE_DAY,
    last_day: date = LAST_ACTIVE_DAY,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Assign each creator a segment based on content count, active days and days since last activity."""
    contents_df = Extracts.at(spark, source)["contents_historical"]
    activity_df = materialize(
        account_activity(contents_df, first_day, last_day), "activity"
    )
    segment = (
        F.lit(0)
        if activity_df.isEmpty()
        else nearest_centroid(fit_centroids(activity_df, segments))
    )
    return activity_df.withColumn("segment", segment)
