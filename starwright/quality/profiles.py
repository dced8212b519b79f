"""Approximate profiling of the extracts, using mergeable fixed-size sketches to avoid shuffling rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from starwright.jobs import job
from starwright.model import DURATION
from starwright.operators.attributes import pivot_attributes
from starwright.operators.profiling import profile_columns
from starwright.operators.rows import union_all
from starwright.plans.facts import get_creation_events, with_valid_date_key
from starwright.sources.extracts import PAIRED_ENTITIES, Extracts
from starwright.sources.tables import Table, required
from starwright.sources.warehouse import Warehouse

# 2^14 HyperLogLog buckets give a standard error of 0.8%, and are exact for small counts.
SKETCH_BITS = 14
PERCENTS = (25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DAILY_CREATORS = Table(
    "daily_creator_sketches",
    (
        required("day", DateType(), "A day on which contents were created"),
        required(
            "creators",
            BinaryType(),
            "HyperLogLog sketch of the accounts that created them",
        ),
    ),
    key=("day",),
)


@job
def approx_distinct_creators(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and merge them to estimate distinct creators per month, per year and overall."""
    events = with_valid_date_key(
        get_creation_events(Extracts.at(spark, source).pooled("contents"))
    ).filter("account_id IS NOT NULL")
    sketches = events.groupBy("day").agg(
        F.hll_sketch_agg("account_id", SKETCH_BITS).alias("creators")
    )
    stored_sketches = Warehouse(spark, target).store(DAILY_CREATORS, sketches)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("creators")).alias("creators")
    month_and_year = F.expr(
        "array(format_string('%d-%02d', year(day), month(day)), STRING(year(day)))"
    )
    periods = stored_sketches.withColumn("period", F.explode(month_and_year))
    return (
        periods.groupBy("period")
        .agg(estimate)
        .union(stored_sketches.agg(F.lit("all"), estimate))
    )


@job
def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of historical content duration, by content type."""
    extracts = Extracts.at(spark, source)
    durations = pivot_attributes(
        extracts["content_attributes_historical"], "content_id", {"duration": DURATION}
    )
    contents = (
        extracts["contents_historical"]
        .select("content_id", "content_type")
        .dropDuplicates(["content_id"])
    )
    quantiles = F.percentile_approx(
        "duration", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    type_stats = (
        contents.join(durations.filter("duration IS NOT NULL"), "content_id")
        .groupBy("content_type")
        .agg(
            F.count("*").alias("contents"),
            F.map_from_arrays(F.lit(list(PERCENTS)), quantiles).alias("quantiles"),
        )
    )
    percentiles = type_stats.select(
        "content_type", "contents", F.explode("quantiles").alias("percent", "duration")
    )
    return percentiles.select("content_type", "percent", "contents", "duration")


@job
def approx_heavy_accounts(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: accounts with at least `min_percent` percent of content rows, which skew loads and reports.

    A frequent-items sketch yields a small candidate set with no false negatives; only those candidates are counted.
    """
    account_ids = (
        Extracts.at(spark, source)
        .pooled("contents")
        .select("account_id")
        .filter("account_id IS NOT NULL")
    )
    # The sketch holds at most 200 / min_percent candidates.
    sketch = account_ids.stat.freqItems(["account_id"], support=min_percent / 200)
    candidates = F.broadcast(
        sketch.selectExpr("explode(account_id_freqItems) AS candidate")
    )
    counts = (
        account_ids.join(candidates, F.expr("account_id = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    with_total = counts.toDF("account_id", "estimated_rows").selectExpr(
        "*", "sum(estimated_rows) OVER () AS total_rows"
    )
    return with_total.filter(
        f"account_id IS NOT NULL AND estimated_rows * 100 >= total_rows * {min_percent}"
    )


@job
def approx_source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each historical extract column: non-null count, approximate distinct count and maximum string length."""
    extracts = Extracts.at(spark, source)

    def build_metrics(column: str, is_text: bool) -> dict[str, str]:
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "filled_rows": f"count({column})",
            "distinct_values": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
            "max_length": f"max(length({column}))" if is_text else "INT(NULL)",
        }

    tables = (f"{entity}_historical" for entity in PAIRED_ENTITIES)
    return union_all(
        profile_columns(name, extracts[name], build_metrics) for name in tables
    )
