"""Pre-load data quality checks on the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.keys import fingerprint
from starwright.jobs import job
from starwright.model import CATEGORY, DURATION, in_calendar
from starwright.operators.profiling import profile_columns
from starwright.operators.rows import union_all, anti_join
from starwright.sources.extracts import Extracts, get_entity_tables

# Each table's key: an id column, plus a second column for composite keys.
EXTRACT_KEYS = {
    "accounts_historical": ("account_id", None),
    "accounts_daily": ("account_id", None),
    "contents_historical": ("content_id", None),
    "contents_daily": ("content_id", None),
    "content_attributes_historical": ("content_id", "attribute_name"),
    "accounts_subscription_historical": ("account_id", "start_date"),
    "stg_products": ("product_id", None),
}

# Foreign key relationships: id column -> (parent tables, child tables).
EXTRACT_REFERENCES = {
    "account_id": (
        get_entity_tables("accounts"),
        get_entity_tables("contents", "accounts_subscription"),
    ),
    "content_id": (
        get_entity_tables("contents"),
        get_entity_tables("content_attributes"),
    ),
    "subscription_id": (
        ["subscription_extracts"],
        get_entity_tables("accounts_subscription"),
    ),
}

# SQL expression for the fact date in each source table.
FACT_DATES = {
    **dict.fromkeys(get_entity_tables("contents"), "DATE(created_at)"),
    **dict.fromkeys(get_entity_tables("accounts_subscription"), "start_date"),
}


@job
def check_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the extracts; `distinct_rows` of 1 means the rows are exact duplicates.

    Rows are compared by fingerprint to avoid shuffling long strings.
    """
    extracts = Extracts.at(spark, source)
    key = ("table_name", "key_id", "key_detail")
    rows = union_all(
        extracts[name].select(
            F.lit(name).alias("table_name"),
            F.col(id_column).alias("key_id"),
            F.expr(f"CAST({detail_column or 'NULL'} AS STRING) AS key_detail"),
            fingerprint(extracts[name].columns).alias("row"),
        )
        for name, (id_column, detail_column) in EXTRACT_KEYS.items()
    )
    counts = rows.groupBy(*key).agg(
        F.count("*").alias("row_count"), F.count_distinct("row").alias("distinct_rows")
    )
    return counts.filter("row_count > 1")


@job
def check_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys with no matching account, content or plan in any extract."""
    extracts = Extracts.at(spark, source)

    def find_orphans(
        column: str, parent_tables: list[str], child_tables: list[str]
    ) -> DataFrame:
        references = union_all(
            extracts[name].selectExpr(f"'{name}' AS table_name", column)
            for name in child_tables
        )
        # Pre-aggregate to one row per id and table so that hot keys don't skew the join.
        reference_counts = (
            references.filter(f"{column} IS NOT NULL")
            .groupBy("table_name", column)
            .count()
        )
        parent_keys = union_all(extracts[name].select(column) for name in parent_tables)
        return anti_join(reference_counts, parent_keys, [column]).selectExpr(
            "table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "count AS row_count",
        )

    return union_all(
        find_orphans(column, *tables) for column, tables in EXTRACT_REFERENCES.items()
    )


@job
def check_required_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Count null and blank values in the source columns that populate keys and required columns."""
    extracts = Extracts.at(spark, source)

    def build_metrics(column: str, is_text: bool) -> dict[str, str]:
        blank_rows = f"count_if(trim({column}) = '')" if is_text else "0L"
        return {
            "row_count": "count(*)",
            "null_rows": f"count(*) - count({column})",
            "blank_rows": blank_rows,
        }

    tables = get_entity_tables("accounts", "contents", "accounts_subscription")
    return union_all(
        profile_columns(name, extracts[name].drop("extract_date"), build_metrics)
        for name in tables
    )


@job
def check_calendar_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Find fact dates in the extracts that are null or missing from the calendar dimension."""
    extracts = Extracts.at(spark, source)
    fact_dates = union_all(
        extracts[name].selectExpr(f"'{name}' AS table_name", f"{expr} AS fact_date")
        for name, expr in FACT_DATES.items()
    )
    unmatched_dates = fact_dates.filter(f"({in_calendar('fact_date')}) IS NOT TRUE")
    return unmatched_dates.groupBy("table_name", "fact_date").agg(
        F.count("*").alias("row_count")
    )


@job
def attribute_name_audit(spark: SparkSession, source: str) -> DataFrame:
    """Profile raw attribute names to reveal misspellings that the content dimension ignores."""
    attribute_stats = (
        Extracts.at(spark, source)
        .pooled("content_attributes")
        .groupBy("attribute_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("string_value").alias("text_rows"),
            F.count("decimal_value").alias("number_rows"),
            F.count_distinct("content_id").alias("contents"),
        )
    )
    return attribute_stats.withColumn(
        "feeds_dimension", CATEGORY.is_named | DURATION.is_named
    )
