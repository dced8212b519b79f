"""The product dimension: the general pattern for merging a staging table into an existing dimension.

Description is SCD Type 1, category is SCD Type 2, null compares equal to 'UNKNOWN', and surrogate keys are
sequential. The dimension comes from a legacy loader, so its integrity is not assumed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import END_OF_TIME
from starwright.jobs import job
from starwright.model import DIM_PRODUCTS, PRODUCT_HISTORY
from starwright.operators import validity
from starwright.operators.rows import keep_last, number_rows
from starwright.operators.scd import (
    adds_version,
    differs_as_known_text,
    coalesce_unknown,
    old,
)
from starwright.sources import catalog
from starwright.sources.extracts import Extracts, get_extract_location
from starwright.sources.folders import materialize
from starwright.sources.warehouse import Warehouse

LOAD_DATE = date(2025, 1, 1)
REPORTING_DAY = date(2024, 6, 30)

STAGED_PRODUCTS = "stg_products"
STAGED_CHANGES = "product_change_set"
KEY_MAP = "dim_products_key_map"


def classify_products(
    staged: DataFrame, dimension: DataFrame, load_date: date
) -> DataFrame:
    """Return the change set for staged products. If several versions are current, use the one with the highest key."""
    current = keep_last(
        dimension.filter(PRODUCT_HISTORY.is_current), ["product_id"], "product_key"
    )
    null_safe_comparisons = dict.fromkeys(
        PRODUCT_HISTORY.compared, differs_as_known_text
    )
    change_columns = PRODUCT_HISTORY.classification(comparisons=null_safe_comparisons)
    return PRODUCT_HISTORY.pair(staged.dropDuplicates(["product_id"]), current).select(
        "product_id",
        "description",
        "category",
        old("product_key").alias("existing_key"),
        "old_description",
        "old_category",
        *(column.alias(name) for name, column in change_columns.items()),
        F.lit(load_date).alias("valid_from"),
        F.lit(END_OF_TIME).alias("valid_to"),
    )


def merge_products(
    warehouse: Warehouse, staging_schema: str, warehouse_schema: str, load_date: date
) -> None:
    """Merge the products in `staging_schema` into the dimension in `warehouse_schema`, and publish the result."""
    spark = warehouse.spark
    staged = spark.table(catalog.qualify_table_name(staging_schema, STAGED_PRODUCTS))
    dimension = spark.table(
        catalog.qualify_table_name(warehouse_schema, DIM_PRODUCTS.name)
    )
    with warehouse.release() as release:
        changes = release.replace(
            STAGED_CHANGES, classify_products(staged, dimension, load_date)
        )
        max_key = dimension.selectExpr("coalesce(max(product_key), 0)").scalar()
        numbered = number_rows(changes.filter(adds_version()), "product_id", "serial")
        inserts = PRODUCT_HISTORY.added(
            numbered.withColumn("product_key", max_key + F.col("serial"))
        )
        release.replace(
            DIM_PRODUCTS,
            PRODUCT_HISTORY.revised(dimension, changes, keep_others=True).unionByName(
                inserts
            ),
        )
    catalog.register_table_view(warehouse, warehouse_schema, DIM_PRODUCTS)


def read_stored_products(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read the product dimension published in `target`, falling back to the copy in the source extracts."""
    if target and (published := Warehouse(spark, target).snapshot()).has(DIM_PRODUCTS):
        return published.read(DIM_PRODUCTS)
    return Extracts.at(spark, source)[DIM_PRODUCTS.name]


@job
def product_change_set(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Stage a change set that classifies each product as an insert, an update or unchanged, with its SCD type."""
    staged = Extracts.at(spark, source)[STAGED_PRODUCTS]
    changes = classify_products(
        staged, read_stored_products(spark, source, target), load_date
    )
    return Warehouse(spark, target).store(STAGED_CHANGES, changes)


@job
def dim_products_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = LOAD_DATE,
    staging_schema: str | None = None,
    warehouse_schema: str | None = None,
) -> DataFrame:
    """Merge the staged products into the product dimension; `previous_key` is null for newly inserted versions.

    Both tables are read through the catalog, by default from the schemas `starwright_staging` and
    `starwright_warehouse`. A run without a target uses isolated schemas to avoid repointing existing views.
    """
    warehouse = Warehouse(spark, target)
    staging_schema = staging_schema or catalog.default_schema(warehouse, "staging")
    warehouse_schema = warehouse_schema or catalog.default_schema(
        warehouse, "warehouse"
    )
    pre_merge_df = read_stored_products(spark, source, target)
    catalog.register(
        warehouse,
        staging_schema,
        STAGED_PRODUCTS,
        get_extract_location(source, STAGED_PRODUCTS),
    )
    if warehouse.has(DIM_PRODUCTS):
        catalog.register_table_view(warehouse, warehouse_schema, DIM_PRODUCTS)
    else:
        catalog.register(
            warehouse,
            warehouse_schema,
            DIM_PRODUCTS.name,
            get_extract_location(source, DIM_PRODUCTS.name),
        )
    merge_products(warehouse, staging_schema, warehouse_schema, load_date)
    is_existing_version = (
        F.col("product_key") <= pre_merge_df.selectExpr("max(product_key)").scalar()
    )
    previous_key = F.when(is_existing_version, F.col("product_key")).alias(
        "previous_key"
    )
    return warehouse.read(DIM_PRODUCTS).select(
        "product_key", previous_key, *DIM_PRODUCTS.columns[1:]
    )


@job
def dim_products_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: date = REPORTING_DAY,
) -> DataFrame:
    """Return the product dimension as of `day`; `valid_versions` above 1 indicates overlapping versions."""
    versions = validity.get_versions_as_of(
        read_stored_products(spark, source, target), PRODUCT_HISTORY, day
    )
    return versions.select(
        "product_id",
        "product_key",
        "description",
        "category",
        "valid_from",
        "valid_to",
        "valid_versions",
    )


@job
def dim_products_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the product dimension without overlaps, gaps or multiple current versions, preserving every key."""
    repaired = validity.repair(
        read_stored_products(spark, source, target), PRODUCT_HISTORY
    )
    report = materialize(repaired, "repair")
    Warehouse(spark, target).store(DIM_PRODUCTS, report)
    return report


@job
def dim_products_compact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge consecutive product versions with the same category, and return the key mapping for rekeying facts."""
    dimension = read_stored_products(spark, source, target)
    with Warehouse(spark, target).release() as release:
        key_map = release.replace(
            KEY_MAP,
            validity.build_version_merge_map(
                dimension, PRODUCT_HISTORY, coalesce_unknown("category")
            ),
        )
        surviving_versions = key_map.filter("product_key = surviving_key").select(
            "product_key", "valid_from"
        )
        release.replace(
            DIM_PRODUCTS,
            dimension.drop("valid_from").join(surviving_versions, "product_key"),
        )
    return key_map
