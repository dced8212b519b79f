"""SCD Type 2 history checks for the stored product and account dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import END_OF_TIME
from starwright.functions.keys import DEFAULT_KEY
from starwright.jobs import job
from starwright.model import DIM_ACCOUNTS, PRODUCT_HISTORY
from starwright.operators import validity
from starwright.plans.accounts import replay_daily_account_merges
from starwright.plans.products import read_stored_products
from starwright.sources.extracts import Extracts
from starwright.sources.warehouse import Warehouse


def find_account_version_violations(versions: DataFrame) -> DataFrame:
    """Return one row per numbered account version and `violation`.

    Each account's versions are collected into an array to avoid a self-join. There is at most one version per merge.
    """
    output_columns = (
        "account_key",
        "account_name",
        "email",
        "valid_from",
        "valid_to",
        "is_current",
    )
    overlaps = "other.valid_to >= valid_from AND other.valid_from <= valid_to"
    checks = {
        "overlap": f"exists(history, other -> other.account_key <> account_key AND {overlaps})",
        "duplicate_key": "size(filter(history, other -> other.account_key = account_key)) > 1",
        "current_not_open": f"is_current AND valid_to IS DISTINCT FROM DATE '{END_OF_TIME}'",
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    history = F.collect_list(F.struct("account_key", "valid_from", "valid_to")).over(
        Window.partitionBy("account_id")
    )
    members = versions.filter(F.col("account_key") != DEFAULT_KEY).withColumn(
        "history", history
    )
    return members.select(
        "account_id",
        "version_no",
        F.explode(failed_checks).alias("violation"),
        *output_columns,
    )


@job
def check_account_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find account versions that overlap, have a duplicate key, or are current but have an end date.

    With a target, audit the published dimension, numbering versions by start date. Otherwise, audit the result of
    replaying every daily merge in order, without filtering out stale rows.
    """
    if not target:
        return find_account_version_violations(
            replay_daily_account_merges(Extracts.at(spark, source))
        )
    version_window = Window.partitionBy("account_id").orderBy(
        "valid_from", "is_current", "updated_at", "account_key"
    )
    accounts = Warehouse(spark, target).read(DIM_ACCOUNTS)
    return find_account_version_violations(
        accounts.withColumn("version_no", F.row_number().over(version_window))
    )


@job
def check_current_open_ended(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find product versions that are marked current but have an end date."""
    invalid_versions = validity.current_but_ended(
        read_stored_products(spark, source, target), PRODUCT_HISTORY
    )
    return invalid_versions.select(
        "product_key", "product_id", "valid_from", "valid_to"
    )


@job
def check_validity_overlap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find product versions with overlapping validity periods, where a fact could match more than one."""
    return validity.overlapping_versions(
        read_stored_products(spark, source, target), PRODUCT_HISTORY
    )


@job
def check_validity_gaps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find gaps between a product's validity periods, where a fact would match no version."""
    return validity.find_validity_gaps(
        read_stored_products(spark, source, target), PRODUCT_HISTORY
    )


@job
def check_one_current_version(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find products that do not have exactly one current version."""
    return validity.find_current_version_violations(
        read_stored_products(spark, source, target), PRODUCT_HISTORY
    )
