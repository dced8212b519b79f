"""Recovery drills: inject a failure into the production loads at their most critical point, then rerun them.

Run these to validate a new storage system before hosting a warehouse on it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.keys import packed_key
from starwright.jobs import job
from starwright.model import DIM_ACCOUNTS, FACT_CONTENT_CREATION, FACTS
from starwright.operators.rows import union_all
from starwright.plans.accounts import (
    get_account_delta,
    merge_accounts,
    write_initial_accounts,
)
from starwright.plans.build import build_star
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Table
from starwright.sources.warehouse import Release, Warehouse


class DrillStop(RuntimeError):
    """A failure raised deliberately by a recovery drill."""


@contextmanager
def _expect_injected_failure() -> Iterator[None]:
    """Suppress the injected failure. Raise an error if it never occurs, since recovery would go untested."""
    try:
        yield
    except DrillStop:
        return
    raise RuntimeError("the load ended before the drill could stop it")


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails just before publishing a given table."""

    def __init__(self, spark: SparkSession, location: str, before: Table):
        super().__init__(spark, location)
        self._before = before

    def publish(self, release: Release) -> None:
        if self._before.name in release.changes:
            raise DrillStop(f"stopped before publishing {self._before.name}")
        super().publish(release)


class _PartialMergeRelease(Release):
    """A release that fails mid-merge, after writing the expired versions and before writing the new ones."""

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        super().upsert(table, df.filter("NOT is_current"))
        raise DrillStop(f"stopped inside the merge of {table.name}")


@job
def warehouse_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fail a build between writing and publishing its first fact table, restart it, and return daily fact counts."""
    warehouse = Warehouse(spark, target)
    with _expect_injected_failure():
        failing_warehouse = FaultInjectingWarehouse(
            spark, warehouse.root.uri, before=FACT_CONTENT_CREATION
        )
        build_star(failing_warehouse, Extracts.at(spark, source))
    build_star(warehouse, Extracts.at(spark, source))
    snapshot = warehouse.snapshot()
    facts = union_all(
        snapshot.read(fact).withColumn("table_name", F.lit(fact.name)) for fact in FACTS
    )
    return facts.groupBy("table_name", "date_key").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct(packed_key("account_key")).alias("account_keys"),
    )


@job
def dim_accounts_rollback(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fail the account merge halfway and retry it, returning the versions visible to readers after each attempt."""
    warehouse = Warehouse(spark, target)
    extracts = Extracts.at(spark, source)
    delta = get_account_delta(extracts["accounts_daily"])

    def read_published_versions(state: str) -> DataFrame:
        columns = ("account_key", "account_id", "valid_from", "valid_to", "is_current")
        return warehouse.read(DIM_ACCOUNTS).select(
            F.lit(state).alias("state"), *columns
        )

    with warehouse.release() as release:
        write_initial_accounts(release, extracts)
    with _expect_injected_failure():
        failing_release = _PartialMergeRelease(warehouse.snapshot())
        merge_accounts(failing_release, delta)
        warehouse.publish(failing_release)
    after_failure = read_published_versions("after_failure")
    with warehouse.release() as release:
        merge_accounts(release, delta)
    return after_failure.union(read_published_versions("after_retry"))
