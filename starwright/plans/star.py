"""Access to the star schema, published or derived from extracts, and the jobs that load individual fact tables."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.jobs import job
from starwright.model import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
)
from starwright.operators.calendar import build_calendar
from starwright.plans.accounts import derive_accounts
from starwright.plans.contents import content_lifetimes, derive_contents
from starwright.plans.facts import (
    CONTENT_CREATION,
    FACT_LOADS,
    SUBSCRIPTION_FIRST_SEEN,
    SUBSCRIPTION_SNAPSHOT,
    FactLoad,
)
from starwright.plans.subscriptions import derive_subscriptions
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize
from starwright.sources.tables import Table
from starwright.sources.warehouse import Snapshot, Warehouse

# Suffixes of the dimension columns that fact loads need for surrogate key lookups.
_LOOKUP_COLUMN_SUFFIXES = ("_key", "_id", "valid_from", "valid_to")


class DerivedStar:
    """Reads each star schema table from `published` if present, and otherwise derives it as a full build would.

    Surrogate keys are hashes of the source rows, so they are consistent across published and derived tables.
    """

    def __init__(
        self,
        extracts: Extracts,
        published: Snapshot | None = None,
        contents: Callable[[Extracts], DataFrame] = derive_contents,
    ):
        self._extracts = extracts
        self._published = published
        self._dimensions = {
            DIM_SUBSCRIPTIONS: derive_subscriptions,
            DIM_ACCOUNTS: derive_accounts,
            DIM_CONTENTS: contents,
            DIM_CALENDAR: lambda _: build_calendar(
                extracts.spark, CALENDAR_START, CALENDAR_END
            ),
        }
        self._tables: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = (
                self._published.read(table)
                if self._is_published(table)
                else self._derive(table)
            )
        return self._tables[table]

    def pin(self, *tables: Table, attributes: Collection[str] = ()) -> "DerivedStar":
        """Materialize derived tables to scratch storage so that repeated reads don't recompute them.

        Only the key, ID and validity columns and the given `attributes` are kept.
        """

        def materialize_table(table: Table) -> None:
            columns = [
                name
                for name in table.columns
                if name.endswith(_LOOKUP_COLUMN_SUFFIXES) or name in attributes
            ]
            self._tables[table] = materialize(
                self.read(table).select(*columns), table.name
            )

        derived_tables = [table for table in tables if not self._is_published(table)]
        run_in_parallel(
            self._extracts.spark,
            *(partial(materialize_table, table) for table in derived_tables),
        )
        return self

    def _is_published(self, table: Table) -> bool:
        return self._published is not None and self._published.has(table)

    def _derive(self, table: Table) -> DataFrame:
        if table in FACT_LOADS:
            return FACT_LOADS[table].derive(self._extracts, self)
        return self._dimensions[table](self._extracts)


def get_reporting_star(
    spark: SparkSession,
    source: str,
    target: str | None,
    contents: Callable[[Extracts], DataFrame] = content_lifetimes,
) -> DerivedStar:
    """Return the star schema published in `target`, or derive one if no target is given.

    Without a target, `contents` derives only as much of the content dimension as the report needs.
    """
    extracts = Extracts.at(spark, source)
    if not target:
        return DerivedStar(extracts, contents=contents)
    published = Warehouse(spark, target).snapshot()
    if not published.tables:
        raise LookupError(f"nothing is published in {target}")
    return DerivedStar(extracts, published)


def _load_fact(
    fact: FactLoad, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    extracts = Extracts.at(spark, source)
    lookup_dimensions = [
        dimension
        for dimension in fact.table.references
        if dimension is not DIM_CALENDAR
    ]
    with Warehouse(spark, target).release() as release:
        fact.write(
            release,
            extracts,
            DerivedStar(extracts, release.base).pin(*lookup_dimensions),
        )
    return release.read(fact.table)


@job
def fact_content_creation_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the content creation fact table: all historical events, then daily events above the high-water mark."""
    return _load_fact(CONTENT_CREATION, spark, source, target)


@job
def fact_subscription_snapshot_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load an initial snapshot of accounts and plans on the last historical date, then plan starts after that date."""
    return _load_fact(SUBSCRIPTION_SNAPSHOT, spark, source, target)


@job
def fact_subscription_first_seen_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load historical plan starts by start date, then daily plan starts for account versions not seen before."""
    return _load_fact(SUBSCRIPTION_FIRST_SEEN, spark, source, target)
