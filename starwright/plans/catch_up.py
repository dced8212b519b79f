"""Catch up a dimension by replaying unprocessed daily extracts in delivery order.

Unlike the standard loads, which treat all daily extracts as one delta, this preserves intermediate versions.
The last applied extract date is checkpointed together with the rows, so an interrupted run resumes from there.
"""

import dataclasses
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starwright.jobs import job
from starwright.model import (
    ACCOUNT_HISTORY,
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    rejects_of,
)
from starwright.operators.replay import DeltaReplay
from starwright.operators.scd import ColumnGetter
from starwright.plans import accounts, contents
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize
from starwright.sources.tables import Table, required
from starwright.sources.warehouse import Release, Warehouse

# Up to a year of extracts is applied in one pass. This also bounds how many deltas one member's row holds.
EXTRACTS_PER_RELEASE = 366

CONTENT_VERSIONS = Table(
    "dim_content_versions",
    (
        *DIM_CONTENTS.fields[:2],
        required(
            "version_no",
            IntegerType(),
            "Place among the content's versions, from 1 in the order of adding",
        ),
        *DIM_CONTENTS.fields[2:],
    ),
    key=("content_id", "version_no"),
    clustered_by="content_id",
)


class CatchUp(ABC):
    """Base class for initializing a dimension from the historical extract and replaying daily extracts onto it."""

    table: Table
    daily_tables: tuple[str, ...]

    @abstractmethod
    def write_first_load(self, release: Release, extracts: Extracts) -> None:
        """Write the dimension's initial load and rejected rows from the historical extract."""

    @abstractmethod
    def apply(self, release: Release, extracts: Extracts) -> None:
        """Apply all daily extracts in `extracts` to the stored dimension."""

    def run(
        self, warehouse: Warehouse, extracts: Extracts, through: date | None = None
    ) -> DataFrame:
        """Apply the extracts after the checkpoint, up to `through` if given, and return the dimension."""
        with warehouse.release() as release:
            if "applied_through" not in release.notes(self.table):
                self.write_first_load(release, extracts.historical_only())
                release.note(self.table, applied_through=None)
        checkpoint = release.notes(self.table)["applied_through"]
        applied_through = date.fromisoformat(checkpoint) if checkpoint else None
        pending_dates = extracts.delivered(
            after=applied_through, through=through
        ).extract_dates(self.daily_tables)
        for start in range(0, len(pending_dates), EXTRACTS_PER_RELEASE):
            batch_end_date = pending_dates[start : start + EXTRACTS_PER_RELEASE][-1]
            with warehouse.release() as release:
                self.apply(
                    release,
                    extracts.delivered(after=applied_through, through=batch_end_date),
                )
                release.note(self.table, applied_through=batch_end_date.isoformat())
            applied_through = batch_end_date
        return warehouse.read(self.table)


def _stale_account_reason(change: ColumnGetter, current: ColumnGetter) -> Column:
    return F.when(accounts.is_stale(change, current), "not_later_than_current")


class AccountCatchUp(CatchUp):
    table = DIM_ACCOUNTS
    daily_tables = ("accounts_daily",)

    def write_first_load(self, release: Release, extracts: Extracts) -> None:
        accounts.write_initial_accounts(release, extracts)

    def apply(self, release: Release, extracts: Extracts) -> None:
        daily = extracts["accounts_daily"]
        replay = DeltaReplay(
            ACCOUNT_HISTORY, accounts.account_change, _stale_account_reason
        )
        replayed = replay.apply(
            release.read(self.table),
            accounts.ACCOUNT_COMPLETENESS_RULES.accepted(daily).distinct(),
        )
        run_in_parallel(
            release.spark,
            lambda: release.upsert(self.table, replayed.select(F.inline("versions"))),
            lambda: release.append(
                rejects_of(self.table),
                accounts.ACCOUNT_COMPLETENESS_RULES.rejected(daily),
            ),
        )


def _numbered_content_change(
    sent: ColumnGetter, current: ColumnGetter
) -> dict[str, Column]:
    change = contents.classify_content_change(sent, current)
    version_no = F.coalesce(current("version_no"), F.lit(0)) + 1
    return {
        **change,
        "duration": contents.round_to_minutes(change["duration"]),
        "version_no": version_no,
    }


class ContentCatchUp(CatchUp):
    table = CONTENT_VERSIONS
    daily_tables = contents.DAILY_TABLES

    def write_first_load(self, release: Release, extracts: Extracts) -> None:
        initial_load = contents.first_contents(extracts).withColumn(
            "version_no", F.lit(1)
        )
        rejected = contents.get_rejected_initial_contents(extracts)
        release.replace_all(
            {self.table: initial_load, rejects_of(self.table): rejected}
        )

    def apply(self, release: Release, extracts: Extracts) -> None:
        numbered_history = dataclasses.replace(
            CONTENT_HISTORY, columns=self.table.columns
        )
        replay = DeltaReplay(
            numbered_history, _numbered_content_change, contents.incomplete_or_backdated
        )
        deltas = contents.get_daily_content_delta(
            extracts, by=("content_id", "extract_date")
        )
        replayed = materialize(replay.apply(release.read(self.table), deltas), "replay")
        rejected = replayed.select(
            "content_id", F.inline("refused"), F.lit("daily").alias("load")
        )
        run_in_parallel(
            release.spark,
            lambda: release.upsert(self.table, replayed.select(F.inline("versions"))),
            lambda: release.append(rejects_of(self.table), rejected),
        )


@job
def dim_accounts_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Replay pending extracts onto the account dimension in order, ignoring rows no newer than the current version."""
    return AccountCatchUp().run(
        Warehouse(spark, target), Extracts.at(spark, source), through
    )


@job
def dim_contents_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Replay pending extracts onto the numbered content versions in order, applying type 1 updates to all versions.

    A type 2 change dated before the start of the current version is rejected.
    """
    return ContentCatchUp().run(
        Warehouse(spark, target), Extracts.at(spark, source), through
    )
