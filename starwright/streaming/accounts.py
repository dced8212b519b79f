"""Streaming account history load that handles late and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from starwright.jobs import job
from starwright.model import DIM_ACCOUNTS, rejects_of
from starwright.operators.rows import union_all, semi_join
from starwright.plans.accounts import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TIMELINE,
    ACCOUNT_COMPLETENESS_RULES,
    build_account_timeline,
)
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Table, optional
from starwright.sources.warehouse import Release, Warehouse
from starwright.streaming.loader import StreamLoad

ACCOUNT_STATES = Table(
    "account_history_states",
    (
        *DIM_ACCOUNTS.fields_named(*ACCOUNT_COLUMNS),
        optional("extract_date", DateType(), "Null for a historical row"),
    ),
    key=("account_id", "extract_date"),
    clustered_by="account_id",
)


class AccountHistoryStream(StreamLoad):
    """Rebuilds the history of the accounts in each micro-batch.

    All valid rows are retained in a state table, because a late-arriving row can turn a row that previously
    duplicated its predecessor into a new version.
    """

    table = ACCOUNT_TIMELINE

    def initialize(self, release: Release) -> None:
        historical_df = self.extracts.historical_only().pooled("accounts")
        states_df = ACCOUNT_COMPLETENESS_RULES.accepted(historical_df).dropDuplicates(
            ["account_id"]
        )
        release.replace_all(
            {
                self.table: build_account_timeline(states_df),
                ACCOUNT_STATES: states_df,
                rejects_of(self.table): ACCOUNT_COMPLETENESS_RULES.rejected(
                    historical_df
                ),
            }
        )

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        incoming_df = ACCOUNT_COMPLETENESS_RULES.accepted(batch_df).distinct()
        existing_df = semi_join(release.read(ACCOUNT_STATES), batch_df, ["account_id"])
        run_in_parallel(
            self.spark,
            lambda: release.upsert(
                self.table,
                build_account_timeline(union_all([existing_df, incoming_df])),
            ),
            lambda: release.append(ACCOUNT_STATES, incoming_df.subtract(existing_df)),
            lambda: self.set_aside(
                release, ACCOUNT_COMPLETENESS_RULES.rejected(batch_df)
            ),
        )


@job
def stream_account_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain versioned account history from the stream of daily changes, with no cutoff for late data."""
    extracts = Extracts.at(spark, source)
    loader = AccountHistoryStream(Warehouse(spark, target), extracts)
    return loader.catch_up("accounts_daily").read(ACCOUNT_TIMELINE)
