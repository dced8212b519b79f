"""The account dimension, which tracks name and email changes as SCD Type 2."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from starwright.functions.keys import hash_key
from starwright.jobs import job
from starwright.model import ACCOUNT_HISTORY, DIM_ACCOUNTS, VALIDITY_COLUMNS, rejects_of
from starwright.operators.constraints import history_checks, enforce_checks
from starwright.operators.rows import keep_last
from starwright.operators.scd import ColumnGetter, adds_version, old
from starwright.operators.screening import Screen
from starwright.operators.timeline import collapse_to_periods
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Table
from starwright.sources.warehouse import Release, Warehouse

ACCOUNT_COLUMNS = ("account_id", "account_name", "email", "created_at", "updated_at")
# The surrogate key is a hash of all columns, so none of them can be null.
ACCOUNT_COMPLETENESS_RULES = Screen.requiring(*ACCOUNT_COLUMNS)

STAGED_CHANGES = "account_changes"

ACCOUNT_TIMELINE = Table(
    "account_history",
    DIM_ACCOUNTS.fields_named("account_id", "updated_at", "account_name", "email")
    + VALIDITY_COLUMNS,
    key=("account_id", "updated_at"),
    clustered_by="account_id",
)


def _account_key(row: ColumnGetter) -> Column:
    return hash_key(*(row(name) for name in ACCOUNT_COLUMNS))


def build_initial_accounts(historical_df: DataFrame) -> DataFrame:
    """Build the initial load: one current version for each complete historical account."""
    accounts_df = ACCOUNT_COMPLETENESS_RULES.accepted(historical_df).dropDuplicates(
        ["account_id"]
    )
    return ACCOUNT_HISTORY.first_versions(
        accounts_df.withColumn("account_key", _account_key(F.col))
    )


def get_account_delta(daily_df: DataFrame) -> DataFrame:
    """Return the latest complete row for each account, by extract date."""
    return keep_last(
        ACCOUNT_COMPLETENESS_RULES.accepted(daily_df), ["account_id"], "extract_date"
    )


def account_change(
    sent: ColumnGetter = F.col, current: ColumnGetter = old
) -> dict[str, Column]:
    """Return the change set columns for an incoming row, classified against the account's current version."""
    return {
        **{name: sent(name) for name in ACCOUNT_COLUMNS},
        "account_key": _account_key(sent),
        "valid_from": sent("updated_at").cast("date"),
        **ACCOUNT_HISTORY.classification(sent, current),
    }


def is_stale(sent: ColumnGetter = F.col, current: ColumnGetter = old) -> Column:
    """Return whether an incoming row is no newer than the account's current version. The result is never null."""
    return (sent("updated_at") <= current("updated_at")).eqNullSafe(True)


def derive_accounts(extracts: Extracts) -> DataFrame:
    """Return the dimension with the daily delta applied, in one pass and without writing anything."""
    delta_df = get_account_delta(extracts["accounts_daily"])
    joined_df = ACCOUNT_HISTORY.pair_all(
        delta_df, build_initial_accounts(extracts["accounts_historical"])
    )
    return DIM_ACCOUNTS.with_default_member(
        ACCOUNT_HISTORY.apply_paired(joined_df.withColumns(account_change()))
    )


def rejected_accounts(extracts: Extracts) -> DataFrame:
    return ACCOUNT_COMPLETENESS_RULES.rejected(extracts.pooled("accounts"))


def write_initial_accounts(release: Release, extracts: Extracts) -> None:
    """Write the initial load, and write incomplete rows from all the given extracts to the rejects table."""
    initial_df = DIM_ACCOUNTS.with_default_member(
        build_initial_accounts(extracts["accounts_historical"])
    )
    release.replace_all(
        {
            DIM_ACCOUNTS: initial_df,
            rejects_of(DIM_ACCOUNTS): rejected_accounts(extracts),
        }
    )


def merge_accounts(
    release: Release, delta_df: DataFrame, skip_stale: bool = False
) -> None:
    """Merge a delta with one row per account into the dimension table, and validate the result.

    Only the versions of changed accounts are written and validated. With `skip_stale`, rows that are no newer
    than the current version are ignored.
    """
    dim_df = release.read(DIM_ACCOUNTS)
    joined_df = ACCOUNT_HISTORY.pair(
        delta_df, dim_df.filter(ACCOUNT_HISTORY.is_current)
    )
    if skip_stale:
        joined_df = joined_df.filter(~is_stale())
    change = account_change()
    changes_df = release.replace(
        STAGED_CHANGES,
        joined_df.withColumns(change).select(*change).filter(adds_version()),
    )
    upserted_df = release.upsert(
        DIM_ACCOUNTS, ACCOUNT_HISTORY.apply(dim_df, changes_df)
    )
    enforce_checks(DIM_ACCOUNTS, history_checks(ACCOUNT_HISTORY, upserted_df))


def replay_daily_account_merges(extracts: Extracts) -> DataFrame:
    """Return the numbered versions that merging each extract in order would produce, without skipping stale rows.

    The current version always has the name and email of the account's previous row, so two window passes replace
    the sequential merges. Assumes at most one row per account in each extract.
    """
    extract_window = Window.partitionBy("account_id").orderBy("extract_date")
    state = F.struct(*ACCOUNT_HISTORY.versioned)
    next_valid_from = F.to_date(F.lead("updated_at").over(extract_window))
    version_cols = {
        "version_no": F.row_number().over(extract_window),
        "account_key": _account_key(F.col),
        "valid_from": F.when(F.isnull("extract_date"), BEGINNING_OF_TIME).otherwise(
            F.to_date("updated_at")
        ),
        "valid_to": F.coalesce(F.date_sub(next_valid_from, 1), F.lit(END_OF_TIME)),
        "is_current": next_valid_from.isNull(),
    }
    df = ACCOUNT_COMPLETENESS_RULES.accepted(extracts.pooled("accounts")).distinct()
    changes_df = df.withColumn(
        "repeats", state.eqNullSafe(F.lag(state).over(extract_window))
    ).filter("NOT repeats")
    return changes_df.withColumns(version_cols).select(
        "version_no", *DIM_ACCOUNTS.columns
    )


def build_account_timeline(accounts_df: DataFrame) -> DataFrame:
    """Build account history from complete rows, ordered by event time (`updated_at`) instead of arrival order.

    Keeps the latest row per account and day, breaking ties by the latest extract date.
    """
    dated_df = accounts_df.withColumn("day", F.to_date("updated_at"))
    latest_per_day_df = keep_last(
        dated_df, ["account_id", "day"], F.struct("updated_at", "extract_date")
    )
    versions_df = collapse_to_periods(
        latest_per_day_df, "account_id", "day", ACCOUNT_HISTORY.versioned
    )
    return versions_df.selectExpr(
        "account_id",
        "updated_at",
        "account_name",
        "email",
        f"IF(is_first, DATE '{BEGINNING_OF_TIME}', day) AS valid_from",
        "last_day AS valid_to",
        f"last_day = DATE '{END_OF_TIME}' AS is_current",
    )


@job
def dim_accounts_initial(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the account dimension from the historical extract, ready for daily merges."""
    with Warehouse(spark, target).release() as release:
        write_initial_accounts(release, Extracts.at(spark, source).historical_only())
    return release.read(DIM_ACCOUNTS)


@job
def dim_accounts_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the account dimension and merge the daily delta, tracking name and email changes as SCD Type 2.

    All daily extracts are treated as one delta, so only each account's latest row is applied.
    """
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        write_initial_accounts(release, extracts)
        merge_accounts(release, get_account_delta(extracts["accounts_daily"]))
    return release.read(DIM_ACCOUNTS)


@job
def account_change_set(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the daily merge, classifying each account in the delta as an insert, an update or unchanged."""
    extracts = Extracts.at(spark, source)
    delta_df = get_account_delta(extracts["accounts_daily"])
    joined_df = ACCOUNT_HISTORY.pair(
        delta_df, build_initial_accounts(extracts["accounts_historical"])
    )
    return joined_df.withColumns(account_change()).selectExpr(
        "account_id",
        "change_flag",
        "(account_name <> old_account_name) IS TRUE AS name_changed",
        "(email <> old_email) IS TRUE AS email_changed",
        "valid_from AS effective_date",
    )


@job
def dim_accounts_history_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild account history by event time, so that late-arriving and backdated rows are ordered correctly."""
    accounts_df = ACCOUNT_COMPLETENESS_RULES.accepted(
        Extracts.at(spark, source).pooled("accounts")
    )
    return Warehouse(spark, target).store(
        ACCOUNT_TIMELINE, build_account_timeline(accounts_df)
    )
