"""Daily incremental refresh: apply newly delivered CSV files to an existing star schema.

Deliveries are applied one day at a time, oldest first. If a file arrives late for a day that was already applied, the
star schema is rolled back to the release before that day and the days since are replayed. The result therefore depends
on which files have arrived, not on when the job ran.
"""

import hashlib
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.model import (
    ACCOUNT_HISTORY,
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    LOAD_ORDER,
    rejects_of,
)
from starwright.operators.constraints import (
    history_checks,
    foreign_key_checks,
    enforce_checks,
    row_checks,
)
from starwright.operators.rows import union_all, anti_join
from starwright.operators.scd import ColumnGetter, adds_version
from starwright.plans.accounts import (
    account_change,
    get_account_delta,
    is_stale,
    merge_accounts,
    rejected_accounts,
)
from starwright.plans.build import build_star, is_built, compute_star_inventory
from starwright.plans.contents import (
    get_daily_content_delta,
    incomplete_or_backdated,
    merge_contents,
)
from starwright.plans.corrections import merge_plans_and_rekey
from starwright.plans.facts import FACT_LOADS, FactLoad, with_valid_date_key
from starwright.plans.landing import append_files, read_load_log
from starwright.session import run_in_parallel
from starwright.sources import catalog
from starwright.sources.csv_files import LandingZone
from starwright.sources.extracts import Extracts, get_file_extract_dates
from starwright.sources.folders import materialize
from starwright.sources.ledgers import APPLIED_FILES
from starwright.sources.warehouse import Release, Snapshot, Warehouse

_STAR_TABLE_NAMES = [
    name for table in LOAD_ORDER for name in (table.name, rejects_of(table))
]


def _incomplete_or_stale_reason(change: ColumnGetter, current: ColumnGetter) -> Column:
    """Extend `incomplete_or_backdated` to reject updates whose `updated_at` is null or predates the current version."""
    is_update = change("change_flag") == "U"
    return F.coalesce(
        incomplete_or_backdated(change, current),
        F.when(is_update & change("updated_at").isNull(), "missing_updated_at"),
        F.when(
            is_update & (change("updated_at") < current("updated_at")),
            "older_than_current_version",
        ),
    )


def _get_stale_account_changes(delta: DataFrame, dimension: DataFrame) -> DataFrame:
    changes = ACCOUNT_HISTORY.pair(
        delta, dimension.filter(ACCOUNT_HISTORY.is_current)
    ).withColumns(account_change())
    stale_changes = changes.filter(is_stale() & adds_version())
    return stale_changes.select(
        *delta.columns, F.lit("not_later_than_current").alias("reason")
    )


def apply_delivery(release: Release, delivery: Extracts) -> None:
    """Merge one day's extracts into the three changing dimensions, then append missing rows to the three fact tables.

    Changes older than the current version are rejected to prevent overlapping validity intervals.
    Late-arriving facts are always accepted.
    """

    def refresh_accounts() -> None:
        delta = get_account_delta(delivery["accounts_daily"])
        stale_changes = _get_stale_account_changes(delta, release.read(DIM_ACCOUNTS))
        merge_accounts(release, delta, skip_stale=True)
        release.append(
            rejects_of(DIM_ACCOUNTS),
            union_all([rejected_accounts(delivery), stale_changes]),
        )

    def refresh_contents() -> None:
        affected = merge_contents(
            release, get_daily_content_delta(delivery), _incomplete_or_stale_reason
        )
        enforce_checks(
            DIM_CONTENTS,
            row_checks(DIM_CONTENTS, affected)
            | history_checks(CONTENT_HISTORY, affected),
        )

    def refresh_fact(fact: FactLoad) -> None:
        new_rows = fact.lacking(
            with_valid_date_key(fact.events(delivery, "daily")),
            release.read(fact.table),
            release,
        )
        enforce_checks(
            fact.table,
            foreign_key_checks(
                release.append(fact.table, new_rows), fact.table.references, release
            ),
        )
        release.append(rejects_of(fact.table), fact.rejected(delivery))

    refresh_plans = partial(
        merge_plans_and_rekey, release, delivery["subscriptions_daily"]
    )
    run_in_parallel(release.spark, refresh_plans, refresh_accounts, refresh_contents)
    run_in_parallel(
        release.spark, *(partial(refresh_fact, fact) for fact in FACT_LOADS.values())
    )


def _get_pending_files(release: Release) -> DataFrame:
    """Return the `file_path` and `extract_date` of files loaded by any job but not yet applied."""
    release.declare(APPLIED_FILES)
    return anti_join(
        get_file_extract_dates(release), release.read(APPLIED_FILES), ["file_path"]
    )


def _get_pending_days(release: Release) -> list[date]:
    return sorted(
        row.extract_date
        for row in _get_pending_files(release)
        .select("extract_date")
        .distinct()
        .collect()
    )


def _compute_star_digest(snapshot: Snapshot) -> str:
    return hashlib.md5(
        str([snapshot.files(name) for name in _STAR_TABLE_NAMES]).encode()
    ).hexdigest()


def _roll_back_refreshes(warehouse: Warehouse, release: Release, day: date) -> int:
    """Roll back the refreshes that applied `day` or a later date, and return the restored release number.

    No rows are written, since old releases remain readable. Rollback stops early if another job has since modified
    the star schema or the older files have been deleted. Late files are then merged into the state reached so far.
    """
    table_names = [*_STAR_TABLE_NAMES, APPLIED_FILES.name]
    restored_number = release.number
    while (last_refresh := release.notes(APPLIED_FILES)).get(
        "through", ""
    ) >= day.isoformat():
        previous = warehouse.snapshot(last_refresh["release_before"])
        all_files_exist = all(
            warehouse.root.has(folder)
            for name in table_names
            for folder in previous.files(name)
        )
        if last_refresh["star"] != _compute_star_digest(release) or not all_files_exist:
            break
        release.clear(APPLIED_FILES)
        release.tables.update(
            {name: previous.stored(name) for name in filter(previous.has, table_names)}
        )
        restored_number = previous.number
    return restored_number


def apply_pending_files(warehouse: Warehouse, release: Release) -> bool:
    """Apply loaded but unapplied files to the star schema, and return whether there were any."""
    if not (pending_days := _get_pending_days(release)):
        return False
    restored_number = _roll_back_refreshes(warehouse, release, pending_days[0])
    pending_days = (
        pending_days
        if restored_number == release.number
        else _get_pending_days(release)
    )
    pending_files = materialize(_get_pending_files(release), "pending-files")
    for day in pending_days:
        apply_delivery(
            release,
            Extracts.of_delivery(
                release, pending_files.filter(F.col("extract_date") == day)
            ),
        )
    latest_day = max(
        pending_days[-1].isoformat(), release.notes(APPLIED_FILES).get("through", "")
    )
    release.append(APPLIED_FILES, pending_files)
    release.note(
        APPLIED_FILES,
        through=latest_day,
        release_before=restored_number,
        star=_compute_star_digest(release),
    )
    return True


@job
def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
    load_date: date | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load new CSV files, apply all pending files to the star schema in one release, and return row counts.

    Files are read from `landing`, which defaults to `source`. A file's extract date comes from its path, falling back
    to `load_date`; files with neither sort before all others. If the star schema is incomplete, it is first built
    from `source`. If `schema` is set, the tables are registered in that schema.
    """
    warehouse = Warehouse(spark, target)
    if not is_built(warehouse):
        build_star(warehouse, Extracts.at(spark, source))
    release = warehouse.begin()
    append_files(
        release,
        LandingZone(spark, landing or source, read_load_log(release)).parts(),
        load_date,
    )
    if apply_pending_files(warehouse, release):
        warehouse.publish(release)
    catalog.register_table_views(warehouse, LOAD_ORDER, schema)
    return compute_star_inventory(warehouse.snapshot())
