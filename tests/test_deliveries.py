"""The star schema's contents depend on which files arrived, not how they were batched. All test files are synthetic."""

from datetime import date

import pytest

from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_CONTENTS,
    FACT_CONTENT_CREATION,
    LOAD_ORDER,
    rejects_of,
)
from starwright.plans.build import warehouse_build
from starwright.plans.corrections import inferred_account_members
from starwright.plans.refresh import warehouse_refresh
from starwright.sources.extracts import get_file_extract_dates
from starwright.sources.warehouse import Warehouse
from starwright.streaming.landing import stream_csv_ingest
from tests.made_up import write_extracts, write_files
from tests.support import assert_matches_spec, assert_same_rows
from tests.test_build import (
    ACCOUNTS_HEADER,
    CONTENTS_HEADER,
    PLANS_HEADER,
    SUBSCRIPTION_STARTS_HEADER,
)

MARCH = "2024-03-01 09:00:00"
MORNING = "2025-01-08 09:00:00"
EVENING = "2025-01-08 19:00:00"
NEXT_DAY = "2025-01-09 09:00:00"

FIRST_SITE_FILES = {
    "2025-01-08/a/subscriptions_daily.csv": f"{PLANS_HEADER}1,Sprout,5,{MARCH},{MORNING}\n",
    "2025-01-08/a/accounts_daily.csv": f"{ACCOUNTS_HEADER}1,Ann,ana@example.com,{MARCH},{MORNING}\n",
    "2025-01-08/a/contents_daily.csv": f"{CONTENTS_HEADER}8,1,Rice,,video,{MORNING},{MORNING}\n",
    "2025-01-08/a/accounts_subscription_daily.csv": f"{SUBSCRIPTION_STARTS_HEADER}1,1,2025-01-08\n",
}
SECOND_SITE_FILES = {
    "2025-01-08/b/accounts_daily.csv": f"{ACCOUNTS_HEADER}1,Anna,ana@example.com,{MARCH},{EVENING}\n",
    "2025-01-08/b/contents_daily.csv": f"{CONTENTS_HEADER}9,1,Stew,,audio,{EVENING},{EVENING}\n7,,,,audio,{MARCH},{EVENING}\n",
    "2025-01-08/b/accounts_subscription_daily.csv": f"{SUBSCRIPTION_STARTS_HEADER}2,1,2025-01-08\n",
}
NEXT_DAY_FILES = {
    "2025-01-09/accounts_daily.csv": f"{ACCOUNTS_HEADER}1,Stale,ana@example.com,{MARCH},{MORNING}\n",
    "2025-01-09/contents_daily.csv": f"{CONTENTS_HEADER}7,1,,,video,{MARCH},{NEXT_DAY}\n8,1,Stale,,,{MORNING},{MARCH}\n",
}
ALL_FILES = FIRST_SITE_FILES | SECOND_SITE_FILES | NEXT_DAY_FILES


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("extracts"),
        subscription_extracts=[(1, "Seed", 5, MARCH, MARCH, "2024-12-31")],
        accounts_historical=[(1, "Ana", "ana@example.com", MARCH, MARCH)],
        contents_historical=[
            (7, 1, "Soup", "", "video", MARCH, MARCH),
            (6, 3, "Tea", "", "video", MARCH, MARCH),
        ],
        accounts_subscription_historical=[(1, 1, "2024-03-01")],
    )


@pytest.fixture(scope="module")
def at_once(spark, source, tmp_path_factory):
    """Return a warehouse with all files loaded in a single refresh."""
    target = str(tmp_path_factory.mktemp("at-once"))
    warehouse_refresh(
        spark,
        source,
        target,
        write_files(tmp_path_factory.mktemp("landing"), ALL_FILES),
    )
    return Warehouse(spark, target)


def assert_same_star_tables(actual, expected):
    for table in filter(expected.has, [*LOAD_ORDER, *map(rejects_of, LOAD_ORDER)]):
        assert_same_rows(actual.read(table), expected.read(table))


def test_refresh_keeps_daily_versions_and_counts_each_creation_once(at_once):
    contents_df = at_once.read(DIM_CONTENTS)
    assert_same_rows(
        contents_df.filter("content_id = 7").select("content_type", "valid_from"),
        [
            ("video", date(1900, 1, 1)),
            ("audio", date(2025, 1, 8)),
            ("video", date(2025, 1, 9)),
        ],
    )
    creations_df = (
        at_once.read(FACT_CONTENT_CREATION)
        .join(contents_df, "content_key")
        .select("title", "date_key")
    )
    assert_same_rows(
        creations_df,
        [("Tea", 20240301), ("Soup", 20240301), ("Rice", 20250108), ("Stew", 20250108)],
    )


def test_stale_updates_are_rejected_with_reason(at_once):
    rejected_contents_df = at_once.read(rejects_of(DIM_CONTENTS)).select(
        "title", "reason"
    )
    assert_same_rows(rejected_contents_df, [("Stale", "older_than_current_version")])
    rejected_accounts_df = at_once.read(rejects_of(DIM_ACCOUNTS)).select(
        "account_name", "reason"
    )
    assert_same_rows(rejected_accounts_df, [("Stale", "not_later_than_current")])


@pytest.mark.parametrize(
    "runs",
    [
        (FIRST_SITE_FILES, SECOND_SITE_FILES, NEXT_DAY_FILES),
        (FIRST_SITE_FILES, NEXT_DAY_FILES, SECOND_SITE_FILES),
    ],
    ids=["in_turn", "late"],
)
def test_incremental_refreshes_match_single_refresh_and_update_catalog(
    spark, source, at_once, tmp_path, warehouse, runs
):
    target = warehouse.root.uri
    warehouse_build(spark, source, target, schema="followed")
    for files in runs:
        warehouse_refresh(
            spark, source, target, write_files(tmp_path / "landing", files)
        )
    assert_same_star_tables(warehouse, at_once)
    for table in LOAD_ORDER:
        assert_same_rows(spark.table(f"followed.{table.name}"), at_once.read(table))


def test_streamed_files_are_applied_and_reapplied_after_rebuild(
    spark, source, at_once, tmp_path, warehouse, target
):
    landing_dir = write_files(tmp_path / "landing", ALL_FILES)
    stream_csv_ingest(spark, landing_dir, target)
    warehouse_refresh(spark, source, target, landing_dir)
    assert_same_star_tables(warehouse, at_once)

    warehouse_build(spark, source, target)
    for table in set(LOAD_ORDER) - {DIM_CALENDAR}:
        assert_matches_spec(warehouse.read(table), source, f"{table.name}_load")
    warehouse_refresh(spark, source, target, landing_dir)
    assert_same_star_tables(warehouse, at_once)


def test_late_undated_file_preserves_corrections(
    spark, source, tmp_path, warehouse, target
):
    warehouse_refresh(
        spark, source, target, write_files(tmp_path / "landing", FIRST_SITE_FILES)
    )
    inferred_account_members(spark, source, target)
    landing_dir = write_files(
        tmp_path / "landing",
        {"contents_daily.csv": SECOND_SITE_FILES["2025-01-08/b/contents_daily.csv"]},
    )
    warehouse_refresh(spark, source, target, landing_dir, load_date=date(2025, 1, 8))
    assert_same_rows(
        get_file_extract_dates(warehouse.snapshot()).select("extract_date").distinct(),
        [(date(2025, 1, 8),)],
    )
    assert warehouse.read(DIM_ACCOUNTS).filter("account_id = 3").count() == 1
    assert warehouse.read(FACT_CONTENT_CREATION).count() == 4
