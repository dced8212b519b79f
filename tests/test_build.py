"""Tests for building, resuming and refreshing the full star schema. Names and addresses are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CALENDAR,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
    LOAD_ORDER,
    rejects_of,
)
from starwright.plans.build import (
    BuildFailed,
    build_star,
    warehouse_build,
    warehouse_catalog,
)
from starwright.plans.drills import DrillStop, FaultInjectingWarehouse
from starwright.plans.landing import csv_folder_load
from starwright.plans.refresh import warehouse_refresh
from starwright.quality.dimensions import check_account_versions
from starwright.quality.facts import check_star_constraints, check_star_foreign_keys
from starwright.reports.creations import content_type_category_cube
from starwright.sources.extracts import Extracts
from starwright.sources.warehouse import Warehouse
from tests.made_up import write_files
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    run_sql,
    run_spec_query,
    to_tuples,
)


def assert_star_schema_matches_spec(warehouse, source):
    for table in LOAD_ORDER:
        if table is not DIM_CALENDAR:
            assert_matches_spec(warehouse.read(table), source, f"{table.name}_load")


@pytest.fixture(scope="module")
def built(spark, tangled, tmp_path_factory):
    """Return a warehouse built twice from the same extracts."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    for _ in range(2):
        assert {
            outcome.status
            for outcome in build_star(warehouse, Extracts.at(spark, tangled))
        } == {"published"}
    return warehouse


def test_rebuilt_tables_match_spec(built, tangled):
    assert_star_schema_matches_spec(built, tangled)
    assert all(
        column.metadata["comment"]
        for table in LOAD_ORDER
        for column in built.read(table).schema
    )


def test_rejected_rows_are_stored_with_their_reason(built, tangled):
    def count_rejects(table):
        assert built.read(rejects_of(table)).filter("reason IS NULL").isEmpty()
        return built.read(rejects_of(table)).count()

    accounts = run_spec_query(tangled, "account_rows").drop_columns("extract_date")
    assert (
        count_rejects(DIM_ACCOUNTS)
        == sum(None in row for row in to_tuples(accounts))
        > 0
    )
    row_statuses = run_spec_query(tangled, "creation_sources")["fate"].to_pylist()
    assert count_rejects(FACT_CONTENT_CREATION) == row_statuses.count("bad_date") > 0
    contents = run_sql(
        tangled,
        "SELECT title, content_type, created_at, updated_at FROM contents_historical",
    )
    new_versions = [
        (change["title"], change["content_type"], change["updated_at"])
        for change in run_spec_query(tangled, "content_change_set").to_pylist()
        if change["change_flag"] == "I" or change["scd_type"] == "2"
    ]
    assert count_rejects(DIM_CONTENTS) == sum(
        None in row for row in to_tuples(contents) + new_versions
    )


@pytest.mark.parametrize(
    "report", [content_type_category_cube, check_star_foreign_keys]
)
def test_reports_read_published_star_schema(spark, built, tangled, report):
    assert_matches_spec(
        report(spark, tangled, built.root.uri), tangled, report.__name__
    )


def test_report_raises_on_unbuilt_target(spark, tangled, target):
    with pytest.raises(LookupError):
        content_type_category_cube(spark, tangled, target)


def test_constraint_audit_detects_each_violation_type(
    spark, built, tangled, warehouse, target
):
    assert check_star_constraints(spark, tangled).filter("violations > 0").isEmpty()
    tables = {table: built.read(table) for table in LOAD_ORDER}
    na_member_df = tables[DIM_ACCOUNTS].filter("account_key = 'NA'")
    invalid_df = na_member_df.selectExpr(
        "* EXCEPT (email, valid_to)", "NULL AS email", "DATE '2024-01-01' AS valid_to"
    )
    tables[DIM_ACCOUNTS] = tables[DIM_ACCOUNTS].unionByName(invalid_df)
    orphan_df = spark.sql("SELECT 'x', 'NA', 19990101")
    tables[FACT_SUBSCRIPTION_SNAPSHOT] = tables[FACT_SUBSCRIPTION_SNAPSHOT].union(
        orphan_df
    )
    with warehouse.release() as release:
        release.replace_all(tables)
    account_checks = (
        "duplicate_key",
        "missing_value",
        "current_but_ended",
        "overlapping_versions",
    )
    assert_same_rows(
        check_star_constraints(spark, tangled, target).filter("violations > 0"),
        [("dim_accounts", check, 1) for check in account_checks]
        + [
            ("fact_subscription_snapshot", check, 1)
            for check in ("orphan_account_key", "orphan_date_key")
        ],
    )


def test_audits_report_missing_table_and_corrupt_content_key(
    spark, built, tangled, warehouse, target
):
    referenced_key = (
        built.read(FACT_CONTENT_CREATION)
        .filter("content_key <> 'NA'")
        .first()
        .content_key
    )
    tables = {table: built.read(table) for table in LOAD_ORDER[:-1]}
    tables[DIM_CONTENTS] = tables[DIM_CONTENTS].replace(
        referenced_key, "damaged", "content_key"
    )
    with warehouse.release() as release:
        release.replace_all(tables)
    assert_same_rows(
        check_star_constraints(spark, tangled, target).filter("violations > 0"),
        [
            ("fact_content_creation", "orphan_content_key", 1),
            ("fact_subscription_first_seen", "missing_table", 1),
        ],
    )
    with pytest.raises(
        LookupError, match="fact_subscription_first_seen is not published"
    ):
        check_star_foreign_keys(spark, tangled, target)
    warehouse.store(LOAD_ORDER[-1], built.read(LOAD_ORDER[-1]))
    orphans_df = check_star_foreign_keys(spark, tangled, target).filter(
        "state = 'final' AND orphan_keys > 0"
    )
    assert_same_rows(
        orphans_df.select("column_name", "orphan_keys"), [("content_key", 1)]
    )


def test_audit_lists_invalid_versions_in_stored_account_dimension(
    spark, built, tangled, warehouse, target
):
    versions_df = built.read(DIM_ACCOUNTS).filter(
        "account_key <> 'NA' AND is_current AND valid_from = '1900-01-01'"
    )
    account_df = versions_df.filter(f"account_id = {versions_df.first().account_id}")
    expired_df = account_df.selectExpr(
        "'other' AS account_key",
        "* EXCEPT (account_key, valid_to)",
        "valid_from AS valid_to",
    )
    warehouse.store(DIM_ACCOUNTS, versions_df.union(account_df).unionByName(expired_df))
    violations_df = (
        check_account_versions(spark, tangled, target).groupBy("violation").count()
    )
    assert_same_rows(
        violations_df, [("overlap", 3), ("duplicate_key", 2), ("current_not_open", 1)]
    )


def test_data_dictionary_describes_published_tables(spark, built, tangled):
    dictionary_df = warehouse_catalog(
        spark, tangled, built.root.uri, schema="dictionary"
    )
    expected = []
    for table in LOAD_ORDER:
        rows = built.read(table).toArrow()
        for position, column in enumerate(table.fields, start=1):
            column_info = (column.dataType.simpleString(), column.metadata["comment"])
            expected.append(
                (
                    table.name,
                    column.name,
                    position,
                    *column_info,
                    len(rows),
                    rows[column.name].null_count,
                )
            )
    assert len(expected) == 44
    assert_same_rows(dictionary_df, expected)


def test_resumed_build_rebuilds_facts_that_depend_on_changed_dimension(
    spark, tangled, warehouse, target
):
    with pytest.raises(DrillStop):
        build_star(
            FaultInjectingWarehouse(spark, target, before=FACT_SUBSCRIPTION_FIRST_SEEN),
            Extracts.at(spark, tangled),
        )
    warehouse.store(
        DIM_SUBSCRIPTIONS,
        warehouse.read(DIM_SUBSCRIPTIONS).filter("subscription_id <> 1"),
    )
    rebuilt = [
        outcome.table
        for outcome in build_star(warehouse, Extracts.at(spark, tangled))
        if outcome.status == "published"
    ]
    assert rebuilt == [
        "dim_subscriptions",
        "fact_subscription_snapshot",
        "fact_subscription_first_seen",
    ]


def test_build_resumes_from_point_of_failure(spark, tangled, warehouse, target):
    for failing_table in (
        DIM_ACCOUNTS,
        FACT_CONTENT_CREATION,
        FACT_SUBSCRIPTION_FIRST_SEEN,
    ):
        published_tables = dict(warehouse.snapshot().tables)
        with pytest.raises(DrillStop):
            build_star(
                FaultInjectingWarehouse(spark, target, before=failing_table),
                Extracts.at(spark, tangled),
            )
        assert (
            tuple(filter(warehouse.has, LOAD_ORDER))
            == LOAD_ORDER[: LOAD_ORDER.index(failing_table)]
        )
        assert published_tables.items() <= warehouse.snapshot().tables.items()
    outcomes = build_star(warehouse, Extracts.at(spark, tangled))
    assert [outcome.status for outcome in outcomes] == ["skipped"] * 6 + ["published"]
    assert_star_schema_matches_spec(warehouse, tangled)


def test_failure_blocks_only_dependent_facts_and_new_extracts_rebuild_all(
    spark, extracts_of, empty, warehouse, target
):
    # These two plans concatenate to the same string without a separator, so their surrogate keys collide.
    colliding_plans = [
        (key, name, 5, "2020-01-01", "2020-01-01", "2024-12-31")
        for key, name in ((1, "1x"), (11, "x"))
    ]
    with pytest.raises(BuildFailed, match="duplicate_key") as exc_info:
        warehouse_build(
            spark, extracts_of(subscription_extracts=colliding_plans), target
        )
    statuses = [
        "failed",
        "published",
        "published",
        "published",
        "published",
        "blocked",
        "blocked",
    ]
    assert [outcome.status for outcome in exc_info.value.outcomes] == statuses
    assert [warehouse.has(table) for table in LOAD_ORDER] == [
        status == "published" for status in statuses
    ]
    (report_path,) = Path(target).glob("build_reports/*.json")
    assert [
        entry["status"] for entry in json.loads(report_path.read_text())
    ] == statuses
    assert {
        outcome.status for outcome in build_star(warehouse, Extracts.at(spark, empty))
    } == {"published"}


PLANS_HEADER = (
    "subscription_id,subscription_name,max_contents_per_month,created_at,updated_at\n"
)
ACCOUNTS_HEADER = "account_id,account_name,email,created_at,updated_at\n"
CONTENTS_HEADER = (
    "content_id,account_id,title,description,content_type,created_at,updated_at\n"
)
ATTRIBUTES_HEADER = "content_id,attribute_name,string_value,decimal_value,created_at\n"
SUBSCRIPTION_STARTS_HEADER = "account_id,subscription_id,start_date\n"
MARCH = "2024-03-01 09:00:00"
FIRST = "2025-01-01 09:00:00"
SECOND = "2025-01-02 09:00:00"


def test_builds_star_schema_from_csv_and_refreshes_with_next_delivery(
    spark, tmp_path, warehouse, target
):
    initial_files = {
        "subscriptions_historical.csv": f"\ufeff{PLANS_HEADER}1,Seed,5,{MARCH},{MARCH}\n2,Tree,50,{MARCH},{MARCH}\n",
        "subscriptions_daily.csv": f"{PLANS_HEADER}1,Seed,3,{MARCH},{FIRST}\n",
        "accounts_historical.csv": f"{ACCOUNTS_HEADER}1,Ana,ana@example.com,{MARCH},{MARCH}\n",
        "contents_historical.csv": f"{CONTENTS_HEADER}7,1,Soup,,video,{MARCH},{MARCH}\n8,1,Rice,,video,{MARCH},{MARCH}\n",
        "content_attributes_historical.csv": f"{ATTRIBUTES_HEADER}7,Duración,,9,{MARCH}\n8,Duración,,9,{MARCH}\n",
        "content_attributes_daily.csv": f"{ATTRIBUTES_HEADER}7,Duración,,10.5,{FIRST}\n8,Duración,,20,{FIRST}\n",
        "accounts_subscription_historical.csv": f"{SUBSCRIPTION_STARTS_HEADER}1,1,2024-03-01\n",
    }
    csv_folder_load(spark, write_files(tmp_path / "opening", initial_files), target)
    assert [
        row.row_count for row in warehouse_build(spark, target, target).collect()
    ] == [3, 2, 5, 7670, 2, 1, 1]

    incremental_files = {
        "2025-01-02/subscriptions_daily.csv": f"{PLANS_HEADER}1,Sprout,3,{MARCH},{SECOND}\n",
        "2025-01-02/a/accounts_daily.csv": f"{ACCOUNTS_HEADER}1,Anna,ana@example.com,{MARCH},{SECOND}\n",
        "2025-01-02/b/accounts_daily.csv": f"{ACCOUNTS_HEADER}1,Ann,ana@example.com,{MARCH},{FIRST}\n2,,,,\n",
        "2025-01-02/contents_daily.csv": f"{CONTENTS_HEADER}9,1,Stew,,audio,{SECOND},{SECOND}\n",
        "2025-01-02/content_attributes_daily.csv": f"{ATTRIBUTES_HEADER}7,Duración,,10.5,{SECOND}\n8,Duración,,30,{MARCH}\n",
        "2025-01-02/accounts_subscription_daily.csv": f"{SUBSCRIPTION_STARTS_HEADER}1,2,2025-01-02\n",
    }
    landing_path = write_files(tmp_path / "landing", incremental_files)
    for _ in range(2):
        counts_df = warehouse_refresh(spark, target, target, landing_path)
        assert [row.row_count for row in counts_df.collect()] == [
            3,
            3,
            7,
            7670,
            3,
            2,
            2,
        ]
    assert (
        check_star_constraints(spark, target, target).filter("violations > 0").isEmpty()
    )
    starts_df = warehouse.read(FACT_SUBSCRIPTION_FIRST_SEEN).join(
        warehouse.read(DIM_ACCOUNTS), "account_key"
    )
    enriched_df = starts_df.join(warehouse.read(DIM_SUBSCRIPTIONS), "subscription_key")
    assert_same_rows(
        enriched_df.select("account_name", "valid_to", "subscription_name", "date_key"),
        [
            ("Ana", date(2025, 1, 1), "Sprout", 20240301),
            ("Anna", date(9999, 12, 31), "Tree", 20250102),
        ],
    )
    rejected_contents_df = warehouse.read(rejects_of(DIM_CONTENTS)).select(
        "content_id", "reason"
    )
    assert_same_rows(rejected_contents_df, [(8, "before_current_version")])
    rejected_accounts_df = warehouse.read(rejects_of(DIM_ACCOUNTS)).select(
        "account_id", "reason"
    )
    assert_same_rows(rejected_accounts_df, [(2, "missing_account_name")])
