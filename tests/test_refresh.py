"""Refresh the star schema with a realistic delivery and compare each table with a reference implementation."""

from collections import defaultdict

import pytest

from starwright.model import (
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
    LOAD_ORDER,
)
from starwright.plans.build import BuildFailed, warehouse_build
from starwright.plans.refresh import warehouse_refresh
from starwright.sources.extracts import DELIVERED_COLUMNS
from starwright.sources.warehouse import Warehouse
from tests.csv_by_hand import read_packed_files
from tests.merges_by_hand import (
    compute_surrogate_key,
    merge_account_records,
    merge_content_rows,
)
from tests.support import assert_same_rows, run_spec_query, to_tuples


@pytest.fixture(scope="module")
def refreshed(spark, sample, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    warehouse_refresh(spark, sample, warehouse.root.uri)
    return warehouse


@pytest.fixture(scope="module")
def records(sample):
    records_by_table = defaultdict(list)
    for file in read_packed_files(sample):
        records_by_table[file.table] += file.accepted
    return records_by_table


def get_latest_records(records, table):
    columns = DELIVERED_COLUMNS[table]

    def sort_key(row):
        return set(columns) <= set(row), [
            (name in row, row.get(name)) for name in ("updated_at", *columns)
        ]

    return {row[columns[0]]: row for row in sorted(records[table], key=sort_key)}


def assert_table_matches_records(actual_df, expected_rows):
    assert_same_rows(
        actual_df, [[row[name] for name in actual_df.columns] for row in expected_rows]
    )


def build_version_key_lookup(warehouse, dimension):
    versions = defaultdict(list)
    for surrogate_key, natural_key, *_, valid_from, valid_to, _ in to_tuples(
        warehouse.read(dimension)
    ):
        versions[natural_key].append((valid_from, valid_to, surrogate_key))
    return lambda natural_key, day: next(
        (key for start, end, key in versions[natural_key] if start <= day <= end), "NA"
    )


def test_refresh_publishes_delivery_as_single_release(refreshed):
    assert refreshed.snapshot().number == len(LOAD_ORDER) + 1


def test_dim_subscriptions_matches_reference(refreshed, sample, records):
    plans = {
        row["subscription_id"]: row
        for row in run_spec_query(sample, "dim_subscriptions_load").to_pylist()
    }
    for plan_id, row in get_latest_records(records, "subscriptions_daily").items():
        if any(
            plans.get(plan_id, {}).get(name) != value
            for name, value in row.items()
            if name != "created_at"
        ):
            plans[plan_id] = {
                **row,
                "subscription_key": compute_surrogate_key(
                    *map(row.get, DELIVERED_COLUMNS["subscriptions_daily"])
                ),
            }
    assert_table_matches_records(refreshed.read(DIM_SUBSCRIPTIONS), plans.values())


def test_dim_accounts_matches_reference(refreshed, sample, records):
    versions = run_spec_query(sample, "dim_accounts_load").to_pylist()
    merge_account_records(versions, records["accounts_daily"])
    assert_table_matches_records(refreshed.read(DIM_ACCOUNTS), versions)


def test_dim_contents_matches_reference(refreshed, sample, records):
    versions = defaultdict(list)
    attributes = defaultdict(list)
    for row in (
        run_spec_query(sample, "dim_contents_load").sort_by("is_current").to_pylist()
    ):
        versions[row["content_id"]].append(row)
    for row in records["content_attributes_daily"]:
        attributes[row["content_id"]].append(row)
    contents = get_latest_records(records, "contents_daily")
    for content_id in {*contents, *attributes}:
        merge_content_rows(
            versions[content_id],
            content_id,
            contents.get(content_id, {}),
            attributes[content_id],
            only_newer=True,
        )
    assert_table_matches_records(
        refreshed.read(DIM_CONTENTS).drop("content_key"),
        [row for history in versions.values() for row in history],
    )


def test_fact_content_creation_matches_reference(refreshed, sample, records):
    lookup_content_key, lookup_account_key = (
        build_version_key_lookup(refreshed, dimension)
        for dimension in (DIM_CONTENTS, DIM_ACCOUNTS)
    )
    expected_facts = set(
        to_tuples(run_spec_query(sample, "fact_content_creation_load"))
    )
    content_id_by_key = dict(
        to_tuples(refreshed.read(DIM_CONTENTS).select("content_key", "content_id"))
    )
    existing_keys = {
        (content_id_by_key[key], date_key) for key, _, date_key in expected_facts
    }
    for row in get_latest_records(records, "contents_daily").values():
        if "created_at" in row and 2010 <= row["created_at"].year <= 2030:
            day, date_key = row["created_at"].date(), int(f"{row['created_at']:%Y%m%d}")
            if (row["content_id"], date_key) not in existing_keys:
                expected_facts.add(
                    (
                        lookup_content_key(row["content_id"], day),
                        lookup_account_key(row.get("account_id"), day),
                        date_key,
                    )
                )
    assert_same_rows(refreshed.read(FACT_CONTENT_CREATION), expected_facts)


@pytest.mark.parametrize(
    "fact",
    [FACT_SUBSCRIPTION_SNAPSHOT, FACT_SUBSCRIPTION_FIRST_SEEN],
    ids=lambda fact: fact.name,
)
def test_subscription_facts_match_reference(refreshed, sample, records, fact):
    lookup_account_key = build_version_key_lookup(refreshed, DIM_ACCOUNTS)
    plan_id_by_old_key = {
        key: plan_id
        for key, plan_id, *_ in to_tuples(
            run_spec_query(sample, "dim_subscriptions_load")
        )
    }
    current_key_by_plan_id = defaultdict(
        lambda: "NA",
        {
            plan_id: key
            for key, plan_id, *_ in to_tuples(refreshed.read(DIM_SUBSCRIPTIONS))
        },
    )
    existing_facts = to_tuples(run_spec_query(sample, f"{fact.name}_load"))
    expected_facts = {
        (account_key, current_key_by_plan_id[plan_id_by_old_key[plan_key]], date_key)
        for account_key, plan_key, date_key in existing_facts
    }
    existing_account_keys = {account_key for account_key, *_ in existing_facts} - {"NA"}
    for row in records["accounts_subscription_daily"]:
        if "start_date" in row and 2010 <= row["start_date"].year <= 2030:
            account_key, date_key = lookup_account_key(
                row["account_id"], row["start_date"]
            ), int(f"{row['start_date']:%Y%m%d}")
            if (
                fact is FACT_SUBSCRIPTION_SNAPSHOT
                or account_key not in existing_account_keys
            ):
                expected_facts.add(
                    (
                        account_key,
                        current_key_by_plan_id[row.get("subscription_id")],
                        date_key,
                    )
                )
    assert len(expected_facts) > len(existing_facts)
    assert_same_rows(refreshed.read(fact), expected_facts)


def test_build_fails_when_source_contains_only_deliveries(spark, refreshed, target):
    with pytest.raises(BuildFailed, match="base_accounts_historical is not published"):
        warehouse_build(spark, refreshed.root.uri, target)
