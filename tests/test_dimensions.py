"""Tests for dimension loads and extract replay. All names and email addresses are synthetic."""

from collections import defaultdict
from datetime import date

import pytest

from starwright.model import DIM_ACCOUNTS, rejects_of
from starwright.operators.constraints import ConstraintViolation
from starwright.plans import catch_up
from starwright.plans.accounts import (
    get_account_delta,
    dim_accounts_load,
    merge_accounts,
)
from starwright.plans.catch_up import (
    CONTENT_VERSIONS,
    dim_accounts_replay,
    dim_contents_replay,
)
from starwright.plans.contents import (
    content_change_set,
    content_change_set_null_safe,
    dim_contents_load,
)
from starwright.plans.subscriptions import dim_subscriptions_load
from starwright.sources.extracts import Extracts
from tests.merges_by_hand import compute_surrogate_key, merge_content_rows
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    source_rows,
    run_spec_query,
    to_tuples,
)

THEN = "2024-03-09 07:05:00.120"
NOW = "2025-01-02 08:00:00"
TODAY = "2025-01-02"


@pytest.mark.parametrize(
    "load", [dim_subscriptions_load, dim_accounts_load, dim_contents_load]
)
def test_dimension_load_is_idempotent(spark, tangled, target, load):
    load(spark, tangled, target)
    assert_matches_spec(load(spark, tangled, target), tangled, load.__name__)


def test_overwritten_plan_gets_new_key_unless_only_created_at_differs(
    spark, extracts_of
):
    plan_rows = [
        (1, "Seed", 5, THEN, THEN, "2024-12-31"),
        (1, "Seed", 3, THEN, THEN, TODAY),
        (2, "Tree", 9, THEN, THEN, "2024-12-31"),
        (2, "Tree", 9, NOW, THEN, TODAY),
    ]
    timestamp_suffix = "2024-03-09 07:05:00.12" * 2
    assert_same_rows(
        dim_subscriptions_load(
            spark, extracts_of(subscription_extracts=plan_rows)
        ).select("subscription_key"),
        [
            (compute_surrogate_key(f"1Seed3{timestamp_suffix}"),),
            (compute_surrogate_key(f"2Tree9{timestamp_suffix}"),),
            ("NA",),
        ],
    )


def test_only_null_safe_change_set_detects_filled_nulls_and_masked_decreases(
    spark, extracts_of
):
    source = extracts_of(
        contents_historical=[
            (content_id, 1, "Soup", None, "video", THEN, THEN)
            for content_id in (1, 2, 3)
        ],
        content_attributes_historical=[
            (content_id, "Duración", None, "20", THEN) for content_id in (2, 3)
        ],
        content_attributes_daily=[
            (1, "Categoría", "Food", None, NOW, TODAY),
            (2, "Duración", None, "10", NOW, TODAY),
            (2, "Idioma", "es", None, NOW, TODAY),
            (3, "Duración", None, "10", NOW, TODAY),
        ],
    )
    columns = ("content_id", "duration", "change_flag")
    assert_same_rows(
        content_change_set(spark, source).select(*columns),
        [(1, None, "S"), (2, 20, "S"), (3, 10, "U")],
    )
    null_safe_df = content_change_set_null_safe(spark, source).select(*columns)
    assert_same_rows(null_safe_df, [(1, None, "U"), (2, 10, "U"), (3, 10, "U")])
    inserted_df = (
        dim_contents_load(spark, source)
        .filter("created_at IS NULL")
        .select("content_key", "valid_from")
    )
    assert_same_rows(
        inserted_df, [(compute_surrogate_key("3SoupNAvideoNA10.00"), date(2025, 1, 2))]
    )


def test_merge_with_overlapping_versions_is_not_published(
    spark, extracts_of, warehouse, target
):
    def make_account_row(name, updated_at):
        return 1, name, "ana@example.com", THEN, updated_at, TODAY

    source = extracts_of(
        accounts_historical=[make_account_row("Ana", THEN)],
        accounts_daily=[make_account_row("Anna", NOW)],
    )
    rows_before = to_tuples(dim_accounts_load(spark, source, target))
    backdated_df = Extracts.at(
        spark, extracts_of(accounts_daily=[make_account_row("Ann", "2024-06-01")])
    )["accounts_daily"]
    with pytest.raises(
        ConstraintViolation, match="overlapping_versions"
    ), warehouse.release() as release:
        merge_accounts(release, get_account_delta(backdated_df))
    assert_same_rows(warehouse.read(DIM_ACCOUNTS), rows_before)


def test_account_replay_resumes_without_reapplying_extracts(
    spark, tangled, warehouse, target, monkeypatch
):
    monkeypatch.setattr(catch_up, "EXTRACTS_PER_RELEASE", 3)
    dim_accounts_replay(spark, tangled, target, through=date(2025, 1, 2))
    assert warehouse.snapshot().notes(DIM_ACCOUNTS) == {"applied_through": "2025-01-02"}
    assert_matches_spec(
        dim_accounts_replay(spark, tangled, target), tangled, "dim_accounts_replay"
    )
    dim_accounts_replay(spark, tangled, target)
    assert warehouse.snapshot().number == 4
    accounts = to_tuples(
        run_spec_query(tangled, "account_rows").drop_columns("extract_date")
    )
    assert warehouse.read(rejects_of(DIM_ACCOUNTS)).count() == sum(
        None in row for row in accounts
    )


def replay_reference_merges(source):
    initial_rows = (
        row
        for row in run_spec_query(source, "dim_contents_initial").to_pylist()
        if row["content_key"] != "NA"
    )
    versions = defaultdict(
        list, {row["content_id"]: [{**row, "version_no": 1}] for row in initial_rows}
    )
    daily_rows = {
        (row["extract_date"], row["content_id"]): row
        for row in source_rows(source, "contents_daily")
    }
    attributes = defaultdict(list)
    for row in source_rows(source, "content_attributes_daily"):
        attributes[row["extract_date"], row["content_id"]].append(row)
    rejected_keys = [
        (day, content_id)
        for day, content_id in sorted({*daily_rows, *attributes})
        if not merge_content_rows(
            versions[content_id],
            content_id,
            daily_rows.get((day, content_id), {}),
            attributes[day, content_id],
        )
    ]
    columns = CONTENT_VERSIONS.columns[1:]
    return [
        [version[name] for name in columns]
        for history in versions.values()
        for version in history
    ], rejected_keys


@pytest.mark.parametrize(
    ("data", "stops"),
    [
        ("sample", []),
        ("tangled", []),
        ("tangled", [date(2025, 1, 1), date(2025, 1, 5)]),
        ("empty", []),
    ],
)
def test_content_replay_matches_sequential_reference_merges(
    spark, request, warehouse, target, data, stops
):
    source = request.getfixturevalue(data)
    if stops:
        request.getfixturevalue("as_if_large")
    for cutoff_date in [*stops, None]:
        dim_df = dim_contents_replay(spark, source, target, cutoff_date)
    expected_versions, expected_rejects = replay_reference_merges(source)
    assert_same_rows(dim_df.drop("content_key"), expected_versions)
    assert dim_df.selectExpr("count(DISTINCT content_key)").first()[0] == len(
        expected_versions
    )
    if expected_rejects:
        rejects_df = warehouse.read(rejects_of(CONTENT_VERSIONS)).filter(
            "load = 'daily'"
        )
        assert_same_rows(
            rejects_df.select("extract_date", "content_id"), expected_rejects
        )
