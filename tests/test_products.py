"""Tests for merging, repairing and compacting the product dimension."""

from datetime import date

import pytest

from starwright.model import DIM_PRODUCTS, PRODUCT_HISTORY
from starwright.operators.constraints import history_checks, enforce_checks
from starwright.plans.products import (
    dim_products_as_of,
    dim_products_compact,
    dim_products_merge,
    dim_products_repair,
)
from starwright.quality.dimensions import check_one_current_version, check_validity_gaps
from tests.made_up import OPEN_END_DATE
from tests.support import assert_matches_spec, assert_same_rows, source_rows, to_tuples


@pytest.mark.parametrize(
    "fixtures",
    [["sample"], ["tangled"], ["tangled", "as_if_large"], ["empty"]],
    ids="-".join,
)
def test_merge_is_idempotent_with_stable_unique_keys(spark, request, target, fixtures):
    source, *_ = map(request.getfixturevalue, fixtures)
    merged_df = dim_products_merge(spark, source, target)
    assert_matches_spec(merged_df.drop("product_key"), source, "merged_products")
    assert merged_df.filter("product_key <> previous_key").isEmpty()
    assert merged_df.selectExpr("count(DISTINCT product_key) = count(*)").first()[0]
    assert_same_rows(
        dim_products_merge(spark, source, target).drop("previous_key"),
        merged_df.drop("previous_key"),
    )


def test_merge_accepts_custom_effective_date_and_schemas(spark, extracts_of, target):
    source = extracts_of(
        stg_products=[(1, "mug", "kitchen")],
        dim_products=[(10, 1, "cup", "home", "2023-01-01", "9999-12-31", "1")],
    )
    dim_products_merge(
        spark,
        source,
        target,
        date(2026, 3, 1),
        staging_schema="inbound",
        warehouse_schema="mart",
    )
    assert_same_rows(spark.table("inbound.stg_products"), [(1, "mug", "kitchen")])
    assert_same_rows(
        spark.table("mart.dim_products"),
        [
            (10, 1, "cup", "home", date(2023, 1, 1), date(2026, 2, 28), "0"),
            (11, 1, "mug", "kitchen", date(2026, 3, 1), OPEN_END_DATE, "1"),
        ],
    )
    for as_of_date, expected_key in ((date(2026, 2, 28), 10), (date(2026, 3, 1), 11)):
        assert (
            dim_products_as_of(spark, source, target, as_of_date).first().product_key
            == expected_key
        )


def test_repair_produces_valid_history_and_is_idempotent(
    spark, tangled, warehouse, target
):
    repaired_df = dim_products_repair(spark, tangled, target)
    assert_same_rows(warehouse.read(DIM_PRODUCTS), repaired_df.drop("repaired"))
    enforce_checks(
        DIM_PRODUCTS, history_checks(PRODUCT_HISTORY, warehouse.read(DIM_PRODUCTS))
    )
    assert check_validity_gaps(spark, tangled, target).isEmpty()
    assert (
        check_one_current_version(spark, tangled, target)
        .filter("current_versions > 1")
        .isEmpty()
    )
    assert dim_products_repair(spark, tangled, target).filter("repaired").isEmpty()


def test_compaction_keeps_last_version_of_each_run_with_earliest_valid_from(
    spark, tangled, warehouse, target
):
    valid_from_by_key = dict(
        to_tuples(
            dim_products_compact(spark, tangled, target).select(
                "surviving_key", "valid_from"
            )
        )
    )
    versions = source_rows(tangled, "dim_products")
    expected = [
        {**row, "valid_from": valid_from_by_key[row["product_key"]]}
        for row in versions
        if row["product_key"] in valid_from_by_key
    ]
    assert len(expected) < len(versions)
    assert_same_rows(warehouse.read(DIM_PRODUCTS), [row.values() for row in expected])


def test_compaction_merges_runs_across_partitions(spark, extracts_of, as_if_large):
    days = [date.fromordinal(738_000 + offset) for offset in range(400)]
    change_offsets = (3, 4, 250, 251, 390)
    versions = [
        (
            key,
            1,
            "",
            str(sum(key >= offset for offset in change_offsets) % 2),
            day,
            day,
            "0",
        )
        for key, day in enumerate(days)
    ]
    source = extracts_of(dim_products=versions)
    assert_matches_spec(
        dim_products_compact(spark, source), source, "dim_products_compact"
    )
