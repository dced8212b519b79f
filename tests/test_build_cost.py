"""Tests that a build computes the initial contents load once and stores tables compactly. All rows are synthetic."""

from pathlib import Path

from starwright.model import DIM_CONTENTS, rejects_of
from starwright.plans import contents
from starwright.plans.build import warehouse_build
from starwright.sources.extracts import Extracts
from tests.support import assert_same_rows


def test_finds_rejected_changes_without_recomputing_initial_load(
    spark, tangled, warehouse, target, monkeypatch
):
    original_fn, calls = contents.first_contents, []
    monkeypatch.setattr(
        contents,
        "first_contents",
        lambda extracts: calls.append(extracts) or original_fn(extracts),
    )
    warehouse_build(spark, tangled, target)
    assert len(calls) == 1
    extracts = Extracts.at(spark, tangled)
    changes_df = contents.classify_contents(
        contents.get_daily_content_delta(extracts), original_fn(extracts)
    )
    columns = (
        "content_id",
        *contents.TEXT_COLUMNS,
        *contents.TRACKED_ATTRIBUTES,
        "updated_at",
        "reason",
    )
    rejected_df = (
        warehouse.read(rejects_of(DIM_CONTENTS))
        .filter("load = 'daily'")
        .select(*columns)
    )
    assert not rejected_df.isEmpty()
    assert_same_rows(
        rejected_df, changes_df.filter("reason IS NOT NULL").select(*columns)
    )


def test_stored_hash_keys_are_compressed(spark, warehouse, target):
    warehouse.store("keys", spark.range(20_000).selectExpr("md5(string(id)) AS key"))
    assert (
        sum(path.stat().st_size for path in Path(target).rglob("*.parquet"))
        < 24 * 20_000
    )
