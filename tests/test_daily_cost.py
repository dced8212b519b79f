"""Small loads avoid shuffling stored tables, and a build samples each source once. All test data is synthetic."""

from contextlib import contextmanager

import pytest

from starwright.model import FACT_CONTENT_CREATION
from starwright.operators import skew
from starwright.plans import facts
from starwright.plans.build import warehouse_build
from starwright.plans.facts import CONTENT_CREATION, with_valid_date_key
from starwright.plans.refresh import warehouse_refresh
from starwright.plans.summaries import account_milestones
from starwright.session import session_settings
from starwright.streaming.accounts import stream_account_history
from starwright.streaming.subscriptions import stream_quota_alerts
from tests.made_up import write_files, write_multi_file_extracts
from tests.support import assert_matches_spec, get_physical_plan, get_shuffle_bytes
from tests.test_build import (
    ACCOUNTS_HEADER,
    CONTENTS_HEADER,
    SUBSCRIPTION_STARTS_HEADER,
)

TODAY = "2025-01-08 09:00:00"


@contextmanager
def shuffling_little(spark, monkeypatch):
    """Treat data over a few KB as large and assert that the block shuffles less than any stored table's keys."""
    monkeypatch.setattr(skew, "_MIN_FILTERED_BYTES", 0)
    bytes_before = get_shuffle_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield
    assert get_shuffle_bytes(spark) - bytes_before < 50_000


def test_small_delivery_does_not_shuffle_stored_tables(
    spark, large_sample, tmp_path, warehouse, target, monkeypatch
):
    warehouse_build(spark, large_sample, target)
    files = {
        "2025-01-08/accounts_daily.csv": f"{ACCOUNTS_HEADER}77,Ana,ana@example.com,{TODAY},{TODAY}\n",
        "2025-01-08/contents_daily.csv": f"{CONTENTS_HEADER}-1,77,Soup,,video,{TODAY},{TODAY}\n",
        "2025-01-08/accounts_subscription_daily.csv": f"{SUBSCRIPTION_STARTS_HEADER}77,2,2025-01-08\n",
    }
    with shuffling_little(spark, monkeypatch):
        warehouse_refresh(
            spark, large_sample, target, write_files(tmp_path / "landing", files)
        )

    snapshot = warehouse.snapshot()
    event_df = spark.sql(
        "SELECT -2L AS content_id, 77L AS account_id, DATE '2025-01-08' day"
    )
    missing_df = CONTENT_CREATION.lacking(
        with_valid_date_key(event_df), snapshot.read(FACT_CONTENT_CREATION), snapshot
    )
    assert "EqualTo(date_key,20250108)" in get_physical_plan(missing_df)


@pytest.mark.parametrize(
    "run", [account_milestones, stream_account_history, stream_quota_alerts]
)
def test_small_batch_does_not_shuffle_history(
    spark, large_sample, tmp_path, target, monkeypatch, run
):
    run(
        spark,
        write_multi_file_extracts(
            tmp_path / "source", large_sample, {"first": slice(0, 1)}
        ),
        target,
    )
    source = write_multi_file_extracts(
        tmp_path / "source", large_sample, {"second": slice(1, 2)}
    )
    with shuffling_little(spark, monkeypatch):
        run(spark, source, target)


def test_build_samples_hot_keys_once_per_source(
    spark, tangled, as_if_large, monkeypatch
):
    original_scan = skew.HotKeySampler._scan
    calls = []
    monkeypatch.setattr(
        skew.HotKeySampler,
        "_scan",
        lambda sampler: calls.append(sampler) or original_scan(sampler),
    )
    warehouse_build(spark, tangled)
    assert len(calls) == 2


def test_build_shares_key_lookup_between_subscription_facts(
    spark, tangled, warehouse, target, monkeypatch
):
    original_lookup, calls = facts.with_member_key, []
    monkeypatch.setattr(
        facts,
        "with_member_key",
        lambda *args: calls.append(args) or original_lookup(*args),
    )
    warehouse_build(spark, tangled, target)
    assert len(calls) == 1
    for load in (facts.SUBSCRIPTION_SNAPSHOT, facts.SUBSCRIPTION_FIRST_SEEN):
        assert_matches_spec(
            warehouse.read(load.table), tangled, f"{load.table.name}_load"
        )
