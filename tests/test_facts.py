"""Tests for the stored output and idempotency of fact loads, corrections and summaries."""

from datetime import date

import pytest

from starwright.model import (
    DIM_ACCOUNTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
)
from starwright.plans.accounts import get_account_delta, merge_accounts
from starwright.plans.build import build_star
from starwright.plans.corrections import (
    fact_content_late_backfill,
    fact_default_key_repair,
    fact_subscription_rekey,
    inferred_account_members,
)
from starwright.plans.facts import FACT_LOADS
from starwright.plans.summaries import (
    DAILY_PLANS,
    account_milestones,
    monthly_creation_summary_refresh,
    subscription_daily_snapshot,
)
from starwright.quality.facts import fact_load_reconciliation
from starwright.sources.catalog import register_table_view
from starwright.sources.extracts import Extracts
from tests.made_up import write_extracts_through_date
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    run_spec_query,
    to_tuples,
)


def test_daily_load_rerun_appends_no_rows(spark, tangled, warehouse):
    extracts = Extracts.at(spark, tangled)
    build_star(warehouse, extracts)
    release = warehouse.begin()
    assert [
        load.append_daily(release, extracts, release).count()
        for load in FACT_LOADS.values()
    ] == [0, 0, 0]


def test_backfill_inserts_missing_facts_once(spark, tangled, warehouse, target):
    loaded_rows = to_tuples(run_spec_query(tangled, "fact_content_creation_load"))
    late_rows = to_tuples(
        run_spec_query(tangled, "fact_content_late_backfill").select(
            FACT_CONTENT_CREATION.columns
        )
    )
    for _ in range(2):
        fact_content_late_backfill(spark, tangled, target)
        assert_same_rows(
            warehouse.read(FACT_CONTENT_CREATION), {*loaded_rows, *late_rows}
        )
    assert_matches_spec(
        fact_load_reconciliation(spark, tangled, target),
        tangled,
        "fact_load_reconciliation",
    )


def test_default_key_repair_deduplicates_repaired_facts(
    spark, tangled, warehouse, target
):
    loaded_rows = (
        row
        for row in run_spec_query(tangled, "nearest_creation_keys").to_pylist()
        if row["fate"] == "loaded"
    )
    expected = {
        (row["nearest_content_key"], row["nearest_account_key"], row["date_key"])
        for row in loaded_rows
    }
    for _ in range(2):
        fact_default_key_repair(spark, tangled, target)
        assert_same_rows(warehouse.read(FACT_CONTENT_CREATION), expected)


def test_rekey_preserves_referential_integrity_in_every_release(
    spark, tangled, warehouse, target
):
    assert (
        not fact_subscription_rekey(spark, tangled, target)
        .filter("key_changed AND fact_rows > 0")
        .isEmpty()
    )
    assert warehouse.snapshot().number == 2

    def read_validated_starts(snapshot):
        fact_df = snapshot.read(FACT_SUBSCRIPTION_FIRST_SEEN)
        plans_df = snapshot.read(DIM_SUBSCRIPTIONS)
        assert fact_df.join(plans_df, "subscription_key", "left_anti").isEmpty()
        return fact_df.join(plans_df, "subscription_key").select(
            "account_key", "subscription_id", "date_key"
        )

    assert_same_rows(
        read_validated_starts(warehouse.snapshot(2)),
        read_validated_starts(warehouse.snapshot(1)),
    )


def test_inferred_members_are_added_once_and_superseded_by_real_accounts(
    spark, tangled, extracts_of, warehouse, target
):
    for _ in range(2):
        inferred_df = inferred_account_members(spark, tangled, target)
    dim_df = warehouse.read(DIM_ACCOUNTS)
    assert_matches_spec(
        dim_df.join(inferred_df, "account_key", "left_anti"),
        tangled,
        "dim_accounts_load",
    )
    validity_df = dim_df.join(inferred_df, "account_key").select(
        "valid_from", "valid_to", "is_current"
    )
    assert_same_rows(
        validity_df,
        [(date(1900, 1, 1), date(9999, 12, 31), True)] * inferred_df.count(),
    )

    # This late-arriving account is synthetic.
    account_id = inferred_df.first().account_id
    late_source = extracts_of(
        accounts_daily=[
            (
                account_id,
                "Ana",
                "ana@example.com",
                "2025-01-09",
                "2025-01-09",
                "2025-01-09",
            )
        ]
    )
    with warehouse.release() as release:
        merge_accounts(
            release,
            get_account_delta(Extracts.at(spark, late_source)["accounts_daily"]),
            skip_stale=True,
        )
    versions_df = (
        warehouse.read(DIM_ACCOUNTS)
        .filter(f"account_id = {account_id}")
        .select("account_name", "is_current")
    )
    assert_same_rows(versions_df, [("No Aplica", False), ("Ana", True)])


@pytest.mark.parametrize(
    "refresh", [monthly_creation_summary_refresh, account_milestones]
)
def test_summary_refresh_applies_new_extracts_and_skips_processed_ones(
    spark, tangled, tmp_path, target, refresh
):
    refresh(
        spark,
        write_extracts_through_date(
            tmp_path / "earlier", tangled, through=date(2025, 1, 3)
        ),
        target,
    )
    for _ in range(2):
        assert_matches_spec(refresh(spark, tangled, target), tangled, refresh.__name__)


def test_snapshot_rerun_overwrites_only_requested_dates(
    spark, tangled, empty, warehouse, target
):
    subscription_daily_snapshot(spark, tangled, target, last_day=date(2025, 1, 4))
    register_table_view(warehouse, "snapshots", DAILY_PLANS)
    assert_same_rows(
        spark.table(f"snapshots.{DAILY_PLANS.name}"), warehouse.read(DAILY_PLANS)
    )
    full_df = subscription_daily_snapshot(
        spark, tangled, target, first_day=date(2025, 1, 3)
    )
    assert_matches_spec(full_df, tangled, "subscription_daily_snapshot")
    remaining_df = subscription_daily_snapshot(
        spark, empty, target, date(2025, 1, 1), date(2025, 1, 6)
    )
    assert_same_rows(remaining_df, full_df.filter("date_key IN (20241231, 20250107)"))
