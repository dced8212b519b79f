"""Test exactly-once processing in streaming jobs under out-of-order arrival and failures."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starwright.jobs import all_jobs
from starwright.session import run_in_parallel
from starwright.sources.warehouse import Warehouse
from starwright.specifications import has_specification
from starwright.streaming.contents import (
    stream_content_fact,
    stream_hourly_content_activity,
)
from starwright.streaming.subscriptions import (
    QUOTA_ALERTS,
    stream_plan_subscribers,
    stream_quota_alerts,
)
from tests.made_up import write_extracts_through_date, write_multi_file_extracts
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    run_spec_query,
    to_tuples,
)

STREAMS = {
    name: job
    for name, job in all_jobs().items()
    if name.startswith("stream_") and has_specification(name)
}
THREE_FILE_SLICES = {f"third-{start}": slice(start, None, 3) for start in range(3)}

# Rows, including duplicates, are split across files regardless of which extract they belong to.
# Each scenario lists one (source folder, new files) pair per run.
ARRIVAL_SCENARIOS = {
    "in_several_files": [("a", THREE_FILE_SLICES)],
    "in_later_files": [
        ("a", {"first": slice(0, None, 2)}),
        ("a", {"second": slice(1, None, 2)}),
    ],
    "in_a_rewritten_file": [
        ("a", {"all": slice(0, None, 2)}),
        ("a", {"all": slice(None)}),
    ],
    "in_another_folder": [
        ("a", {"all": slice(0, None, 2)}),
        ("b", {"all": slice(None)}),
    ],
}


@pytest.fixture(scope="module")
def rejected_creations(spark, tangled, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("at-once"))
    stream_content_fact(spark, tangled, target)
    return Warehouse(spark, target).read("fact_content_creation_streamed_rejects")


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_rows_are_processed_exactly_once_in_each_arrival_scenario(
    spark, tangled, tmp_path, rejected_creations, arrival
):
    for folder, files in ARRIVAL_SCENARIOS[arrival]:
        source = write_multi_file_extracts(tmp_path / folder, tangled, files)
        tasks = (
            partial(job, spark, source, str(tmp_path / name))
            for name, job in STREAMS.items()
        )
        results = run_in_parallel(spark, *tasks)
    for name, result_df in zip(STREAMS, results, strict=True):
        assert_matches_spec(result_df, tangled, name)

    snapshots = {
        name: Warehouse(spark, str(tmp_path / name)).snapshot() for name in STREAMS
    }
    incomplete_count = sum(
        None in row
        for row in to_tuples(
            run_spec_query(tangled, "account_rows").drop_columns("extract_date")
        )
    )
    assert (
        snapshots["stream_account_history"].read("account_history_rejects").count()
        == incomplete_count
    )
    assert (
        snapshots["stream_account_history"].notes("account_history")["batch"]
        >= len(files) - 1
    )
    assert_same_rows(
        snapshots["stream_content_fact"].read("fact_content_creation_streamed_rejects"),
        rejected_creations,
    )
    alerts_df = snapshots["stream_quota_alerts"].read(QUOTA_ALERTS)
    assert alerts_df.count() == run_spec_query(tangled, "stream_quota_alerts").num_rows


@pytest.mark.parametrize(
    "stream",
    [stream_hourly_content_activity, stream_plan_subscribers, stream_content_fact],
)
def test_batch_is_applied_once_despite_failures_before_and_after_publish(
    spark, tangled, tmp_path, monkeypatch, stream
):
    source = write_multi_file_extracts(tmp_path / "source", tangled, THREE_FILE_SLICES)
    target = str(tmp_path / "target")
    original_publish = Warehouse.publish
    failure_points = ["before", "after"]
    published = []

    def failing_publish(warehouse, release):
        if not any(
            stored_table.notes.get("batch") == 1
            for stored_table in release.changes.values()
        ):
            return original_publish(warehouse, release)
        if failure_points.pop(0) == "after":
            published.append(original_publish(warehouse, release))
        raise OSError("made-up outage")

    monkeypatch.setattr(Warehouse, "publish", failing_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            stream(spark, source, target)
    assert_matches_spec(stream(spark, source, target), tangled, stream.__name__)
    assert len(published) == 1


def test_quota_alerts_are_written_once_across_incremental_runs(
    spark, tangled, tmp_path, warehouse, target
):
    partial_source = write_extracts_through_date(
        tmp_path / "earlier", tangled, through=date(2025, 1, 2)
    )
    for source in (partial_source, tangled, tangled):
        assert_matches_spec(
            stream_quota_alerts(spark, source, target), source, "stream_quota_alerts"
        )
        assert (
            warehouse.read(QUOTA_ALERTS).count()
            == run_spec_query(source, "stream_quota_alerts").num_rows
            > 0
        )


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, empty):
    original_conf = dict(spark.conf.getAll)
    stream_hourly_content_activity(spark, empty)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
