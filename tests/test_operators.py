"""Tests for the general-purpose operators, using synthetic DataFrames."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from starwright.functions.keys import fingerprint
from starwright.operators.calendar import build_calendar
from starwright.operators.components import connected_components
from starwright.operators.rows import number_rows, semi_join, anti_join
from starwright.operators.screening import Screen
from starwright.operators.skew import find_hot_keys, is_broadcastable, join_lookup
from starwright.session import run_in_parallel
from tests.support import assert_same_rows, get_physical_plan, to_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(2000).selectExpr("INT(id div 2) AS key", "id AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_hot_keys_and_nulls_are_spread_across_partitions(spark, skewed, as_if_large):
    assert len(find_hot_keys(skewed, ["key"]).hashes) == 2
    assert find_hot_keys(skewed, ["id"]) is None
    joined_df = join_lookup(
        skewed, spark.range(3000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("value")
    )
    assert max(partition.rows for partition in partition_stats_df.collect()) < 3000 / 4


def test_only_dataframes_within_size_limit_are_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert is_broadcastable(small_df) and not is_broadcastable(large_df)
    for joined_df in (
        join_lookup(large_df, small_df, ["id"]),
        join_lookup(small_df, large_df, ["id"]),
        anti_join(small_df, large_df, ["id"]),
    ):
        assert "BroadcastExchange" in get_physical_plan(joined_df)
    for joined_df in (
        join_lookup(large_df, large_df, ["id"], skewed=False),
        anti_join(large_df, large_df, ["id"]),
    ):
        assert "Broadcast" not in get_physical_plan(joined_df)


def test_small_dataframe_is_filtered_by_keys_of_large_dataframe(spark):
    small_df = spark.range(-2, 2)
    large_df = spark.range(2_000_000).selectExpr("id div 2 AS id")
    assert "SortMergeJoin" not in get_physical_plan(
        anti_join(small_df, large_df, ["id"])
    )
    assert_same_rows(semi_join(small_df, large_df, ["id"]), [(0,), (1,)])
    assert_same_rows(anti_join(small_df, large_df, ["id"]), [(-2,), (-1,)])
    assert_same_rows(
        join_lookup(small_df, large_df, ["id"]), [(-2,), (-1,), (0,), (0,), (1,), (1,)]
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    numbered_rows = to_tuples(number_rows(spark.range(0, 50_000, 7), "id", "number"))
    assert sorted(row_number for _, row_number in numbered_rows) == list(
        range(1, len(numbered_rows) + 1)
    )
    assert_same_rows(
        number_rows(spark.range(0, 50_000, 7).repartition(5), "id", "number"),
        numbered_rows,
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    rng = random.Random(0)
    chain = rng.sample(range(-500, 500), 1000)
    spokes = range(1001, 1500)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, spoke) for spoke in spokes),
        (2000, 2001),
        (3000, 3000),
    ]
    rng.shuffle(edges)
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "one INT, other INT")
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [(-500, 499, 1000), (1000, 1499, 500), (2000, 2001, 2), (3000, 3000, 1)],
    )


def test_calendar_numbers_weekdays_from_sunday(spark):
    assert_same_rows(
        build_calendar(spark, date(2024, 3, 30), date(2024, 4, 1)),
        [
            (20240330, date(2024, 3, 30), 2024, 3, 30, "6", True, 1),
            (20240331, date(2024, 3, 31), 2024, 3, 31, "0", True, 1),
            (20240401, date(2024, 4, 1), 2024, 4, 1, "1", False, 2),
        ],
    )


def test_screen_either_accepts_or_rejects_each_row(spark):
    df = spark.createDataFrame(
        [(1, 1), (None, 0), (1, 0), (1, None)], "id INT, size INT"
    )
    screen = Screen({"no_id": "id IS NOT NULL", "too_small": "size > 0"})
    assert_same_rows(screen.accepted(df), [(1, 1)])
    assert_same_rows(
        screen.rejected(df),
        [(None, 0, "no_id"), (1, 0, "too_small"), (1, None, "too_small")],
    )


def test_fingerprint_distinguishes_rows_with_same_concatenation(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", "-"),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = spark.createDataFrame(
        rows * 2, "one STRING, other STRING"
    ).select(fingerprint(["one", "other"]))
    assert fingerprints_df.distinct().count() == len(rows)


def test_parallel_steps_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
