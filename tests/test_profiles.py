"""Test data profiles and approximate aggregates against exact results."""

import math
from collections import defaultdict

import pytest

from starwright.quality.extracts import check_required_nulls
from starwright.quality.profiles import (
    DAILY_CREATORS,
    approx_distinct_creators,
    approx_duration_quantiles,
    approx_source_profile,
)
from starwright.sources.extracts import get_entity_tables
from tests.support import assert_same_rows, run_sql, run_spec_query, to_tuples


@pytest.fixture(params=["large_sample", "tangled", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def read_column_values(source, table):
    return run_sql(source, f"FROM {table}").to_pydict()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_null_and_blank_counts_are_exact(spark, source):
    expected = [
        (
            table,
            column,
            len(values),
            values.count(None),
            sum(isinstance(v, str) and not v.strip(" ") for v in values),
        )
        for table in get_entity_tables("accounts", "contents", "accounts_subscription")
        for column, values in read_column_values(source, table).items()
        if column != "extract_date"
    ]
    assert len(expected) == 30
    assert_same_rows(check_required_nulls(spark, source), expected)


def test_source_profile_is_exact_except_for_distinct_counts(spark, source):
    profile = approx_source_profile(spark, source).collect()
    assert len(profile) == 20
    tables = {
        name: read_column_values(source, name)
        for name in {row.table_name for row in profile}
    }
    for row in profile:
        non_null_values = [
            value
            for value in tables[row.table_name][row.column_name]
            if value is not None
        ]
        max_length = max(
            (len(value) for value in non_null_values if isinstance(value, str)),
            default=None,
        )
        assert row[2:] == (
            len(non_null_values),
            approx_count(len(set(non_null_values))),
            max_length,
        )


def test_distinct_creators_are_estimated_from_daily_sketches(
    spark, source, warehouse, target
):
    creators = defaultdict(set, all=set())
    days = set()
    for account_id, created_at in to_tuples(
        run_spec_query(source, "content_rows")
        .select(["account_id", "created_at"])
        .drop_null()
    ):
        if 2010 <= created_at.year <= 2030:
            days.add((created_at.date(),))
            for period in ("all", f"{created_at:%Y}", f"{created_at:%Y-%m}"):
                creators[period].add(account_id)
    estimates = dict(to_tuples(approx_distinct_creators(spark, source, target)))
    assert estimates == {
        period: approx_count(len(account_ids))
        for period, account_ids in creators.items()
    }
    assert_same_rows(warehouse.read(DAILY_CREATORS).select("day"), days)


def test_duration_quantile_rank_error_is_within_one_percent(spark, source):
    query = """
        SELECT content_type, list(duration ORDER BY duration)
        FROM (
            SELECT content_id, content_type, max(decimal_value) AS duration
            FROM contents_historical JOIN content_attributes_historical USING (content_id)
            WHERE attribute_name = 'Duración' AND decimal_value IS NOT NULL
            GROUP BY ALL
        )
        GROUP BY ALL
    """
    durations = dict(to_tuples(run_sql(source, query)))
    quantiles = to_tuples(approx_duration_quantiles(spark, source))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 5 * len(durations)
    for content_type, percentile, count, duration in quantiles:
        assert count == len(durations[content_type])
        min_rank = max((percentile - 1) * count // 100, 1)
        max_rank = math.ceil((percentile + 1) * count / 100)
        assert duration in durations[content_type][min_rank - 1 : max_rank]
