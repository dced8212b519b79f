"""Helpers for comparing results with each other and with their SQL specifications."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starwright.operators.skew import HOT_KEY_ROWS_SETTING
from starwright.sources.buckets import MIN_BYTES_SETTING
from starwright.sources.extracts import get_extract_location
from starwright.specifications import build_specification_query

# Forces the large-data code paths: no broadcast joins, a low hot-key threshold and bucketed tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "10",
    MIN_BYTES_SETTING: "0",
}

Rows = DataFrame | pa.Table | Iterable


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def source_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(get_extract_location(source, table_name)).to_pylist()


def run_sql(source: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(query))


def run_spec_query(source: str, spec_name: str) -> pa.Table:
    return run_sql(source, build_specification_query(spec_name))


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    sorted_rows = sorted(rows, key=lambda row: (repr(_mask_floats(row)), repr(row)))
    return [value for row in sorted_rows for value in row if isinstance(value, float)]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, allowing a rounding tolerance for floats only."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        pytest.fail(
            f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )
    if _extract_floats(actual) != pytest.approx(
        _extract_floats(expected), rel=1e-9, abs=1e-9
    ):
        pytest.fail("floating-point values differ")


def assert_matches_spec(
    result: DataFrame | pa.Table, source: str, spec_name: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_spec_query(source, spec_name)
    if (actual.schema.names, actual.schema.types) != (
        expected.schema.names,
        expected.schema.types,
    ):
        pytest.fail(f"columns are\n{actual.schema}\ninstead of\n{expected.schema}")
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local session."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsc.sc().statusStore().executorList(True).head().totalShuffleWrite()
