"""Check physical plans for column pruning, pushdown and redundant work."""

import re

import pytest

from starwright.jobs import all_jobs
from tests.support import get_physical_plan


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "content_creation_rollup",
        "content_type_category_cube",
        "top_creators_by_month",
        "fact_load_reconciliation",
        "monthly_quota_usage",
        "check_orphan_keys",
        "approx_duration_quantiles",
    ],
)
def test_content_reports_prune_description_column(spark, sample, name):
    columns = get_scanned_columns(all_jobs()[name](spark, sample))
    assert "content_id" in columns
    assert "description" not in columns


def test_filters_are_pushed_down_to_scan(spark, sample):
    assert "LessThanOrEqual(valid_from,2024-06-30)" in get_physical_plan(
        all_jobs()["dim_products_as_of"](spark, sample)
    )
    assert "In(attribute_name" in get_physical_plan(
        all_jobs()["content_change_set_null_safe"](spark, sample)
    )


def test_partial_window_group_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 11, Partial",
        get_physical_plan(all_jobs()["top_creators_by_month"](spark, sample)),
    )


@pytest.mark.parametrize(
    "name", ["csv_contents_read", "csv_schema_inference", "csv_preview"]
)
def test_csv_files_are_decoded_once_without_python_udfs(spark, sample, name):
    plan = get_physical_plan(all_jobs()[name](spark, sample))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("isValid") == 1
