"""Test that every job with a SQL specification returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starwright.jobs import all_jobs
from starwright.session import session_settings
from starwright.specifications import has_specification
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_spec,
    assert_same_rows,
    get_physical_plan,
)

JOBS = {name: job for name, job in all_jobs().items() if has_specification(name)}

CASES = {
    "realistic": ("sample", {}),
    "tangled": ("tangled", {}),
    "tangled_as_if_large": ("tangled", LARGE_DATA_CONF),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module", params=CASES)
def outcomes(request, spark):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small data."""
    fixture_name, settings = CASES[request.param]
    source = request.getfixturevalue(fixture_name)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }

    def run_job(name):
        result_df = JOBS[name](spark, source)
        return source, get_physical_plan(result_df), result_df.toArrow()

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_spec_without_cartesian_or_nested_loop_joins(outcomes, name):
    source, plan, rows = outcomes[name].result()
    assert_matches_spec(rows, source, name)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "other",
    [[(1, 0.5)], [(1, 0.5), (2, 0.5)], [(1, 0.5), (1, 0.6)], [(1, 0.5), (1, None)]],
)
def test_assert_same_rows_fails_on_mismatch(other):
    with pytest.raises(pytest.fail.Exception):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
