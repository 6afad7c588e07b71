"""Run every job on typical, edge-case and empty tables, and compare it with its reference SQL if it has any.

The edge-case tables use the large-data configuration so that they also exercise the salted and sliced code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.conftest import LARGE_DATA_CONF, changed_settings
from tillbook.cli import discover_jobs
from tillbook.plans import sql

JOBS = discover_jobs()

# Query planning dominates the runtime of small jobs, so several are run concurrently.
MAX_CONCURRENT_JOBS = 5


def run_job(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    expected = (
        run_sql(sql.statement(name), folder) if sql.has_sql_statement(name) else None
    )
    return (
        result_df.toArrow(),
        expected,
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(
    scope="module", params=["small_sample", "awkward_tables", "empty_tables"]
)
def outcomes(request, spark):
    """Submit the selected jobs against one dataset and yield their futures, keyed by job name."""
    folder = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    conf = LARGE_DATA_CONF if request.param == "awkward_tables" else {}
    with changed_settings(spark, conf), ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(run_job, spark, name, folder) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job(outcomes, name):
    actual, expected, physical_plan = outcomes[name].result()
    if expected is not None:
        assert_tables_equal(actual, expected)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in physical_plan
    ]
