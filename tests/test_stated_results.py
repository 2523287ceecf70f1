"""Test that every batch job with a reference SQL query returns the same result as that query."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from stallwatch.jobs import BATCH_JOBS
from stallwatch.plain_sql import stated_queries
from tests.support import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [name for name in BATCH_JOBS if name in stated_queries()]

# Plan nodes that do not scale: cross and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_RE = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)

# Expected row counts for reports that still emit rows, with counts of 0, on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "run_metrics": 16,
    "threshold_sensitivity": 36,
    "time_text_audit": 6,
    "id_integrity_audit": 10,
    "prefecture_coverage_rollup": 1,
    "contact_trial_effect": 1,
    "report_publication": 37,
}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    assert not UNSCALABLE_PLAN_RE.search(
        df._jdf.queryExecution().executedPlan().toString()
    )
    return df


def check_selected_jobs(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Check the job of each selected test concurrently, since one small job leaves cores idle.

    Also checks that the plan of every DataFrame a job writes is scalable.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    original_init = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda self, df: original_init(self, assert_scalable_plan(df)),
        )
        return {name: pool.submit(check, name) for name in job_names}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            assert_scalable_plan(BATCH_JOBS[name](spark, data_dir)), name, data_dir
        )

    return check_selected_jobs(request, compare_with_sql)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    def check_empty_input(name: str) -> None:
        rows = assert_scalable_plan(BATCH_JOBS[name](spark, empty_dir)).collect()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    return check_selected_jobs(request, check_empty_input)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_runs_on_empty_tables_with_scalable_plans(empty_runs, name):
    empty_runs[name].result()
