"""Tests that every job with an exact result matches its reference SQL on typical and dirty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from branchwise.jobs import JOBS
from branchwise.statements import find_sql_jobs, load_job_sql
from tests.support import assert_matches_sql, get_physical_plan, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, tangled_dir, tmp_path_factory):
    """Submit the selected comparisons to a thread pool up front, as small jobs are mostly idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    data_dirs = {"small": small_dir, "tangled": tangled_dir, "empty": empty_dir}

    def compare_to_sql(job, data):
        result_df = JOBS[job](spark, data_dirs[data])
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dirs[data], load_job_sql(job))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["data"]): pool.submit(compare_to_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", find_sql_jobs())
@pytest.mark.parametrize("data", ["small", "tangled", "empty"])
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
