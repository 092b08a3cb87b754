"""Run every registered job on several datasets and compare with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import assert_matches_sql, data_dir, large_data_paths
from tillstar.registry import all_jobs, expected_sql

JOBS = all_jobs()

TABLE_SETS = {
    "sample": lambda output_dir: data_dir("sf0.001"),
    "awkward": lambda output_dir: write_edge_case_tables(output_dir, seed=1),
    "empty": write_empty_tables,
}


@pytest.fixture(scope="module", params=TABLE_SETS)
def runs(request, spark, tmp_path_factory):
    """Yield a dataset's directory and a future for each selected job run against it.

    Jobs run concurrently because inputs this small would otherwise leave most cores idle.
    """
    input_dir = TABLE_SETS[request.param](tmp_path_factory.mktemp(request.param))
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_job(name: str):
        return JOBS[name](spark, input_dir).toArrow()

    with large_data_paths(spark, enabled=request.param == "awkward"):
        pool = ThreadPoolExecutor(6)
        yield input_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_result(runs, name):
    input_dir, futures = runs
    result = futures[name].result()
    if sql := expected_sql(JOBS[name]):
        assert_matches_sql(result, sql, input_dir)
