"""Compare each job with its reference SQL, where it has one, on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_PLANNING_CONF, assert_same_rows, run_sql
from tillstar.jobs import JOBS, read_reference_sql

SETTINGS_BY_FOLDER = {
    "data_dir": {},
    "odd_dir": {**CLUSTER_PLANNING_CONF, "spark.sql.session.timeZone": "Europe/Berlin"},
    "empty_dir": {},
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name: str, folder: str, path: str):
        session = spark.newSession()
        for setting, value in SETTINGS_BY_FOLDER[folder].items():
            session.conf.set(setting, value)
        return JOBS[name](session, path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures: dict[tuple[str, str], Future] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for case in cases:
            name, folder = case["name"], case["folder"]
            futures[name, folder] = pool.submit(
                run_job, name, folder, request.getfixturevalue(folder)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETTINGS_BY_FOLDER)
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if read_reference_sql(job)]
)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), read_reference_sql(JOBS[name]))
    assert_same_rows(results.pop((name, folder)).result(), expected)
