"""Test that every job that writes output is idempotent when rerun in the same work directory."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows
from tillstar.jobs import JOBS

WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "work_dir" in inspect.signature(job).parameters
]
# These jobs report what the current run changed. A rerun is a no-op, so only their schemas are compared.
JOBS_REPORTING_RUN_STATS = {
    "overlapping_load_guard",
    "silver_month_refresh",
    "source_correction_backfill",
    "units_report_restatement",
    "watermark_extract",
    "watermark_gap_backfill",
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    def run_twice(name: str, work_dir: str):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return [JOBS[name](session, odd_dir, work_dir).toArrow() for _ in range(2)]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_is_idempotent(results, name):
    first_run, second_run = results[name].result()
    assert second_run.schema == first_run.schema
    if name not in JOBS_REPORTING_RUN_STATS:
        assert_same_rows(second_run, first_run)
