"""Verify that each job with a deterministic result matches DuckDB's output on the same tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowgate.jobs.catalog import Job, discover_jobs
from tests.comparing import assert_same_rows, collect_as_dicts, run_sql


def get_reference_sql(job: Job) -> str | None:
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"),
        f"{job.__name__.upper()}_SQL",
        None,
    )


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Map each selected job to a future of its rows. Jobs run concurrently, as they mostly wait on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(lambda job: collect_as_dicts(job(spark, odd_dir)), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_its_sql(results, odd_dir, job):
    expected_rows = run_sql(get_reference_sql(job), odd_dir)
    assert expected_rows
    assert_same_rows(results[job].result(), expected_rows)
