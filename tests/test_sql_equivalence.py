"""Test that every job with a SQL equivalent returns the same rows as its SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ocellus.cli import discover_jobs
from ocellus.sql import has_sql, sql_for
from tests.comparison import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_sql(job)}


def compare(spark, name: str, folder: str) -> None:
    statement = sql_for(JOBS[name])
    ordered = any(line.startswith("ORDER BY") for line in statement.splitlines()[-2:])
    assert_matches_sql(JOBS[name](spark, folder), folder, statement, ordered)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected cases to a thread pool, since each job uses only one core on data this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["small", "messy", "empty"])
def test_job_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()
