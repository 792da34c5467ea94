"""Tests that every job matches its reference SQL on real, edge case and empty tables.

The edge case tables are also run through the code paths for large and skewed tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.jobs import all_jobs, get_job_sql
from tests.support import FORCE_SPLIT_SETTINGS, assert_matches_sql, plans_without

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if get_job_sql(job)}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, as jobs on tiny tables are mostly idle."""

    def validate_job(session, job, data_dir):
        result_df = job(session, data_dir)
        assert_matches_sql(result_df, data_dir, get_job_sql(job))
        check_plan(result_df)

    split_session = spark.newSession()
    for key, value in FORCE_SPLIT_SETTINGS.items():
        split_session.conf.set(key, value)
    tests = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    pool, futures = ThreadPoolExecutor(6), {}
    with plans_without(*UNSCALABLE_OPERATORS) as check_plan:
        for test in tests:
            name, tables = test.callspec.params["name"], test.callspec.params["tables"]
            session, dataset = (
                (split_session, "odd") if tables == "split" else (spark, tables)
            )
            data_dir = request.getfixturevalue(f"{dataset}_data")
            futures[name, tables] = pool.submit(
                validate_job, session, JOBS_WITH_SQL[name], data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd", "split", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()
