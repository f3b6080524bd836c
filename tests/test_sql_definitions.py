"""Check that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tillstar.catalog import jobs
from tillstar.sql_definitions import DEFINITION_NAMES, get_definition

JOBS = jobs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's job output. Jobs run concurrently, as one leaves most cores idle."""

    def run_job(name, data_dir):
        return collect_rows(JOBS[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_args = [
        (case["name"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in cases
    ]
    pool = ThreadPoolExecutor(5)
    yield {args: pool.submit(run_job, *args) for args in job_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(DEFINITION_NAMES & set(JOBS)))
def test_job_matches_sql_definition(results, data_dir, name):
    expected = run_sql(get_definition(name), data_dir)
    assert expected
    assert_same_rows(results[name, data_dir].result(), expected)
