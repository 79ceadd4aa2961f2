"""Check each job's output against its DuckDB reference query, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from wardlake.crosscheck import has_sql
from wardlake.jobs import JOBS


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Yield a future for each selected job's comparison, run concurrently since no job saturates the machine."""

    def compare(name):
        assert_matches_sql(JOBS[name](spark, tables), name, tables)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
