"""Tests that job results match their SQL definitions, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.definitions import has_sql_definition
from holdfast.jobs import JOBS


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield result futures for the selected cases, keyed by job name and source fixture.

    Small jobs spend most of their time waiting, so they are run concurrently.
    """

    def run_job(name, source):
        return JOBS[name](spark, source).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql_definition(name)]
)
def test_jobs_without_sql_definition_accept_empty_tables(spark, empty_source, name):
    rows = JOBS[name](spark, empty_source).collect()
    assert len(rows) == (160 if name == "approx_feature_quantiles" else 0)
