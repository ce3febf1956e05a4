"""Tests that every query expressible in SQL returns exactly the same rows as its reference SQL.

Each query runs on a sample campaign, and on the "rough" campaign with skewed keys and broadcast joins disabled.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fwdlake.plans.catalog import get_all_queries
from fwdlake.plans.statements import list_sql_queries
from fwdlake.session import temporarily
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    sample_archive_path,
    run_reference_query,
)


@pytest.fixture(scope="module")
def results(request, spark, rough_campaign):
    """Run the selected cases concurrently in separate sessions, since one query on so few rows underuses the cores."""

    def run_case(name, campaign):
        data_dir, conf = (
            (rough_campaign, LARGE_SCALE_CONF)
            if campaign == "rough"
            else (sample_archive_path("sf0.001"), {})
        )
        session = spark.newSession()
        with temporarily(session, conf):
            return queries[name](session, data_dir).toArrow(), run_reference_query(
                name, data_dir
            )

    queries = get_all_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Run streaming queries serially: the first stream must not start concurrently with another.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for case in cases:
        pool = stream_pool if case["name"].startswith("stream_") else batch_pool
        futures[case["name"], case["campaign"]] = pool.submit(run_case, **case)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("campaign", ["sample", "rough"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, name, campaign):
    actual, expected = results[name, campaign].result()
    assert expected.num_rows > 0 or campaign == "sample"
    assert_same_rows(actual, expected)
