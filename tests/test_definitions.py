"""Tests that each query with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.catalog import JOBS
from reelmart.definitions import get_sql_definition
from reelmart.plans.loading.publishing import publish_and_rank_cinemas
from reelmart.plans.loading.refresh import store_warehouse
from reelmart.plans.reports.standard import STANDARD_REPORTS
from reelmart.session import session_settings
from tests.comparison import assert_same_table, run_sql
from tests.conftest import LARGE_DATA_CONF

# These jobs must reject the edge-case facts because of foreign key violations.
STRICT = (store_warehouse, publish_and_rank_cinemas)

JOBS_WITH_SQL_DEFINITION = [job for job in JOBS if get_sql_definition(job)]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, data, odd_folder, empty_folder):
    """Yield a source folder and a future for each selected query run against it.

    Spark scheduling overhead dominates these small jobs, so they run concurrently. The edge-case
    tables use the large-data code paths and a time zone with daylight saving time.
    """
    folder, settings = {
        "sample": (data / "sf0.001", {}),
        "odd": (
            odd_folder,
            {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"},
        ),
        "empty": (empty_folder, {}),
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    queries = [case["query"] for case in cases if case["runs"] == request.param]

    def run_query(query):
        return query(spark, folder).toArrow()

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        yield folder, {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", JOBS_WITH_SQL_DEFINITION)
def test_query_matches_sql_definition(runs, odd_folder, query):
    folder, futures = runs
    if folder == odd_folder and query in STRICT:
        assert "foreign key" in str(futures[query].exception()).lower()
    else:
        expected = run_sql(folder, get_sql_definition(query))
        assert_same_table(
            futures[query].result(), expected, query in STANDARD_REPORTS.values()
        )
