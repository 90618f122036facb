"""Parity tests: every query with a SQL definition must match the result of running that SQL in DuckDB.

Each query runs on the provided tables, on empty tables, and on edge-case tables. The edge cases use
a session with cluster-like settings and a non-UTC time zone, so the comparison covers the hot key code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pytest

from tallylake.catalog import discover_queries
from tallylake.definitions import get_query_sql
from tests.support import CLUSTER_LIKE_CONF, NON_UTC_CONF, assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases to a thread pool up front and yield their futures, as tiny jobs leave most cores idle."""
    cluster_like_spark = spark.newSession()
    for key, value in (CLUSTER_LIKE_CONF | NON_UTC_CONF).items():
        cluster_like_spark.conf.set(key, value)

    def run_query(name, fixture_name, data_dir):
        return QUERIES_WITH_SQL[name](
            cluster_like_spark if fixture_name == "awkward_dir" else spark, data_dir
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            copy_context().run, run_query, *case, request.getfixturevalue(case[1])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, results, name, folder):
    expected = run_sql(
        request.getfixturevalue(folder), get_query_sql(QUERIES_WITH_SQL[name])
    )
    assert (
        expected.num_rows > 0 or folder != "awkward_dir"
    ), "two empty results would prove nothing"
    assert_same_rows(results[name, folder].result(), expected)
