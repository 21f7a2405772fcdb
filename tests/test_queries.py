"""Tests catalog queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stopclock.queries import sql
from stopclock.queries.catalog import QUERIES
from tests.comparing import assert_same_rows, collect_records, run_sql

QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(sql.names()))


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case, keyed by query name and dataset.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_records(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(sql.statement(name), request.getfixturevalue(folder))
    assert_same_rows(results.pop((name, folder)).result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_input(results, name, folder):
    assert results.pop((name, folder)).result() == []
