"""Tests that every named query runs on typical, edge-case and empty tables and matches its SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillworks.registry import all_queries, equivalent_sql

QUERIES = all_queries()
SESSION_FIXTURES = {
    "shop": "spark",
    "awkward_shop": "strict_spark",
    "empty_shop": "spark",
}
QUERIES_WITH_SQL = [
    name for name, query_fn in QUERIES.items() if equivalent_sql(query_fn)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Result futures for the selected test cases. The jobs are small, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            lambda query_fn, session, data_dir: query_fn(session, data_dir).toArrow(),
            QUERIES[case["name"]],
            request.getfixturevalue(SESSION_FIXTURES[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(
        result, equivalent_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert result.num_rows or tables == "empty_shop"


@pytest.mark.parametrize("tables", ["awkward_shop", "empty_shop"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_rows_unless_tables_are_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty_shop")
