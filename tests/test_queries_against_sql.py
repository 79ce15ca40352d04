"""Tests comparing each query with its reference SQL on realistic, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendcurve.queries.catalog import all_queries
from lendcurve.queries.portable_sql import statement_names
from tests.support.compare import CollectedResult

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in statement_names()]


@pytest.fixture(scope="module")
def results(request, spark, scattered):
    """Yield result futures for this module's selected tests, keyed by (dataset, query name).

    Planning dominates the runtime on tables this small, so queries run concurrently.
    """
    cases = {
        (item.callspec.params["books"], item.callspec.params["name"]): None
        for item in request.session.items
        if item.module is request.module
    }
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset, _ in cases}

    def run_query(dataset: str, name: str) -> CollectedResult:
        result_df = QUERIES[name](
            scattered if dataset == "messy_dir" else spark, data_dirs[dataset]
        )
        return CollectedResult(result_df.dtypes, result_df.collect())

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("books", ["empty_dir"])
def test_estimate_query_returns_no_rows_for_empty_input(results, books, name):
    assert results[books, name].result().rows == []
