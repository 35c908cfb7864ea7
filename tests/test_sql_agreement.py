"""Check that each query with a SQL equivalent matches it on both sample and edge-case rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from crosscurrent.plans.index import named_queries
from tests.comparing import assert_same_rows, run_sql
from tests.tables import write_tables

STATEMENTS = {
    name: sql
    for name, query in named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected queries concurrently, since they are mostly idle on small tables."""
    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, odd_dir).toArrow(), named_queries()[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(results, odd_dir, name):
    expected = run_sql(STATEMENTS[name], odd_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", ["dcc_all_series", "gbt_pooled"])
def test_queries_that_write_or_iterate_accept_empty_tables(spark, tmp_path, name):
    assert named_queries()[name](spark, write_tables(tmp_path, {})).collect() == []
