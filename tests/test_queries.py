"""Tests for the catalog queries against their DuckDB reference SQL and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tapetalk.plans.catalog import all_queries
from tapetalk.plans.workspace import REPLAY_DELIVERIES
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.sessions import LARGE_INPUT_SETTINGS, session_with

QUERIES = all_queries()

# The edge-case tables also exercise the large-input code paths and are replayed in more micro-batches.
SETTINGS = {
    "sample_folder": {},
    "awkward_folder": LARGE_INPUT_SETTINGS | {REPLAY_DELIVERIES: "4"},
    "empty_folder": {},
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, folder: str, settings: dict):
        result = QUERIES[name](session_with(spark, settings), folder)
        return result.dtypes, collect_rows(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            run_query, name, request.getfixturevalue(tables), SETTINGS[tables]
        )
        for name, tables in ((case["name"], case["tables"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, results, duck, name, tables):
    expected_columns, expected_rows = run_sql(
        duck(request.getfixturevalue(tables)), get_reference_sql(name)
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows, "An empty result proves nothing."


@pytest.mark.parametrize("tables", ["empty_folder"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(request, results, duck, name, tables):
    _, rows = results[name, tables].result()
    sql = get_reference_sql(name)
    assert_same_rows(
        rows, run_sql(duck(request.getfixturevalue(tables)), sql)[1] if sql else []
    )
