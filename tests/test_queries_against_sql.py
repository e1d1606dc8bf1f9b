"""Test that every query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from yardwatt import queries
from yardwatt.queries import evaluation, sql

QUERY_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
]
QUERIES_WITH_SQL = [
    function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in sql.names()
]

# These queries round to six decimal places, and ties may round in either direction.
ROUNDING_TOLERANCES = {evaluation.finalize_forecasts: 1.1e-6}


@pytest.fixture(scope="module", autouse=True)
def run_selected_queries_together(request, result_of):
    """Precompute selected queries concurrently to use idle cores. Failures rerun in their own test."""
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.module is request.module:
                params = item.callspec.params
                pool.submit(
                    result_of,
                    params["query"],
                    request.getfixturevalue(params["data_dir"]),
                )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    expected = run_sql(sql.build_statement(query.__name__), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        result_of(query, data_dir), expected, ROUNDING_TOLERANCES.get(query, 1e-9)
    )
