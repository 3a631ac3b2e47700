"""Test that every check, report and trial with an SQL definition returns the same rows as that SQL."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import tallystar
from tallystar.definitions import get_sql_definition
from tests.compare import connect_duckdb, to_multiset
from tests.tables import make_edge_case_tables, write_tables

PUBLIC_FUNCTIONS = {
    name: function
    for package in map(
        import_module, ("tallystar.quality", "tallystar.reports", "tallystar.trials")
    )
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and get_sql_definition(function)
}


@pytest.fixture(scope="module")
def inputs(spark, shuffling_spark, samples, tmp_path_factory):
    return {
        "sample": (spark, str(samples / "sf0.001")),
        "odd": (
            shuffling_spark,
            write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield a mapping from each selected test case to a future for its result.

    Small Spark jobs spend most of their time waiting, so several run concurrently.
    """

    def collect_result(name, tables):
        return PUBLIC_FUNCTIONS[name](*inputs[tables]).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_result_equals_definition
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(collect_result, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", PUBLIC_FUNCTIONS)
def test_result_equals_definition(inputs, results, name, tables):
    actual = results[name, tables].result()
    expected = (
        connect_duckdb(inputs[tables][1])
        .sql(get_sql_definition(PUBLIC_FUNCTIONS[name]))
        .to_arrow_table()
    )
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
