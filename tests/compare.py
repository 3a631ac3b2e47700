"""Helpers for comparing query results as multisets of row tuples and for inspecting query plans."""

from collections import Counter

import duckdb

from tests.tables import SCHEMAS


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def to_multiset(table):
    """Convert an Arrow table to a multiset of rows. Floats are rounded to 12 significant digits; the rest is exact."""
    columns = (
        [
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def rows(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return to_multiset((df.select(*columns) if columns else df).toArrow())


def values(df, column):
    """Collect one column as a sorted list, with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def collect_by_key(df, key, column):
    """Collect a dict mapping `key` to `column`, asserting that the keys are unique."""
    pairs = df.select(key, column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_executed_plans(spark, limit=40):
    """Return the physical plans of the most recently executed queries."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(limit)
    )
    return [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
