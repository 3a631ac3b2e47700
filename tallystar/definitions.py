"""Reference SQL definitions for the results of checks, reports, models and trials.

A function's definition is `sql/<function name>.sql` in its own package. When SQL cannot express the full
result, as with an approximation, `sql/<function name>.exact.sql` defines the exact part. Both are written for
DuckDB, reference tables by name, and may use the shared definitions in `terms.sql`. The tests
compare each function's output against its SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(function: Callable[..., object]) -> str | None:
    """Return a self-contained SQL statement for the function's result, or None if it has no definition."""
    return _load_sql_statement(function, ".sql")


def get_partial_sql_definition(function: Callable[..., object]) -> str | None:
    """Return a self-contained SQL statement for the exact part of a result that SQL cannot fully express."""
    return _load_sql_statement(function, ".exact.sql")


def _load_sql_statement(function: Callable[..., object], suffix: str) -> str | None:
    package = function.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            query_file := files(package) / "sql" / f"{function.__name__}{suffix}"
        ).is_file()
    ):
        return None
    terms_file = files(__package__) / "terms.sql"
    return f"{terms_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
