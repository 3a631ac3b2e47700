"""Test that each query with a SQL definition returns exactly the same rows as that SQL does in DuckDB."""

import duckdb
import pytest

from tallystar.definitions import get_sql_definition
from tallystar.llm.queries import documents, pages
from tests.compare import to_multiset


@pytest.mark.parametrize(
    "query",
    [pages.archive_pages, documents.deduplicate_lines, documents.group_near_duplicates],
)
def test_result_matches_sql_definition(spark, samples, query):
    conn = duckdb.connect()
    for table_name in ("documents", "pages"):
        conn.read_parquet(
            str(samples / "sf0.01" / f"{table_name}.parquet")
        ).create_view(table_name)
    actual = query(spark, str(samples / "sf0.01")).toArrow()
    expected = conn.sql(get_sql_definition(query)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
