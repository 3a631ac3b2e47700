"""Detect the columns in each file of a dataset, since Spark silently reads missing columns as null."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    replace,
    substring,
    udf,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tallystar.operators.cleaning import is_complete
from tallystar.sources.reach import get_fallback_content
from tallystar.sources.task_files import parquet_columns

Layout = tuple[str, ...]
ColumnNameReader = Callable[[str, bytes | None], list[str]]

# Headers and footers are assumed to fit within this many bytes of the start or end of a file.
END_BYTES = 4 << 20
# One sentinel per data type, chosen so that it should never occur in real data.
MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": r"'\u0000absent'",
    "date": "DATE '0001-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06'",
}


class FileLayouts:
    """The distinct column layouts of a dataset's files, read on the executors and grouped by Spark.

    `examples` maps each layout to one sample file. Empty files have no layout.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], column_names: ColumnNameReader
    ):
        content = get_fallback_content(
            spark, paths[0], _slice_head_and_tail(col("content"))
        )
        names = udf(column_names, "array<string>", useArrow=True)(
            "path", content
        ).alias("names")
        self._paths = list(paths)
        self._listing = (
            spark.read.format("binaryFile").load(paths).select(names, "path")
        )
        samples = self._listing.groupBy("names").agg(F.min("path")).collect()
        self.examples: dict[Layout, str] = {
            tuple(layout): path for layout, path in sorted(samples) if layout
        }

    def paths(self) -> dict[Layout, list[str]]:
        """Return the paths to read for each layout. Individual files are listed only if their layouts differ."""
        if len(self.examples) <= 1:
            return dict.fromkeys(self.examples, self._paths)
        paths_by_layout = defaultdict(list)
        for layout, path in self._listing.toLocalIterator(prefetchPartitions=True):
            paths_by_layout[tuple(layout)].append(path)
        return {layout: paths_by_layout[layout] for layout in self.examples}


def _slice_head_and_tail(content: Column) -> Column:
    head_and_tail = concat(
        substring(content, 1, END_BYTES), substring(content, -END_BYTES, END_BYTES)
    )
    return when(length(content) > 2 * END_BYTES, head_and_tail).otherwise(content)


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Add a check that fails the read, reporting the file path, if a Parquet file lacks a column of `df`.

    The check is part of the query plan, so it covers exactly the files in each streaming micro-batch. A missing
    column always produces incomplete rows, so only files with such rows are opened.
    """
    required_columns = df.columns

    @arrow_udf("boolean")
    def has_all_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        checked_uris = {None}
        for uris in batches:
            for uri in set(uris.unique().to_pylist()) - checked_uris:
                checked_uris.add(uri)
                file_columns = parquet_columns(unquote(uri))
                if missing := [
                    name for name in required_columns if name not in file_columns
                ]:
                    raise ValueError(
                        f"{unquote(uri)} lacks required columns: {', '.join(missing)}"
                    )
            yield pa.repeat(True, len(uris))

    # Mark the UDF nondeterministic so filters that drop incomplete rows are not pushed down past it.
    check = has_all_columns.asNondeterministic()
    return df.filter(check(when(~is_complete(df), col("_metadata.file_path"))))


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Add column defaults to the schema so columns missing from a Parquet file read as sentinels instead of null."""
    types = ((field.name, field.dataType) for field in schema)
    return StructType(
        [
            StructField(name, dtype, metadata={"EXISTS_DEFAULT": _get_sentinel(dtype)})
            for name, dtype in types
        ]
    )


def fail_on_sentinels(df: DataFrame) -> DataFrame:
    """Like `fail_on_missing_columns`, but for data read using `with_sentinel_defaults`. No file is reopened.

    A real value that equals its type's sentinel is also reported as a missing column.
    """
    matches = (
        when(col(field.name) == expr(_get_sentinel(field.dataType)), field.name)
        for field in df.schema
    )
    missing = concat_ws(", ", *matches)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    check = assert_true(
        missing == "", concat(path, lit(" lacks required columns: "), missing)
    )
    return reduce(
        lambda acc, name: acc.withMetadata(name, {}),
        df.columns,
        df.filter(check.isNull()),
    )


def _get_sentinel(kind: DataType) -> str:
    if isinstance(kind, DecimalType):
        return f"-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale}BD"
    return MISSING_COLUMN_SENTINELS[kind.simpleString()]
