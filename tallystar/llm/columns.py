"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    transform,
    unhex,
)

from tallystar.llm import ragged

# Tasks process text in slices of this size, which bounds memory usage and keeps arrays in the CPU cache.
SLICE_BYTES = 1 << 20
# Each Arrow batch is copied off-heap several times on its way to Python, so stay well below Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_LIMIT = "4m"


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def row_key(id_col: str, text: Column | str) -> Column:
    """Return a 128-bit hash of a row's id and text, usable as a join key even when ids are null or duplicated."""
    return unhex(md5(concat(sanitize_text(id_col), lit(":"), sanitize_text(text))))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(F.array(value), func)[0]


def iter_slices(array: pa.Array) -> Iterator[pa.Array]:
    """Split a string, binary or list array into size-bounded slices without splitting any row."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    return (
        array[row_slice]
        for row_slice in ragged.batches(lengths.fill_null(0).to_numpy(), SLICE_BYTES)
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply a vectorized function that returns one result per row to size-bounded slices of a column.

    Also sets the session's Arrow batch size limit to a value suited to long texts, unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_LIMIT))

    @arrow_udf(return_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return compute_slices(column)
