"""Quantile boundaries and range lookups on row positions, without a global sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    shiftright,
    split,
    struct,
    when,
)

HISTOGRAM_BITS = 11


class _HistogramBucket(NamedTuple):
    """A bucket of `size` rows with values from `low` to `high`; `before` counts the rows below `low`."""

    low: int
    high: int
    size: int
    before: int


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_ranges: int
) -> list[int]:
    """Split a unique integer column into `num_ranges` equal-sized ranges and return their lower bounds.

    Row counts differ by at most one, with larger ranges first; empty ranges are omitted. Boundaries are exact.
    Each scan refines every boundary with a small histogram, so only a few scans are needed.
    """
    root_bucket = _HistogramBucket(
        *df.agg(F.min(column), F.max(column), count(column)).first(), before=0
    )
    base_size, remainder = divmod(root_bucket.size, num_ranges)
    ranks = (i * base_size + min(i, remainder) for i in range(num_ranges))
    bucket_by_rank = {rank: root_bucket for rank in ranks if rank < root_bucket.size}
    while unresolved := sorted(
        {bucket for bucket in bucket_by_rank.values() if bucket.low < bucket.high}
    ):
        sub_buckets = _split_buckets(df, column, unresolved)
        bucket_by_rank = {
            rank: next(
                child
                for child in sub_buckets.get(bucket, [bucket])
                if rank < child.before + child.size
            )
            for rank, bucket in bucket_by_rank.items()
        }
    return [bucket.low for bucket in bucket_by_rank.values()]


def _split_buckets(
    df: DataFrame, column: str, buckets: Sequence[_HistogramBucket]
) -> dict[_HistogramBucket, list[_HistogramBucket]]:
    """Split each bucket into at most about 2 ** HISTOGRAM_BITS ordered sub-buckets."""
    bin_exprs = []
    for index, bucket in enumerate(buckets):
        is_small = bucket.size <= 2**HISTOGRAM_BITS
        shift = (
            0
            if is_small
            else max((bucket.high - bucket.low).bit_length() - HISTOGRAM_BITS, 0)
        )
        bin_key = struct(
            lit(index).alias("span"), shiftright(column, shift).alias("step")
        )
        bin_exprs.append(when(col(column).between(bucket.low, bucket.high), bin_key))
    range_predicate = " OR ".join(
        f"{column} BETWEEN {bucket.low} AND {bucket.high}" for bucket in buckets
    )
    binned = df.filter(range_predicate).groupBy(coalesce(*bin_exprs))
    histogram = binned.agg(F.min(column), F.max(column), count(column))

    sub_buckets: dict[_HistogramBucket, list[_HistogramBucket]] = {
        bucket: [] for bucket in buckets
    }
    for (index, _), low, high, size in sorted(histogram.collect()):
        children = sub_buckets[buckets[index]]
        rows_before = (
            children[-1].before + children[-1].size
            if children
            else buckets[index].before
        )
        children.append(_HistogramBucket(low, high, size, rows_before))
    return sub_buckets


def with_range_lookup(
    df: DataFrame,
    output_column: str,
    position_column: str,
    value_by_start: Mapping[int, int],
) -> DataFrame:
    """Add the value of the last range starting at or before each row's position, or null if there is none.

    `value_by_start` maps each range's lower bound to its value. The binary search is unrolled into one
    projection per iteration so that it compiles into the scan's generated code.
    """
    sorted_starts = sorted(value_by_start)
    starts = _array_literal(sorted_starts)
    values = _array_literal([value_by_start[start] for start in sorted_starts])
    match_index = col(output_column)
    df = df.withColumn(output_column, lit(-1))
    for power in reversed(range(len(value_by_start).bit_length())):
        next_index = match_index + 2**power
        df = df.withColumn(
            output_column,
            when(get(starts, next_index) <= col(position_column), next_index).otherwise(
                match_index
            ),
        )
    return df.withColumn(output_column, get(values, match_index))


def _array_literal(numbers: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, numbers))), ",").try_cast("array<bigint>")
