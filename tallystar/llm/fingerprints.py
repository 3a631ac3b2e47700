"""Bottom-k text fingerprints (Broder, 1997), implemented with built-in Spark expressions only.

A fingerprint is the sorted array of the k smallest hashes of a text's word shingles. It is a uniform
sample of the shingles, and sampling is consistent across texts, so fingerprints can be merged and compared.
Estimates have a standard error of at most `0.5 / sqrt(k)`, and are exact for fewer than k shingles.
Pass every function the same k that was used to build the fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallystar.frames import quoted
from tallystar.llm.columns import bind_once, sanitize_text

DEFAULT_SKETCH_SIZE = 128
WORD = r"[^\x20\x09-\x0D]+"


def fingerprint(
    text: Column | str, k: int = DEFAULT_SKETCH_SIZE, shingle_size: int = 5
) -> Column:
    """Compute the fingerprint of the full text, ignoring differences in case and whitespace.

    Text with fewer than `shingle_size` words forms one shingle. Null text or text without words has an empty
    fingerprint. Only the text is used, so duplicate rows have equal fingerprints. Empty input produces empty output.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(shingle_size))
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - shingle_size + 1, lit(1))),
            hash_shingle,
        )

    return _bottom_k(
        bind_once(
            regexp_extract_all(lower(sanitize_text(text)), lit(WORD), 0), hash_shingles
        ),
        k,
    )


def merge(*sketches: Column | str, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Merge fingerprints into the fingerprint of the union of their shingles. Nulls are treated as empty."""
    return _bottom_k(flatten(array_compact(array(*sketches))), k)


def merge_fingerprints_by_key(
    df: DataFrame, key_col: str, sketch_col: str, k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Group by `key_col`, including null keys, and merge each group's fingerprints in `sketch_col`.

    Each task emits only its k smallest hashes per group, so groups can be arbitrarily large.
    """
    hashes = df.select(
        col(quoted(key_col)).alias("key"),
        explode_outer(quoted(sketch_col)).alias("hash"),
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k_df = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key_col, sketch_col)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets, from 0 to 1. Two empty texts have similarity 1."""

    def compute_jaccard(union: Column) -> Column:
        intersection = array_intersect(union, array_intersect(left, right))
        return when(size(union) == 0, 1.0).otherwise(
            array_size(intersection) / size(union)
        )

    return bind_once(merge(left, right, k=k), compute_jaccard)


def estimate_containment(
    sketch: Column | str, reference: Column | str, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `sketch`'s shingles in `reference`; null if `sketch` is empty or too small to compare."""

    def compute_containment(cutoff: Column) -> Column:
        comparable = F.filter(sketch, lambda value: cutoff.isNull() | (value <= cutoff))
        return try_divide(
            array_size(array_intersect(sketch, reference)), array_size(comparable)
        )

    return bind_once(get(reference, k - 1), compute_containment)


def estimate_distinct_shingles(
    sketch: Column | str, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the distinct shingle count from the k-th smallest hash, with a relative error of about `1 / sqrt(k)`."""
    hash_space_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), hash_space_fraction), array_size(sketch).cast("double")
    )


def fingerprint_to_hex(sketch: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)
