"""Uniqueness and referential integrity checks, since Parquet does not enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tallystar.frames import quoted, union_all
from tallystar.functions.money import total


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null `key_value` that occurs more than once, with its `row_count`."""
    keys_df = df.select(col(key).alias("key_value")).filter("key_value IS NOT NULL")
    return (
        keys_df.groupBy("key_value")
        .agg(count(lit(1)).alias("row_count"))
        .filter("row_count > 1")
    )


def find_duplicate_keys_with_variants(df: DataFrame, key: str) -> DataFrame:
    """Like `find_duplicate_keys`, adding a `variant_count` of distinct rows per key (1 means exact duplicates)."""
    non_null_df = df.filter(col(key).isNotNull())
    variants_df = non_null_df.groupBy(*map(quoted, df.columns)).agg(
        count(lit(1)).alias("_copies")
    )
    counts_df = variants_df.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count(lit(1)).alias("variant_count")
    )
    return counts_df.filter("row_count > 1")


def find_orphan_keys(
    facts_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    amount_column: str,
    key_type: str,
) -> DataFrame:
    """Return each null or unmatched foreign key as `dimension_table` and `key_value`, with `row_count` and `amount`.

    `dimensions` maps each dimension to its key column, named as in the fact table. The facts are scanned once.
    """
    join_keys = ["dimension_table", "key_value"]

    def key_struct(name: str) -> Column:
        key = col(dimensions[name].columns[0]).cast(key_type)
        return struct(lit(name).alias("dimension_table"), key.alias("key_value"))

    foreign_keys_df = facts_df.select(
        inline(array(*map(key_struct, dimensions))), amount_column
    )
    totals_df = foreign_keys_df.groupBy(join_keys).agg(
        count(lit(1)).alias("row_count"), total(amount_column).alias("amount")
    )
    dim_keys_df = union_all(
        dim_df.select(key_struct(name).alias("known"))
        for name, dim_df in dimensions.items()
    )
    return totals_df.join(dim_keys_df.select("known.*"), join_keys, "anti")
