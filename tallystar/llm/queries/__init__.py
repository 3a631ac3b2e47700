"""Queries that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, ...), `pages` (page_id, url, html), `labels` (doc_id, quality)
and `benchmark` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row's `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
