"""Salted two-stage aggregation for fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

NUM_SALT_BUCKETS = 256


def group_by_salted_keys(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a salt column, `lane`; callers then merge the partial results for each key.

    Every input partition emits one sketch per group. Without salting, a single task would receive them all.
    """
    return df.withColumn("lane", spark_partition_id() % NUM_SALT_BUCKETS).groupBy(
        *keys, "lane"
    )
