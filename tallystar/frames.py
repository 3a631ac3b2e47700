"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallystar.model import COLUMN_TYPES


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as run metrics, without using a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = lit(json.dumps(list(rows), default=lambda value: value.isoformat()))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_local_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_in_model_order(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like `union_with_label`, placing the star schema columns last and in model order."""
    union_df = union_with_label(dfs, label_col)
    columns = union_df.columns
    extra_columns = [quoted(name) for name in columns if name not in COLUMN_TYPES]
    return union_df.select(
        *extra_columns, *(name for name in COLUMN_TYPES if name in columns)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of a plan's inputs. Unlike `estimate_size_bytes`, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def count_input_files(df: DataFrame) -> int:
    """Count a plan's input files. Spark has already listed them, so this does not trigger a job."""
    return len(df._jdf.inputFiles())
