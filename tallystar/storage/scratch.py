"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import is_local
from tallystar.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to the system temp folder."""
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, get_checkpoint_folder(spark), f"tallystar-{purpose}"
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    This truncates the lineage and, unlike a checkpoint, gives downstream plans column pruning and accurate size stats.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
