"""Check whether Python tasks can read files directly, and fall back to Spark's reader if they cannot.

Tasks read through Arrow, which does not support every Hadoop file system, needs `libhdfs` for HDFS and has no
access to credentials in the Spark configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, udf

from tallystar.sources.task_files import can_open
from tallystar.storage import files


def can_executors_open(spark: SparkSession, path: str) -> bool:
    """Return whether Python tasks can open the path. Probes in a task, as executor and driver setups may differ."""
    path = files.qualify_path(spark, path)
    if path.startswith("file:"):
        return True
    return (
        spark.range(1, numPartitions=1)
        .select(udf(can_open, "boolean", useArrow=True)(lit(path)))
        .first()[0]
    )


def get_fallback_content(spark: SparkSession, path: str, content: Column) -> Column:
    """Return `content` for a `binaryFile` scan of the path, or a null column if tasks can open the files directly.

    Spark loads each file's content in full and rejects files of 2 GB or more.
    """
    return lit(None).cast("binary") if can_executors_open(spark, path) else content
