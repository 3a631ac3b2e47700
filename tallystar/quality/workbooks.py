"""Pre-load validation of incoming workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.lookup import lookup
from tallystar.sources.workbooks import inspect_sheet_layouts, workbook_files
from tallystar.storage.scratch import stage


def check_workbook_layouts(
    spark: SparkSession, folder: str, *, file_names: bool = False
) -> DataFrame:
    """Return one row per sheet (four per workbook) with its `verdict`, missing and extra headers, and row count.

    `verdict` is ok, missing_headers, missing_sheet or unreadable. For a duplicate file, `copy_of` is the
    `file_seq` of the first byte-identical file. Set `file_names` to include a `file_name` column.
    """
    layouts_df = stage(inspect_sheet_layouts(workbook_files(spark, folder)))
    first_seen_df = layouts_df.groupBy("file_digest").agg(
        F.min("file_seq").alias("first_seq")
    )
    return lookup(layouts_df, first_seen_df, "file_digest").selectExpr(
        "file_seq",
        "sheet_name",
        "verdict",
        "missing_headers",
        "extra_headers",
        "data_rows",
        "nullif(first_seq, file_seq) AS copy_of",
        *(["file_name"] if file_names else []),
    )
