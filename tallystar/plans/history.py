"""SCD Type 2 history tables, maintained alongside the current-state dimension tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallystar.frames import union_all
from tallystar.model import DIMENSIONS, SEQ_COLUMN, Dimension, Table
from tallystar.operators.cleaning import drop_incomplete, require_source_seq
from tallystar.operators.running import with_running_totals
from tallystar.sources.delivery import Delivery, read_sheets
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store


def get_history_table(dimension: Dimension) -> Table:
    """Return the history table for a dimension."""
    return Table(f"{dimension.name}_history")


def build_dimension_history(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> dict[Dimension, DataFrame]:
    """Add new customer and product sheet rows to `dim_customer_history` and `dim_product_history`.

    A key's history is seeded from its existing dimension row, if any. Each complete sheet row that differs from
    the previous one starts a new `version_no`, valid from `from_seq` until `to_seq` or flagged `is_current`. Rows
    are new if their `source_seq` exceeds the maximum seen by earlier runs. Returns both histories in full.
    """
    with open_store(spark, warehouse).run("build_dimension_history") as run:
        sheets = read_sheets(
            spark, source, [dimension.sheet for dimension in DIMENSIONS]
        )
        histories = run.perform(
            *(
                partial(_update_history, run, table, sheets[table.sheet])
                for table in DIMENSIONS
            )
        )
    return dict(zip(DIMENSIONS, histories))


def _update_history(run: Run, dimension: Dimension, sheet_rows: DataFrame) -> DataFrame:
    require_source_seq(sheet_rows, dimension.sheet)
    history_table = get_history_table(dimension)
    closed_versions = []
    seed_rows = run.before.read(dimension).withColumn("version_no", lit(1))
    if run.before.pieces(history_table):
        history = run.before.read(history_table)
        current_versions = history.filter("is_current").drop("to_seq", "is_current")
        closed_versions = [history.filter("NOT is_current")]
        seed_rows = union_all(
            [current_versions, seed_rows.join(current_versions, dimension.key, "anti")]
        )

    progress_key = f"last {SEQ_COLUMN} in {history_table.name}"
    if (last_processed_seq := run.before.progress.get(progress_key)) is not None:
        sheet_rows = sheet_rows.filter(col(SEQ_COLUMN) > last_processed_seq)
    if (max_seq := sheet_rows.agg(F.max(SEQ_COLUMN)).first()[0]) is not None:
        run.progress[progress_key] = max_seq
    new_rows = drop_incomplete(sheet_rows).select(
        *dimension.columns, col(SEQ_COLUMN).alias("from_seq")
    )
    return run.replace(
        history_table,
        union_all(
            [
                _build_versions(union_all([seed_rows, new_rows]), dimension),
                *closed_versions,
            ]
        ),
    ).read()


def _build_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 versions from each key's attribute changes.

    Self-joins on row number replace lag/lead, since a window would sort all of a key's rows in one task.
    """
    key, order_by = dimension.key, ["from_seq"]
    state = struct(*dimension.attributes).alias("state")
    df = df.select(key, "from_seq", "version_no", state, lit(1).alias("rows"))
    df = stage(with_running_totals(df, ["rows"], order_by, [key]))
    previous_rows = df.selectExpr(key, "running_rows + 1 AS running_rows", "state")
    changes = df.join(previous_rows, [key, "running_rows", "state"], "anti")

    version_increments = changes.selectExpr(
        key, "from_seq", "state", "coalesce(version_no, 1) AS step"
    )
    numbered_changes = with_running_totals(
        version_increments, ["step"], order_by, [key]
    )
    versions = stage(
        numbered_changes.selectExpr(
            key, "int(running_step) AS version_no", "from_seq", "state"
        )
    )
    next_versions = versions.selectExpr(
        key, "version_no - 1 AS version_no", "from_seq AS to_seq"
    )
    return versions.join(next_versions, [key, "version_no"], "left").selectExpr(
        key,
        "version_no",
        "from_seq",
        "to_seq",
        "to_seq IS NULL AS is_current",
        "state.*",
    )
