"""Temporary warehouses and shared settings for trial runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import DIM_DATE, STAR_TABLES, StarTable, Table
from tallystar.plans.loads import full_load
from tallystar.session import map_in_parallel
from tallystar.storage.scratch import create_scratch_folder
from tallystar.storage.snapshot import Snapshot, read_segments
from tallystar.storage.store import Store

# Latest valid date in the source sheets; later dates are data entry errors.
RUN_DATE = date(2025, 12, 31)

# A forked warehouse is disposable, so trial runs allow a load that leaves it empty.
full_load_allow_empty = partial(full_load, allow_empty=True)


def fork_warehouse(
    spark: SparkSession, folder: str, tables: Iterable[Table] = STAR_TABLES
) -> Store:
    """Create a temporary warehouse initialized with the date dimension and `tables` from `folder`."""
    return Store(spark, folder).fork(
        create_scratch_folder(spark, "warehouse"), [DIM_DATE, *tables]
    )


def read_star_tables(
    snapshot: Snapshot, tables: Iterable[StarTable] = STAR_TABLES
) -> dict[StarTable, DataFrame]:
    """Read the given tables from a warehouse snapshot in parallel."""
    return map_in_parallel(snapshot.spark, tables, snapshot.read)


def rows_added(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return the rows appended to a table between two snapshots."""
    new_segments = [
        segment
        for segment in after.pieces(table)
        if segment not in before.pieces(table)
    ]
    return read_segments(after.spark, new_segments, after.schema(table))
