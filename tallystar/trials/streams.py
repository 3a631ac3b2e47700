"""Trial runs of the streaming jobs. Each replays the folder's sheets as incoming files, with one restart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import DateType

from tallystar.frames import estimate_size_bytes, union_with_label
from tallystar.model import CUSTOMERS, EXPENSES, FACTS, SALES, SEQ_COLUMN, Sheet
from tallystar.session import map_in_parallel
from tallystar.sources.delivery import read_sheets
from tallystar.sources.workbooks import PACKED_FILES_TABLE, workbook_files
from tallystar.storage import files
from tallystar.storage.scratch import create_scratch_folder
from tallystar.storage.store import Store
from tallystar.streaming import daily_profit, intake, loads
from tallystar.trials.workspace import fork_warehouse, rows_added

# IDs of the deliveries that land before each start of a stream. Each delivery becomes a micro-batch.
DELIVERIES_PER_START = ((0, 1), (2,))
BYTES_PER_STATE_PARTITION = 64 * 2**20


def stream_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fact rows appended by the streaming load."""
    warehouse = fork_warehouse(spark, folder)
    before = warehouse.snapshot()
    job = partial(loads.stream_incremental_load, dimension_source=folder)
    _replay_deliveries(
        spark, _sheets(spark, folder, SALES, EXPENSES), SEQ_COLUMN, job, warehouse
    )
    appended_dfs = map_in_parallel(
        spark, FACTS, partial(rows_added, before, warehouse.snapshot())
    )
    return union_with_label(
        {fact.name: df for fact, df in appended_dfs.items()}, "table_name"
    )


def stream_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after streaming the customer sheet into it."""
    warehouse = fork_warehouse(spark, folder)
    _replay_deliveries(
        spark,
        _sheets(spark, folder, CUSTOMERS),
        SEQ_COLUMN,
        loads.stream_upsert_customers,
        warehouse,
    )
    return loads.read_customers_with_last_seq(warehouse.snapshot())


def stream_daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily totals after streaming both fact sheets."""
    destination = create_scratch_folder(spark, "daily-profit")
    job = partial(daily_profit.stream_daily_profit, product_source=folder)
    _replay_deliveries(
        spark, _sheets(spark, folder, SALES, EXPENSES), SEQ_COLUMN, job, destination
    )
    return Store(spark, destination).snapshot().read(daily_profit.DAILY_PROFIT)


def stream_workbook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file ledger after streaming all workbooks."""
    staging = create_scratch_folder(spark, "staging")
    _replay_deliveries(
        spark,
        {PACKED_FILES_TABLE: workbook_files(spark, folder)},
        "file_seq",
        intake.stream_workbook_intake,
        staging,
    )
    return (
        Store(spark, staging)
        .snapshot()
        .read(intake.FILE_LEDGER)
        .drop("file_name", "reason")
    )


def stream_dedupe_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated expenses after streaming the expense sheet."""
    staging = create_scratch_folder(spark, "staging")
    sheets = _sheets(spark, folder, EXPENSES)
    estimated_partitions = (
        estimate_size_bytes(sheets[EXPENSES.table]) // BYTES_PER_STATE_PARTITION
    )
    job = partial(
        intake.stream_dedupe_expenses,
        state_partitions=max(
            estimated_partitions, spark.sparkContext.defaultParallelism
        ),
    )
    _replay_deliveries(spark, sheets, SEQ_COLUMN, job, staging)
    return (
        spark.read.schema(EXPENSES.retyped(expense_date=DateType()).schema)
        .parquet(staging)
        .drop(SEQ_COLUMN)
    )


def _sheets(spark: SparkSession, folder: str, *sheets: Sheet) -> dict[str, DataFrame]:
    return {sheet.table: df for sheet, df in read_sheets(spark, folder, sheets).items()}


def _replay_deliveries(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    key: str,
    job: Callable[..., None],
    target: str | Store,
) -> None:
    """Split the tables into deliveries, land them in groups, and start the job after each group.

    Rows are hash-partitioned into deliveries by `key`, so that they arrive out of order.
    """
    root = create_scratch_folder(spark, "replay")
    num_deliveries = sum(map(len, DELIVERIES_PER_START))

    def write_deliveries(table_name: str) -> dict[str, int]:
        """Write a table partitioned by delivery and return the file count of each non-empty partition."""
        pending_dir = f"{root}/waiting/{table_name}"
        delivery_col = pmod(xxhash64(key), lit(num_deliveries))
        tables[table_name].withColumn("delivery", delivery_col).write.partitionBy(
            "delivery"
        ).parquet(pending_dir)
        files.create_folder(spark, f"{root}/landing/{table_name}")
        return {
            partition: len(files.list_folder(spark, f"{pending_dir}/{partition}"))
            for partition in files.list_folder(spark, pending_dir)
        }

    file_counts = map_in_parallel(spark, tables, write_deliveries)
    files_per_batch = max(
        (count for counts in file_counts.values() for count in counts.values()),
        default=None,
    )
    for delivery_ids in DELIVERIES_PER_START:
        for table_name, partition in product(
            tables, (f"delivery={delivery_id}" for delivery_id in delivery_ids)
        ):
            if partition in file_counts[table_name]:
                files.rename(
                    spark,
                    f"{root}/waiting/{table_name}/{partition}",
                    f"{root}/landing/{table_name}/{partition}",
                )
        job(
            spark,
            f"{root}/landing",
            target,
            f"{root}/progress",
            files_per_batch=files_per_batch,
        )
