"""Streaming jobs that stage deliveries for a later load: workbook ingestion and expense deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import BooleanType, LongType, StringType

from tallystar.functions.dates import to_calendar_date
from tallystar.functions.money import total
from tallystar.model import EXPENSES, MONEY_TOTAL, SALES, Table
from tallystar.operators.cleaning import EXTRAS_FILLED, drop_incomplete
from tallystar.sources.workbooks import (
    FILE_KEY_COLUMNS,
    FILE_SCHEMA,
    PACKED_FILES_TABLE,
    WorkbookScan,
    from_binary_files,
)
from tallystar.storage import files
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store
from tallystar.streaming.batches import (
    build_file_stream_reader,
    run_available_now,
    publish_each_batch,
    read_sheet_stream,
)

STAGED_SALES = Table("staged_sales")
FILE_LEDGER = Table.with_columns(
    "file_ledger",
    file_seq=LongType(),
    file_name=StringType(),
    accepted=BooleanType(),
    reason=StringType(),
    rows_read=LongType(),
    rows_staged=LongType(),
    gross_revenue=MONEY_TOTAL,
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Deduplication state is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_workbook_intake(
    spark: SparkSession,
    landing: str,
    staging: str | Store,
    progress: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Append the complete sales rows of new workbooks to `staged_sales`, processing each file exactly once.

    Each file gets a `file_ledger` row with its acceptance status, rejection `reason`, row counts and revenue.
    `landing` holds either individual .xlsx files or workbooks packed as Parquet in a `workbook_files` folder.
    """
    reader = build_file_stream_reader(spark, files_per_batch)
    packed_path = f"{landing}/{PACKED_FILES_TABLE}"
    if files.exists(spark, packed_path):
        stream = reader.schema(FILE_SCHEMA).parquet(packed_path)
    else:
        xlsx_reader = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.xlsx")
        )
        stream = xlsx_reader.load(landing)
    publish_each_batch(
        stream,
        open_store(spark, staging),
        progress,
        "stream_workbook_intake",
        _stage_workbooks,
    )


def _stage_workbooks(run: Run, batch: DataFrame) -> None:
    if "file_seq" not in batch.columns:
        last_seq = run.before.read(FILE_LEDGER).agg(F.max("file_seq")).first()[0]
        batch = from_binary_files(stage(batch), first_seq=(last_seq or 0) + 1)
    scan = WorkbookScan(batch)
    sales = drop_incomplete(scan.numbered_rows(SALES)).drop(EXTRAS_FILLED)
    run.perform(
        lambda: run.append(STAGED_SALES, sales),
        lambda: run.append(FILE_LEDGER, _build_file_ledger(scan, sales)),
    )


def _build_file_ledger(scan: WorkbookScan, sales: DataFrame) -> DataFrame:
    file_totals = sales.groupBy(*FILE_KEY_COLUMNS).agg(
        count(lit(1)).alias("rows_staged"),
        total(expr("quantity * unit_price")).alias("gross_revenue"),
    )
    all_files = scan.layouts().filter(col("sheet_name") == SALES.name)
    return (
        all_files.join(scan.refused_files(), FILE_KEY_COLUMNS, "left")
        .join(file_totals, FILE_KEY_COLUMNS, "left")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "reason IS NULL AS accepted",
            "reason",
            "IF(reason IS NULL, data_rows, 0) AS rows_read",
            "coalesce(rows_staged, 0) AS rows_staged",
            "coalesce(gross_revenue, 0) AS gross_revenue",
        )
    )


def stream_dedupe_expenses(
    spark: SparkSession,
    landing: str,
    staging: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    text_ids: bool = False,
) -> None:
    """Deduplicate new, complete expense rows and append them to the Parquet folder `staging`.

    Duplicates match on ID, date, amount and type, so corrections are kept. There is no watermark, because
    a single future-dated row would advance it and cause all subsequent rows to be dropped as late.
    `state_partitions` sets the number of state store partitions. It defaults to the session's shuffle
    partitions and cannot be changed after the first start.
    """
    session = _clone_session_with_defaults(spark, STATE_STORE_SETTINGS)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    expenses = drop_incomplete(
        read_sheet_stream(
            session, landing, EXPENSES.with_text_ids(text_ids), files_per_batch
        )
    )
    deduplicated_df = (
        expenses.withColumn("expense_date", to_calendar_date("expense_date"))
        .select(*EXPENSES.columns)
        .distinct()
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", staging)
    run_available_now(writer, f"{progress}/stream_dedupe_expenses/checkpoint")


def _clone_session_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Clone the session, applying `defaults` for any unset config keys. The original is not modified."""
    session = spark.newSession()
    for name, value in {**defaults, **spark.conf.getAll}.items():
        if name in defaults or session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
