"""Streaming loads that update the warehouse from new files without reprocessing earlier ones."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import LongType

from tallystar.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    PRODUCTS,
    SEQ_COLUMN,
    Fact,
    Table,
)
from tallystar.operators.calendar import resolve_date_key
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup
from tallystar.operators.marks import is_after_watermark, read_mark
from tallystar.operators.measures import get_non_null_unit_costs, apply_unit_costs
from tallystar.operators.upsert import get_latest_row_per_key, upsert_rows_only
from tallystar.plans.loads import incremental_load, read_calendar
from tallystar.session import map_in_parallel, run_in_parallel
from tallystar.sources.delivery import Delivery, read_delivery
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.snapshot import Snapshot
from tallystar.storage.store import Store, open_store
from tallystar.streaming.batches import (
    load_or_init_settings,
    publish_each_batch,
    read_sheet_stream,
)

LAST_SEQ = "last_seq"
CUSTOMER_POSITIONS = Table.with_columns(
    "customer_positions", customer_id=LongType(), last_seq=LongType()
)


def stream_incremental_load(
    spark: SparkSession,
    landing: str,
    warehouse: str | Store,
    progress: str,
    *,
    dimension_source: str | Delivery | None = None,
    files_per_batch: int | None = None,
    text_ids: bool = False,
) -> None:
    """Upsert both dimensions, then append the fact rows from new sales and expense files.

    The watermarks are read on the first start and persisted in `progress`. They never advance, since one
    day's rows may span many files; after that, new rows are identified by file tracking. The fact tables
    therefore match a single batch load, regardless of how the rows are split or when they arrive.

    The customer and product sheets are read in full from `dimension_source`, which defaults to `landing`.
    """
    store = open_store(spark, warehouse)
    sheets = [table.sheet.with_text_ids(text_ids) for table in DIMENSIONS]
    dimension_delivery = read_delivery(
        spark, dimension_source or landing, sheets=sheets
    )
    watermarks, unit_costs = run_in_parallel(
        spark,
        lambda: load_or_init_settings(
            spark, f"{progress}/marks.json", partial(_read_watermarks, store.snapshot())
        ),
        lambda: stage(get_non_null_unit_costs(dimension_delivery.sheets[PRODUCTS])),
    )
    incremental_load(spark, dimension_delivery, store, tables=DIMENSIONS)

    def append_batch(fact: Fact, run: Run, batch: DataFrame) -> None:
        valid_df = (
            apply_unit_costs(batch, unit_costs)
            if fact == FACT_SALES
            else drop_incomplete(batch)
        )
        run.append(
            fact,
            resolve_date_key(valid_df, read_calendar(run.before), fact.date_column),
        )

    def run_fact_stream(fact: Fact) -> None:
        watermark = watermarks[fact.name] and date.fromisoformat(watermarks[fact.name])
        is_new_or_undated = is_after_watermark(fact.date_column, watermark) | isnull(
            fact.date_column
        )
        new_rows = read_sheet_stream(
            spark,
            landing,
            fact.sheet.with_text_ids(text_ids),
            files_per_batch,
            is_new_or_undated,
        )
        publish_each_batch(
            new_rows,
            store,
            progress,
            f"stream_{fact.name}",
            partial(append_batch, fact),
        )

    map_in_parallel(spark, FACTS, run_fact_stream)


def _read_watermarks(stored: Snapshot) -> dict[str, str | None]:
    watermarks = map_in_parallel(stored.spark, FACTS, partial(read_mark, stored))
    return {
        fact.name: watermark and watermark.isoformat()
        for fact, watermark in watermarks.items()
    }


def stream_upsert_customers(
    spark: SparkSession,
    landing: str,
    warehouse: str | Store,
    progress: str,
    *,
    files_per_batch: int | None = None,
    text_ids: bool = False,
) -> None:
    """Upsert new customer rows into the dimension, one micro-batch at a time.

    Each customer's latest `source_seq` is tracked in the `customer_positions` table, which other jobs do not
    modify, so an older row that arrives out of order cannot overwrite a newer one.
    """
    stream = drop_incomplete(
        read_sheet_stream(
            spark, landing, CUSTOMERS.with_text_ids(text_ids), files_per_batch
        )
    )
    publish_each_batch(
        stream,
        open_store(spark, warehouse),
        progress,
        "stream_dim_customer",
        _upsert_customers,
    )


def read_customers_with_last_seq(stored: Snapshot) -> DataFrame:
    """Read the customer dimension with `last_seq`, which is null for customers never written by a stream."""
    return stored.read(DIM_CUSTOMER).join(
        stored.read(CUSTOMER_POSITIONS), DIM_CUSTOMER.key, "left"
    )


def _upsert_customers(run: Run, batch: DataFrame) -> None:
    """Deduplicate, stage and upsert the batch. Small batches are broadcast to avoid shuffling the stored rows."""
    key = DIM_CUSTOMER.key
    latest_df = stage(get_latest_row_per_key(batch, key, DIM_CUSTOMER.attributes))
    if run.before.pieces(CUSTOMER_POSITIONS):
        matched_df = lookup(
            run.before.read(CUSTOMER_POSITIONS),
            latest_df.select(key, SEQ_COLUMN),
            key,
            "inner",
        )
        latest_df = stage(
            latest_df.join(
                matched_df.filter(col(LAST_SEQ) > col(SEQ_COLUMN)).select(key),
                key,
                "anti",
            )
        )

    def upsert_table(table: Table) -> None:
        updates_df = latest_df.withColumnRenamed(SEQ_COLUMN, LAST_SEQ).select(
            *table.columns
        )
        run.replace(
            table,
            (
                upsert_rows_only(run.before.read(table), updates_df, key)
                if run.before.pieces(table)
                else updates_df
            ),
        )

    run.perform(
        partial(upsert_table, DIM_CUSTOMER), partial(upsert_table, CUSTOMER_POSITIONS)
    )
