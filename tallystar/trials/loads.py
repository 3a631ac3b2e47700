"""Trial runs of the full load, the incremental load and their variants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallystar.frames import union_with_label, union_in_model_order
from tallystar.functions.money import total
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EXPENSES,
    FACT_SALES,
    FACTS,
    STAR_TABLES,
    Fact,
    StarTable,
)
from tallystar.operators.calendar import join_calendar_date, resolve_date_key
from tallystar.operators.totals import control_totals
from tallystar.plans import catch_up, loads, lookback, strict
from tallystar.plans.audit import RUN_AUDIT
from tallystar.quality.reconcile import compare_warehouses
from tallystar.session import run_in_parallel
from tallystar.storage.runlog import Event
from tallystar.storage.scratch import create_scratch_folder
from tallystar.storage.snapshot import Snapshot, read_segments
from tallystar.storage.store import Store
from tallystar.trials.workspace import (
    RUN_DATE,
    fork_warehouse,
    rows_added,
    read_star_tables,
    full_load_allow_empty,
)

BACKLOG_DELIVERIES = 8


class InjectedFailure(Exception):
    """Raised to abort a run partway through when testing restart recovery."""


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the four star tables after a full load."""
    return _union_star_tables(_after(full_load_allow_empty, spark, folder))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the four star tables after an incremental load."""
    return _union_star_tables(_after(loads.incremental_load, spark, folder))


def full_load_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals by date key after a full load from the folder's workbooks."""
    snapshot = _after(full_load_allow_empty, spark, folder, source_format="xlsx")
    return control_totals(
        read_star_tables(snapshot), by="date_key", measure="total_cost"
    )


def incremental_load_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals by label after an incremental load from the folder's workbooks."""
    snapshot = _after(loads.incremental_load, spark, folder, source_format="xlsx")
    return control_totals(read_star_tables(snapshot), by="label", measure="total_cost")


def incremental_load_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals by label after an incremental load into a warehouse with only the date dimension."""
    warehouse = fork_warehouse(spark, folder, tables=())
    loads.incremental_load(spark, folder, warehouse)
    return control_totals(read_star_tables(warehouse.snapshot()), by="label")


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows of an incremental load. No run date is set, so no rows are held as future-dated."""
    return (
        _after(loads.incremental_load, spark, folder).read(RUN_AUDIT).drop("rows_held")
    )


def incremental_load_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Run two consecutive calendar-extending loads and return appended totals per fact and day, flagging new days."""
    warehouse = fork_warehouse(spark, folder)
    before = warehouse.snapshot()
    for _ in range(2):
        loads.incremental_load(spark, folder, warehouse, extend_calendar=True)
    after = warehouse.snapshot()
    new_days = rows_added(before, after, DIM_DATE).selectExpr(
        "date_key", "true AS day_added"
    )

    def get_appended_rows(fact: Fact) -> DataFrame:
        return rows_added(before, after, fact).select(
            "date_key", col(fact.amount).alias("amount")
        )

    appended_df = union_with_label(
        {fact.name: get_appended_rows(fact) for fact in FACTS}, "table_name"
    )
    daily_totals = appended_df.groupBy("table_name", "date_key").agg(
        count(lit(1)).alias("row_count"), total("amount").alias("amount")
    )
    flagged_df = (
        join_calendar_date(daily_totals, after.read(DIM_DATE), "left")
        .join(new_days, "date_key", "left")
        .fillna(False)
    )
    return flagged_df.select(
        "table_name", "calendar_date", "row_count", "amount", "day_added"
    )


def incremental_load_date_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact's appended and held row counts, and its watermark with and without the run-date guard."""
    snapshot = _after(
        loads.incremental_load, spark, folder, tables=FACTS, run_date=RUN_DATE
    )

    def get_max_held_date(fact: Fact) -> DataFrame:
        future_dated_df = read_segments(
            spark,
            snapshot.pieces(loads.get_future_dated_table(fact)),
            fact.sheet.schema,
        )
        keyed_df = resolve_date_key(
            future_dated_df, snapshot.read(DIM_DATE), fact.date_column
        )
        return keyed_df.agg(F.max("calendar_date").alias("last_held_day"))

    max_held_dates = union_with_label(
        {fact.name: get_max_held_date(fact) for fact in FACTS}, "table_name"
    )
    return (
        snapshot.read(RUN_AUDIT)
        .join(max_held_dates, "table_name")
        .selectExpr(
            "table_name",
            "mark_before",
            "rows_inserted AS rows_appended",
            "rows_held",
            "mark_after",
            "greatest(mark_after, last_held_day) AS unguarded_mark",
        )
    )


def incremental_load_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact control totals by date key, with `lookback_days`, after a load that reloads a lookback window."""
    warehouse = fork_warehouse(spark, folder)
    reloads = lookback.incremental_load_with_lookback(
        spark, folder, warehouse, run_date=RUN_DATE
    )
    lookback_days = coalesce(
        *(
            when(col("table_name") == fact.name, reloads[fact].lookback_days)
            for fact in FACTS
        )
    )
    totals = control_totals(
        read_star_tables(warehouse.snapshot(), FACTS), by="date_key"
    )
    return totals.select(
        "table_name",
        "date_key",
        lookback_days.alias("lookback_days"),
        "row_count",
        "amount",
        "profit",
    )


def full_versus_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compare, per table, the rows present only after a full load (first) or only after an incremental load (second).

    A full load picks up late-arriving and edited rows, but loses any history no longer in the source sheets.
    """
    full_warehouse = fork_warehouse(spark, folder)
    incremental_warehouse = fork_warehouse(spark, folder)
    run_in_parallel(
        spark,
        lambda: full_load_allow_empty(spark, folder, full_warehouse),
        lambda: loads.incremental_load(spark, folder, incremental_warehouse),
    )
    return compare_warehouses(spark, full_warehouse, incremental_warehouse)


def strict_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation findings of a full load that checks its keys first."""
    report_dir = create_scratch_folder(spark, "report")
    return strict.strict_full_load(
        spark, folder, fork_warehouse(spark, folder), report_dir, allow_empty=True
    )


def catch_up_sales_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after loading the sales sheet as a backlog of eight deliveries."""
    warehouse = fork_warehouse(spark, folder)
    ledger = catch_up.catch_up_sales(
        spark, folder, warehouse, deliveries=BACKLOG_DELIVERIES, run_date=RUN_DATE
    )
    return ledger.drop("run_id")


def full_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control totals readers see when a full load fails after its dimension writes, and after a restart."""
    location = fork_warehouse(spark, folder).location
    _run_until_written(DIM_PRODUCT, full_load_allow_empty, spark, folder, location)
    snapshots = {"stopped": Store(spark, location).snapshot()}
    full_load_allow_empty(spark, folder, location)
    snapshots["restarted"] = Store(spark, location).snapshot()
    return union_with_label(
        {
            phase: control_totals(read_star_tables(snapshot), by=None)
            for phase, snapshot in snapshots.items()
        },
        "phase",
    )


def incremental_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact control totals after restarting a load that failed between its two appends."""
    location = fork_warehouse(spark, folder).location
    _run_until_written(FACT_SALES, loads.incremental_load, spark, folder, location)
    loads.incremental_load(spark, folder, location)
    return control_totals(
        read_star_tables(Store(spark, location).snapshot(), FACTS), by="date_key"
    )


def clear_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each of the five tables before and after clearing the warehouse."""
    warehouse = fork_warehouse(spark, folder)
    snapshots = {"before": warehouse.snapshot()}
    loads.clear_warehouse(spark, warehouse)
    snapshots["after"] = warehouse.snapshot()

    def count_rows(snapshot: Snapshot) -> DataFrame:
        counts = {
            table.name: snapshot.read(table).selectExpr("count(*) AS row_count")
            for table in (DIM_DATE, *STAR_TABLES)
        }
        return union_with_label(counts, "table_name")

    return union_with_label(
        {phase: count_rows(snapshot) for phase, snapshot in snapshots.items()}, "phase"
    )


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after a full load of only that table."""
    return _after(full_load_allow_empty, spark, folder, tables=[DIM_CUSTOMER]).read(
        DIM_CUSTOMER
    )


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after a full load of only that table."""
    return _after(full_load_allow_empty, spark, folder, tables=[DIM_PRODUCT]).read(
        DIM_PRODUCT
    )


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table, with revenue, cost and profit, after a full load of only that table."""
    return _after(full_load_allow_empty, spark, folder, tables=[FACT_SALES]).read(
        FACT_SALES
    )


def load_fact_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expense fact table after a full load of only that table."""
    return _after(full_load_allow_empty, spark, folder, tables=[FACT_EXPENSES]).read(
        FACT_EXPENSES
    )


def append_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table after appending the sales dated after its watermark."""
    return _after(loads.incremental_load, spark, folder, tables=[FACT_SALES]).read(
        FACT_SALES
    )


def append_fact_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expense fact table after appending the expenses dated after its watermark."""
    return _after(loads.incremental_load, spark, folder, tables=[FACT_EXPENSES]).read(
        FACT_EXPENSES
    )


def count_inserted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of rows appended to each fact table, as observed during the write."""
    audit = _after(loads.incremental_load, spark, folder, tables=FACTS).read(RUN_AUDIT)
    return audit.select("table_name", "rows_inserted")


def _after(
    load_fn: Callable[..., object], spark: SparkSession, folder: str, **options: object
) -> Snapshot:
    warehouse = fork_warehouse(spark, folder)
    load_fn(spark, folder, warehouse, **options)
    return warehouse.snapshot()


def _union_star_tables(snapshot: Snapshot) -> DataFrame:
    return union_in_model_order(
        {table.name: df for table, df in read_star_tables(snapshot).items()},
        "table_name",
    )


def _run_until_written(
    last_table: StarTable,
    load_fn: Callable[..., object],
    spark: SparkSession,
    folder: str,
    location: str,
) -> None:
    """Run a load with sequential table writes and abort it as soon as `last_table` is written."""

    def inject_failure(event: Event) -> None:
        if event.stage in (f"write {last_table.name}", f"skip {last_table.name}"):
            raise InjectedFailure(event.stage)

    try:
        load_fn(
            spark,
            folder,
            Store(spark, location, parallel=False, listener=inject_failure),
        )
    except InjectedFailure:
        return
    raise RuntimeError(f"the load ended without writing {last_table.name}")
