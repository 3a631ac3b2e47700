"""Test streaming jobs with restarts, replayed micro-batches and out-of-order data."""

import os
from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar import Store, incremental_load
from tallystar.model import DIM_CUSTOMER, FACT_EXPENSES, FACT_SALES, SALES, SHEETS
from tallystar.operators.cleaning import MissingColumnsError
from tallystar.streaming import daily_profit, intake, loads
from tests.compare import collect_by_key, get_executed_plans, rows, values
from tests.spreadsheets import make_workbook
from tests.tables import (
    make_arrow_table,
    customer,
    expense,
    make_january_calendar,
    product,
    sale,
    stored_sale,
)


class LandingZone:
    """A landing folder for input files and its streaming checkpoint location."""

    def __init__(self, root):
        self.folder = root / "landing"
        self.progress = str(root / "progress")
        self._numbers = count()
        for sheet in SHEETS:
            (self.folder / sheet.table).mkdir(parents=True)

    def deliver(self, table, *new_rows):
        file_index = next(self._numbers)
        pq.write_table(
            make_arrow_table(table, new_rows, 100 * file_index),
            self.folder / table / f"{file_index}.parquet",
        )

    def run(self, spark, job, target, **options):
        job(spark, str(self.folder), target, self.progress, **options)


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture
def folder(folder_with):
    return folder_with(
        dim_date=make_january_calendar(),
        fact_sales=[stored_sale(95)],
        dim_customer=[customer(9)],
        raw_products=[product(10)],
    )


class FailAfterPublish(Store):
    """A store that fails after publishing a micro-batch but before Spark checkpoints it, forcing a replay."""

    def _publish(self, base, changes, progress):
        super()._publish(base, changes, progress)
        if progress:
            raise InterruptedError


def test_watermark_persists_across_restarts_and_never_advances(spark, landing, folder):
    landing.deliver("raw_sales", sale("2024-01-20"), sale("2024-01-05 18:00"))
    landing.deliver("raw_sales", sale("2024-01-20 09:00"))
    landing.run(
        spark,
        loads.stream_incremental_load,
        folder,
        dimension_source=folder,
        files_per_batch=1,
    )
    landing.deliver("raw_sales", sale("2024-01-06"), sale("2024-01-04"))
    landing.deliver("raw_expenses", expense(1, "2024-01-01"))
    landing.run(spark, loads.stream_incremental_load, folder, dimension_source=folder)

    warehouse = Store(spark, folder)
    assert values(warehouse.snapshot().read(FACT_SALES), "date_key") == [80, 80, 94, 95]
    assert warehouse.snapshot().read(FACT_EXPENSES).count() == 1
    assert rows(warehouse.runs(), "job")["stream_fact_sales",] == 3


def test_replayed_batch_is_skipped(spark, landing, folder):
    landing.deliver("raw_sales", sale("2024-01-20"), sale("2030-01-01"))
    with pytest.raises(StreamingQueryException):
        landing.run(
            spark,
            loads.stream_incremental_load,
            FailAfterPublish(spark, folder),
            dimension_source=folder,
        )
    landing.run(spark, loads.stream_incremental_load, folder, dimension_source=folder)
    assert values(Store(spark, folder).snapshot().read(FACT_SALES), "date_key") == [
        80,
        95,
        None,
    ]
    assert "skip replayed batch 0" in values(Store(spark, folder).run_log(), "stage")


def test_daily_profit_includes_late_data_and_counts_replayed_batch_once(
    spark, landing, folder
):
    landing.deliver(
        "raw_sales",
        sale("2024-01-02"),
        sale("2044-01-01"),
        sale("2024-01-03", product=99),
    )
    with pytest.raises(StreamingQueryException):
        landing.run(
            spark,
            daily_profit.stream_daily_profit,
            FailAfterPublish(spark, folder),
            product_source=folder,
        )
    landing.deliver("raw_sales", sale("2024-01-02 12:00", quantity=2))
    landing.deliver(
        "raw_expenses", expense(1, "2024-01-02", 10), expense(2, "2024-01-09", 7)
    )
    landing.run(spark, daily_profit.stream_daily_profit, folder, product_source=folder)
    assert rows(Store(spark, folder).snapshot().read(daily_profit.DAILY_PROFIT)) == {
        (date(2024, 1, 2), 2, 15, 3, 10, -7): 1,
        (date(2024, 1, 9), 0, 0, 0, 7, -7): 1,
        (date(2044, 1, 1), 1, 5, 1, 0, 1): 1,
    }


def test_customer_upsert_ignores_stale_out_of_order_rows(spark, landing, folder):
    landing.deliver(
        "raw_customers", (50, *customer(1, "Newer")), (-7, *customer(9, "Streamed"))
    )
    landing.run(spark, loads.stream_upsert_customers, folder)
    landing.deliver(
        "raw_customers", (40, *customer(1, "Older")), (60, *customer(9, None))
    )
    landing.run(spark, loads.stream_upsert_customers, folder)
    customers_df = loads.read_customers_with_last_seq(Store(spark, folder).snapshot())
    assert rows(customers_df, "customer_id", "segment", "last_seq") == {
        (1, "Newer", 50): 1,
        (9, "Streamed", -7): 1,
    }


def test_expense_deduplication_state_persists_across_restarts(spark, landing, tmp_path):
    staging_path = str(tmp_path / "staging")
    original_conf = spark.conf.getAll
    landing.deliver("raw_expenses", expense(1, "2024-01-01"), expense(2, "2044-01-01"))
    landing.run(spark, intake.stream_dedupe_expenses, staging_path)
    landing.deliver(
        "raw_expenses", expense(1, "2024-01-01 17:00"), expense(1, "2024-01-01", 5)
    )
    landing.deliver("raw_expenses", expense(3, "2001-01-01"))
    landing.run(spark, intake.stream_dedupe_expenses, staging_path)
    assert rows(spark.read.parquet(staging_path), "expense_id", "amount") == {
        (1, 50): 1,
        (1, 5): 1,
        (2, 50): 1,
        (3, 50): 1,
    }
    assert spark.conf.getAll == original_conf


def test_stream_fails_to_start_when_required_column_is_missing(spark, landing, folder):
    without_segment = make_arrow_table("raw_customers", [customer(1)]).drop_columns(
        "segment"
    )
    pq.write_table(
        without_segment, landing.folder / "raw_customers" / "branch 1.parquet"
    )
    with pytest.raises(MissingColumnsError, match="segment"):
        landing.run(spark, loads.stream_upsert_customers, folder)


def test_each_workbook_file_is_staged_exactly_once(spark, landing, tmp_path):
    sheets = {sheet.name: [list(sheet.headers.values())] for sheet in SHEETS}
    sheets[SALES.name] += [
        sale(45292, quantity=3, price=1.005),
        sale(45292, status="N/A"),
    ]
    staging_store = Store(spark, str(tmp_path / "staging"))
    # The truncated file is synthetic test data.
    for workbooks in (
        {"a": make_workbook(sheets), "cut": make_workbook(sheets)[:99]},
        {"again": make_workbook(sheets)},
    ):
        for name, content in workbooks.items():
            (landing.folder / f"{name}.xlsx").write_bytes(content)
        landing.run(spark, intake.stream_workbook_intake, staging_store)

    ledger_df = staging_store.snapshot().read(intake.FILE_LEDGER)
    assert rows(ledger_df, "accepted", "rows_read", "rows_staged", "gross_revenue") == {
        (True, 2, 1, Decimal("3.03")): 2,
        (False, 0, 0, 0): 1,
    }
    assert collect_by_key(ledger_df.filter("NOT accepted"), "accepted", "reason")[
        False
    ].startswith("unreadable")
    assert staging_store.snapshot().read(intake.STAGED_SALES).count() == 2
    assert values(ledger_df, "file_seq") == [1, 2, 3]


@pytest.mark.parametrize(
    ("job", "table", "column", "bad_file"),
    [
        (loads.stream_incremental_load, "raw_sales", "sale_date", 0),
        (loads.stream_upsert_customers, "raw_customers", "segment", 1),
        (daily_profit.stream_daily_profit, "raw_expenses", "amount", 2),
        (intake.stream_dedupe_expenses, "raw_expenses", "expense_type", 1),
    ],
)
def test_stream_fails_on_missing_column_and_resumes_after_file_is_fixed(
    spark, landing, folder_with, tmp_path, job, table, column, bad_file
):
    def make_input_table(file_index):
        day = f"2024-01-1{file_index}"
        row_by_table = {
            "raw_sales": sale(day),
            "raw_customers": customer(file_index),
            "raw_expenses": expense(file_index, day),
        }
        return make_arrow_table(table, [row_by_table[table]], file_index)

    landing.deliver("raw_products", product(10))
    landing.deliver("raw_customers")
    paths = [
        landing.folder / table / f"branch {file_index}.parquet"
        for file_index in range(3)
    ]
    for file_index, path in enumerate(paths):
        pq.write_table(
            make_input_table(file_index).drop_columns(
                [column] if file_index == bad_file else []
            ),
            path,
        )
        os.utime(path, (file_index, file_index))
    uses_parquet_sink = job is intake.stream_dedupe_expenses
    target = (
        str(tmp_path / "staging")
        if uses_parquet_sink
        else folder_with(dim_date=make_january_calendar())
    )
    with pytest.raises(
        MissingColumnsError,
        match=f"branch {bad_file}.parquet lacks required columns: {column}",
    ):
        landing.run(spark, job, target, files_per_batch=2)

    pq.write_table(make_input_table(bad_file), paths[bad_file])
    landing.run(spark, job, target, files_per_batch=2)
    output_table = {
        "raw_sales": FACT_SALES,
        "raw_customers": DIM_CUSTOMER,
        "raw_expenses": daily_profit.DAILY_PROFIT,
    }[table]
    assert (
        spark.read.parquet(target)
        if uses_parquet_sink
        else Store(spark, target).snapshot().read(output_table)
    ).count() == 3


def test_small_micro_batch_after_batch_load_preserves_ordering_without_shuffling_dimension(
    spark, landing, folder, folder_with
):
    landing.deliver("raw_customers", (50, *customer(1, "Newer")))
    landing.run(spark, loads.stream_upsert_customers, folder)
    incremental_load(
        spark, folder_with(raw_customers=[customer(2)]), folder, tables=[DIM_CUSTOMER]
    )
    [dimension_piece] = Store(spark, folder).snapshot().pieces(DIM_CUSTOMER)
    landing.deliver("raw_customers", (40, *customer(1, "Older")), (41, *customer(3)))
    landing.run(spark, loads.stream_upsert_customers, folder)

    [rewrite_plan] = [
        plan
        for plan in get_executed_plans(spark)
        if f"InMemoryFileIndex [{dimension_piece.path}]" in plan
    ]
    assert (
        "BroadcastHashJoin" in rewrite_plan and "hashpartitioning" not in rewrite_plan
    )
    customers_df = loads.read_customers_with_last_seq(Store(spark, folder).snapshot())
    assert collect_by_key(customers_df, "customer_id", "last_seq") == {
        1: 50,
        2: None,
        3: 41,
        9: None,
    }
    assert collect_by_key(customers_df, "customer_id", "segment")[1] == "Newer"
