"""Test the output and idempotency of single-table repair jobs."""

from datetime import date
from functools import partial

import pytest

from tallystar import Store, full_load, incremental_load
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EXPENSES,
    FACT_SALES,
    STAR_TABLES,
)
from tallystar.plans import dimensions, repairs
from tallystar.plans.layout import partition_facts
from tallystar.quality.keys import find_orphan_facts
from tests.compare import rows, values
from tests.tables import (
    expense,
    make_january_calendar,
    make_edge_case_tables,
    product,
    sale,
    stored_sale,
    write_tables,
)

PERIOD = {"first_day": date(2022, 2, 10), "last_day": date(2022, 8, 5)}
JOBS = {
    "backfill": (repairs.backfill_late_sales, FACT_SALES),
    "reload": (partial(repairs.reload_sales_period, **PERIOD), FACT_SALES),
    "restate": (repairs.restate_sales_costs, FACT_SALES),
    "merge": (repairs.merge_expenses_by_id, FACT_EXPENSES),
    "recover": (dimensions.recover_orphan_customers, DIM_CUSTOMER),
    "refresh": (
        partial(dimensions.refresh_dimension, dimension=DIM_PRODUCT),
        DIM_PRODUCT,
    ),
    "calendar": (dimensions.complete_calendar, DIM_DATE),
}


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(size=600, seed=1)
    )


@pytest.mark.parametrize("name", JOBS)
def test_repair_is_idempotent_and_modifies_only_its_target_table(
    spark, odd, tmp_path, name
):
    job, table = JOBS[name]
    warehouse = Store(spark, odd).fork(str(tmp_path), [DIM_DATE, *STAR_TABLES])
    snapshots = [warehouse.snapshot()]
    for _ in range(2):
        job(spark, odd, warehouse)
        snapshots.append(warehouse.snapshot())
    original_rows, repaired_rows, rerun_rows = (
        rows(snapshot.read(table)) for snapshot in snapshots
    )
    assert original_rows != repaired_rows == rerun_rows
    assert all(
        snapshots[0].pieces(other) == snapshots[2].pieces(other)
        for other in (DIM_DATE, *STAR_TABLES)
        if other != table
    )


def test_backfill_appends_latest_source_rows_beyond_stored_count(spark, folder_with):
    raw_sales = [sale("2024-01-02", price=price) for price in (1, 2, 3, 4)] + [
        sale("2024-01-05 23:00"),
        sale("2024-01-06"),
    ]
    fact_sales = [
        stored_sale(98),
        stored_sale(98, status="edited"),
        stored_sale(95, quantity=9),
    ]
    folder = folder_with(
        dim_date=make_january_calendar(),
        fact_sales=fact_sales,
        raw_products=[product(10)],
        raw_sales=raw_sales,
    )
    assert values(repairs.backfill_late_sales(spark, folder, folder), "source_seq") == [
        3,
        4,
        5,
    ]
    assert Store(spark, folder).snapshot().read(FACT_SALES).count() == 6


def test_period_reload_leaves_other_partitions_unchanged(spark, folder_with, tmp_path):
    days = ["2023-12-31", "2024-01-31", "2024-02-01", "2024-02-29 23:59", "2024-04-01"]
    old_source, new_source = (
        folder_with(
            raw_products=[product(10)], raw_sales=[sale(day, price=p) for day in days]
        )
        for p in (1, 2)
    )
    warehouse = Store(spark, str(tmp_path))
    full_load(spark, old_source, warehouse, tables=[FACT_SALES], extend_calendar=True)
    partition_facts(spark, warehouse, period="quarter")
    before = warehouse.snapshot()
    repairs.reload_sales_period(
        spark, new_source, warehouse, date(2024, 2, 1), date(2024, 2, 29)
    )
    after = warehouse.snapshot()
    assert [
        row.gross_revenue
        for row in after.read(FACT_SALES).orderBy("date_key").collect()
    ] == [1, 1, 2, 2, 1]
    unchanged_partitions = set(before.pieces(FACT_SALES)) & set(
        after.pieces(FACT_SALES)
    )
    assert {partition.first_day for partition in unchanged_partitions} == {
        date(2023, 10, 1),
        date(2024, 4, 1),
    }


def test_incremental_load_keeps_partitioning_and_compaction_rewrites_only_affected_partitions(
    spark, folder_with
):
    folder = folder_with(
        dim_date=[*make_january_calendar(), (1, "2023-12-31"), (2, "2024-02-01")],
        fact_sales=[stored_sale(1), stored_sale(99), stored_sale(None)],
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-20"), sale("2024-02-01")],
    )
    warehouse = Store(spark, folder)
    partition_facts(spark, warehouse)
    incremental_load(spark, folder, warehouse)
    loaded = warehouse.snapshot()
    partition_facts(spark, warehouse)
    compacted = warehouse.snapshot()

    assert rows(compacted.read(FACT_SALES)) == rows(loaded.read(FACT_SALES))
    assert (len(loaded.pieces(FACT_SALES)), len(compacted.pieces(FACT_SALES))) == (5, 4)
    rewritten_partitions = set(compacted.pieces(FACT_SALES)) - set(
        loaded.pieces(FACT_SALES)
    )
    assert [
        (partition.first_day, partition.last_day) for partition in rewritten_partitions
    ] == [(date(2024, 1, 1), date(2024, 1, 31))]


def test_expense_merge_deduplicates_only_ids_in_source(spark, folder_with):
    fact_expenses = [
        (1, 99, 50, "Rent"),
        *[(2, 99, 50, "Rent")] * 2,
        *[(3, 99, 50, "Rent")] * 2,
        (4, None, 50, "Rent"),
    ]
    raw_expenses = [
        expense(1, "2024-01-01"),
        expense(2, "2024-01-01"),
        expense(3, None),
        expense(4, "2030-01-01"),
    ]
    folder = folder_with(
        dim_date=make_january_calendar(),
        fact_expenses=fact_expenses,
        raw_expenses=[*raw_expenses, expense(5, "2024-01-01")],
    )
    assert rows(
        repairs.merge_expenses_by_id(spark, folder, folder), "expense_id", "outcome"
    ) == {
        (1, "unchanged"): 1,
        (2, "updated"): 1,
        (3, "kept"): 2,
        (4, "unchanged"): 1,
        (5, "inserted"): 1,
    }


def test_customer_recovery_resolves_all_orphan_customer_keys(spark, odd, tmp_path):
    warehouse = Store(spark, odd).fork(str(tmp_path), [DIM_DATE, *STAR_TABLES])
    assert "dim_customer" in values(
        find_orphan_facts(spark, warehouse), "dimension_table"
    )
    dimensions.recover_orphan_customers(spark, odd, warehouse)
    assert "dim_customer" not in values(
        find_orphan_facts(spark, warehouse), "dimension_table"
    )
