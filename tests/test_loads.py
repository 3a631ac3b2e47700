"""Tests for full and incremental loads on small, hand-written datasets."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from tallystar import Delivery, Store, full_load, incremental_load
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EXPENSES,
    FACT_SALES,
    SHEETS,
    STAR_TABLES,
)
from tallystar.operators.cleaning import MissingColumnsError
from tallystar.operators.marks import read_mark
from tallystar.plans.audit import RUN_AUDIT, UnusableDeliveryError
from tallystar.plans.catch_up import DELIVERY_LEDGER, catch_up_sales
from tallystar.plans.loads import DUPLICATE_IDS, clear_warehouse, get_future_dated_table
from tallystar.plans.lookback import ReloadResult, incremental_load_with_lookback
from tallystar.plans.repairs import reload_sales_period
from tallystar.plans.strict import SALES_VIOLATIONS, strict_full_load
from tallystar.sources.bundle import read_bundle
from tallystar.storage.snapshot import MissingTableError
from tests.compare import collect_by_key, get_executed_plans, rows, values
from tests.tables import (
    make_arrow_table,
    customer,
    expense,
    make_january_calendar,
    make_edge_case_tables,
    product,
    sale,
    stored_sale,
    write_tables,
)

FIRST_SHEETS = {
    "raw_products": [
        product(10),
        product(11, "10.00"),
        product(12, "2.00", category=None),
        product(13, None),
    ],
    "raw_customers": [
        customer(1),
        customer(2, "Corp"),
        customer(3, None),
        customer(5, "Old"),
        customer(5, "Gov"),
    ],
    "raw_expenses": [expense(100, "2024-01-02"), expense(101, "2024-01-09", None)],
    "raw_sales": [
        sale("2024-01-01", quantity=2, price="6.00"),
        sale("2024-01-01", quantity=2, price="6.00"),
        sale("2024-01-05", customer=2, product=11, price="9.00", status="cancelled"),
        sale("2024-01-03", product=12, quantity=3, price="3.00"),
        sale("2024-01-04", customer=3),
        sale("2024-01-07", product=13),
        sale("2024-01-08", product=99),
        sale("2024-01-09", status=None),
    ],
}
SECOND_SHEETS = {
    "raw_products": [product(10, "5.00")],
    "raw_customers": [
        customer(1, "Online"),
        customer(1, "VIP"),
        customer(2, None),
        customer(4, "New"),
    ],
    "raw_expenses": [expense(102, "2024-01-03")],
    "raw_sales": [
        sale("2024-01-05 18:00"),
        sale("2024-01-06 09:30", quantity=2, price="6.00"),
        sale(None),
    ],
}


def contents(store):
    snapshot = store.snapshot()
    return {table.name: rows(snapshot.read(table)) for table in STAR_TABLES}


@pytest.fixture(scope="module")
def first(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("first"),
        {**FIRST_SHEETS, "dim_date": make_january_calendar()},
    )


@pytest.fixture(scope="module")
def second(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("second"), SECOND_SHEETS)


@pytest.fixture(scope="module")
def loaded(spark, first, tmp_path_factory):
    store = Store(spark, first).fork(str(tmp_path_factory.mktemp("loaded")), [DIM_DATE])
    full_load(spark, first, store)
    return store


@pytest.fixture
def warehouse(loaded, tmp_path):
    return loaded.fork(str(tmp_path / "warehouse"), [DIM_DATE, *STAR_TABLES, RUN_AUDIT])


def test_full_load_joins_costs_before_cleaning_and_keeps_duplicate_and_orphan_facts(
    loaded,
):
    snapshot = loaded.snapshot()
    assert collect_by_key(snapshot.read(DIM_CUSTOMER), "customer_id", "segment") == {
        1: "Retail",
        2: "Corp",
        5: "Gov",
    }
    assert values(snapshot.read(DIM_PRODUCT), "product_id") == [10, 11]
    assert rows(snapshot.read(FACT_SALES)) == {
        (99, 1, 10, 2, 12, 8, 4, "paid"): 2,
        (95, 2, 11, 1, 9, 10, -1, "cancelled"): 1,
        (97, 1, 12, 3, 9, 6, 3, "paid"): 1,
        (96, 3, 10, 1, 5, 4, 1, "paid"): 1,
    }
    assert rows(snapshot.read(FACT_EXPENSES)) == {(100, 98, 50, "Rent"): 1}
    assert rows(snapshot.read(DUPLICATE_IDS)) == {("raw_customers", "5", 2): 1}
    assert snapshot.read(DIM_DATE).count() == 31


def test_full_load_is_idempotent(spark, first, loaded, warehouse):
    full_load(spark, first, warehouse)
    assert contents(warehouse) == contents(loaded)


def test_incremental_load_upserts_dimensions_and_appends_facts_after_watermark(
    spark, second, loaded, warehouse
):
    audit = incremental_load(spark, second, warehouse)
    snapshot = warehouse.snapshot()
    assert collect_by_key(snapshot.read(DIM_CUSTOMER), "customer_id", "segment") == {
        1: "VIP",
        2: "Corp",
        4: "New",
        5: "Gov",
    }
    assert collect_by_key(snapshot.read(DIM_PRODUCT), "product_id", "unit_cost") == {
        10: 5,
        11: 10,
    }
    assert rows(snapshot.read(FACT_SALES)) == {
        **contents(loaded)["fact_sales"],
        (94, 1, 10, 2, 12, 10, 2, "paid"): 1,
    }
    assert values(snapshot.read(FACT_EXPENSES), "expense_id") == [100, 102]
    assert set(loaded.snapshot().pieces(FACT_SALES)) < set(snapshot.pieces(FACT_SALES))

    sales_audit = audit[FACT_SALES]
    customer_audit = audit[DIM_CUSTOMER]
    assert (
        sales_audit.rows_read,
        sales_audit.rows_dropped,
        sales_audit.rows_skipped,
        sales_audit.rows_inserted,
    ) == (3, 1, 1, 1)
    assert (sales_audit.mark_before, sales_audit.mark_after) == (
        date(2024, 1, 5),
        date(2024, 1, 6),
    )
    assert (
        customer_audit.rows_dropped,
        customer_audit.rows_skipped,
        customer_audit.rows_inserted,
        customer_audit.rows_updated,
    ) == (1,) * 4


def test_incremental_load_is_idempotent_except_for_audit(spark, second, warehouse):
    incremental_load(spark, second, warehouse)
    contents_before = contents(warehouse)
    pieces_before = warehouse.snapshot().pieces(FACT_SALES)
    incremental_load(spark, second, warehouse)
    assert contents(warehouse) == contents_before
    assert warehouse.snapshot().pieces(FACT_SALES) == pieces_before
    assert "skip fact_sales" in values(warehouse.run_log(), "stage")

    audit_df = warehouse.snapshot().read(RUN_AUDIT)
    assert sorted(rows(audit_df, "run_id").values()) == [4, 4, 4]
    assert None not in values(audit_df, "logged_at")


def test_rerun_duplicates_fact_past_watermark_and_calendar_unless_calendar_is_extended(
    spark, folder_with
):
    for extend_calendar, expected_count in ((False, 2), (True, 1)):
        folder = folder_with(
            dim_date=make_january_calendar(), raw_expenses=[expense(1, "2024-02-01")]
        )
        for _ in range(2):
            incremental_load(
                spark,
                folder,
                folder,
                tables=[FACT_EXPENSES],
                extend_calendar=extend_calendar,
            )
        assert (
            Store(spark, folder).snapshot().read(FACT_EXPENSES).count()
            == expected_count
        )


def test_load_split_by_date_matches_full_load_with_complete_calendar(
    spark, folder_with, tmp_path
):
    calendar = [(day, date(1970, 1, 1) + timedelta(days=day)) for day in range(30_000)]
    sheets = {**make_edge_case_tables(size=600, seed=3), "dim_date": calendar}
    split_date = "2023-01-01"
    early_facts = {
        "raw_sales": [
            row for row in sheets["raw_sales"] if row[1] and str(row[1]) < split_date
        ],
        "raw_expenses": [
            row for row in sheets["raw_expenses"] if row[2] and str(row[2]) < split_date
        ],
    }
    full_source = folder_with(**sheets)
    full_store, incremental_store = (
        Store(spark, full_source).fork(str(tmp_path / name), [DIM_DATE])
        for name in "ab"
    )
    full_load(spark, full_source, full_store)
    full_load(spark, folder_with(**{**sheets, **early_facts}), incremental_store)
    incremental_load(spark, full_source, incremental_store)
    assert contents(incremental_store) == contents(full_store)


@pytest.mark.parametrize("load", [full_load, incremental_load])
def test_missing_column_fails_load_before_any_write(
    spark, folder_with, warehouse, load
):
    source = folder_with(**SECOND_SHEETS)
    path = f"{source}/raw_expenses.parquet"
    pq.write_table(pq.read_table(path).drop_columns("amount"), path)
    with pytest.raises(MissingColumnsError, match="Monto"):
        load(spark, source, warehouse)
    assert warehouse.snapshot().version == 1
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize(
    ("load", "last_stage"),
    [(full_load, "dim_product"), (incremental_load, "fact_sales")],
)
def test_interrupted_load_commits_nothing_and_can_be_retried(
    spark, second, loaded, warehouse, tmp_path, load, last_stage
):
    def interrupt_at_stage(event):
        if event.stage == f"write {last_stage}":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load(
            spark,
            second,
            Store(
                spark, warehouse.location, parallel=False, listener=interrupt_at_stage
            ),
        )
    assert contents(warehouse) == contents(loaded)
    orphaned_dirs = {Path(folder).name for folder in warehouse.unused_folders()}
    assert last_stage in orphaned_dirs and "fact_expenses" not in orphaned_dirs

    uninterrupted_store = loaded.fork(str(tmp_path / "other"), [DIM_DATE, *STAR_TABLES])
    load(spark, second, uninterrupted_store)
    load(spark, second, warehouse.location)
    assert contents(warehouse) == contents(uninterrupted_store)
    assert values(warehouse.runs(), "state") == ["failed", "finished"]


def test_drops_rows_with_null_or_nan_in_extra_column(spark, folder_with, warehouse):
    source = folder_with(raw_expenses=[expense(key, "2024-01-20") for key in (1, 2, 3)])
    path = f"{source}/raw_expenses.parquet"
    pq.write_table(
        pq.read_table(path).append_column(
            "tax.rate", pa.array([0.2, None, float("nan")])
        ),
        path,
    )
    full_load(spark, source, warehouse, tables=[FACT_EXPENSES])
    assert values(warehouse.snapshot().read(FACT_EXPENSES), "expense_id") == [1]


def test_future_dated_row_blocks_later_loads_unless_quarantined(
    spark, folder_with, loaded, tmp_path
):
    future_dated_source = folder_with(
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-10"), sale("2024-01-30 08:00")],
    )
    next_source = folder_with(
        raw_products=[product(10)], raw_sales=[sale("2024-01-11")]
    )
    for run_date, expected_inserts in ((None, 0), (date(2024, 1, 15), 1)):
        store = loaded.fork(str(tmp_path / str(run_date)), [DIM_DATE, *STAR_TABLES])
        incremental_load(
            spark, future_dated_source, store, tables=[FACT_SALES], run_date=run_date
        )
        assert (
            incremental_load(spark, next_source, store, tables=[FACT_SALES])[
                FACT_SALES
            ].rows_inserted
            == expected_inserts
        )
    quarantined_df = (
        store.snapshot().read(get_future_dated_table(FACT_SALES)).drop("run_id")
    )
    assert rows(quarantined_df) == rows(
        spark.read.parquet(f"{future_dated_source}/raw_sales.parquet").filter(
            "source_seq = 2"
        )
    )


def test_quarantine_table_accepts_sources_with_and_without_source_seq(
    spark, folder_with, warehouse
):
    source_with_seq, source_without_seq = (
        folder_with(raw_expenses=[expense(key, "2044-01-01")]) for key in (1, 2)
    )
    path = f"{source_without_seq}/raw_expenses.parquet"
    pq.write_table(pq.read_table(path).drop_columns("source_seq"), path)
    for source in (source_with_seq, source_without_seq, source_with_seq):
        incremental_load(
            spark, source, warehouse, tables=[FACT_EXPENSES], run_date=date(2024, 6, 1)
        )
    quarantined_df = warehouse.snapshot().read(get_future_dated_table(FACT_EXPENSES))
    assert rows(
        quarantined_df, "expense_id", "source_seq", quarantined_df.source_place.isNull()
    ) == {(1, 1, True): 2, (2, None, False): 1}


def test_appends_to_existing_hive_partitioned_table(spark, second, tmp_path):
    pq.write_table(
        make_arrow_table("dim_date", make_january_calendar()),
        tmp_path / "dim_date.parquet",
    )
    history = make_arrow_table("fact_sales", [stored_sale(99), stored_sale(95)])
    pq.write_to_dataset(history, tmp_path / "fact_sales", partition_cols=["date_key"])
    incremental_load(spark, second, str(tmp_path), tables=[FACT_SALES])
    sales_df = Store(spark, str(tmp_path)).snapshot().read(FACT_SALES)
    assert tuple(sales_df.columns) == FACT_SALES.columns and values(
        sales_df, "date_key"
    ) == [94, 95, 99]


def test_load_requires_date_dimension_unless_extend_calendar_is_set(
    spark, first, tmp_path
):
    with pytest.raises(MissingTableError, match="calendar"):
        incremental_load(spark, first, str(tmp_path))
    incremental_load(spark, first, str(tmp_path), extend_calendar=True)
    snapshot = Store(spark, str(tmp_path)).snapshot()
    assert values(snapshot.read(DIM_DATE), "date_key") == list(
        range(20240101, 20240106)
    )
    assert None not in values(snapshot.read(FACT_SALES), "date_key")


def test_delivery_constructor_validates_required_columns(spark, first):
    sales_df = read_bundle(spark, first)[FACT_SALES.sheet]
    with pytest.raises(MissingColumnsError, match="source_seq, status"):
        Delivery({FACT_SALES.sheet: sales_df.drop("source_seq", "status")})


def test_string_ids_are_case_sensitive(spark, first, warehouse):
    string_id_sheets = [sheet.retyped(customer_id=StringType()) for sheet in SHEETS]
    sheets = read_bundle(spark, first, string_id_sheets)
    customers_df = sheets[DIM_CUSTOMER.sheet].replace(
        {"1": "c1", "2": "C1"}, subset="customer_id"
    )
    full_load(spark, Delivery({**sheets, DIM_CUSTOMER.sheet: customers_df}), warehouse)
    assert values(warehouse.snapshot().read(DIM_CUSTOMER), "customer_id") == [
        "5",
        "C1",
        "c1",
    ]


def test_decimal_overflow_fails_load(spark, folder_with, loaded, warehouse):
    source = folder_with(
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-20", quantity=10**9, price=10**12)],
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        full_load(spark, source, warehouse, tables=[FACT_SALES])
    assert contents(warehouse) == contents(loaded)


def test_clear_warehouse_keeps_only_date_dimension(spark, warehouse):
    clear_warehouse(spark, warehouse)
    assert not any(contents(warehouse).values())
    assert warehouse.snapshot().read(DIM_DATE).count() == 31


def test_strict_load_rejects_and_reports_orphan_facts(
    spark, first, warehouse, tmp_path
):
    checks_df = strict_full_load(spark, first, warehouse, str(tmp_path / "report"))
    assert rows(
        checks_df.filter("NOT passed"), "check_name", "violations", "loaded"
    ) == {
        ("repeated_customer_id", 1, False): 1,
        ("sale_without_customer", 1, False): 1,
        ("sale_without_product", 1, False): 1,
    }
    violations_df = (
        Store(spark, str(tmp_path / "report")).snapshot().read(SALES_VIOLATIONS)
    )
    assert collect_by_key(violations_df, "source_seq", "check_name") == {
        4: "sale_without_product",
        5: "sale_without_customer",
    }
    assert warehouse.snapshot().version == 1 and warehouse.run_log().isEmpty()


def test_strict_load_overwrites_tables_when_all_checks_pass(
    spark, folder_with, warehouse, tmp_path
):
    source = folder_with(
        raw_customers=[customer(1)],
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-20")],
    )
    assert (
        values(
            strict_full_load(spark, source, warehouse, str(tmp_path / "report")),
            "loaded",
        )
        == [True] * 6
    )
    assert values(warehouse.snapshot().read(FACT_SALES), "date_key") == [80]


def test_catch_up_applies_watermark_from_previous_delivery(spark, folder_with):
    days = ["01-04", "01-10", "01-08", "01-09", "02-05", "01-11", "12-24"]
    folder = folder_with(
        dim_date=make_january_calendar(),
        fact_sales=[stored_sale(95)],
        raw_products=[product(10)],
        raw_sales=[sale(f"2024-{day}") for day in days],
    )
    catch_up_sales(spark, folder, folder, deliveries=3, run_date=date(2024, 6, 1))
    snapshot = Store(spark, folder).snapshot()
    assert rows(snapshot.read(DELIVERY_LEDGER).drop("run_id")) == {
        (1, date(2024, 1, 5), 0, 0, 1, 2, Decimal(10)): 1,
        (2, date(2024, 1, 10), 0, 0, 1, 1, Decimal(5)): 1,
        (3, date(2024, 1, 10), 0, 1, 0, 1, Decimal(5)): 1,
    }
    assert values(snapshot.read(FACT_SALES), "date_key") == [89, 90, 92, 95, None]


@pytest.mark.parametrize("load", [full_load, incremental_load])
@pytest.mark.parametrize("bad_file", ["a", "b", "c"])
def test_missing_column_in_any_file_fails_load(
    spark, warehouse, tmp_path, load, bad_file
):
    (folder := tmp_path / "source/raw_expenses").mkdir(parents=True)
    for seq, name in enumerate("abc"):
        table = make_arrow_table("raw_expenses", [expense(seq, "2024-01-20")], seq)
        pq.write_table(
            table.drop_columns("amount") if name == bad_file else table,
            folder / f"{name}.parquet",
        )
    with pytest.raises(
        MissingColumnsError, match=f"{bad_file}.parquet lacks required columns: Monto"
    ):
        load(spark, str(folder.parent), warehouse, tables=[FACT_EXPENSES])
    assert warehouse.snapshot().version == 1 and warehouse.unused_folders() == []


def test_unusable_delivery_leaves_warehouse_unchanged(
    spark, folder_with, loaded, warehouse, tmp_path
):
    (workbook_dir := tmp_path / "books").mkdir()
    with pytest.raises(UnusableDeliveryError, match="no row that can be loaded"):
        full_load(spark, str(workbook_dir), warehouse, source_format="xlsx")
    # Simulate a corrupt workbook with a synthetic file.
    (workbook_dir / "damaged.xlsx").write_text("not a workbook")
    with pytest.raises(UnusableDeliveryError, match="damaged.xlsx is unreadable"):
        full_load(spark, str(workbook_dir), warehouse, source_format="xlsx")
    null_id_source = folder_with(
        **{**SECOND_SHEETS, "raw_sales": [sale("2024-01-06", customer=None)]}
    )
    with pytest.raises(UnusableDeliveryError, match="every row of Transacciones"):
        full_load(spark, null_id_source, warehouse)
    assert contents(warehouse) == contents(loaded)

    full_load(spark, null_id_source, warehouse, allow_empty=True)
    assert not contents(warehouse)["fact_sales"]


def test_new_row_count_excludes_invalid_rows(spark, folder_with, warehouse):
    source = folder_with(
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-20", product=99), sale("2024-01-20", status=None)],
        raw_expenses=[expense(1, "2024-01-20"), expense(2, "2024-01-20", None)],
    )
    incremental_load(spark, source, warehouse, tables=[FACT_SALES, FACT_EXPENSES])
    counts_by_stage = collect_by_key(warehouse.run_log(), "stage", "row_count")
    assert (
        counts_by_stage["count new rows of fact_sales"],
        counts_by_stage["count new rows of fact_expenses"],
    ) == (0, 1)
    assert (
        "write fact_sales" not in counts_by_stage and warehouse.unused_folders() == []
    )


def test_nightly_load_scans_raw_sales_four_times_without_scanning_stored_facts(
    shuffling_spark, folder_with, warehouse
):
    source = folder_with(
        raw_products=[product(10)], raw_sales=[sale("2024-02-01"), sale("2044-01-01")]
    )
    nightly_options = {"extend_calendar": True, "run_date": date(2024, 6, 1)}
    audit = incremental_load(
        shuffling_spark, source, warehouse.location, **nightly_options
    )
    assert (audit[FACT_SALES].rows_inserted, audit[FACT_SALES].rows_held) == (1, 1)
    assert read_mark(warehouse.snapshot(), FACT_SALES) == date(2024, 2, 1)
    plans = get_executed_plans(shuffling_spark)
    appended_path = warehouse.snapshot().pieces(FACT_SALES)[-1].path
    assert sum(f"{source}/raw_sales" in plan for plan in plans) == 4
    assert not any(f"InMemoryFileIndex [{appended_path}" in plan for plan in plans)


def test_period_reload_rewrites_only_affected_partitions(spark, folder_with, tmp_path):
    source = folder_with(
        raw_products=[product(10)],
        raw_sales=[sale(f"2024-0{month}-15") for month in (1, 2, 3)],
    )
    store = Store(spark, str(tmp_path))
    full_load(spark, source, store, extend_calendar=True, period="month")
    partitions_before = set(store.snapshot().pieces(FACT_SALES))
    reload_sales_period(spark, source, store, date(2024, 2, 10), date(2024, 2, 20))
    assert {
        partition.first_day.month
        for partition in partitions_before & set(store.snapshot().pieces(FACT_SALES))
    } == {1, 3}
    assert values(store.snapshot().read(FACT_SALES), "date_key") == [
        20240115,
        20240215,
        20240315,
    ]


def test_lookback_load_replaces_recent_days_and_can_be_rerun(spark, folder_with):
    days = ["01-10", "01-08", "01-12", "01-01"]
    folder = folder_with(
        dim_date=make_january_calendar(),
        fact_sales=[stored_sale(key) for key in (93, 91, 90, 90, None)],
        raw_customers=[customer(7)],
        raw_products=[product(10)],
        raw_sales=[sale(f"2024-{day}") for day in days],
    )
    options = {"run_date": date(2024, 6, 1), "share": 0.75}
    results = [
        incremental_load_with_lookback(spark, folder, folder, **options)[FACT_SALES]
        for _ in range(2)
    ]
    assert results == [
        ReloadResult(date(2024, 1, 10), 2, 3, 2, 1),
        ReloadResult(date(2024, 1, 12), 2, 2, 2, 0),
    ]
    snapshot = Store(spark, folder).snapshot()
    assert values(snapshot.read(FACT_SALES), "date_key") == [88, 90, 92, 93, None]
    assert values(snapshot.read(DIM_CUSTOMER), "customer_id") == [7]
