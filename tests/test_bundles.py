"""Test Parquet and CSV bundles, string-typed sheets and exports."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallystar import Store, full_load, incremental_load, read_delivery
from tallystar.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    EXPENSES,
    FACT_EXPENSES,
    FACT_SALES,
    MONEY,
    PRODUCTS,
    SALES,
    SHEETS,
)
from tallystar.operators.cleaning import (
    MissingColumnsError,
    conform_to_schema,
    drop_incomplete,
)
from tallystar.plans import intake
from tallystar.plans.text_load import full_load_from_csv
from tallystar.sources.bundle import read_bundle
from tallystar.storage.snapshot import MissingTableError
from tests.compare import collect_by_key, rows, values
from tests.tables import make_arrow_table, expense, make_january_calendar, product, sale

HEADERS = "ID_Cliente,Nombre,Segmento,Región,Fecha_Registro"


def read_csv_customers(spark, folder, files, **options):
    (folder / "Clientes").mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / "Clientes" / name).write_bytes(
            gzip.compress(text.encode()) if ".gz" in name else text.encode()
        )
    return read_bundle(spark, str(folder), [CUSTOMERS], "csv", **options)[CUSTOMERS]


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    files = {
        "a 1.csv": f"﻿{HEADERS}\r\n1,Ana,Old,NA,2024-01-01\r\n2,Bo,Gov,,2024-01-02\r\n",
        "b.csv.gz": "Nota,Fecha_Registro,Región,Segmento,Nombre,ID_Cliente\n"
        "x,2024-01-03,Sur,Mid,Ana,1\nx,2024-01-03,Sur,New,Ana,1\n,2024-01-04,Sur,Gov,Cy,3\n",
        "c.csv": f"{HEADERS}\n4,Di,Gov,NA,2024-01-05",
        "empty.csv": "",
    }
    customers_df = read_csv_customers(spark, tmp_path, files)
    assert values(customers_df, "registered_on") == [
        date(2024, 1, day) for day in (1, 2, 3, 3, 4, 5)
    ]

    warehouse = Store(spark, str(tmp_path / "warehouse"))
    full_load(
        spark, str(tmp_path), warehouse, source_format="csv", tables=[DIM_CUSTOMER]
    )
    assert collect_by_key(
        warehouse.snapshot().read(DIM_CUSTOMER), "customer_id", "segment"
    ) == {1: "New", 4: "Gov"}


def test_large_csv_without_multiline_fields_is_partitioned_and_preserves_order(
    spark, tmp_path
):
    lines = [
        HEADERS,
        *(f"{customer_id},Ana,Gov,Sur,2024-01-01" for customer_id in range(5_000)),
    ]
    (tmp_path / "Clientes.csv").write_text("\n".join(lines), "utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    customers_df = read_bundle(session, str(tmp_path), [CUSTOMERS], "csv-lines")[
        CUSTOMERS
    ]
    assert len(rows(customers_df, spark_partition_id())) > 4
    assert [
        row.customer_id for row in customers_df.orderBy("source_seq").collect()
    ] == list(range(5_000))


def test_only_configured_null_markers_are_read_as_null(spark, tmp_path):
    text = (
        f"{HEADERS}\n1,Ana,Gov,NA,2024-01-01\n2,Bo,Gov,Sur,NA\n3,Cy,Gov,na,2024-01-01\n"
    )
    customers_df = read_csv_customers(
        spark, tmp_path, {"a.csv": text}, null_words=["NA"]
    )
    assert values(drop_incomplete(customers_df), "customer_id") == [3]


def test_missing_column_error_names_column_and_file(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="b.csv lacks required columns: Región"
    ):
        read_csv_customers(
            spark, tmp_path, {"a.csv": HEADERS, "b.csv": HEADERS.replace("ó", "o")}
        )
    with pytest.raises(MissingTableError, match="Productos"):
        read_bundle(spark, str(tmp_path), [PRODUCTS], "csv")


def test_decimal_comma_raises_cast_error(spark, tmp_path):
    (tmp_path / "Productos.csv").write_text(
        f'{",".join(PRODUCTS.headers.values())}\n1,A,B,"12,50",5\n', "utf-8"
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_bundle(spark, str(tmp_path), [PRODUCTS], "csv")[PRODUCTS].collect()


def test_parquet_columns_are_resolved_by_header_and_cast(spark, tmp_path):
    columns = {
        "Margen_Beneficio": [25, 30],
        "Costo_Unitario": [4.1, float("nan")],
        "Subcategoría": ["s", "s"],
        "Categoría": ["c", "c"],
        "ID_Producto": pa.array([1, 2], pa.int16()),
    }
    pq.write_table(pa.table(columns), tmp_path / "Productos.parquet")
    products_df = read_bundle(spark, str(tmp_path), [PRODUCTS])[PRODUCTS]
    assert products_df.schema[1:] == PRODUCTS.schema[1:]
    assert collect_by_key(products_df, "product_id", "unit_cost") == {
        1: Decimal("4.10"),
        2: None,
    }


def test_fractional_quantity_is_rejected_unless_declared_decimal(spark, folder_with):
    sales_df = read_bundle(
        spark, folder_with(raw_sales=[sale("2024-01-01", quantity=5)]), [SALES]
    )[SALES]
    assert values(
        conform_to_schema(
            sales_df.withColumn("quantity", sales_df.quantity / 5), SALES
        ),
        "quantity",
    ) == [1]
    fractional_df = sales_df.withColumn("quantity", sales_df.quantity / 2)
    assert values(
        conform_to_schema(fractional_df, SALES.retyped(quantity=MONEY)), "quantity"
    ) == [Decimal("2.5")]
    with pytest.raises(Exception, match="2.5 is not a whole number"):
        conform_to_schema(fractional_df, SALES).collect()


def test_text_sales_are_split_into_staging_and_quarantine(spark, folder_with, tmp_path):
    text_sales = [
        (" 2024-01-02T10:00:00 ", "007", "7.0", "-2", "1.005", " paid ", "C-1"),
        ("2024-01-02", "1", "1", "1", "1", "paid", "N/A"),
        ("2024-02-30", " 1", "1", "1", None, "paid", "C-1"),
    ]
    intake.stage_text_sales(spark, folder_with(text_sales=text_sales), str(tmp_path))
    snapshot = Store(spark, str(tmp_path)).snapshot()
    assert rows(snapshot.read(intake.TYPED_SALES)) == {
        (1, date(2024, 1, 2), 7, 7, -2, Decimal("1.01"), "paid"): 1
    }
    assert rows(snapshot.read(intake.TEXT_QUARANTINE)) == {
        (2, *text_sales[1], "incomplete"): 1,
        (3, *text_sales[2], "invalid"): 1,
    }


def test_dropped_rows_are_quarantined_with_all_columns_and_reason(
    spark, folder_with, tmp_path
):
    source_dir = folder_with(
        raw_products=[product(10), product(11), product(11, None)],
        raw_sales=[
            sale("2024-01-01", product=product_id) for product_id in (10, 11, 12)
        ]
        + [sale(None, status=None)],
    )
    intake.quarantine_dropped_rows(spark, source_dir, str(tmp_path))
    quarantine_df = (
        Store(spark, str(tmp_path)).snapshot().read(intake.get_quarantine_table(SALES))
    )
    assert quarantine_df.columns == [*SALES.schema.names, "reason", "null_columns"]
    assert rows(quarantine_df, "product_id", "reason", "null_columns") == {
        (11, "no_cost", ""): 1,
        (12, "unknown_product", ""): 1,
        (10, "null_cell", "sale_date,status"): 1,
    }


def test_parquet_files_may_differ_in_column_names_and_extra_columns(spark, tmp_path):
    first, second, third = (
        make_arrow_table("raw_expenses", [expense(key, "2024-01-01")], key)
        for key in (1, 2, 3)
    )
    files = {
        "expense_type=Rent/a": first.append_column("note", pa.array(["paid"])),
        "expense_type=Rent/b": second,
        "expense_type=Fuel/c": third.rename_columns({"amount": "Monto"}),
    }
    for name, table in files.items():
        (path := tmp_path / "Gastos" / f"{name}.parquet").parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(table.drop_columns("expense_type"), path)
    expenses_df = drop_incomplete(
        read_bundle(spark, str(tmp_path), [EXPENSES])[EXPENSES]
    )
    assert collect_by_key(expenses_df, "expense_id", "expense_type") == {
        1: "Rent",
        2: "Rent",
        3: "Fuel",
    }


def test_amounts_exceeding_decimal_scale_are_rejected_not_rounded(
    spark, folder_with, tmp_path
):
    (tmp_path / "Gastos.csv").write_text(
        "ID_Gasto,Fecha,Monto,Categoría_Gasto\n1,2024-01-20,5.0125,Rent\n", "utf-8"
    )
    warehouse_dir = folder_with(
        dim_date=make_january_calendar(), fact_expenses=[(7, 99, "9.50", "Rent")]
    )
    for decimal_scales in ({}, {"amount": 4}):
        delivery = read_delivery(
            spark, str(tmp_path), "csv", [EXPENSES], places=decimal_scales
        )
        with pytest.raises(Exception, match="5.0125 has more than 2 decimal places"):
            incremental_load(spark, delivery, warehouse_dir, tables=[FACT_EXPENSES])
    full_load(spark, delivery, warehouse_dir, tables=[FACT_EXPENSES])
    assert values(
        Store(spark, warehouse_dir).snapshot().read(FACT_EXPENSES), "amount"
    ) == [Decimal("5.0125")]


def test_manually_edited_csv_loads_without_rounding_and_quarantines_invalid_rows(
    spark, folder_with, tmp_path
):
    lines_by_sheet = {
        SALES: [
            " 31/01/2024 ,7.0,10,0.125,1.000001000, paid ",
            "2024-01-02,1,10,1,NA,paid",
            "30/02/2024,1,10,0.1251,1, paid",
        ],
        PRODUCTS: ["10,A,B,4.01,25"],
    }
    for sheet in SHEETS:
        text = "\n".join(
            [",".join(sheet.headers.values()), *lines_by_sheet.get(sheet, [])]
        )
        (tmp_path / f"{sheet.name}.csv").write_text(text, "utf-8")
    warehouse = Store(spark, folder_with(dim_date=make_january_calendar()))
    decimal_scales = {"quantity": 3, "unit_price": 6}
    full_load_from_csv(
        spark,
        str(tmp_path),
        warehouse,
        date_formats=["dd/MM/yyyy"],
        places=decimal_scales,
    )

    measures = map(Decimal, ["0.125", "0.125000125", "0.50125", "-0.376249875"])
    assert rows(warehouse.snapshot().read(FACT_SALES)) == {
        (69, 7, 10, *measures, " paid "): 1
    }
    quarantine_df = (
        warehouse.snapshot().read(intake.get_quarantine_table(SALES)).drop("source_seq")
    )
    assert rows(quarantine_df) == {
        (*lines_by_sheet[SALES][2].split(","), "Fecha,Cantidad"): 1
    }
    row_counts_by_stage = collect_by_key(warehouse.run_log(), "stage", "row_count")
    stages = ("read Transacciones", "drop from Transacciones", "write fact_sales")
    assert [row_counts_by_stage[stage] for stage in stages] == [3, 2, 1]
