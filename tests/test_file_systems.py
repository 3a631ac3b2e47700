"""Tests for sources on a file system that Spark can access but Python workers cannot."""

import gzip
from random import Random

import pyarrow.parquet as pq
import pytest

from tallystar import Store
from tallystar.model import CUSTOMERS, FACT_SALES, SALES, SHEETS
from tallystar.operators.cleaning import MissingColumnsError
from tallystar.sources import layouts
from tallystar.sources.bundle import read_bundle
from tallystar.sources.reach import can_executors_open
from tallystar.streaming.batches import run_available_now, read_sheet_stream
from tallystar.streaming.loads import stream_incremental_load
from tests.compare import collect_by_key, values
from tests.tables import (
    make_arrow_table,
    customer,
    make_january_calendar,
    product,
    sale,
    stored_sale,
)


@pytest.fixture
def deliver(tmp_path):
    for sheet in SHEETS:
        (tmp_path / sheet.table).mkdir()

    def write_source_file(table, file_index, rows, without=()):
        arrow_table = make_arrow_table(table, rows, 10_000 * file_index).drop_columns(
            list(without)
        )
        pq.write_table(arrow_table, tmp_path / table / f"branch +{file_index}.parquet")

    return write_source_file


def test_detects_whether_executors_can_open_path(spark, tmp_path, mounted):
    assert can_executors_open(spark, str(tmp_path)) and not can_executors_open(
        spark, mounted
    )


def test_validates_every_parquet_footer(spark, mounted, deliver, monkeypatch):
    monkeypatch.setattr(layouts, "END_BYTES", 5_000)
    deliver("raw_customers", 0, [customer(0)])
    deliver(
        "raw_customers",
        1,
        [customer(n, name=Random(n).randbytes(50).hex()) for n in range(1, 500)],
    )
    assert values(
        read_bundle(spark, mounted, [CUSTOMERS])[CUSTOMERS], "customer_id"
    ) == list(range(500))

    deliver("raw_customers", 2, [customer(500)], without=["segment"])
    with pytest.raises(
        MissingColumnsError,
        match=r"branch \+2.parquet lacks required columns: Segmento",
    ):
        read_bundle(spark, mounted, [CUSTOMERS])


def test_resolves_csv_columns_from_each_file_header(spark, tmp_path, mounted):
    (folder := tmp_path / CUSTOMERS.name).mkdir()
    plain_csv = (
        "ID_Cliente,Nombre,Segmento,Región,Fecha_Registro\n1,Ana,Gov,Sur,2024-01-01\n"
    )
    reordered_csv = (
        "Fecha_Registro,Región,Segmento,Nombre,ID_Cliente\n2024-01-02,Sur,Retail,Bo,2\n"
    )
    (folder / "a.csv").write_bytes(plain_csv.encode())
    (folder / "b.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    (folder / "empty.csv").touch()
    customers_df = read_bundle(spark, mounted, [CUSTOMERS], "csv")[CUSTOMERS]
    assert collect_by_key(customers_df, "customer_id", "segment") == {
        1: "Gov",
        2: "Retail",
    }


@pytest.mark.parametrize(
    ("sheet", "row"), [(SALES, sale("2024-01-10")), (CUSTOMERS, customer(1))]
)
def test_stream_detects_missing_columns_of_every_type(
    spark, tmp_path, mounted, deliver, sheet, row
):
    deliver(sheet.table, 0, [row], without=sheet.columns)
    stream_df = read_sheet_stream(spark, mounted, sheet, None)
    assert not any(field.metadata for field in stream_df.schema)
    with pytest.raises(
        MissingColumnsError,
        match=f"lacks required columns: {', '.join(sheet.columns)}$",
    ):
        run_available_now(
            stream_df.writeStream.format("noop"), str(tmp_path / "progress")
        )


def test_stream_fails_on_missing_column_but_not_on_nulls(
    spark, tmp_path, mounted, deliver, folder_with
):
    # The existing sale sets a watermark. The watermark filter must not mask the file with no date column.
    warehouse = folder_with(
        dim_date=make_january_calendar(), fact_sales=[stored_sale(95)]
    )
    checkpoint_dir = str(tmp_path / "progress")
    deliver("raw_products", 0, [product(10)])
    deliver("raw_customers", 0, [customer(1)])
    deliver("raw_sales", 0, [sale(None, quantity=3)])
    deliver("raw_sales", 1, [sale("2024-01-11", quantity=2)], without=["sale_date"])
    with pytest.raises(
        MissingColumnsError,
        match=r"^viewfs:.*branch \+1.parquet lacks required columns: sale_date$",
    ):
        stream_incremental_load(spark, mounted, warehouse, checkpoint_dir)

    deliver("raw_sales", 1, [sale("2024-01-11", quantity=2)])
    stream_incremental_load(spark, mounted, warehouse, checkpoint_dir)
    assert values(Store(spark, warehouse).snapshot().read(FACT_SALES), "quantity") == [
        1,
        2,
    ]
