"""Tests for Excel workbook I/O, using hand-built files and sample data checked against an independent reader."""

import io
import os
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar import Store, full_load
from tallystar.model import CUSTOMERS, DIM_CUSTOMER, SALES, SHEETS
from tallystar.plans.loads import REJECTED_FILES
from tallystar.quality.workbooks import check_workbook_layouts
from tallystar.sources.workbooks import (
    WorkbookScan,
    inspect_sheet_layouts,
    workbook_files,
)
from tallystar.trials import loads, streams
from tests.compare import collect_by_key, rows
from tests.spreadsheets import RawXml, make_workbook, open_workbook, parse_row
from tests.tables import customer, make_january_calendar

HEADER_ROWS_BY_SHEET = {sheet.name: [list(sheet.headers.values())] for sheet in SHEETS}
SINGLE_SALE_SHEET = {
    SALES.name: [*HEADER_ROWS_BY_SHEET[SALES.name], [45292, 1, 10, 2, 6, "paid"]]
}


def make_workbook_with_customers(*customers):
    return make_workbook(
        {
            **HEADER_ROWS_BY_SHEET,
            CUSTOMERS.name: [*HEADER_ROWS_BY_SHEET[CUSTOMERS.name], *customers],
        }
    )


def test_parses_all_cell_types(spark, folder_with):
    shared_string = RawXml('<c r="{at}" t="s"><v>0</v></c>')
    formula = RawXml('<c r="{at}"><f>1/8</f><v>0.125</v></c>')
    sheet_rows = [
        [
            "Estado",
            "Nota",
            "Precio_Unitario",
            "Cantidad",
            "ID_Producto",
            "ID_Cliente",
            "Fecha",
        ],
        [shared_string, "x", formula, "3", "1E2", 7.0, 45292.5],
        [],
        [""],
        [
            " NA ",
            "NA",
            "12.345",
            2.5,
            RawXml('<c r="{at}" t="e"><v>#N/A</v></c>'),
            "NULL",
            "2024-01-02T08:00:00",
        ],
        [None] * 7 + ["under no header"],
        RawXml(
            '<row><c t="str"><v>a_x000D_b</v></c><c t="b"><v>1</v></c><c><v>1E2</v></c></row>'
        ),
    ]
    rich_text = "<si><r><t>pa</t></r><r><t>id</t></r><rPh><t>hint</t></rPh></si>"
    workbooks = [
        (
            "a.xlsx",
            make_workbook({"Other": [["x"]], SALES.name: sheet_rows}, rich_text),
        ),
        (
            "b.xlsx",
            make_workbook(SINGLE_SALE_SHEET, properties='<workbookPr date1904="1"/>'),
        ),
    ]
    scan = WorkbookScan(
        workbook_files(spark, folder_with(workbook_files=workbooks)), [SALES]
    )
    assert rows(scan.numbered_rows(SALES).drop("file_name")) == {
        (1, 2, datetime(2024, 1, 1, 12), 7, None, 3, Decimal("0.13"), "paid", True): 1,
        (
            1,
            5,
            datetime(2024, 1, 2, 8),
            None,
            None,
            None,
            Decimal("12.35"),
            " NA ",
            None,
        ): 1,
        (1, 6, None, None, None, None, None, None, None): 1,
        (1, 7, None, None, None, None, 100, "a\rb", True): 1,
        (2, 2, datetime(2028, 1, 2), 1, 10, 2, 6, "paid", True): 1,
    }


def test_large_sheet_is_never_partially_read(spark, folder_with):
    sheet_rows = [
        *HEADER_ROWS_BY_SHEET[SALES.name],
        *([45292, i, 10, 2, 6, "paid"] for i in range(25_000)),
    ]
    # The malformed XML at the end of the second file is synthetic.
    contents = [
        make_workbook({SALES.name: sheet_rows}),
        make_workbook({SALES.name: [*sheet_rows, RawXml("<row>")]}),
    ]
    files_df = workbook_files(
        spark, folder_with(workbook_files=[("x.xlsx", content) for content in contents])
    )
    actual = rows(
        WorkbookScan(files_df, [SALES]).numbered_rows(SALES),
        "file_seq",
        "row_no",
        "customer_id",
    )
    assert actual == {(1, i + 2, i): 1 for i in range(25_000)}


def test_layout_check_reports_invalid_and_duplicate_files(spark, folder_with):
    # The defects in these files are synthetic.
    bad_headers = make_workbook(
        {
            SALES.name: [
                ["Fecha", "ID_Cliente", "ID_Producto", "estado", "Precio"],
                [1],
                [2],
            ]
        }
    )
    malformed_xml = make_workbook(
        {**SINGLE_SALE_SHEET, CUSTOMERS.name: [RawXml("<row>")]}
    )
    contents = [bad_headers, bad_headers[:-40], b"", malformed_xml, bad_headers]
    layouts_df = check_workbook_layouts(
        spark, folder_with(workbook_files=[("x.xlsx", content) for content in contents])
    )
    assert rows(
        layouts_df.filter("sheet_name = 'Transacciones'").drop("sheet_name")
    ) == {
        (
            1,
            "missing_headers",
            "Cantidad,Estado,Precio_Unitario",
            "Precio,estado",
            2,
            None,
        ): 1,
        (2, "unreadable", None, None, None, None): 1,
        (3, "unreadable", None, None, None, None): 1,
        (4, "unreadable", None, None, None, None): 1,
        (
            5,
            "missing_headers",
            "Cantidad,Estado,Precio_Unitario",
            "Precio,estado",
            2,
            1,
        ): 1,
    }
    assert rows(layouts_df.filter("file_seq = 1"), "verdict") == {
        ("missing_headers",): 1,
        ("missing_sheet",): 3,
    }


def test_xlsx_source_loads_in_mtime_order_and_records_rejected_files(
    spark, folder_with, tmp_path
):
    source_files = {
        "z first.xlsx": make_workbook_with_customers(
            customer(1, "Old"), customer(2, "Only")
        ),
        "branch/a second.xlsx": make_workbook_with_customers(
            customer(1, "Mid"), customer(1, "New")
        ),
        "three sheets.xlsx": make_workbook(
            {
                name: HEADER_ROWS_BY_SHEET[name]
                for name in list(HEADER_ROWS_BY_SHEET)[:3]
            }
        ),
        "text.xlsx": b"not a workbook",
        "notes.txt": b"not looked at",
    }
    (tmp_path / "branch").mkdir()
    for mtime, (name, content) in enumerate(source_files.items(), 1):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))

    warehouse = Store(spark, folder_with(dim_date=make_january_calendar()))
    full_load(spark, str(tmp_path), warehouse, source_format="xlsx")
    assert collect_by_key(
        warehouse.snapshot().read(DIM_CUSTOMER), "customer_id", "segment"
    ) == {1: "New", 2: "Only"}
    rejected_files = collect_by_key(
        warehouse.snapshot().read(REJECTED_FILES), "file_name", "reason"
    )
    assert {
        Path(name).name: reason[:21] for name, reason in rejected_files.items()
    } == {
        "three sheets.xlsx": "missing_sheet: Gastos",
        "text.xlsx": "unreadable: BadZipFil",
    }


def test_xlsx_files_with_equal_mtimes_get_unique_sequence_numbers(spark, tmp_path):
    duplicate = make_workbook_with_customers(customer(1))
    for name, content, mtime in (
        ("a", duplicate, 9),
        ("b", duplicate, 9),
        ("c", make_workbook_with_customers(customer(2)), 5),
    ):
        (tmp_path / f"{name}.xlsx").write_bytes(content)
        os.utime(tmp_path / f"{name}.xlsx", (mtime, mtime))
    layouts = check_workbook_layouts(spark, str(tmp_path), file_names=True).collect()
    actual = {(Path(row.file_name).stem, row.file_seq, row.copy_of) for row in layouts}
    assert actual == {("c", 1, None), ("a", 2, None), ("b", 3, 2)}


def test_largest_xlsx_files_are_spread_across_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    small = make_workbook_with_customers(customer(1))
    large = make_workbook_with_customers(*map(customer, range(20)))
    for i in range(16 * parallelism):
        (tmp_path / f"{i}.xlsx").write_bytes(large if i < 12 else small)
    layouts_df = inspect_sheet_layouts(
        workbook_files(spark, str(tmp_path)), [CUSTOMERS]
    )
    partition_ids = [
        pid
        for row_count, pid in layouts_df.selectExpr(
            "data_rows", "spark_partition_id()"
        ).collect()
        if row_count == 20
    ]
    assert len(partition_ids) == 12
    assert len(set(partition_ids)) >= min(parallelism, 2)


def test_full_load_accepts_single_workbook_path(spark, tmp_path):
    workbook_path = tmp_path / "book.xlsx"
    workbook_path.write_bytes(make_workbook_with_customers(customer(1)))
    audit = full_load(
        spark,
        str(workbook_path),
        str(tmp_path / "warehouse"),
        source_format="xlsx",
        extend_calendar=True,
    )
    assert audit[DIM_CUSTOMER].rows_inserted == 1


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def contents(folder):
    return {
        row["file_seq"]: row["file_bytes"]
        for row in pq.read_table(f"{folder}/workbook_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def books(contents):
    return {seq: open_workbook(content) for seq, content in sorted(contents.items())}


def has_required_headers(workbook, sheets):
    return bool(workbook) and all(
        set(workbook.get(sheet.name, [()])[0]) >= set(sheet.headers.values())
        for sheet in sheets
    )


def test_sample_layouts_match_reference_reader(spark, folder, contents, books):
    def get_expected_layout(workbook, sheet):
        if not workbook or sheet.name not in workbook:
            return "missing_sheet" if workbook else "unreadable", None, None, None
        present = set(workbook[sheet.name][0])
        required = set(sheet.headers.values())
        missing = ",".join(sorted(required - present))
        extra = ",".join(sorted(present - required))
        return (
            "missing_headers" if missing else "ok",
            missing,
            extra,
            len(workbook[sheet.name][1]),
        )

    def find_original_seq(seq):
        return min(
            (
                other
                for other in contents
                if other < seq and contents[other] == contents[seq]
            ),
            default=None,
        )

    assert rows(check_workbook_layouts(spark, folder)) == Counter(
        (seq, sheet.name, *get_expected_layout(workbook, sheet), find_original_seq(seq))
        for seq, workbook in books.items()
        for sheet in SHEETS
    )


def test_sample_streaming_ingestion_matches_reference_reader(spark, folder, books):
    def get_expected_summary(workbook):
        sales = (
            [parse_row(cells, SALES) for cells in workbook[SALES.name][1].values()]
            if has_required_headers(workbook, SHEETS)
            else []
        )
        staged = [row for row in sales if None not in row]
        return (
            has_required_headers(workbook, SHEETS),
            len(sales),
            len(staged),
            sum(row[3] * row[4] for row in staged),
        )

    assert rows(streams.stream_workbook_intake(spark, folder)) == Counter(
        (seq, *get_expected_summary(books[seq])) for seq in books
    )
