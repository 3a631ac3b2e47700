"""The command line, from arguments to written tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar import Store
from tallystar.cli import JOBS, build_parser, main
from tallystar.model import (
    DIM_DATE,
    FACT_SALES,
    ID_COLUMNS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
)
from tests.compare import rows, values
from tests.spreadsheets import make_workbook
from tests.tables import (
    SCHEMAS,
    make_arrow_table,
    expense,
    make_january_calendar,
    make_edge_case_tables,
    product,
    sale,
    stored_sale,
)


def test_a_load_and_a_report(spark, folder_with, tmp_path, capsys):
    source = folder_with(
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-02"), sale("2044-01-02")],
        raw_expenses=[expense(1, "2024-01-03")],
    )
    warehouse = str(tmp_path / "warehouse")
    report = str(tmp_path / "report")
    main(
        [
            "incremental-load",
            source,
            warehouse,
            "--extend-calendar",
            "--run-date",
            "2024-06-30",
        ]
    )
    assert "1 held, 1 inserted" in capsys.readouterr().out
    main(["monthly-profit-and-loss", warehouse, "--output", report])
    assert rows(spark.read.parquet(report), "gross_revenue", "net_profit") == {
        (5, -49): 1
    }


@pytest.mark.parametrize("file_format", ["parquet", "csv", "xlsx"])
def test_an_export_reloads_at_its_exact_prices(
    spark, folder_with, tmp_path, file_format
):
    sales = [stored_sale(99, quantity=1_000)]
    warehouse = folder_with(
        dim_date=make_january_calendar(),
        dim_product=[product(10, "4.01")],
        fact_sales=sales,
    )
    export = str(tmp_path / "export")
    other = str(tmp_path / "other")
    main(["export-warehouse", warehouse, export, "--file-format", file_format])
    main(
        [
            "full-load",
            export,
            other,
            "--source-format",
            file_format,
            "--extend-calendar",
        ]
    )
    assert values(Store(spark, other).snapshot().read(FACT_SALES), "gross_revenue") == [
        Decimal("5012.50")
    ]


@pytest.mark.parametrize("source_format", ["csv", "xlsx"])
def test_day_first_dates_null_words_and_fractions_load_on_request(
    spark, folder_with, tmp_path, source_format
):
    entries = {
        SALES: [
            sale("31/01/2024", 1, 10, 2.5, "1.0125"),
            sale("2024-01-02"),
            sale("03/01/2024", status="n.d."),
        ],
        PRODUCTS: [product(10)],
    }
    sheets = {
        sheet.name: [list(sheet.headers.values()), *entries[sheet]] for sheet in entries
    }
    (tmp_path / "book.xlsx").write_bytes(make_workbook(sheets))
    for name, lines in sheets.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(",".join(map(str, line)) for line in lines), "utf-8"
        )
    warehouse = folder_with(dim_date=make_january_calendar())
    notation = "--date-formats dd/MM/yyyy --null-words NA n.d. --places quantity=1 unit_price=4".split()
    main(
        [
            "full-load",
            str(tmp_path),
            warehouse,
            "--source-format",
            source_format,
            "--tables",
            "fact_sales",
            *notation,
        ]
    )
    loaded = Store(spark, warehouse).snapshot().read(FACT_SALES)
    assert rows(loaded, "date_key", "gross_revenue", "total_cost") == {
        (69, Decimal("2.53125"), 10): 1,
        (98, 5, 4): 1,
    }


def test_every_job_runs_on_text_ids(spark, tmp_path):
    source = tmp_path / "source"
    tables = make_edge_case_tables(size=150)
    for name in SCHEMAS:
        columns = make_arrow_table(name, tables.get(name, []))
        for column in set(ID_COLUMNS) & set(columns.column_names):
            codes = pa.array(
                [
                    key if key is None else f"K{key}"
                    for key in columns[column].to_pylist()
                ],
                pa.string(),
            )
            columns = columns.set_column(
                columns.column_names.index(column), column, codes
            )
        (source / name).mkdir(parents=True)
        pq.write_table(columns, source / name / "rows.parquet")
    main(
        [
            "full-load",
            str(source),
            str(tmp_path / "loaded"),
            "--text-ids",
            "--extend-calendar",
        ]
    )
    main(
        [
            "export-warehouse",
            str(tmp_path / "loaded"),
            str(tmp_path / "csv"),
            "--file-format",
            "csv",
        ]
    )

    def run(job):
        own = tmp_path / job.__name__
        parameters = inspect.signature(job).parameters
        given = dict.fromkeys(["source", "landing", "folder"], source) | {
            "dimension": "dim_product",
            "deliveries": 2,
        }
        given |= dict.fromkeys(["first_day", "last_day", "run_date"], date(2023, 6, 1))
        warehouse = Store(spark, str(tmp_path / "loaded")).fork(
            str(own / "warehouse"), [DIM_DATE, *STAR_TABLES]
        )
        given |= dict.fromkeys(["warehouse", "first", "second"], warehouse.location)
        given |= {"source": tmp_path / "csv"} if job.__name__.endswith("csv") else {}
        arguments = [job.__name__.replace("_", "-")]
        for name, parameter in list(parameters.items())[1:]:
            is_option = (
                parameter.kind is parameter.KEYWORD_ONLY
                or parameter.default is not parameter.empty
            )
            if parameter.default is parameter.empty or name == "warehouse":
                arguments += [f"--{name.replace('_', '-')}"] * is_option + [
                    str(given.get(name, own / name))
                ]
            if (
                name == "text_ids"
                or name == "source"
                and "Delivery" in parameter.annotation
            ):
                arguments.append("--text-ids")
        main(arguments)

    with ThreadPoolExecutor(4) as pool:
        runs = {
            job.__name__: pool.submit(run, job)
            for job in JOBS
            if "database" not in job.__name__
        }
    assert {
        name: str(done.exception())[:300]
        for name, done in runs.items()
        if done.exception()
    } == {}


def test_every_job_has_help(capsys):
    for arguments in [[], *([job.__name__.replace("_", "-")] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([*arguments, "--help"])
    assert "--run-date" in capsys.readouterr().out


def test_an_unknown_table_is_refused(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh-dimension", "source", "warehouse", "fact_sales"])
    assert "choose from dim_customer, dim_product" in capsys.readouterr().err


def test_a_mistyped_source_ends_with_a_plain_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="nowhere holds no tables"):
        main(["full-load", str(tmp_path / "nowhere"), str(tmp_path / "warehouse")])
