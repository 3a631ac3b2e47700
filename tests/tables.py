"""Helpers for building small test tables. All names and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tallystar.model import COLUMN_TYPES, DIM_DATE, SHEETS, STAR_TABLES

TEXT_COLUMNS = [
    "fecha",
    "id_cliente",
    "id_producto",
    "cantidad",
    "precio_unitario",
    "estado",
    "caja",
]
SCHEMAS = {
    **{sheet.table: to_arrow_schema(sheet.schema) for sheet in SHEETS},
    **{
        table.name: pa.schema(
            {name: to_arrow_type(COLUMN_TYPES[name]) for name in table.columns}
        )
        for table in (DIM_DATE, *STAR_TABLES)
    },
    "text_sales": pa.schema(
        {"source_seq": pa.int64(), **dict.fromkeys(TEXT_COLUMNS, pa.string())}
    ),
    "workbook_files": pa.schema(
        {"file_seq": pa.int64(), "file_name": pa.string(), "file_bytes": pa.binary()}
    ),
}
SEQUENCE_COLUMNS = ("source_seq", "file_seq")


def _coerce_value(value, arrow_type):
    """Coerce a value to match its Arrow type, so tests can write decimals, dates and timestamps as strings."""
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return (
            date.fromisoformat(value)
            if pa.types.is_date(arrow_type)
            else datetime.fromisoformat(value)
        )
    return value


def make_arrow_table(name, rows, first_seq=1):
    """Build the named Arrow table. Source rows that omit their sequence number are numbered from `first_seq`."""
    schema = SCHEMAS[name]
    if schema.names[0] in SEQUENCE_COLUMNS:
        rows = [
            row if len(row) == len(schema) else (seq, *row)
            for seq, row in enumerate(rows, first_seq)
        ]
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_january_calendar():
    """Return date dimension rows for January 2024. Keys run opposite to date order: day d has key 100 - d."""
    return [(100 - day, date(2024, 1, day)) for day in range(1, 32)]


def sale(sale_date, customer=1, product=10, quantity=1, price="5.00", status="paid"):
    return sale_date, customer, product, quantity, price, status


def customer(
    key, segment="Retail", name="Ana", region="Norte", registered="2023-05-01"
):
    return key, name, segment, region, registered


def product(key, cost="4.00", category="A", markup=25):
    return key, category, "sub", cost, markup


def expense(key, expense_date, amount="50.00", expense_type="Rent"):
    return key, expense_date, amount, expense_type


def stored_sale(
    date_key, customer=1, product=10, quantity=1, revenue=5, cost=4, status="paid"
):
    return (
        date_key,
        customer,
        product,
        quantity,
        revenue,
        cost,
        Decimal(str(revenue)) - Decimal(str(cost)),
        status,
    )


EDGE_CASE_LABELS = [
    "Café",
    "Café",
    "CAFE",
    " cafe",
    "cafe ",
    "NA",
    "",
    " ",
    "a,b",
    'say "hi"',
    "línea\nnueva",
    "字" * 300,
]
EDGE_CASE_NAMES = [
    "Ana  Ñu",
    "ana ñu",
    " ANA\tÑU ",
    "Bo\\",
    "bo\\\r\n",
    "",
    "  ",
    "_x0041_ <&>",
    "\x01😀",
    "Z" * 3000,
]
EDGE_CASE_DATE_STRINGS = [
    *[
        "2024-02-29",
        " 2024-03-01 ",
        "2024-03-01T23:59:59",
        "2024-03-01 00:00:00",
        "2023-02-29",
        "2024-3-1",
    ],
    *[
        "2024-03-01 24:00:00",
        "2024-03-01 10:00",
        "2024-03-01\n",
        "01/03/2024",
        "0000-01-01",
        "1582-10-10",
        "NA",
        "",
    ],
]
EDGE_CASE_NUMBER_STRINGS = [
    *[
        "7",
        "007",
        "7.0",
        "-0",
        " 12 ",
        "7.5",
        "1.005",
        "-1.005",
        "1.00499999",
        "7.",
        ".5",
        "+7",
        "1e3",
        "1,5",
        "٧",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 50 + "1",
        "7\n",
        "N/A",
        "null",
        " ",
    ],
]


def make_edge_case_tables(size=3000, seed=0):
    """Generate tables with nulls, duplicates, conflicting records, unusual strings, outlier dates and a hot key.

    One customer-product pair accounts for a third of the sales, mostly as exact duplicates of one row.
    """
    rng = random.Random(seed)
    dates = [date(2021, 11, 20) + timedelta(days=5 * step) for step in range(200)]
    dates += [date(1970, 1, 1), date(2025, 12, 31), date(2026, 1, 1), date(2044, 6, 1)]
    calendar_dates = [day for day in dates if rng.random() < 0.9]
    date_keys = dict(
        zip(calendar_dates, rng.sample(range(-500, 500), len(calendar_dates)))
    )
    fact_date_keys = [
        key for day, key in date_keys.items() if day < date(2023, 12, 20)
    ] + [None, None, 777_777]
    ids = [-5, 0, 2**53 + 1, *range(1, 60)]

    def pick(options):
        return rng.choice(options)

    def random_amount():
        return (
            Decimal(
                pick(
                    [
                        0,
                        1,
                        -250,
                        999,
                        rng.randint(-2_000, 90_000),
                        rng.randint(100, 900),
                    ]
                )
            )
            / 100
        )

    def random_timestamp():
        time_of_day = pick(
            [
                timedelta(0),
                timedelta(hours=9, seconds=7),
                timedelta(days=1, microseconds=-1),
            ]
        )
        return datetime.combine(pick(dates), datetime.min.time()) + time_of_day

    def random_quantity():
        return pick([1, 1, 2, 3, 0, -2, 7, 100_000])

    def random_customer(key):
        return (
            key,
            pick(EDGE_CASE_NAMES),
            pick(EDGE_CASE_LABELS),
            pick(EDGE_CASE_LABELS),
            pick(dates[:12]),
        )

    def random_product(key):
        return (
            key,
            pick(EDGE_CASE_LABELS),
            pick(EDGE_CASE_LABELS),
            random_amount(),
            Decimal(rng.randint(-9_999, 99_999)) / 100,
        )

    def random_fact_sale():
        return stored_sale(
            pick(fact_date_keys),
            pick(ids),
            pick(ids),
            random_quantity(),
            random_amount(),
            random_amount(),
            pick(EDGE_CASE_LABELS),
        )

    def make_dirty_rows(rows, extra_duplicates=()):
        rows = [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in rows
        ]
        rows += [*rng.sample(rows, len(rows) // 10), *extra_duplicates]
        rng.shuffle(rows)
        return [
            (seq, *row)
            for seq, row in zip(rng.sample(range(-(10**6), 10**12), len(rows)), rows)
        ]

    hot_date = max(day for day in calendar_dates if day < date(2023, 12, 1))
    sales = [
        (
            random_timestamp(),
            pick(ids),
            pick(ids),
            random_quantity(),
            random_amount(),
            pick(EDGE_CASE_LABELS),
        )
        for _ in range(size * 2 // 3)
    ]
    fact_sales = [random_fact_sale() for _ in range(size * 2 // 3)]
    expenses = [
        (
            rng.randint(1, 400),
            random_timestamp(),
            random_amount(),
            pick(EDGE_CASE_LABELS),
        )
        for _ in range(size // 6)
    ]
    text_sales = [
        (
            pick(EDGE_CASE_DATE_STRINGS),
            *(pick(EDGE_CASE_NUMBER_STRINGS + ["7"] * 40) for _ in range(4)),
            pick(EDGE_CASE_LABELS),
            "C-1",
        )
        for _ in range(size // 3)
    ]
    return {
        "raw_sales": make_dirty_rows(sales, [sale(str(hot_date), 1, 1)] * (size // 3)),
        "raw_customers": make_dirty_rows(
            [random_customer(pick(ids)) for _ in range(100)]
        ),
        "raw_products": [
            *make_dirty_rows([random_product(pick(ids)) for _ in range(100)]),
            (10**12, *product(1)),
        ],
        "raw_expenses": make_dirty_rows(expenses),
        "text_sales": make_dirty_rows(text_sales),
        "dim_date": [(key, day) for day, key in date_keys.items()],
        "dim_customer": [random_customer(key) for key in ids[:45]],
        "dim_product": [random_product(key) for key in ids[:45]],
        "fact_sales": fact_sales
        + [stored_sale(date_keys[hot_date], 1, 1)] * (size // 4),
        "fact_expenses": [
            (
                pick([1, rng.randint(1, 600)]),
                pick(fact_date_keys),
                random_amount(),
                pick(EDGE_CASE_LABELS),
            )
            for _ in range(size // 5)
        ],
    }
