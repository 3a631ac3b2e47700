"""The sales-and-finance star and the four sheets that feed it, described as data.

dim_customer ──┐
               ├── fact_sales ── dim_date ── fact_expenses
dim_product  ──┘
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
LIST_PRICE = DecimalType(28, 6)
LIST_PRICE_TOTAL = DecimalType(38, 6)

# A row's position in its sheet. Any orderable type will do, and later rows win.
SEQ_COLUMN = "source_seq"
ID_COLUMNS = ("customer_id", "product_id", "expense_id")

COLUMN_TYPES: Mapping[str, DataType] = {
    "customer_id": LongType(),
    "customer_name": StringType(),
    "segment": StringType(),
    "region_name": StringType(),
    "registered_on": DateType(),
    "product_id": LongType(),
    "category": StringType(),
    "subcategory": StringType(),
    "unit_cost": MONEY,
    "markup_pct": DecimalType(5, 2),
    "date_key": LongType(),
    "calendar_date": DateType(),
    "sale_date": TimestampNTZType(),
    "quantity": IntegerType(),
    "unit_price": MONEY,
    "gross_revenue": MONEY,
    "total_cost": MONEY,
    "profit": MONEY,
    "status": StringType(),
    "expense_id": LongType(),
    "expense_date": TimestampNTZType(),
    "amount": MONEY,
    "expense_type": StringType(),
}


@dataclass(frozen=True)
class Sheet:
    """A source dataset: its sheet name, its name as a typed table, and each column's header."""

    name: str
    table: str
    headers: Mapping[str, str] = field(compare=False, repr=False)
    types: Mapping[str, DataType] = field(
        default_factory=lambda: COLUMN_TYPES, compare=False, repr=False
    )

    @property
    def columns(self) -> list[str]:
        """The warehouse names of the required columns, in sheet order."""
        return list(self.headers)

    @property
    def schema(self) -> StructType:
        """`source_seq` and the required columns, with their declared types."""
        fields = (StructField(name, self.types[name]) for name in self.headers)
        return StructType([StructField(SEQ_COLUMN, LongType()), *fields])

    def retyped(self, **types: DataType) -> Sheet:
        """The same sheet with other types for some columns, such as text ids or finer prices."""
        return replace(self, types={**self.types, **types})

    def with_places(self, places: Mapping[str, int]) -> Sheet:
        """The same sheet with some numbers as decimals of eighteen digits, so many of them after the point."""
        if unknown := set(places) - set(COLUMN_TYPES):
            raise ValueError(f"no sheet has a column {', '.join(sorted(unknown))}")
        return self.retyped(
            **{
                name: DecimalType(MONEY.precision, count)
                for name, count in places.items()
            }
        )

    def with_text_ids(self, text_ids: bool = True) -> Sheet:
        """The same sheet for sources whose ids are codes such as "C001". They are matched exactly."""
        return (
            self.retyped(**dict.fromkeys(ID_COLUMNS, StringType()))
            if text_ids
            else self
        )

    def as_text(self) -> Sheet:
        """The same sheet with every cell as the text that it came in."""
        return self.retyped(**dict.fromkeys(self.columns, StringType()))


@dataclass(frozen=True)
class Table:
    """A stored table. One that declares no columns takes those of the rows written to it."""

    name: str
    columns: tuple[str, ...] = ()
    types: Mapping[str, DataType] = field(
        default_factory=lambda: COLUMN_TYPES, compare=False, repr=False
    )

    @classmethod
    def with_columns(cls, name: str, **types: DataType) -> Table:
        """A table whose columns are not the star's."""
        return cls(name, tuple(types), types)


@dataclass(frozen=True, kw_only=True)
class StarTable(Table):
    """A table fed by a sheet. Control totals group it by `label` and add up its `amount`."""

    sheet: Sheet
    label: str
    amount: str | None


@dataclass(frozen=True, kw_only=True)
class Dimension(StarTable):
    """One current row per `key`, without history."""

    key: str

    @property
    def attributes(self) -> list[str]:
        """All columns but the key."""
        return [column for column in self.columns if column != self.key]


@dataclass(frozen=True, kw_only=True)
class Fact(StarTable):
    """Dated rows, whose `date_key` comes from the sheet's `date_column`."""

    date_column: str


# The sheet names and headers that the source workbooks use.
SALES = Sheet(
    "Transacciones",
    "raw_sales",
    {
        "sale_date": "Fecha",
        "customer_id": "ID_Cliente",
        "product_id": "ID_Producto",
        "quantity": "Cantidad",
        "unit_price": "Precio_Unitario",
        "status": "Estado",
    },
)
CUSTOMERS = Sheet(
    "Clientes",
    "raw_customers",
    {
        "customer_id": "ID_Cliente",
        "customer_name": "Nombre",
        "segment": "Segmento",
        "region_name": "Región",
        "registered_on": "Fecha_Registro",
    },
)
PRODUCTS = Sheet(
    "Productos",
    "raw_products",
    {
        "product_id": "ID_Producto",
        "category": "Categoría",
        "subcategory": "Subcategoría",
        "unit_cost": "Costo_Unitario",
        "markup_pct": "Margen_Beneficio",
    },
)
EXPENSES = Sheet(
    "Gastos",
    "raw_expenses",
    {
        "expense_id": "ID_Gasto",
        "expense_date": "Fecha",
        "amount": "Monto",
        "expense_type": "Categoría_Gasto",
    },
)
SHEETS = (SALES, CUSTOMERS, PRODUCTS, EXPENSES)
SHEETS_WITH_TEXT_IDS = tuple(sheet.with_text_ids() for sheet in SHEETS)

# A sales sheet that arrived untyped: every cell is text, and the headers are in lower case.
TEXT_SALES = Sheet(
    SALES.name,
    "text_sales",
    {name: header.lower() for name, header in SALES.headers.items()},
    dict.fromkeys(SALES.columns, StringType()),
)

# An export carries unrounded list prices, so reading one back needs the finer price type.
EXPORTED_SHEETS = (SALES.retyped(unit_price=LIST_PRICE), CUSTOMERS, PRODUCTS, EXPENSES)

SALES_MEASURES = ("gross_revenue", "total_cost", "profit")

DIM_DATE = Table("dim_date", ("date_key", "calendar_date"))
DIM_CUSTOMER = Dimension(
    "dim_customer",
    tuple(CUSTOMERS.columns),
    sheet=CUSTOMERS,
    key="customer_id",
    label="segment",
    amount=None,
)
DIM_PRODUCT = Dimension(
    "dim_product",
    tuple(PRODUCTS.columns),
    sheet=PRODUCTS,
    key="product_id",
    label="category",
    amount="unit_cost",
)
FACT_SALES = Fact(
    "fact_sales",
    ("date_key", "customer_id", "product_id", "quantity", *SALES_MEASURES, "status"),
    sheet=SALES,
    date_column="sale_date",
    label="status",
    amount="gross_revenue",
)
FACT_EXPENSES = Fact(
    "fact_expenses",
    ("expense_id", "date_key", "amount", "expense_type"),
    sheet=EXPENSES,
    date_column="expense_date",
    label="expense_type",
    amount="amount",
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)
FACTS = (FACT_SALES, FACT_EXPENSES)

# In load order: dimensions before the facts that name them.
STAR_TABLES = (*DIMENSIONS, *FACTS)


def get_required_sheets(
    tables: Sequence[StarTable], sheets: Sequence[Sheet] = SHEETS
) -> list[Sheet]:
    """Those of the sheets that it takes to load some tables. Sales are costed from the product sheet."""
    needed = {table.sheet for table in tables} | (
        {PRODUCTS} if FACT_SALES in tables else set()
    )
    return [sheet for sheet in sheets if sheet in needed]
