"""Individual load and export steps, run in isolation without writing any output.

Use these to debug unexpected load results by finding the step that dropped rows or changed amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallystar.frames import union_with_label, union_in_model_order
from tallystar.functions import money
from tallystar.functions.dates import to_calendar_date
from tallystar.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    EXPENSES,
    FACT_EXPENSES,
    FACT_SALES,
    FACTS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
    SEQ_COLUMN,
    TEXT_SALES,
    Dimension,
    Fact,
    Sheet,
)
from tallystar.operators import calendar, cleaning, exports, marks, measures, upsert
from tallystar.session import map_in_parallel
from tallystar.sources.delivery import read_sheet, read_sheets
from tallystar.storage.snapshot import Snapshot
from tallystar.storage.store import read_store
from tallystar.trials.workspace import fork_warehouse


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text sales with source headers mapped to warehouse column names. Extra columns are kept."""
    return read_sheet(spark, folder, TEXT_SALES)


def normalize_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date of each sale and expense, without the time component."""
    dates_by_table = {
        fact.sheet.table: read_sheet(spark, folder, fact.sheet).select(
            SEQ_COLUMN, to_calendar_date(fact.date_column).alias("day")
        )
        for fact in FACTS
    }
    return union_with_label(dates_by_table, "table_name")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all four sheets that have no missing values."""
    complete_dfs = {
        sheet.table: cleaning.drop_incomplete(df)
        for sheet, df in read_sheets(spark, folder).items()
    }
    return union_in_model_order(complete_dfs, "table_name")


def lookup_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's current unit cost, or null if the product is unmatched or has no cost."""
    return _build_sales_with_measures(spark, folder).select(
        SEQ_COLUMN, "product_id", "unit_cost"
    )


def gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's quantity times unit price, or null if either is missing."""
    sales = measures.with_gross_revenue(read_sheet(spark, folder, SALES))
    return sales.select(SEQ_COLUMN, "quantity", "unit_price", "gross_revenue")


def total_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's quantity times unit cost, or null if either is missing."""
    return _build_sales_with_measures(spark, folder).select(
        SEQ_COLUMN, "quantity", "unit_cost", "total_cost"
    )


def profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's revenue minus cost, or null if either is missing."""
    return _build_sales_with_measures(spark, folder).select(SEQ_COLUMN, *SALES_MEASURES)


def transform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date, revenue, cost and profit of each valid sale, with `source_seq` for lineage."""
    return _build_transformed_sales(read_sheets(spark, folder, [SALES, PRODUCTS]))


def transform_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Transform all four sheets as a load does: add costs to sales, then drop incomplete rows from every sheet."""
    sheets = read_sheets(spark, folder)
    cleaned_dfs = {sheet: cleaning.drop_incomplete(df) for sheet, df in sheets.items()}
    cleaned_dfs[SALES] = _build_transformed_sales(sheets)
    cleaned_dfs[EXPENSES] = cleaned_dfs[EXPENSES].withColumn(
        "expense_date", to_calendar_date("expense_date")
    )
    return union_in_model_order(
        {sheet.table: df for sheet, df in cleaned_dfs.items()}, "table_name"
    )


def resolve_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date key of each sale and expense, or null if its date is not in the date dimension."""
    dim_date = read_store(spark, folder).read(DIM_DATE)

    def lookup_date_keys(fact: Fact) -> DataFrame:
        source_df = read_sheet(spark, folder, fact.sheet)
        return calendar.resolve_date_key(source_df, dim_date, fact.date_column).select(
            SEQ_COLUMN, "date_key"
        )

    return union_with_label(
        {fact.sheet.table: lookup_date_keys(fact) for fact in FACTS}, "table_name"
    )


def attach_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sales with their calendar date, dropping those with no match in the date dimension."""
    snapshot = read_store(spark, folder)
    return calendar.join_calendar_date(
        snapshot.read(FACT_SALES), snapshot.read(DIM_DATE)
    )


def sales_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date in the sales fact table."""
    snapshot = read_store(spark, folder)
    return marks.get_high_water_mark(
        snapshot.read_newest(FACT_SALES), snapshot.read(DIM_DATE)
    )


def expenses_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date in the expense fact table."""
    snapshot = read_store(spark, folder)
    return marks.get_high_water_mark(
        snapshot.read_newest(FACT_EXPENSES), snapshot.read(DIM_DATE)
    )


def new_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source sales dated after the sales watermark, including incomplete rows."""
    return _read_rows_after_watermark(read_store(spark, folder), folder, FACT_SALES)


def new_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source expenses dated after the expense watermark, including incomplete rows."""
    return _read_rows_after_watermark(read_store(spark, folder), folder, FACT_EXPENSES)


def first_run_bypass(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new sales for a warehouse with no facts. There is no watermark yet, so all sales are new."""
    return _read_rows_after_watermark(
        fork_warehouse(spark, folder, tables=()).snapshot(), folder, FACT_SALES
    )


def count_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that an incremental load would append to each fact table."""
    snapshot = read_store(spark, folder)
    sheets = read_sheets(spark, folder, [SALES, PRODUCTS, EXPENSES])

    def count_loadable_rows(fact: Fact) -> DataFrame:
        new_rows = marks.filter_after_watermark(
            sheets[fact.sheet], fact.date_column, marks.read_mark(snapshot, fact)
        )
        return measures.select_loadable_rows(fact, new_rows, sheets).selectExpr(
            "count(*) AS new_rows"
        )

    return union_with_label(
        {
            fact.name: count_df
            for fact, count_df in map_in_parallel(
                spark, FACTS, count_loadable_rows
            ).items()
        },
        "table_name",
    )


def last_row_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest complete source row and the number of complete rows for that customer."""
    return upsert.get_latest_complete_rows(
        read_sheet(spark, folder, CUSTOMERS), DIM_CUSTOMER
    )


def classify_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming customer and product as an insert or an update."""
    snapshot = read_store(spark, folder)

    def classify_rows(dimension: Dimension) -> DataFrame:
        source_df = read_sheet(spark, folder, dimension.sheet)
        merged_df = upsert.upsert_dimension(
            snapshot.read(dimension), source_df, dimension
        )
        action = (
            when(col("outcome") == upsert.INSERTED, "insert")
            .otherwise("update")
            .alias("action")
        )
        return merged_df.filter(col(SEQ_COLUMN).isNotNull()).select(
            col(dimension.key).alias("key_value"), SEQ_COLUMN, action
        )

    return union_with_label(
        {dimension.name: classify_rows(dimension) for dimension in DIMENSIONS},
        "table_name",
    )


def list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored product's list price: unit cost plus markup."""
    price = money.list_price(col("unit_cost"), col("markup_pct")).alias("list_price")
    return (
        read_store(spark, folder)
        .read(DIM_PRODUCT)
        .select("product_id", "unit_cost", "markup_pct", price)
    )


def export_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales export dataset, with list prices and source headers."""
    return _export_dataset(spark, folder, SALES)


def export_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer export dataset, with source headers."""
    return _export_dataset(spark, folder, CUSTOMERS)


def export_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product export dataset, with source headers."""
    return _export_dataset(spark, folder, PRODUCTS)


def export_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expense export dataset, with source headers."""
    return _export_dataset(spark, folder, EXPENSES)


def _build_sales_with_measures(spark: SparkSession, folder: str) -> DataFrame:
    sheets = read_sheets(spark, folder, [SALES, PRODUCTS])
    sales_with_cost = measures.with_unit_cost(sheets[SALES], sheets[PRODUCTS])
    return measures.with_cost_and_profit(measures.with_gross_revenue(sales_with_cost))


def _build_transformed_sales(sheets: dict[Sheet, DataFrame]) -> DataFrame:
    sales = measures.build_costed_sales(sheets[SALES], sheets[PRODUCTS]).withColumn(
        "sale_date", to_calendar_date("sale_date")
    )
    source_columns = [column for column in SALES.columns if column != "status"]
    return sales.select(
        SEQ_COLUMN, *source_columns, "unit_cost", *SALES_MEASURES, "status"
    )


def _read_rows_after_watermark(
    snapshot: Snapshot, folder: str, fact: Fact
) -> DataFrame:
    source_df = read_sheet(snapshot.spark, folder, fact.sheet)
    return marks.filter_after_watermark(
        source_df, fact.date_column, marks.read_mark(snapshot, fact)
    )


def _export_dataset(spark: SparkSession, folder: str, sheet: Sheet) -> DataFrame:
    return cleaning.to_source_headers(
        exports.source_shaped(sheet, read_store(spark, folder).read), sheet
    )
