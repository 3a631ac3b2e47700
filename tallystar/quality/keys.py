"""Checks for duplicate, orphan and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StringType

from tallystar.frames import union_with_label
from tallystar.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    EXPENSES,
    FACT_EXPENSES,
    FACT_SALES,
    MONEY_TOTAL,
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    Fact,
)
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.keys import find_orphan_keys, find_duplicate_keys_with_variants
from tallystar.operators.sketches import group_by_salted_keys
from tallystar.sources.delivery import (
    Delivery,
    get_source_location,
    read_sheet,
    read_sheets,
)
from tallystar.storage.store import Store, read_store

SHEET_KEYS = {CUSTOMERS: "customer_id", PRODUCTS: "product_id", EXPENSES: "expense_id"}
FOREIGN_KEYS = {
    FACT_SALES: {
        DIM_CUSTOMER: "customer_id",
        DIM_PRODUCT: "product_id",
        DIM_DATE: "date_key",
    },
    FACT_EXPENSES: {DIM_DATE: "date_key"},
}

# A frequent-items sketch of this size has an error below 0.03% of the row count. A 0.45% threshold
# therefore reports every id with at least 0.5% of the rows, and none with less than 0.4%.
SKETCH_ITEMS = 10_000
HOT_KEY_MIN_SHARE = 0.0045
MAX_HOT_KEYS = 256


def find_duplicate_keys(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store | None = None
) -> DataFrame:
    """Find duplicate ids in the customer, product and expense sheets and in the stored expenses.

    A `variant_count` of 1 indicates exact duplicates; a higher count indicates conflicting rows.
    """
    sheets = read_sheets(spark, source, SHEET_KEYS)
    keyed_tables = {
        sheet.table: (sheets[sheet].drop(SEQ_COLUMN), key)
        for sheet, key in SHEET_KEYS.items()
    }
    snapshot = read_store(spark, warehouse or get_source_location(source))
    keyed_tables[FACT_EXPENSES.name] = (snapshot.read(FACT_EXPENSES), "expense_id")
    return union_with_label(
        {
            name: find_duplicate_keys_with_variants(*df_and_key)
            for name, df_and_key in keyed_tables.items()
        },
        "table_name",
    )


def find_orphan_facts(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Find customer, product and date keys in stored facts that have no dimension row, with the affected amounts.

    `key_value` is a string if the warehouse uses string ids.
    """
    snapshot = read_store(spark, warehouse)
    id_types = {
        snapshot.schema(FACT_SALES)[key].dataType
        for key in FOREIGN_KEYS[FACT_SALES].values()
    }
    key_type = "string" if StringType() in id_types else "bigint"

    def find_orphans(fact: Fact) -> DataFrame:
        dimensions = {
            table.name: snapshot.read(table).select(key)
            for table, key in FOREIGN_KEYS[fact].items()
        }
        return find_orphan_keys(snapshot.read(fact), dimensions, fact.amount, key_type)

    return union_with_label(
        {fact.name: find_orphans(fact) for fact in FOREIGN_KEYS}, "fact_table"
    )


def find_repeated_sales(spark: SparkSession, source: str | Delivery) -> DataFrame:
    """Find duplicates among complete sales rows, with the excess revenue they would add."""
    grouped_sales = drop_incomplete(read_sheet(spark, source, SALES)).groupBy(
        *SALES.columns
    )
    counts_df = grouped_sales.agg(
        F.min(SEQ_COLUMN).alias("first_seq"),
        F.max(SEQ_COLUMN).alias("last_seq"),
        count(lit(1)).alias("row_count"),
    )
    excess_revenue = (
        expr("(row_count - 1) * (quantity * unit_price)")
        .cast(MONEY_TOTAL)
        .alias("excess_revenue")
    )
    return counts_df.filter("row_count > 1").select(
        "first_seq", "last_seq", *SALES.columns, "row_count", excess_revenue
    )


def approx_heavy_keys(spark: SparkSession, source: str | Delivery) -> DataFrame:
    """Find customer and product ids that account for roughly 0.5% or more of the sales sheet's rows.

    A single pass builds a fixed-size sketch per task, and only the sketches are shuffled.
    """
    key_columns = ("customer_id", "product_id")
    sketches = group_by_salted_keys(read_sheet(spark, source, SALES)).agg(
        count(lit(1)).alias("total_rows"),
        *(
            expr(f"approx_top_k_accumulate({key}, {SKETCH_ITEMS}) AS {key}")
            for key in key_columns
        ),
    )
    merged_sketches = (
        sketches.unpivot("total_rows", key_columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS}) AS sketch"),
        )
    )
    estimates = merged_sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {MAX_HOT_KEYS})) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return estimates.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {HOT_KEY_MIN_SHARE} * total_rows"
    )
