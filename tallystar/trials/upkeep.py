"""Trial runs of the table maintenance and repair jobs, and of checks that require a parameter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallystar.frames import union_with_label
from tallystar.functions.dates import month_start
from tallystar.functions.money import list_price, sum_columns
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FACTS,
    SALES_MEASURES,
    SEQ_COLUMN,
)
from tallystar.operators.totals import control_totals
from tallystar.plans import dimensions, history, layout, pending, repairs
from tallystar.quality.profiles import lateness_profile
from tallystar.reports.customers import count_active_customers
from tallystar.reports.facts import read_facts_with_optional_date, sale_count
from tallystar.trials.workspace import RUN_DATE, fork_warehouse, read_star_tables

RELOADED_PERIOD = (date(2023, 10, 1), date(2023, 12, 31))


def upsert_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer dimension and return it with each customer's outcome and count of complete source rows."""
    return dimensions.refresh_dimension(
        spark, folder, fork_warehouse(spark, folder), DIM_CUSTOMER
    ).drop("before")


def upsert_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product dimension and return it with each product's outcome and old and new list prices."""
    return dimensions.refresh_dimension(
        spark, folder, fork_warehouse(spark, folder), DIM_PRODUCT
    ).select(
        *DIM_PRODUCT.columns,
        "outcome",
        list_price(col("before.unit_cost"), col("before.markup_pct")).alias(
            "old_list_price"
        ),
        list_price(col("unit_cost"), col("markup_pct")).alias("list_price"),
    )


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in the date dimension and return it. New dates are flagged `added`; existing ones have a `stored_key`."""
    warehouse = fork_warehouse(spark, folder)
    existing_keys_df = (
        warehouse.snapshot()
        .read(DIM_DATE)
        .selectExpr("date_key", "date_key AS stored_key")
    )
    dimensions.complete_calendar(spark, folder, warehouse)
    dim_date_df = (
        warehouse.snapshot().read(DIM_DATE).join(existing_keys_df, "date_key", "left")
    )
    return dim_date_df.selectExpr(
        "calendar_date", "date_key", "stored_key", "stored_key IS NULL AS added"
    )


def recover_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension rows inserted for customers that appear only in the sales fact."""
    return dimensions.recover_orphan_customers(
        spark, folder, fork_warehouse(spark, folder)
    )


def recover_orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension rows inserted for products that appear only in the sales fact."""
    return dimensions.recover_orphan_products(
        spark, folder, fork_warehouse(spark, folder)
    )


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers and return the group size and sales totals of each one in the dimension or sales fact."""
    warehouse = fork_warehouse(spark, folder)
    key = DIM_CUSTOMER.key
    dup_counts_df = (
        dimensions.merge_duplicate_customers(spark, warehouse)
        .groupBy(col("surviving_id").alias(key))
        .count()
    )
    snapshot = warehouse.snapshot()
    customers_df = snapshot.read(DIM_CUSTOMER).join(dup_counts_df, key, "left")
    customers_df = customers_df.selectExpr(
        *DIM_CUSTOMER.columns, "1 + coalesce(count, 0) AS group_size"
    )
    sales_df = (
        snapshot.read(FACT_SALES)
        .groupBy(key)
        .agg(sale_count(), *sum_columns("gross_revenue", "profit"))
    )
    return customers_df.join(sales_df, key, "full").fillna(
        0, ["sale_count", "gross_revenue", "profit"]
    )


def build_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of every customer and product, built from the stored rows and the source sheets."""
    histories = history.build_dimension_history(
        spark, folder, fork_warehouse(spark, folder)
    )
    dfs_by_table = {
        table.name: df.withColumnRenamed(table.key, "key_value")
        for table, df in histories.items()
    }
    return union_with_label(dfs_by_table, "table_name")


def recover_uncosted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return new sales that have no current cost in the product sheet, with the last known cost where available."""
    return pending.recover_uncosted_sales(spark, folder, fork_warehouse(spark, folder))


def backfill_late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving sales and return the appended rows."""
    appended_df = repairs.backfill_late_sales(
        spark, folder, fork_warehouse(spark, folder)
    )
    return appended_df.select(SEQ_COLUMN, *FACT_SALES.columns)


def merge_expenses_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source sheet into the expense fact by ID and return the result with each row's outcome."""
    return repairs.merge_expenses_by_id(spark, folder, fork_warehouse(spark, folder))


def restate_sales_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the stored sales at current costs and return the changes per product."""
    return repairs.restate_sales_costs(spark, folder, fork_warehouse(spark, folder))


def reload_sales_period(spark: SparkSession, folder: str) -> DataFrame:
    """Reload Q4 2023 and return monthly totals for the entire sales fact."""
    warehouse = fork_warehouse(spark, folder)
    repairs.reload_sales_period(spark, folder, warehouse, *RELOADED_PERIOD)
    sales_by_month = read_facts_with_optional_date(
        warehouse.snapshot(), FACT_SALES
    ).groupBy(month_start())
    return sales_by_month.agg(
        count(lit(1)).alias("row_count"), *sum_columns(*SALES_MEASURES)
    )


def partition_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the fact tables by month and return their control totals by date key."""
    warehouse = fork_warehouse(spark, folder)
    layout.partition_facts(spark, warehouse)
    return control_totals(read_star_tables(warehouse.snapshot(), FACTS), by="date_key")


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from newly written monthly sketches."""
    return count_active_customers(spark, fork_warehouse(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the arrival delay of rows in both fact sheets as of `RUN_DATE`."""
    return lateness_profile(spark, folder, RUN_DATE)
