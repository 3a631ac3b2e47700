"""Finance reports: monthly profit and loss, expense breakdown, profit bridge and expense allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from tallystar.frames import union_all
from tallystar.functions.dates import to_month_index, month_start
from tallystar.functions.money import to_cents, prorate, safe_divide, total, sum_columns
from tallystar.model import DIM_DATE, FACT_EXPENSES, FACT_SALES, SALES_MEASURES
from tallystar.operators.calendar import join_calendar_date
from tallystar.operators.running import with_running_totals
from tallystar.reports.facts import read_dated_facts, read_facts_with_optional_date
from tallystar.storage.store import Store, read_store


def monthly_profit_and_loss(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Return revenue, cost, expenses and net profit per month. Undated facts are kept under a null month."""
    snapshot = read_store(spark, warehouse)
    sales_df = (
        read_facts_with_optional_date(snapshot, FACT_SALES)
        .groupBy(month_start())
        .agg(*sum_columns(*SALES_MEASURES))
    )
    expenses_df = (
        read_facts_with_optional_date(snapshot, FACT_EXPENSES)
        .groupBy(month_start())
        .agg(*sum_columns("amount"))
    )
    monthly_df = (
        union_all([sales_df, expenses_df])
        .groupBy("month_start")
        .agg(
            *sum_columns("gross_revenue", "total_cost"),
            total("profit").alias("gross_profit"),
            total("amount").alias("expenses"),
        )
    )
    net_profit = col("gross_profit") - col("expenses")
    return monthly_df.withColumns(
        {
            "net_profit": net_profit,
            "net_margin": safe_divide(net_profit, col("gross_revenue")),
        }
    )


def monthly_expenses_by_type(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Return expenses per month and type, with the type's share of the month and its prior-year amount."""
    expenses_df = read_dated_facts(read_store(spark, warehouse), FACT_EXPENSES)
    by_type_df = expenses_df.groupBy(month_start(), "expense_type").agg(
        count(lit(1)).alias("expense_count"), *sum_columns("amount")
    )
    prior_year_window = (
        Window.partitionBy("expense_type")
        .orderBy(to_month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    return by_type_df.select(
        "*",
        safe_divide(
            col("amount"), F.sum("amount").over(Window.partitionBy("month_start"))
        ).alias("month_share"),
        F.max("amount").over(prior_year_window).alias("amount_year_before"),
    )


def _aggregate_monthly_expenses(expenses_df: DataFrame) -> DataFrame:
    """Sum expenses per month. The result is bounded by the number of months, so it is safe to broadcast."""
    return broadcast(
        expenses_df.groupBy(month_start()).agg(total("amount").alias("month_expenses"))
    )


def profit_bridge(
    spark: SparkSession,
    warehouse: str | Store,
    *,
    year_before: int = 2022,
    year_after: int = 2023,
) -> DataFrame:
    """Decompose each product's change in profit between two years into price, cost and volume effects.

    Price and cost effects compare the later year's actuals with the same quantity at the earlier year's
    average unit price and cost, and require a positive quantity in both years. The volume effect is the
    residual, so the three sum exactly to the change in profit.
    """
    snapshot = read_store(spark, warehouse)
    years = {"before": year_before, "after": year_after}
    calendar_df = snapshot.read(DIM_DATE).filter(
        F.year("calendar_date").isin(*years.values())
    )
    pruned_sales_df = snapshot.read_near(
        FACT_SALES, date(min(years.values()), 1, 1), date(max(years.values()), 12, 31)
    )
    yearly_totals = (
        total(when(F.year("calendar_date") == year, col(column))).alias(
            f"{column}_{period}"
        )
        for period, year in years.items()
        for column in ("quantity", "gross_revenue", "total_cost")
    )
    products_df = (
        join_calendar_date(pruned_sales_df, calendar_df)
        .groupBy("product_id")
        .agg(*yearly_totals)
    )

    def compute_rate_variance(column: str) -> Column:
        baseline = prorate(
            col(f"{column}_before"), col("quantity_after"), col("quantity_before")
        )
        is_comparable = expr("quantity_before > 0 AND quantity_after > 0")
        return when(is_comparable, col(f"{column}_after") - baseline).otherwise(0)

    effects_df = products_df.select(
        "product_id",
        *(
            expr(f"gross_revenue_{period} - total_cost_{period} AS profit_{period}")
            for period in years
        ),
        compute_rate_variance("gross_revenue").alias("price_effect"),
        (-compute_rate_variance("total_cost")).alias("cost_effect"),
    )
    return effects_df.selectExpr(
        "*",
        "profit_after - profit_before - price_effect - cost_effect AS volume_effect",
    )


def allocate_expenses_to_products(
    spark: SparkSession, warehouse: str | Store
) -> DataFrame:
    """Allocate each month's expenses to products in proportion to positive revenue, and compute net profit.

    Uses cumulative rounding: ordered by product id, each product receives the difference between consecutive
    rounded cumulative allocations. Allocations therefore sum exactly to the monthly total, with no remainder.
    """
    snapshot = read_store(spark, warehouse)
    products_df = (
        read_dated_facts(snapshot, FACT_SALES)
        .groupBy(month_start(), "product_id")
        .agg(*sum_columns("gross_revenue"), total("profit").alias("gross_profit"))
    )
    weighted_df = products_df.withColumn(
        "weight", to_cents(greatest("gross_revenue", lit(0)))
    )
    running_totals_df = with_running_totals(
        weighted_df, ["weight"], order_by=["product_id"], group_by=["month_start"]
    )
    joined_df = running_totals_df.join(
        _aggregate_monthly_expenses(read_dated_facts(snapshot, FACT_EXPENSES)),
        "month_start",
        "left",
    )

    def prorate_expenses(cumulative_weight: Column) -> Column:
        return prorate(col("month_expenses"), cumulative_weight, col("total_weight"))

    allocation = prorate_expenses(col("running_weight")) - prorate_expenses(
        expr("running_weight - weight")
    )
    allocated_df = joined_df.select(
        *products_df.columns, coalesce(allocation, lit(0)).alias("allocated_expenses")
    )
    return allocated_df.selectExpr(
        "*", "gross_profit - allocated_expenses AS net_profit"
    )
