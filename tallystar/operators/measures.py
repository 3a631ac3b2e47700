"""Compute sales cost and profit, and select the sheet rows eligible for the fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.types import DataType, DecimalType

from tallystar.model import FACT_SALES, PRODUCTS, SEQ_COLUMN, Fact, Sheet
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup

# Spark rounds decimal multiplication and subtraction when the operands exceed this precision.
MAX_EXACT_PRECISION = 37


def get_latest_unit_costs(products: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the `unit_cost` from each product's latest sheet row, even if it is null.

    Incomplete rows are included, so a product with no category still provides a cost for its sales.
    Any `extra_aggs` are computed over all of the product's rows.
    """
    keyed_products = products.filter("product_id IS NOT NULL")
    return keyed_products.groupBy("product_id").agg(
        max_by("unit_cost", SEQ_COLUMN).alias("unit_cost"), *extra_aggs
    )


def get_non_null_unit_costs(products: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the rows of `get_latest_unit_costs` with a non-null cost."""
    return get_latest_unit_costs(products, *extra_aggs).filter("unit_cost IS NOT NULL")


def with_unit_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's latest `unit_cost` to each sale, or null if it has none."""
    return lookup(sales, get_latest_unit_costs(products), "product_id")


def with_gross_revenue(sales: DataFrame) -> DataFrame:
    """Add `gross_revenue` as quantity times unit price, without rounding.

    The result uses the price's data type, with a larger scale for fractional quantities.
    """
    revenue, _ = _multiply_by_quantity(sales, "unit_price")
    return sales.withColumn("gross_revenue", revenue)


def with_cost_and_profit(sales: DataFrame) -> DataFrame:
    """Set `total_cost` to quantity times `unit_cost`, and `profit` to gross revenue minus total cost."""
    cost, cost_type = _multiply_by_quantity(sales, "unit_cost")
    profit_type = max(
        sales.schema["gross_revenue"].dataType,
        cost_type,
        key=lambda dtype: getattr(dtype, "scale", 0),
    )
    profit = (col("gross_revenue").cast(profit_type) - cost.cast(profit_type)).cast(
        profit_type
    )
    return sales.withColumns({"total_cost": cost, "profit": profit})


def _multiply_by_quantity(
    sales: DataFrame, amount_column: str
) -> tuple[Column, DataType]:
    quantity_type = sales.schema["quantity"].dataType
    amount_type = sales.schema[amount_column].dataType
    if not (
        isinstance(quantity_type, DecimalType) and isinstance(amount_type, DecimalType)
    ):
        return expr(f"quantity * {amount_column}").cast(amount_type), amount_type
    operand_type = DecimalType(
        min(amount_type.precision, MAX_EXACT_PRECISION - quantity_type.precision),
        amount_type.scale,
    )
    result_type = DecimalType(
        MAX_EXACT_PRECISION, amount_type.scale + quantity_type.scale
    )
    return (col("quantity") * col(amount_column).cast(operand_type)).cast(
        result_type
    ), result_type


def build_costed_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return complete sales whose product has a unit cost, with revenue, cost and profit added.

    Duplicates and sales with unknown customers are retained. No filter is applied on status or sign.
    """
    return apply_unit_costs(sales, get_non_null_unit_costs(products))


def apply_unit_costs(sales: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Cost sales as `build_costed_sales` does, using a precomputed `get_non_null_unit_costs` result."""
    costed_sales = lookup(
        drop_incomplete(sales), unit_costs, "product_id", "inner", probe=sales
    )
    return with_cost_and_profit(with_gross_revenue(costed_sales))


def select_loadable_rows(
    fact: Fact, df: DataFrame, sheets: Mapping[Sheet, DataFrame]
) -> DataFrame:
    """Return the fact sheet rows in `df` that are valid for loading, with the fact's measures."""
    return (
        build_costed_sales(df, sheets[PRODUCTS])
        if fact == FACT_SALES
        else drop_incomplete(df)
    )
