"""Sales reports by product, by status and over time.

Where possible, sales are aggregated per product before joining the product dimension. The join is
then one-to-one, which avoids skew from best-selling products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    expr,
    grouping_id,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    lit,
    lower,
    row_number,
    sequence,
    struct,
    trim,
    year,
)

from tallystar.functions.money import CENT, to_cents, sum_columns
from tallystar.model import DIM_PRODUCT, FACT_SALES, MONEY
from tallystar.operators.sketches import group_by_salted_keys
from tallystar.reports.facts import (
    aggregate_daily_category_sales,
    read_dated_facts,
    read_facts_with_optional_date,
    sale_count,
    sale_year,
    with_category,
)
from tallystar.storage.store import Store, read_store

# A KLL sketch of this size is exact up to this many values, with a rank error of about 0.05 % beyond that.
QUANTILE_SKETCH_SIZE = 8_000
PERCENTILES = (1, 25, 50, 75, 99)


def sales_rollup_by_product(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Roll up sales by year, category and subcategory, with subtotals and a grand total.

    `depth` is the number of those columns that a row is grouped by. It distinguishes subtotal nulls from
    the nulls of an unknown date or product.
    """
    snapshot = read_store(spark, warehouse)
    rollup_columns = ["sale_year", "category", "subcategory"]
    products_df = _aggregate_by_product_year(
        read_facts_with_optional_date(snapshot, FACT_SALES)
    ).join(snapshot.read(DIM_PRODUCT), "product_id", "left")
    rollup_df = products_df.rollup(*rollup_columns).agg(
        (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("quantity").alias("quantity"),
        *sum_columns("gross_revenue", "profit"),
    )
    return rollup_df.select(
        "depth", *rollup_columns, "sale_count", "quantity", "gross_revenue", "profit"
    )


def top_products_by_category(
    spark: SparkSession, warehouse: str | Store, *, top: int = 5
) -> DataFrame:
    """Return the `top` products by profit for each category and year, breaking ties by lowest product id."""
    snapshot = read_store(spark, warehouse)
    products_df = _aggregate_by_product_year(
        read_dated_facts(snapshot, FACT_SALES)
    ).join(snapshot.read(DIM_PRODUCT), "product_id")
    # Spark applies the rank limit in each task before this window's shuffle, so large categories cause no skew.
    profit_window = Window.partitionBy("sale_year", "category").orderBy(
        desc("profit"), "product_id"
    )
    top_df = products_df.withColumn(
        "profit_rank", row_number().over(profit_window)
    ).filter(col("profit_rank") <= top)
    return top_df.select(
        "sale_year",
        "category",
        "profit_rank",
        "product_id",
        "quantity",
        "gross_revenue",
        "profit",
    )


def _aggregate_by_product_year(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(sale_year(), "product_id").agg(
        sale_count(),
        F.sum("quantity").alias("quantity"),
        *sum_columns("gross_revenue", "profit"),
    )


def sales_by_status(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Aggregate sales by year and trimmed, lowercased status, counting returns, zero-revenue sales and losses."""
    sales_df = read_facts_with_optional_date(read_store(spark, warehouse), FACT_SALES)
    return sales_df.groupBy(sale_year(), lower(trim("status")).alias("status")).agg(
        sale_count(),
        *sum_columns("gross_revenue", "profit"),
        expr("count_if(quantity < 0) AS negative_count"),
        expr("count_if(gross_revenue = 0) AS zero_count"),
        expr("count_if(quantity > 0 AND profit < 0) AS loss_count"),
    )


def daily_sales_trend(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Return each category's daily revenue with 7-day, 28-day and year-to-date totals.

    Days without sales between a category's first and last sale are filled with zero. The windows run over
    daily aggregates, so each partition has at most one row per calendar day.
    """
    category_window = Window.partitionBy("category").orderBy("calendar_date")
    gap_end_date = coalesce(
        lead("calendar_date").over(category_window) - 1, "calendar_date"
    )
    daily_df = aggregate_daily_category_sales(read_store(spark, warehouse)).withColumn(
        "until", gap_end_date
    )
    gap_filled_df = daily_df.withColumn(
        "day", explode(sequence("calendar_date", "until"))
    ).selectExpr(
        "category",
        "day AS calendar_date",
        "IF(day = calendar_date, gross_revenue, 0) AS gross_revenue",
    )

    def sum_revenue(window: WindowSpec) -> Column:
        return F.sum("gross_revenue").over(window)

    ytd_window = Window.partitionBy("category", year("calendar_date")).orderBy(
        "calendar_date"
    )
    return gap_filled_df.withColumns(
        {
            "revenue_7d": sum_revenue(category_window.rowsBetween(-6, 0)),
            "revenue_28d": sum_revenue(category_window.rowsBetween(-27, 0)),
            "revenue_ytd": sum_revenue(ytd_window),
        }
    )


def approx_sale_value_percentiles(
    spark: SparkSession, warehouse: str | Store
) -> DataFrame:
    """Estimate percentiles of revenue per sale for each category, as thresholds for validating new loads.

    Uses mergeable KLL sketches rather than a sort. Each percentile is an observed value, not an interpolation.
    """
    snapshot = read_store(spark, warehouse)
    revenue_cents = to_cents(col("gross_revenue")).cast("bigint")
    partial_sketches_df = group_by_salted_keys(
        with_category(snapshot.read(FACT_SALES), snapshot, "left"), "category"
    ).agg(
        sale_count(),
        kll_sketch_agg_bigint(revenue_cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    category_sketches_df = partial_sketches_df.groupBy("category").agg(
        F.sum("sale_count").alias("sale_count"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def build_percentile_struct(percentile: int) -> Column:
        value = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)) * lit(
            CENT
        )
        return struct(
            lit(percentile).alias("pct"),
            "sale_count",
            value.cast(MONEY).alias("gross_revenue"),
        )

    return category_sketches_df.select(
        "category", inline(array(*map(build_percentile_struct, PERCENTILES)))
    )
