"""Fact table joins and aggregations shared by the reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, year

from tallystar.functions.money import sum_columns
from tallystar.model import DIM_DATE, DIM_PRODUCT, FACT_SALES, Fact
from tallystar.operators.calendar import join_calendar_date
from tallystar.operators.lookup import lookup
from tallystar.storage.snapshot import Snapshot


def read_dated_facts(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Read the fact rows that match the date dimension, adding `calendar_date`."""
    return join_calendar_date(snapshot.read(fact), snapshot.read(DIM_DATE))


def read_facts_with_optional_date(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Read all fact rows, adding a `calendar_date` that is null where the date dimension has no match."""
    return join_calendar_date(snapshot.read(fact), snapshot.read(DIM_DATE), "left")


def with_category(sales_df: DataFrame, snapshot: Snapshot, how: str) -> DataFrame:
    """Add each sale's product `category`."""
    return lookup(
        sales_df,
        snapshot.read(DIM_PRODUCT).select("product_id", "category"),
        "product_id",
        how,
    )


def sale_count() -> Column:
    """Return a row count aggregate, aliased as `sale_count`."""
    return count(lit(1)).alias("sale_count")


def sale_year() -> Column:
    """Return the year of `calendar_date`, aliased as `sale_year`."""
    return year("calendar_date").alias("sale_year")


def aggregate_daily_category_sales(snapshot: Snapshot) -> DataFrame:
    """Aggregate `sale_count` and `gross_revenue` by category and date. Days without sales have no row."""
    sales_df = with_category(read_dated_facts(snapshot, FACT_SALES), snapshot, "inner")
    return sales_df.groupBy("category", "calendar_date").agg(
        sale_count(), *sum_columns("gross_revenue")
    )
