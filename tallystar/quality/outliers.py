"""Outlier detection for incoming expenses, to catch misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallystar.model import EXPENSES, FACT_EXPENSES, SEQ_COLUMN
from tallystar.operators.lookup import lookup
from tallystar.operators.running import compute_exact_medians
from tallystar.sources.delivery import Delivery, get_source_location, read_sheet
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, read_store


def flag_unusual_expenses(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store | None = None,
    *,
    min_history: int = 20,
    deviations: int = 10,
) -> DataFrame:
    """Return source expenses more than `deviations` median absolute deviations (MAD) from their type's median.

    The statistics are exact and come from the warehouse history. Medians are used because that history
    contains outliers too. Types with fewer than `min_history` stored rows, or a MAD of zero, are skipped.
    """
    history_df = read_store(spark, warehouse or get_source_location(source)).read(
        FACT_EXPENSES
    )
    stats_df = _compute_median_and_mad(
        history_df.groupBy("expense_type", "amount").count(), min_history
    )
    joined_df = lookup(
        read_sheet(spark, source, EXPENSES), stats_df, "expense_type", "inner"
    )
    return joined_df.filter(
        f"abs(amount - median_amount) > {deviations} * median_deviation"
    ).selectExpr(
        SEQ_COLUMN,
        "expense_id",
        "expense_type",
        "amount",
        "double(median_amount) AS median_amount",
        "double(median_deviation) AS median_deviation",
    )


def _compute_median_and_mad(amount_counts_df: DataFrame, min_history: int) -> DataFrame:
    """Compute each expense type's median and median absolute deviation from the counts of its distinct amounts."""
    medians_df = compute_exact_medians(
        amount_counts_df, ["expense_type"], "amount"
    ).filter(col("row_count") >= min_history)
    medians_df = stage(medians_df.selectExpr("expense_type", "median AS median_amount"))
    abs_deviation = expr("abs(amount - median_amount)").alias("distance")
    by_deviation = lookup(
        amount_counts_df, medians_df, "expense_type", "inner"
    ).groupBy(*medians_df.columns, abs_deviation)
    mad_df = compute_exact_medians(
        by_deviation.agg(F.sum("count").alias("count")), medians_df.columns, "distance"
    )
    return stage(
        mad_df.filter("median > 0").selectExpr(
            *medians_df.columns, "median AS median_deviation"
        )
    )
