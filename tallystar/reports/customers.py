"""Customer reports: sales by group, value ranking, cohort retention and active customers per period.

Sales are aggregated per customer before any join or sort, so a high-volume walk-in account causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from tallystar.frames import union_with_label, union_all
from tallystar.functions.dates import day_literal, to_month_index, month_start
from tallystar.functions.money import sum_columns
from tallystar.model import DIM_CUSTOMER, DIM_DATE, FACT_SALES, Table
from tallystar.operators.calendar import join_calendar_date
from tallystar.operators.running import with_running_totals
from tallystar.operators.sketches import group_by_salted_keys
from tallystar.reports.facts import (
    read_dated_facts,
    read_facts_with_optional_date,
    sale_count,
)
from tallystar.storage.snapshot import read_segments
from tallystar.storage.store import Store, open_store, read_store

BUYER_SKETCHES = Table("monthly_buyer_sketches")
# 2 ** 15 registers: 32 KiB per month, for a standard error of 0.6 %.
HLL_LG_CONFIG_K = 15


def sales_cube_by_customer_group(
    spark: SparkSession, warehouse: str | Store
) -> DataFrame:
    """Return sales totals and exact buyer counts by segment and region, by each alone, and overall."""
    snapshot = read_store(spark, warehouse)
    buyers_df = (
        snapshot.read(FACT_SALES)
        .groupBy("customer_id")
        .agg(sale_count(), *sum_columns("gross_revenue", "profit"))
    )
    grain_labels = lit(["segment_region", "segment", "region", "all"])
    cube_df = (
        buyers_df.join(snapshot.read(DIM_CUSTOMER), "customer_id", "left")
        .cube("segment", "region_name")
        .agg(
            get(grain_labels, grouping_id().cast("int")).alias("grain"),
            count(lit(1)).alias("customer_count"),
            F.sum("sale_count").alias("sale_count"),
            *sum_columns("gross_revenue", "profit"),
        )
    )
    return cube_df.select("grain", *cube_df.drop("grain").columns)


def customer_value_ranking(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Rank all buyers by revenue, with a running total and an ABC classification.

    Class A makes up the first 80 % of all positive revenue, and class B the next 15 %.
    """
    buyers_df = (
        read_facts_with_optional_date(read_store(spark, warehouse), FACT_SALES)
        .groupBy("customer_id")
        .agg(
            sale_count(),
            *sum_columns("gross_revenue", "profit"),
            F.min("calendar_date").alias("first_sale"),
            F.max("calendar_date").alias("last_sale"),
        )
    )
    ranked_df = with_running_totals(
        buyers_df.selectExpr("*", "1 AS buyers", "greatest(gross_revenue, 0) AS gain"),
        ["buyers", "gross_revenue", "gain"],
        order_by=[desc("gross_revenue"), "customer_id"],
    )
    preceding_revenue = col("running_gross_revenue") - col("gross_revenue")
    value_class = (
        when(col("gross_revenue") <= 0, "C")
        .when(preceding_revenue * 100 < col("total_gain") * 80, "A")
        .when(preceding_revenue * 100 < col("total_gain") * 95, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        *buyers_df.columns,
        col("running_buyers").alias("revenue_rank"),
        col("running_gross_revenue").alias("running_revenue"),
        value_class.alias("value_class"),
    )


def customer_cohort_retention(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Return active customers, retention and revenue by monthly registration cohort and months since registration."""
    snapshot = read_store(spark, warehouse)
    cohorts_df = snapshot.read(DIM_CUSTOMER).select(
        "customer_id", trunc("registered_on", "month").alias("cohort_month")
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        count(lit(1)).alias("cohort_size")
    )
    buyer_months_df = (
        read_dated_facts(snapshot, FACT_SALES)
        .groupBy("customer_id", month_start())
        .agg(*sum_columns("gross_revenue"))
    )
    months_since = (
        to_month_index("month_start") - to_month_index("cohort_month")
    ).alias("months_since")
    activity_df = (
        buyer_months_df.join(cohorts_df, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(count(lit(1)).alias("active_customers"), *sum_columns("gross_revenue"))
    )
    return activity_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "gross_revenue",
    )


def refresh_buyer_sketches(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Incrementally refresh the table of monthly HyperLogLog buyer sketches and return it.

    Only sales appended since the last refresh are read. If stored sales were rewritten, the table is fully rebuilt.
    """
    with open_store(spark, warehouse).run("refresh_buyer_sketches") as run:
        snapshot = run.before
        segments = {segment.path: segment for segment in snapshot.pieces(FACT_SALES)}
        processed_paths = set(snapshot.progress.get(BUYER_SKETCHES.name, ()))
        is_incremental = bool(
            snapshot.pieces(BUYER_SKETCHES)
            and processed_paths
            and processed_paths <= segments.keys()
        )
        pending_segments = [
            segment
            for path, segment in segments.items()
            if not (is_incremental and path in processed_paths)
        ]

        sales_df = join_calendar_date(
            read_segments(spark, pending_segments, snapshot.schema(FACT_SALES)),
            snapshot.read(DIM_DATE),
        )
        new_sketches_df = group_by_salted_keys(sales_df, month_start()).agg(
            sale_count(), hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers")
        )
        existing_sketch_dfs = [snapshot.read(BUYER_SKETCHES)] if is_incremental else []
        monthly_df = _merge_sketches(
            union_all([new_sketches_df, *existing_sketch_dfs]), "month_start"
        )
        run.progress[BUYER_SKETCHES.name] = list(segments)
        return run.replace(BUYER_SKETCHES, monthly_df).read()


def count_active_customers(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Return exact sale counts and approximate distinct buyer counts per month, per year and overall.

    Refreshes the monthly sketch table first, then computes every metric from that table alone.
    """
    sketches_df = refresh_buyer_sketches(spark, warehouse)
    period_starts = {
        "month": col("month_start"),
        "year": trunc("month_start", "year"),
        "all": day_literal(None),
    }
    periods_df = union_with_label(
        {
            grain: sketches_df.withColumn("period_start", start)
            for grain, start in period_starts.items()
        },
        "grain",
    )
    merged_df = _merge_sketches(periods_df, "grain", "period_start")
    return merged_df.withColumn("active_customers", hll_sketch_estimate("buyers")).drop(
        "buyers"
    )


def _merge_sketches(sketches_df: DataFrame, *keys: str) -> DataFrame:
    return sketches_df.groupBy(*keys).agg(
        F.sum("sale_count").alias("sale_count"), hll_union_agg("buyers").alias("buyers")
    )
