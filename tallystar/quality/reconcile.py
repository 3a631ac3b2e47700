"""Reconciliation of the source sheets against the warehouse, and of one warehouse against another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tallystar.frames import union_with_label, union_all
from tallystar.functions.dates import day_literal, to_calendar_date
from tallystar.functions.money import total
from tallystar.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    STAR_TABLES,
    Dimension,
    Fact,
    StarTable,
)
from tallystar.operators.calendar import join_calendar_date
from tallystar.operators.marks import count_rows_by_watermark
from tallystar.operators.measures import build_costed_sales
from tallystar.operators.upsert import get_latest_complete_rows
from tallystar.session import map_in_parallel
from tallystar.sources.delivery import (
    Delivery,
    get_source_location,
    read_sheet,
    read_sheets,
)
from tallystar.storage.snapshot import Snapshot
from tallystar.storage.store import Store, read_store


def high_water_marks(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store | None = None
) -> DataFrame:
    """Return each fact table's watermark, its stored and undated row counts, and its pending source row count."""
    snapshot = read_store(spark, warehouse or get_source_location(source))

    def get_watermark_status(fact: Fact) -> DataFrame:
        fact_df = join_calendar_date(
            snapshot.read(fact), snapshot.read(DIM_DATE), "left"
        )
        stats_df = fact_df.selectExpr(
            "max(calendar_date)", "count(*)", "count(calendar_date)"
        )
        watermark, stored_count, dated_count = stats_df.first()
        return count_rows_by_watermark(
            read_sheet(spark, source, fact.sheet), fact.date_column, watermark
        ).select(
            day_literal(watermark).alias("mark"),
            lit(stored_count).cast("bigint").alias("stored_rows"),
            lit(stored_count - dated_count).cast("bigint").alias("undated_rows"),
            col("rows_waiting").alias("waiting_rows"),
        )

    return union_with_label(
        {
            fact.name: df
            for fact, df in map_in_parallel(spark, FACTS, get_watermark_status).items()
        },
        "table_name",
    )


def reconcile_sales_by_day(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store | None = None
) -> DataFrame:
    """Compare the daily row count and revenue of loadable source sales with those of stored sales.

    `verdict` is match, differs, sheet_only or stored_only. Undated stored sales are grouped under a null date.
    """
    sheet_dfs = read_sheets(spark, source, [SALES, PRODUCTS])
    snapshot = read_store(spark, warehouse or get_source_location(source))
    source_df = build_costed_sales(sheet_dfs[SALES], sheet_dfs[PRODUCTS]).withColumn(
        "calendar_date", to_calendar_date("sale_date")
    )
    fact_df = join_calendar_date(
        snapshot.read(FACT_SALES), snapshot.read(DIM_DATE), "left"
    )
    combined_df = union_all(
        [
            source_df.selectExpr("calendar_date", "gross_revenue AS in_sheet"),
            fact_df.selectExpr("calendar_date", "gross_revenue AS in_fact"),
        ]
    )
    daily_df = combined_df.groupBy("calendar_date").agg(
        count("in_sheet").alias("sheet_rows"),
        total("in_sheet").alias("sheet_revenue"),
        count("in_fact").alias("stored_rows"),
        total("in_fact").alias("stored_revenue"),
    )
    match_status = (
        when(col("stored_rows") == 0, "sheet_only")
        .when(col("sheet_rows") == 0, "stored_only")
        .when(
            expr("sheet_rows = stored_rows AND sheet_revenue = stored_revenue"), "match"
        )
        .otherwise("differs")
    )
    return daily_df.withColumn("verdict", match_status)


def dimension_change_log(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store | None = None
) -> DataFrame:
    """List the customer and product attributes the next upsert would change, with old and new values as strings."""
    sheet_dfs = read_sheets(
        spark, source, [dimension.sheet for dimension in DIMENSIONS]
    )
    snapshot = read_store(spark, warehouse or get_source_location(source))

    def find_changes(dimension: Dimension) -> DataFrame:
        incoming_df = get_latest_complete_rows(sheet_dfs[dimension.sheet], dimension)
        matched_df = (
            snapshot.read(dimension)
            .alias("old")
            .join(incoming_df.alias("new"), dimension.key)
        )
        stack_args = ", ".join(
            f"'{name}', string(old.{name}), string(new.{name})"
            for name in dimension.attributes
        )
        return matched_df.selectExpr(
            f"{dimension.key} AS key_value",
            f"stack({len(dimension.attributes)}, {stack_args}) AS (column_name, old_value, new_value)",
            SEQ_COLUMN,
        ).filter("old_value <> new_value")

    return union_with_label(
        {dimension.name: find_changes(dimension) for dimension in DIMENSIONS},
        "table_name",
    )


def compare_warehouses(
    spark: SparkSession, first: str | Store, second: str | Store
) -> DataFrame:
    """Count, per table, the rows in both warehouses and the rows in only one of them, including duplicates.

    Facts are compared by calendar date rather than by date key, so the date dimensions may differ.
    """
    snapshots = {"first": read_store(spark, first), "second": read_store(spark, second)}

    def read_for_comparison(snapshot: Snapshot, table: StarTable) -> DataFrame:
        df = snapshot.read(table)
        return (
            join_calendar_date(df, snapshot.read(DIM_DATE), "left").drop("date_key")
            if table in FACTS
            else df
        )

    def compare_table(table: StarTable) -> DataFrame:
        combined_df = union_with_label(
            {
                side: read_for_comparison(snapshot, table)
                for side, snapshot in snapshots.items()
            },
            "side",
        )
        side_counts = (
            count_if(col("side") == side).alias(f"in_{side}") for side in snapshots
        )
        row_counts_df = combined_df.groupBy(*combined_df.drop("side").columns).agg(
            *side_counts
        )
        return row_counts_df.selectExpr(
            "coalesce(sum(least(in_first, in_second)), 0) AS rows_in_both",
            "coalesce(sum(greatest(in_first - in_second, 0)), 0) AS rows_only_in_first",
            "coalesce(sum(greatest(in_second - in_first, 0)), 0) AS rows_only_in_second",
        )

    return union_with_label(
        {table.name: compare_table(table) for table in STAR_TABLES}, "table_name"
    )
