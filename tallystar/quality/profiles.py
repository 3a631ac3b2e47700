"""Data profiling for the source sheets: null counts, label variants and late-arriving rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
)
from pyspark.sql.types import StringType

from tallystar.frames import union_with_label, union_all
from tallystar.functions.dates import day_literal, to_calendar_date
from tallystar.functions.text import folded_label
from tallystar.model import (
    CUSTOMERS,
    EXPENSES,
    FACTS,
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    Fact,
    Sheet,
)
from tallystar.operators.cleaning import require_source_seq
from tallystar.operators.positions import with_range_lookup
from tallystar.session import map_in_parallel
from tallystar.sources.delivery import Delivery, read_sheets

LABEL_COLUMNS = {
    SALES: ["status"],
    CUSTOMERS: ["segment", "region_name"],
    PRODUCTS: ["category", "subcategory"],
    EXPENSES: ["expense_type"],
}


def profile_source_columns(spark: SparkSession, source: str | Delivery) -> DataFrame:
    """Return the null count, exact distinct count and maximum string length of each sheet column.

    `only_null_count` counts the rows where this is the only null column, so filling it would prevent
    them from being dropped.
    """
    sheet_dfs = read_sheets(spark, source)
    return union_with_label(
        {sheet.table: _profile_columns(df, sheet) for sheet, df in sheet_dfs.items()},
        "table_name",
    )


def _profile_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
    def build_column_profile(column: str) -> Column:
        max_length_sql = (
            f"max(length({column}))"
            if sheet.types[column] == StringType()
            else "int(NULL)"
        )
        return expr(f"""struct(
                '{column}' AS column_name,
                count(*) AS row_count,
                count_if({column} IS NULL) AS null_count,
                count_if({column} IS NULL AND gaps = 1) AS only_null_count,
                count(DISTINCT {column}) AS distinct_count,
                {max_length_sql} AS max_length)""")

    nulls_per_row = expr(
        " + ".join(f"int({column} IS NULL)" for column in sheet.columns)
    ).alias("gaps")
    profiles_df = df.select(*sheet.columns, nulls_per_row).agg(
        array(*map(build_column_profile, sheet.columns)).alias("profiles")
    )
    return profiles_df.select(inline("profiles"))


def find_label_variants(spark: SparkSession, source: str | Delivery) -> DataFrame:
    """Find labels that differ only in case, padding or accents, with the most frequent spelling as `preferred`."""
    unpivoted_df = union_all(
        df.unpivot([], LABEL_COLUMNS[sheet], "column_name", "spelling")
        for sheet, df in read_sheets(spark, source).items()
    )
    # Aggregate first, so that each spelling is normalized once rather than once per row.
    counts_df = (
        unpivoted_df.filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .count()
    )
    spellings_df = counts_df.withColumnRenamed("count", "row_count").withColumn(
        "folded", folded_label(col("spelling"))
    )
    labels_df = spellings_df.groupBy("column_name", "folded").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias("preferred"),
        count(lit(1)).alias("spellings"),
    )
    variants_df = spellings_df.join(
        labels_df.filter("spellings > 1"), ["column_name", "folded"]
    )
    return variants_df.select("column_name", "spelling", "row_count", "preferred")


def lateness_profile(
    spark: SparkSession, source: str | Delivery, run_date: date
) -> DataFrame:
    """Return the distribution of arrival lag: the days by which a fact row trails the latest date seen so far.

    `share_within` is the cumulative share of rows, which gives the lookback window a load needs to capture
    that share. Rows dated after `run_date` are treated as data entry errors and ignored.
    """
    sheet_dfs = read_sheets(spark, source, [fact.sheet for fact in FACTS])
    lag_dfs = map_in_parallel(
        spark,
        FACTS,
        lambda fact: _compute_arrival_lag(sheet_dfs[fact.sheet], fact, run_date),
    )
    combined_df = union_with_label(
        {fact.sheet.table: df for fact, df in lag_dfs.items()}, "table_name"
    )
    counts_df = combined_df.groupBy("table_name", "days_late").agg(
        count(lit(1)).alias("row_count")
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("days_late"))
    return counts_df.withColumn(
        "share_within", cumulative_count / F.sum("row_count").over(table_window)
    )


def _compute_arrival_lag(df: DataFrame, fact: Fact, run_date: date) -> DataFrame:
    """Compute each row's arrival lag in days without a global sort.

    The running maximum date can only increase at the first occurrence of a date. It is therefore a step
    function with at most one step per calendar day, small enough for a range lookup in every task.
    """
    require_source_seq(df, fact.sheet)
    event_date = to_calendar_date(fact.date_column)
    dated_df = df.filter(event_date <= day_literal(run_date)).select(
        SEQ_COLUMN, unix_date(event_date).alias("day_no")
    )
    max_day_by_seq, max_day = {}, None
    for epoch_day, first_seq in sorted(
        dated_df.groupBy("day_no").min(SEQ_COLUMN).collect(), key=lambda row: row[1]
    ):
        if max_day is None or epoch_day > max_day:
            max_day_by_seq[first_seq] = max_day = epoch_day
    return with_range_lookup(
        dated_df, "latest_day", SEQ_COLUMN, max_day_by_seq
    ).selectExpr("int(latest_day - day_no) AS days_late")
