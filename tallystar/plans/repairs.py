"""Idempotent repair jobs for stored facts, which regular loads treat as append-only."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallystar.frames import union_all
from tallystar.functions.dates import day_literal, to_calendar_date
from tallystar.functions.money import total
from tallystar.model import (
    EXPENSES,
    FACT_EXPENSES,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    Fact,
)
from tallystar.operators.calendar import join_calendar_date, resolve_date_key
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup
from tallystar.operators.measures import (
    build_costed_sales,
    with_cost_and_profit,
    with_unit_cost,
)
from tallystar.operators.running import with_running_totals
from tallystar.operators.upsert import (
    INSERTED,
    KEPT,
    UNCHANGED,
    UPDATED,
    get_latest_row_per_key,
)
from tallystar.plans.loads import logged_mark, read_calendar
from tallystar.sources.delivery import Delivery, read_sheet, read_sheets
from tallystar.storage.run import Run, WriteResult
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

# Sales have no id, so they are matched on these columns. Price and status are excluded because they can change.
SALE_MATCH_COLUMNS = ["date_key", "customer_id", "product_id", "quantity"]


def backfill_late_sales(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Append source sales dated on or before the watermark that were never loaded.

    If the sheet has more rows for a match key than the fact table, the earliest are treated as already loaded.
    Returns the appended sales with their `source_seq`.
    """
    with open_store(spark, warehouse).run("backfill_late_sales") as run:
        sheets, watermark = run.perform(
            lambda: read_sheets(spark, source, [SALES, PRODUCTS]),
            lambda: logged_mark(run, FACT_SALES),
        )
        historical_sales = sheets[SALES].filter(
            to_calendar_date("sale_date") <= day_literal(watermark)
        )
        candidates = stage(
            _build_dated_sales(
                historical_sales, sheets[PRODUCTS], read_calendar(run.before)
            )
        )
        first_day, last_day = candidates.agg(
            F.min("calendar_date"), F.max("calendar_date")
        ).first()
        overlapping_df = run.before.read_near(
            FACT_SALES, first_day or date.max, last_day or date.min
        )
        # There is at most one date key per day, so the distinct keys are small enough to broadcast.
        existing_df = overlapping_df.join(
            broadcast(candidates.select("date_key").distinct()), "date_key", "semi"
        )
        return run.append(
            FACT_SALES, _find_missing_sales(candidates, existing_df), trace=[SEQ_COLUMN]
        ).read()


def _find_missing_sales(candidates: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the candidates left unmatched after pairing each stored sale with its earliest available match.

    Comparing counts resolves most keys. Only keys with more candidates than stored rows need sorting.
    """
    combined_df = union_all(
        [
            candidates.select(*SALE_MATCH_COLUMNS, SEQ_COLUMN),
            existing_df.select(*SALE_MATCH_COLUMNS),
        ]
    )
    counts = combined_df.groupBy(*SALE_MATCH_COLUMNS).agg(
        count(SEQ_COLUMN).alias("offered"), count_if(isnull(SEQ_COLUMN)).alias("loaded")
    )
    incomplete_keys = stage(counts.filter("offered > loaded").drop("offered"))
    unresolved_df = lookup(
        candidates, incomplete_keys, SALE_MATCH_COLUMNS, "inner"
    ).withColumn("sales", lit(1))
    return with_running_totals(
        unresolved_df, ["sales"], [SEQ_COLUMN], SALE_MATCH_COLUMNS
    ).filter("running_sales > loaded")


def reload_sales_period(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite the stored sales from `first_day` to `last_day` (inclusive) with the source rows.

    Only partitions that overlap the range are rewritten, by month if the fact has no partition period yet.
    Unpartitioned history is therefore rewritten once, and later reloads leave the other months untouched.
    """
    if first_day > last_day:
        raise ValueError(
            f"the period starts on {first_day}, after its end on {last_day}"
        )
    with open_store(spark, warehouse).run("reload_sales_period") as run:
        sheets = read_sheets(spark, source, [SALES, PRODUCTS])
        in_range_df = sheets[SALES].filter(
            to_calendar_date("sale_date").between(
                day_literal(first_day), day_literal(last_day)
            )
        )
        sales = _build_dated_sales(
            in_range_df, sheets[PRODUCTS], read_calendar(run.before)
        )
        overwrite_date_range(run, FACT_SALES, first_day, last_day, sales)


def overwrite_date_range(
    run: Run,
    fact: Fact,
    first_day: date,
    last_day: date,
    dated_df: DataFrame,
    observe: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Replace a fact's rows in a date range with `dated_df`. Observed metrics also include rewritten existing rows."""
    overlapping_df = join_calendar_date(
        run.before.read_near(fact, first_day, last_day),
        read_calendar(run.before),
        "left",
    )
    date_col = col("calendar_date")
    retained_df = overlapping_df.filter(
        date_col.isNull()
        | ~date_col.between(day_literal(first_day), day_literal(last_day))
    )
    return run.replace(
        fact,
        union_all([retained_df, dated_df]),
        keep=[
            piece
            for piece in run.before.pieces(fact)
            if not piece.overlaps(first_day, last_day)
        ],
        observe=observe,
        period=run.before.contents(fact).period or "month",
    )


def _build_dated_sales(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    dated_df = resolve_date_key(
        build_costed_sales(sales, products), calendar, "sale_date"
    )
    return dated_df.filter("date_key IS NOT NULL").select(
        SEQ_COLUMN, "calendar_date", *FACT_SALES.columns
    )


def restate_sales_costs(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Recompute the cost and profit of stored sales using the product sheet's current costs.

    Sales whose product has no current cost are left unchanged. Returns one row per affected product, with
    the number of `changed_rows` and their cost and profit before and after.
    """
    with open_store(spark, warehouse).run("restate_sales_costs") as run:
        products = read_sheet(spark, source, PRODUCTS)
        sales = join_calendar_date(
            run.before.read(FACT_SALES), read_calendar(run.before), "left"
        )
        sales = sales.selectExpr("*", "total_cost AS old_cost", "profit AS old_profit")
        restated_df = with_cost_and_profit(with_unit_cost(sales, products)).withColumns(
            {
                "total_cost": coalesce("total_cost", "old_cost"),
                "profit": coalesce("profit", "old_profit"),
                "old_cost": expr("IF(total_cost <> old_cost, old_cost, NULL)"),
                "old_profit": expr("IF(total_cost <> old_cost, old_profit, NULL)"),
            }
        )
        write_result = run.replace(
            FACT_SALES, restated_df, trace=["old_cost", "old_profit"]
        )
    changed_df = write_result.read().filter("old_cost IS NOT NULL")
    return changed_df.groupBy("product_id").agg(
        count(lit(1)).alias("changed_rows"),
        total("old_cost").alias("old_cost"),
        total("total_cost").alias("new_cost"),
        total("old_profit").alias("old_profit"),
        total("profit").alias("new_profit"),
    )


def merge_expenses_by_id(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Upsert expenses by id, regardless of date. An id's last complete source row replaces all its stored rows.

    Returns the written fact table with each row's `outcome`: inserted, updated, unchanged or kept.
    """
    value_columns = ["date_key", "amount", "expense_type"]
    with open_store(spark, warehouse).run("merge_expenses_by_id") as run:
        source_df = read_sheet(spark, source, EXPENSES)
        existing_df, calendar = run.before.read(FACT_EXPENSES), read_calendar(
            run.before
        )
        latest_df = get_latest_row_per_key(
            drop_incomplete(source_df),
            "expense_id",
            ["expense_date", "amount", "expense_type"],
        )
        latest_df = resolve_date_key(latest_df, calendar, "expense_date")
        latest_df = stage(latest_df.select("calendar_date", *FACT_EXPENSES.columns))

        existing_df = lookup(
            existing_df,
            latest_df.selectExpr("expense_id", "true AS in_sheet"),
            "expense_id",
        )
        matched_df = (
            existing_df.filter("in_sheet")
            .groupBy("expense_id")
            .agg(
                count(lit(1)).alias("stored_rows"),
                F.min(struct(*value_columns)).alias("stored_values"),
            )
        )
        outcome = (
            when(col("stored_rows").isNull(), INSERTED)
            .when(
                (col("stored_rows") == 1)
                & (col("stored_values") == struct(*value_columns)),
                UNCHANGED,
            )
            .otherwise(UPDATED)
        )
        incoming_df = latest_df.join(matched_df, "expense_id", "left").select(
            *latest_df.columns, outcome.alias("outcome")
        )
        retained_df = existing_df.filter("in_sheet IS NULL").drop("in_sheet")
        merged_df = (
            join_calendar_date(retained_df, calendar, "left")
            .withColumn("outcome", lit(KEPT))
            .unionByName(incoming_df)
        )
        return run.replace(FACT_EXPENSES, merged_df, trace=["outcome"]).read()
