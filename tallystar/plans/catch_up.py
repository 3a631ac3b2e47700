"""Backfill sales deliveries, filtering each by the watermark from the previous delivery."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, when

from tallystar.frames import create_local_df
from tallystar.functions.dates import day_literal, to_calendar_date, latest
from tallystar.functions.money import total
from tallystar.model import FACT_SALES, PRODUCTS, SALES, SEQ_COLUMN, Table
from tallystar.operators.calendar import resolve_date_key
from tallystar.operators.cleaning import is_complete, require_source_seq
from tallystar.operators.measures import (
    with_cost_and_profit,
    with_gross_revenue,
    with_unit_cost,
)
from tallystar.operators.positions import compute_quantile_boundaries
from tallystar.plans.loads import logged_mark, read_calendar
from tallystar.sources.delivery import Delivery, read_sheets
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

DELIVERY_LEDGER = Table("delivery_ledger")
ROW_OUTCOMES = ("dropped", "held", "skipped", "appended")


def catch_up_sales(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    *,
    deliveries: int,
    run_date: date,
) -> DataFrame:
    """Split the sales sheet into `deliveries` equal-sized batches and apply them in source order.

    A row is dropped if it has a null value or no unit cost, held if it is dated after `run_date`, skipped if it
    is dated on or before its delivery's watermark, and otherwise appended. Returns the rows added to
    `delivery_ledger`: each delivery's starting watermark, row counts and appended revenue.

    A delivery can only advance the watermark to its own latest date, so all watermarks are derived from one
    daily summary. The whole backlog is then appended in a single pass instead of one per delivery.
    """
    with open_store(spark, warehouse).run("catch_up_sales") as run:
        sheets = read_sheets(spark, source, [SALES, PRODUCTS])
        calendar = read_calendar(run.before)
        require_source_seq(sheets[SALES], SALES)
        initial_watermark, boundaries = run.perform(
            lambda: logged_mark(run, FACT_SALES),
            lambda: compute_quantile_boundaries(sheets[SALES], SEQ_COLUMN, deliveries),
        )
        delivery_no = expr(
            " + ".join(
                ["0", *(f"int({SEQ_COLUMN} >= {boundary})" for boundary in boundaries)]
            )
        )
        sales = sheets[SALES].withColumns(
            {"delivery_no": delivery_no, "sale_day": to_calendar_date("sale_date")}
        )
        sales = with_unit_cost(sales, sheets[PRODUCTS])
        daily_summary = stage(
            resolve_date_key(_summarize_by_day(sales), calendar, "sale_day")
        )

        watermarks = _compute_prior_watermarks(
            daily_summary, initial_watermark, deliveries, run_date
        )
        outcome = _classify_by_date(watermarks, run_date)
        new_sales = with_cost_and_profit(
            with_gross_revenue(
                sales.filter(is_complete(sales) & (outcome == "appended"))
            )
        )
        daily_outcomes = daily_summary.withColumn(
            "fate", when(col("loadable"), outcome).otherwise("dropped")
        )
        _, ledger = run.perform(
            lambda: run.append(
                FACT_SALES,
                resolve_date_key(new_sales, calendar, "sale_day"),
                trace=["delivery_no"],
            ),
            lambda: run.append(
                DELIVERY_LEDGER,
                _build_delivery_ledger(daily_outcomes, watermarks, run.log.run_id),
            ),
        )
    return ledger.read()


def _summarize_by_day(costed_sales: DataFrame) -> DataFrame:
    return costed_sales.groupBy(
        "delivery_no", "sale_day", is_complete(costed_sales).alias("loadable")
    ).agg(
        count(lit(1)).alias("row_count"),
        total(expr("quantity * unit_price")).alias("revenue"),
    )


def _compute_prior_watermarks(
    daily_summary: DataFrame,
    initial_watermark: date | None,
    deliveries: int,
    run_date: date,
) -> dict[int, date | None]:
    eligible_days = daily_summary.filter(
        col("loadable") & (col("calendar_date") <= day_literal(run_date))
    )
    max_dates = dict(
        eligible_days.groupBy("delivery_no").agg(F.max("calendar_date")).collect()
    )
    delivery_numbers = range(1, deliveries + 1)
    return dict(
        zip(
            delivery_numbers,
            accumulate(
                [initial_watermark, *map(max_dates.get, delivery_numbers)], latest
            ),
        )
    )


def _classify_by_date(watermarks: Mapping[int, date | None], run_date: date) -> Column:
    sale_day = col("sale_day")
    watermark = get(
        array(*map(day_literal, watermarks.values())), col("delivery_no") - 1
    )
    return (
        when(sale_day > day_literal(run_date), "held")
        .when(sale_day <= watermark, "skipped")
        .otherwise("appended")
    )


def _build_delivery_ledger(
    daily_outcomes: DataFrame, watermarks: Mapping[int, date | None], run_id: str
) -> DataFrame:
    records = [
        {"run_id": run_id, "delivery_no": delivery_no, "mark_before": watermark}
        for delivery_no, watermark in watermarks.items()
    ]
    deliveries_df = create_local_df(
        daily_outcomes.sparkSession,
        records,
        "run_id string, delivery_no int, mark_before date",
    )
    counts = (
        expr(f"sum(IF(fate = '{outcome}', row_count, 0)) AS rows_{outcome}")
        for outcome in ROW_OUTCOMES
    )
    revenue = total(expr("IF(fate = 'appended', revenue, 0)")).alias("gross_revenue")
    return (
        deliveries_df.join(daily_outcomes, "delivery_no", "left")
        .groupBy(*deliveries_df.columns)
        .agg(*counts, revenue)
    )
