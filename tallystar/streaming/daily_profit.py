"""Streaming aggregation of daily revenue, profit and expenses from the two fact streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DateType, LongType

from tallystar.frames import union_all
from tallystar.functions.dates import to_calendar_date
from tallystar.functions.money import total, sum_columns
from tallystar.model import FACTS, MONEY_TOTAL, PRODUCTS, Table
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup
from tallystar.operators.measures import get_non_null_unit_costs
from tallystar.sources.delivery import read_sheet
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store
from tallystar.streaming.batches import publish_each_batch, read_sheet_stream

DAILY_PROFIT = Table.with_columns(
    "daily_profit",
    calendar_date=DateType(),
    sale_count=LongType(),
    gross_revenue=MONEY_TOTAL,
    gross_profit=MONEY_TOTAL,
    expenses=MONEY_TOTAL,
    net_profit=MONEY_TOTAL,
)


def stream_daily_profit(
    spark: SparkSession,
    landing: str,
    destination: str | Store,
    progress: str,
    *,
    product_source: str | None = None,
    files_per_batch: int | None = None,
    text_ids: bool = False,
) -> None:
    """Merge new sales and expenses into the `daily_profit` table, which has one row per day.

    The table itself holds the state and there is no watermark, so late-arriving rows always update their day.
    Unit costs are read from the product sheet at `product_source`, which defaults to `landing`.
    """
    unit_costs = stage(
        get_non_null_unit_costs(
            read_sheet(
                spark, product_source or landing, PRODUCTS.with_text_ids(text_ids)
            )
        )
    )
    streams = {
        fact: drop_incomplete(
            read_sheet_stream(
                spark, landing, fact.sheet.with_text_ids(text_ids), files_per_batch
            )
        )
        for fact in FACTS
    }
    transactions = union_all(
        df.withColumn("calendar_date", to_calendar_date(fact.date_column))
        for fact, df in streams.items()
    )

    def merge_batch(run: Run, batch: DataFrame) -> None:
        daily_totals = (
            union_all(
                [
                    _aggregate_daily_totals(batch, unit_costs),
                    run.before.read(DAILY_PROFIT),
                ]
            )
            .groupBy("calendar_date")
            .agg(
                F.sum("sale_count").alias("sale_count"),
                *sum_columns("gross_revenue", "gross_profit", "expenses"),
            )
        )
        run.replace(
            DAILY_PROFIT,
            daily_totals.withColumn("net_profit", expr("gross_profit - expenses")),
        )

    projected_df = transactions.select(
        "calendar_date", "product_id", "quantity", "unit_price", "amount"
    )
    publish_each_batch(
        projected_df,
        open_store(spark, destination),
        progress,
        "stream_daily_profit",
        merge_batch,
    )


def _aggregate_daily_totals(
    transactions: DataFrame, unit_costs: DataFrame
) -> DataFrame:
    """Sum sales and expenses by day in one pass. Expenses have a non-null `amount`, sales a non-null `unit_cost`."""
    valid_df = lookup(transactions, unit_costs, "product_id").filter(
        "amount IS NOT NULL OR unit_cost IS NOT NULL"
    )
    return valid_df.groupBy("calendar_date").agg(
        count("unit_cost").alias("sale_count"),
        total(expr("quantity * unit_price")).alias("gross_revenue"),
        total(expr("quantity * (unit_price - unit_cost)")).alias("gross_profit"),
        total("amount").alias("expenses"),
    )
