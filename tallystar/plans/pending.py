"""Recovery of new sales with no current unit cost, which an incremental load would drop permanently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, sha2, struct, to_json
from pyspark.sql.types import StringType

from tallystar.model import (
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
    SEQ_COLUMN,
    Table,
)
from tallystar.operators.calendar import resolve_date_key
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup
from tallystar.operators.marks import filter_after_watermark
from tallystar.operators.measures import (
    with_cost_and_profit,
    with_gross_revenue,
    with_unit_cost,
)
from tallystar.plans.loads import logged_mark, read_calendar, normalize_source_position
from tallystar.sources.delivery import Delivery, read_sheets
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

PENDING_SALES = Table("pending_sales")
# Pending sales and sales with no date key can remain past the watermark. Their row hashes prevent re-ingestion.
INGESTED_SALES = Table.with_columns("taken_sales", row_digest=StringType())


def recover_uncosted_sales(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Append new sales, falling back to the product's last known cost when it has no current cost.

    The first run appends sales with a current cost and adds the rest to `pending_sales`. The second appends
    pending sales that have a fallback cost and leaves the rest pending. Both are safe to interrupt or retry.

    Returns the sales that were pending, with their `cost_source`. In order of precedence, this is the product's
    latest sheet row with a cost (`earlier_row`), the product dimension (`warehouse`), or `none`.
    """
    store = open_store(spark, warehouse)
    sheets = read_sheets(spark, source, [SALES, PRODUCTS])
    with store.run("append_sales_or_keep_pending") as run:
        _ingest_new_sales(run, sheets[SALES], sheets[PRODUCTS])
    with store.run("recover_pending_sales") as run:
        processed_df = _recover_pending_sales(run, sheets[PRODUCTS])
    id_columns = [
        SEQ_COLUMN,
        "date_key",
        "customer_id",
        "product_id",
        "quantity",
        "status",
    ]
    return processed_df.select(*id_columns, "cost_source", "unit_cost", *SALES_MEASURES)


def _ingest_new_sales(run: Run, sales: DataFrame, products: DataFrame) -> None:
    new_sales = drop_incomplete(
        filter_after_watermark(sales, "sale_date", logged_mark(run, FACT_SALES))
    ).select(SEQ_COLUMN, *SALES.columns)
    if run.before.pieces(INGESTED_SALES):
        new_sales = lookup(
            new_sales.select("*", _row_digest()),
            run.before.read(INGESTED_SALES),
            "row_digest",
            "anti",
        )
    new_sales = stage(
        _with_measures_and_date_key(
            run, with_unit_cost(new_sales.drop("row_digest"), products)
        )
    )
    pending_df = normalize_source_position(
        new_sales.filter("unit_cost IS NULL").select(SEQ_COLUMN, *SALES.columns)
    )
    run.perform(
        lambda: run.append(FACT_SALES, new_sales.filter("unit_cost IS NOT NULL")),
        lambda: run.append(PENDING_SALES, pending_df),
        lambda: run.append(
            INGESTED_SALES,
            new_sales.filter("unit_cost IS NULL OR date_key IS NULL").select(
                _row_digest()
            ),
        ),
    )


def _recover_pending_sales(run: Run, products: DataFrame) -> DataFrame:
    costs = products.dropna(subset=["product_id", "unit_cost"]).groupBy("product_id")
    costs = costs.agg(
        max_by("unit_cost", SEQ_COLUMN).alias("unit_cost"),
        lit("earlier_row").alias("cost_source"),
    )
    if run.before.pieces(DIM_PRODUCT):
        stored_costs = run.before.read(DIM_PRODUCT).selectExpr(
            "product_id", "unit_cost", "'warehouse' AS cost_source"
        )
        costs = costs.unionByName(stored_costs.join(costs, "product_id", "anti"))
    pending_df = run.before.read(PENDING_SALES)
    processed_df = stage(
        _with_measures_and_date_key(
            run, lookup(pending_df, costs, "product_id")
        ).fillna({"cost_source": "none"})
    )
    run.perform(
        lambda: run.append(FACT_SALES, processed_df.filter("unit_cost IS NOT NULL")),
        lambda: run.replace(
            PENDING_SALES,
            processed_df.filter("unit_cost IS NULL").select(pending_df.columns),
        ),
    )
    return processed_df


def _with_measures_and_date_key(run: Run, sales: DataFrame) -> DataFrame:
    return resolve_date_key(
        with_cost_and_profit(with_gross_revenue(sales)),
        read_calendar(run.before),
        "sale_date",
    )


def _row_digest() -> Column:
    return sha2(to_json(struct(SEQ_COLUMN, *SALES.columns)), 256).alias("row_digest")
