"""Pre-load validation: parse text sheets into typed columns and quarantine rows that a load would drop."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trim, when

from tallystar.frames import quoted
from tallystar.functions import parsing
from tallystar.model import (
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    SHEETS,
    TEXT_SALES,
    Sheet,
    Table,
)
from tallystar.operators.cleaning import is_complete, list_null_columns
from tallystar.operators.lookup import lookup
from tallystar.operators.measures import get_latest_unit_costs
from tallystar.sources.delivery import Delivery, read_delivery, read_sheet
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

CLEAN = "clean"
INCOMPLETE = "incomplete"
INVALID = "invalid"
TYPED_SALES = Table("typed_sales", (SEQ_COLUMN, *SALES.columns))
TEXT_QUARANTINE = Table("quarantined_text_sales")


def get_quarantine_table(sheet: Sheet) -> Table:
    """Return the quarantine table for a sheet's dropped rows."""
    return Table(f"quarantined_{sheet.table}")


def parse_text_sales(raw_df: DataFrame) -> DataFrame:
    """Parse a conformed text sheet into the sales schema.

    Values are trimmed and dates are truncated to the day. A row's `outcome` is invalid if any value fails to
    parse, otherwise incomplete if any is missing (including in extra columns), otherwise clean. Invalid and
    incomplete rows keep their raw values, under the source headers, in the struct `original`.
    """
    columns = raw_df.drop(SEQ_COLUMN).columns
    trimmed = struct(
        *(parsing.nullify_missing(trim(quoted(name))).alias(name) for name in columns)
    )
    original = struct(
        *(
            col(quoted(name)).alias(TEXT_SALES.headers.get(name, name))
            for name in columns
        )
    )
    trimmed_df = raw_df.select(
        SEQ_COLUMN, trimmed.alias("cells"), original.alias("original")
    )
    text_values = {column: col("cells").getField(column) for column in columns}
    parsed_values = {
        column: parsing.parse_text(text_values[column], SALES.types[column])
        for column in SALES.columns
    }
    typed_df = trimmed_df.withColumns(
        {**parsed_values, "sale_date": parsing.parse_iso_date(text_values["sale_date"])}
    )

    is_invalid = reduce(
        or_,
        (
            text_values[column].isNotNull() & col(column).isNull()
            for column in SALES.columns
        ),
    )
    is_incomplete = reduce(or_, (value.isNull() for value in text_values.values()))
    return typed_df.select(
        SEQ_COLUMN,
        *SALES.columns,
        when(is_invalid, INVALID)
        .when(is_incomplete, INCOMPLETE)
        .otherwise(CLEAN)
        .alias("outcome"),
        when(is_invalid | is_incomplete, col("original")).alias("original"),
    )


def stage_text_sales(
    spark: SparkSession, source: str, staging: str | Store
) -> DataFrame:
    """Write the clean rows of `text_sales` to `typed_sales` and quarantine the rest with their raw values.

    Returns every parsed row with its `outcome`.
    """
    with open_store(spark, staging).run("stage_text_sales") as run:
        typed_df = stage(parse_text_sales(read_sheet(spark, source, TEXT_SALES)))
        is_clean = col("outcome") == CLEAN
        run.perform(
            lambda: run.replace(TYPED_SALES, typed_df.filter(is_clean)),
            lambda: run.replace(
                TEXT_QUARANTINE,
                typed_df.filter(~is_clean).select(SEQ_COLUMN, "original.*", "outcome"),
            ),
        )
    return typed_df.drop("original")


def find_dropped_rows(sheet: Sheet, delivery: Delivery) -> DataFrame:
    """Return the sheet rows that a load would drop, with all source columns plus `reason` and `null_columns`.

    The reason is null_cell or, for a complete sale, unknown_product or no_cost.
    """
    sheet_df = delivery.sheets[sheet]
    reason = when(~is_complete(sheet_df), "null_cell")
    enriched_df = sheet_df
    if sheet == SALES:
        cost_flags = get_latest_unit_costs(delivery.sheets[PRODUCTS]).selectExpr(
            "product_id", "unit_cost IS NULL AS _no_cost"
        )
        enriched_df = lookup(sheet_df, cost_flags, "product_id")
        reason = reason.when(col("_no_cost").isNull(), "unknown_product").when(
            col("_no_cost"), "no_cost"
        )
    return enriched_df.filter(reason.isNotNull()).select(
        *map(quoted, sheet_df.columns),
        reason.alias("reason"),
        list_null_columns(sheet_df).alias("null_columns"),
    )


def quarantine_dropped_rows(
    spark: SparkSession,
    source: str | Delivery,
    quarantine: str | Store,
    *,
    source_format: str = "parquet",
) -> dict[Sheet, DataFrame]:
    """Write each sheet's `find_dropped_rows` result to its quarantine table for correction, and return the tables."""
    with open_store(spark, quarantine).run("quarantine_dropped_rows") as run:
        delivery = read_delivery(spark, source, source_format)

        def quarantine_sheet(sheet: Sheet) -> DataFrame:
            return run.replace(
                get_quarantine_table(sheet), find_dropped_rows(sheet, delivery)
            ).read()

        return dict(
            zip(
                SHEETS,
                run.perform(*(partial(quarantine_sheet, sheet) for sheet in SHEETS)),
            )
        )
