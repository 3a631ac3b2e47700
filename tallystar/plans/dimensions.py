"""Jobs that maintain one dimension without loading any facts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from tallystar.frames import union_all
from tallystar.functions.dates import day_literal
from tallystar.functions.money import prorate, total
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FACTS,
    SEQ_COLUMN,
    Dimension,
    Table,
)
from tallystar.operators.calendar import (
    join_calendar_date,
    build_missing_calendar_rows,
    select_dates,
    generate_date_range,
)
from tallystar.operators.lookup import lookup
from tallystar.operators.upsert import upsert_dimension
from tallystar.plans.loads import report_repeated_ids
from tallystar.quality.linking import group_duplicates
from tallystar.sources.delivery import Delivery, read_sheet, read_sheets
from tallystar.storage.run import Run
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

MERGED_CUSTOMERS = Table("merged_customers")
UNKNOWN_TEXT = "Unknown"
UNKNOWN_DATE = date(1970, 1, 1)


def refresh_dimension(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    dimension: Dimension,
) -> DataFrame:
    """Upsert one dimension from its sheet, and report the sheet's duplicate keys in `repeated_ids`.

    Returns the written dimension with each row's `outcome`, its previous attributes in `before` and the
    number of complete source rows for its key in `sheet_rows`.
    """
    with open_store(spark, warehouse).run(f"refresh_{dimension.name}") as run:
        sheets = read_sheets(spark, source, [dimension.sheet])
        merged_df = upsert_dimension(
            run.before.read(dimension), sheets[dimension.sheet], dimension
        )
        merged_df = merged_df.fillna({"sheet_rows": 0})
        write_result, _ = run.perform(
            lambda: run.replace(
                dimension, merged_df, trace=["outcome", "before", "sheet_rows"]
            ),
            lambda: report_repeated_ids(run, sheets, [dimension]),
        )
    return write_result.read()


def complete_calendar(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Add any missing dates between the earliest and latest found in the calendar or the fact sheets.

    Existing date keys never change. Returns the added rows.
    """
    with open_store(spark, warehouse).run("complete_calendar") as run:
        sheets = read_sheets(spark, source, [fact.sheet for fact in FACTS])
        calendar = run.before.read(DIM_DATE)
        fact_dates = [
            select_dates(sheets[fact.sheet], fact.date_column) for fact in FACTS
        ]
        date_range = generate_date_range(
            union_all([calendar.select("calendar_date"), *fact_dates])
        )
        return run.append(
            DIM_DATE, build_missing_calendar_rows(calendar, date_range)
        ).read()


def merge_duplicate_customers(spark: SparkSession, warehouse: str | Store) -> DataFrame:
    """Deduplicate stored customers, keeping the lowest id in each group `link_duplicate_customers` would find.

    Duplicates are removed and their sales reassigned to that id in a single commit. The removed rows are appended
    to `merged_customers` with their `surviving_id`, and returned. Nothing is rewritten if there are no duplicates.
    """
    with open_store(spark, warehouse).run("merge_duplicate_customers") as run:
        customers = run.before.read(DIM_CUSTOMER)
        key = DIM_CUSTOMER.key
        duplicates = group_duplicates(customers).filter("master_id <> customer_id")
        id_mapping = stage(duplicates.selectExpr(key, "master_id AS surviving_id"))
        removed_customers = lookup(customers, id_mapping, key, "inner").withColumn(
            "run_id", lit(run.log.run_id)
        )
        write_result = run.append(MERGED_CUSTOMERS, removed_customers)
        if write_result.row_count:
            sales = lookup(run.before.read(FACT_SALES), id_mapping, key).withColumn(
                key, coalesce("surviving_id", key)
            )
            run.perform(
                lambda: run.replace(
                    DIM_CUSTOMER, lookup(customers, id_mapping, key, "anti")
                ),
                lambda: run.replace(
                    FACT_SALES,
                    join_calendar_date(sales, run.before.read(DIM_DATE), "left"),
                ),
            )
    return write_result.read()


def recover_orphan_customers(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Add an inferred member for each customer referenced by stored sales but missing from the dimension.

    Each attribute takes its latest non-null value in the sheet, even from an incomplete row. If there is
    none, text defaults to 'Unknown' and the registration date to that of the customer's first sale. Returns
    the added rows with an `in_sheet` flag and a `sale_count`.
    """
    first_sale_date = coalesce(F.min("calendar_date"), day_literal(UNKNOWN_DATE))
    with open_store(spark, warehouse).run("recover_orphan_customers") as run:
        return _append_inferred_members(
            run, source, DIM_CUSTOMER, from_sales={"registered_on": first_sale_date}
        )


def recover_orphan_products(
    spark: SparkSession, source: str | Delivery, warehouse: str | Store
) -> DataFrame:
    """Add an inferred member for each missing product referenced by stored sales, so exports retain those sales.

    Works like `recover_orphan_customers`. If the sheet has no value, the cost defaults to the average
    unit cost of the product's stored sales, and the markup to 0.
    """
    average_cost = prorate(
        total(F.abs("total_cost")), lit(1), expr("sum(abs(bigint(quantity)))")
    )
    from_sales = {"unit_cost": coalesce(average_cost, lit(0)), "markup_pct": lit(0)}
    with open_store(spark, warehouse).run("recover_orphan_products") as run:
        return _append_inferred_members(run, source, DIM_PRODUCT, from_sales)


def _append_inferred_members(
    run: Run,
    source: str | Delivery,
    dimension: Dimension,
    from_sales: Mapping[str, Column],
) -> DataFrame:
    """Append missing dimension rows. `from_sales` maps attributes to fallback aggregates over each key's sales."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col(SEQ_COLUMN))).alias(name)

    def fallback_value(name: str) -> Column:
        return (
            from_sales.get(name, lit(UNKNOWN_TEXT))
            .cast(dimension.types[name])
            .alias(name)
        )

    snapshot = run.before
    key = dimension.key
    attributes = dimension.attributes
    sheet_df = read_sheet(run.spark, source, dimension.sheet)
    latest_values = sheet_df.groupBy(key).agg(
        *map(last_non_null, attributes), lit(True).alias("in_sheet")
    )
    sales = join_calendar_date(
        snapshot.read(FACT_SALES), snapshot.read(DIM_DATE), "left"
    )
    sales_by_key = sales.groupBy(key).agg(
        count(lit(1)).alias("sale_count"),
        struct(*map(fallback_value, attributes)).alias("stand_in"),
    )
    orphans = sales_by_key.join(snapshot.read(dimension), key, "anti").join(
        latest_values, key, "left"
    )
    inferred_members = orphans.withColumns(
        {name: coalesce(name, f"stand_in.{name}") for name in attributes}
    )
    return run.append(
        dimension,
        inferred_members.fillna({"in_sheet": False}),
        trace=["in_sheet", "sale_count"],
    ).read()
