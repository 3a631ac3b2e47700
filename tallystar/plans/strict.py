"""Full load that enforces primary and foreign key constraints by validating the sheets before loading."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from tallystar.frames import create_local_df, union_with_label
from tallystar.model import (
    CUSTOMERS,
    EXPENSES,
    PRODUCTS,
    SALES,
    SEQ_COLUMN,
    Sheet,
    Table,
)
from tallystar.operators.calendar import resolve_date_key
from tallystar.operators.cleaning import drop_incomplete, is_complete
from tallystar.operators.keys import find_duplicate_keys
from tallystar.operators.lookup import lookup
from tallystar.operators.measures import get_non_null_unit_costs
from tallystar.plans.loads import full_load, read_calendar
from tallystar.sources.delivery import Delivery, read_delivery
from tallystar.storage.run import Run
from tallystar.storage.store import Store, open_store

ID_VIOLATIONS = Table("offending_ids")
SALES_VIOLATIONS = Table("offending_sales")
EXPENSE_VIOLATIONS = Table("offending_expenses")
CHECKS = {
    ID_VIOLATIONS: ("repeated_product_id", "repeated_customer_id"),
    SALES_VIOLATIONS: (
        "sale_without_customer",
        "sale_without_product",
        "sale_without_date",
    ),
    EXPENSE_VIOLATIONS: ("expense_without_date",),
}


def strict_full_load(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    report: str | Store,
    *,
    source_format: str = "parquet",
    allow_empty: bool = False,
) -> DataFrame:
    """Run the full load only if dimension ids are unique and all customer, product and date references resolve.

    Violating ids and rows are written to tables at `report`, so a rejected load leaves the warehouse untouched.
    Returns one row per check, with its number of `violations`, whether it `passed` and whether the
    sheets were `loaded`. `allow_empty` is forwarded to `full_load`.
    """
    delivery = read_delivery(spark, source, source_format)
    calendar = read_calendar(open_store(spark, warehouse).snapshot())
    violation_dfs = {
        ID_VIOLATIONS: _find_duplicate_ids(delivery.sheets),
        SALES_VIOLATIONS: _find_unmatched_sales(delivery.sheets, calendar),
        EXPENSE_VIOLATIONS: _find_undated_expenses(delivery.sheets, calendar),
    }
    with open_store(spark, report).run("check_keys") as run:
        counts_per_table = run.perform(
            *(
                partial(_write_violations, run, table, rows)
                for table, rows in violation_dfs.items()
            )
        )
    violation_counts = {
        name: count for counts in counts_per_table for name, count in counts.items()
    }

    all_passed = not any(violation_counts.values())
    if all_passed:
        full_load(spark, delivery, warehouse, allow_empty=allow_empty)
    check_results = [
        {
            "check_name": name,
            "violations": count,
            "passed": count == 0,
            "loaded": all_passed,
        }
        for name, count in violation_counts.items()
    ]
    return create_local_df(
        spark,
        check_results,
        "check_name string, violations bigint, passed boolean, loaded boolean",
    )


def _write_violations(run: Run, table: Table, rows: DataFrame) -> dict[str, int]:
    count_exprs = {name: count_if(col("check_name") == name) for name in CHECKS[table]}
    metrics = run.replace(table, rows, observe=count_exprs).figures
    return {name: metrics[name] for name in count_exprs}


def _find_duplicate_ids(sheets: Mapping[Sheet, DataFrame]) -> DataFrame:
    # Costs are looked up before cleaning, so even an incomplete product row makes its id ambiguous.
    duplicates = {
        "repeated_product_id": find_duplicate_keys(sheets[PRODUCTS], "product_id"),
        "repeated_customer_id": find_duplicate_keys(
            drop_incomplete(sheets[CUSTOMERS]), "customer_id"
        ),
    }
    return union_with_label(duplicates, "check_name")


def _find_unmatched_sales(
    sheets: Mapping[Sheet, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Return one row per loadable sale and unmatched dimension, using a single pass over the sales."""
    products = get_non_null_unit_costs(
        sheets[PRODUCTS], bool_or(is_complete(sheets[PRODUCTS])).alias("has_product")
    )
    customers = (
        drop_incomplete(sheets[CUSTOMERS])
        .selectExpr("customer_id", "true AS has_customer")
        .distinct()
    )
    sales = lookup(
        drop_incomplete(sheets[SALES]),
        products,
        "product_id",
        "inner",
        probe=sheets[SALES],
    )
    sales = lookup(sales, customers, "customer_id", probe=sheets[SALES])
    sales = resolve_date_key(sales, calendar, "sale_date")
    failure_conditions = {
        "sale_without_customer": "has_customer IS NULL",
        "sale_without_product": "NOT has_product",
        "sale_without_date": "date_key IS NULL",
    }
    failed_checks = array_compact(
        array(
            *(
                when(expr(condition), name)
                for name, condition in failure_conditions.items()
            )
        )
    )
    unmatched_df = sales.filter(" OR ".join(failure_conditions.values()))
    return unmatched_df.select(
        explode(failed_checks).alias("check_name"), SEQ_COLUMN, *SALES.columns
    )


def _find_undated_expenses(
    sheets: Mapping[Sheet, DataFrame], calendar: DataFrame
) -> DataFrame:
    expenses = resolve_date_key(
        drop_incomplete(sheets[EXPENSES]), calendar, "expense_date"
    )
    check_name = lit("expense_without_date").alias("check_name")
    return expenses.filter("date_key IS NULL").select(
        check_name, SEQ_COLUMN, *EXPENSES.columns
    )
