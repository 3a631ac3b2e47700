"""Test the physical plan properties that reports rely on to scale."""

import re

import pytest

from tallystar.quality import keys, profiles, reconcile
from tallystar.reports import customers, finance, sales
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, samples):
    return lambda report: get_physical_plan(report(spark, str(samples / "sf0.001")))


def get_scanned_sales_columns(plan):
    scans = re.findall(
        r"fact_sales\.parquet.*?ReadSchema: struct<(.*?)>\n", plan, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize(
    "report",
    [
        customers.customer_cohort_retention,
        customers.customer_value_ranking,
        finance.allocate_expenses_to_products,
        finance.monthly_expenses_by_type,
        keys.approx_heavy_keys,
        profiles.find_label_variants,
        reconcile.reconcile_sales_by_day,
        sales.daily_sales_trend,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(plan, report):
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan(report))


def test_top_products_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 5, Partial", plan(sales.top_products_by_category)
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (
            customers.customer_cohort_retention,
            {"date_key", "customer_id", "gross_revenue"},
        ),
        (
            customers.sales_cube_by_customer_group,
            {"customer_id", "gross_revenue", "profit"},
        ),
        (sales.approx_sale_value_percentiles, {"product_id", "gross_revenue"}),
    ],
)
def test_reports_scan_sales_once_with_column_pruning(plan, report, columns):
    assert get_scanned_sales_columns(plan(report)) == [columns]


def test_orphan_check_and_expense_report_scan_fact_table_once(plan):
    assert len(get_scanned_sales_columns(plan(keys.find_orphan_facts))) == 1
    assert plan(finance.monthly_expenses_by_type).count("fact_expenses.parquet") == 1
