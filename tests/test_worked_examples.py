"""Tests for reports and data quality checks, with expected results calculated by hand independently of the SQL."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

from tallystar.quality import keys, outliers, profiles, reconcile
from tallystar.reports import customers, finance, sales
from tests.compare import collect_by_key, rows
from tests.tables import customer, expense, product, sale, stored_sale

CALENDAR_ROWS = [
    (1, "2022-12-30"),
    (2, "2023-01-02"),
    (3, "2023-12-05"),
    (0, "2024-01-01"),
]
DEC_22 = date(2022, 12, 1)
JAN_23 = date(2023, 1, 1)
DEC_23 = date(2023, 12, 1)


def to_multiset(*expected):
    return Counter(expected)


def test_expense_allocation_rounds_half_away_from_zero_and_preserves_total(
    spark, folder_with
):
    revenues = {1: 1, 2: -7, 3: 2, 4: 1}
    folder = folder_with(
        dim_date=CALENDAR_ROWS,
        fact_sales=[
            stored_sale(date_key, 1, product_id, revenue=revenue)
            for date_key in (1, 2)
            for product_id, revenue in revenues.items()
        ],
        fact_expenses=[(1, 1, "0.10", "Rent"), (2, 2, "-0.10", "Rent")],
    )
    # The cumulative allocations before rounding are 2.5, 2.5, 7.5 and 10 cents.
    expected_cents = {1: 3, 2: 0, 3: 5, 4: 2}
    allocated_df = finance.allocate_expenses_to_products(spark, folder)
    assert rows(
        allocated_df, "month_start", "product_id", "allocated_expenses"
    ) == Counter(
        (month, product_id, D(sign * expected_cents[product_id]) / 100)
        for month, sign in ((DEC_22, 1), (JAN_23, -1))
        for product_id in expected_cents
    )


def test_profit_bridge(spark, folder_with):
    sales_rows = [
        stored_sale(1, 1, 10, 3, 10, 5),
        stored_sale(2, 1, 10, 2, 9, 4),
        stored_sale(3, 1, 11),
        stored_sale(0),
    ]
    # At the prior year's average price and cost, two units give revenue of 6.67 and cost of 3.33.
    assert rows(
        finance.profit_bridge(
            spark, folder_with(dim_date=CALENDAR_ROWS, fact_sales=sales_rows)
        )
    ) == to_multiset((10, 5, 5, D("2.33"), D("-0.67"), D("-1.66")), (11, 0, 1, 0, 0, 1))


def test_monthly_expenses_by_type(spark, folder_with):
    expense_rows = [
        (1, 1, 30, "Rent"),
        (1, 1, 10, "Fuel"),
        (2, 3, 8, "Rent"),
        (3, 3, -8, "rent"),
        (4, None, 99, "Rent"),
    ]
    folder = folder_with(dim_date=CALENDAR_ROWS, fact_expenses=expense_rows)
    assert rows(finance.monthly_expenses_by_type(spark, folder)) == to_multiset(
        (DEC_22, "Rent", 1, 30, 0.75, None),
        (DEC_22, "Fuel", 1, 10, 0.25, None),
        (DEC_23, "Rent", 1, 8, None, 30),
        (DEC_23, "rent", 1, -8, None, None),
    )


def test_abc_class_boundaries_at_80_and_95_percent(spark, folder_with):
    revenues = {1: 50, 2: 30, 3: 10, 4: 5, 5: 5, 6: 0, 7: -40}
    folder = folder_with(
        fact_sales=[
            stored_sale(None, customer_id, revenue=revenue)
            for customer_id, revenue in revenues.items()
        ]
    )
    ranking_df = customers.customer_value_ranking(spark, folder)
    assert rows(
        ranking_df, "customer_id", "revenue_rank", "running_revenue", "value_class"
    ) == Counter(zip(revenues, range(1, 8), (50, 80, 90, 95, 100, 100, 60), "AABBCCC"))


def test_cohort_retention_and_customer_group_cube(spark, folder_with):
    folder = folder_with(
        dim_date=CALENDAR_ROWS,
        dim_customer=[
            customer(customer_id, registered="2023-01-20")
            for customer_id in (1, 2, 3, 4)
        ],
        fact_sales=[
            stored_sale(1, 1),
            stored_sale(3, 1),
            stored_sale(3, 1),
            stored_sale(3, 2),
            stored_sale(3, 9),
        ],
    )
    assert rows(customers.customer_cohort_retention(spark, folder)) == to_multiset(
        (JAN_23, -1, 4, 1, 0.25, 5), (JAN_23, 11, 4, 2, 0.5, 15)
    )
    assert rows(
        customers.sales_cube_by_customer_group(spark, folder).filter(
            "grain IN ('all', 'region')"
        )
    ) == to_multiset(
        ("all", None, None, 3, 5, 25, 5),
        ("region", None, "Norte", 2, 4, 20, 4),
        ("region", None, None, 1, 1, 5, 1),
    )


def test_sales_reports(spark, folder_with):
    folder = folder_with(
        dim_date=CALENDAR_ROWS,
        dim_product=[product(10), product(11)],
        fact_sales=[
            stored_sale(1, status=" PAID"),
            stored_sale(2, product=11, revenue=3, cost=4),
            stored_sale(2, quantity=-1, revenue=0, cost=1),
            stored_sale(None, product=99),
        ],
    )
    assert rows(
        sales.daily_sales_trend(spark, folder).drop("category", "revenue_28d")
    ) == to_multiset(
        (date(2022, 12, 30), 5, 5, 5),
        (date(2022, 12, 31), 0, 5, 5),
        (date(2023, 1, 1), 0, 5, 0),
        (date(2023, 1, 2), 3, 8, 3),
    )
    assert rows(sales.sales_by_status(spark, folder)) == to_multiset(
        (2022, "paid", 1, 5, 1, 0, 0, 0),
        (2023, "paid", 2, 3, -2, 1, 1, 1),
        (None, "paid", 1, 5, 1, 0, 0, 0),
    )
    assert rows(
        sales.top_products_by_category(spark, folder),
        "sale_year",
        "profit_rank",
        "product_id",
    ) == to_multiset((2022, 1, 10), (2023, 1, 10), (2023, 2, 11))
    rollup_df = sales.sales_rollup_by_product(spark, folder)
    assert rows(
        rollup_df.filter("sale_year IS NULL"), "depth", "gross_revenue"
    ) == to_multiset((0, 13), (1, 5), (2, 5), (3, 5))


def test_source_to_warehouse_reconciliation(spark, folder_with):
    folder = folder_with(
        dim_date=CALENDAR_ROWS,
        dim_product=[product(10, "0.50"), product(11)],
        fact_sales=[stored_sale(1), stored_sale(2), stored_sale(77)],
        raw_products=[product(10, "-10", category="a")],
        raw_sales=[
            sale("2022-12-30"),
            sale("2023-01-02 18:00", price=6),
            sale("2023-01-03"),
            sale("2023-01-04", 1, 9),
        ],
    )
    assert collect_by_key(
        reconcile.reconcile_sales_by_day(spark, folder), "verdict", "calendar_date"
    ) == {
        "match": date(2022, 12, 30),
        "differs": date(2023, 1, 2),
        "sheet_only": date(2023, 1, 3),
        "stored_only": None,
    }
    assert rows(reconcile.high_water_marks(spark, folder)) == to_multiset(
        ("fact_sales", date(2023, 1, 2), 3, 1, 2), ("fact_expenses", None, 0, 0, 0)
    )
    assert rows(reconcile.dimension_change_log(spark, folder)) == to_multiset(
        ("dim_product", 10, "category", "A", "a", 1),
        ("dim_product", 10, "unit_cost", "0.50", "-10.00", 1),
    )


def test_column_profiling_and_duplicate_detection(spark, folder_with):
    folder = folder_with(
        raw_customers=[customer(1, "Café")] * 2
        + [customer(1, " cafe"), customer(2, None), customer(None, None)],
        raw_sales=[sale("2024-01-01", quantity=2)] * 3
        + [sale("2024-01-01 09:00", quantity=2), sale(None), sale(None)],
    )
    assert rows(
        profiles.profile_source_columns(spark, folder).filter("column_name = 'segment'")
    ) == to_multiset(("raw_customers", "segment", 5, 2, 1, 2, 5))
    assert rows(profiles.find_label_variants(spark, folder)) == to_multiset(
        ("segment", "Café", 2, "Café"), ("segment", " cafe", 1, "Café")
    )
    assert rows(keys.find_duplicate_keys(spark, folder)) == to_multiset(
        ("raw_customers", 1, 3, 2)
    )
    assert rows(keys.find_repeated_sales(spark, folder)) == to_multiset(
        (1, 3, datetime(2024, 1, 1), 1, 10, 2, 5, "paid", 3, 20)
    )


def test_flags_expense_outliers_only_beyond_ten_median_absolute_deviations(
    spark, folder_with
):
    # The amounts 1 to 20 have a median of 10.5 and a median absolute deviation (MAD) of 5.
    historical_expenses = [(0, 1, amount, "Rent") for amount in range(1, 21)] + [
        (0, 1, amount, "Rare") for amount in range(19)
    ]
    amounts = ["60.50", "60.51", "-39.50", "-39.51"]
    raw_expenses = [
        *(
            expense(expense_id, None, amount)
            for expense_id, amount in enumerate(amounts)
        ),
        expense(9, None, 9_999, "Rare"),
    ]
    outliers_df = outliers.flag_unusual_expenses(
        spark, folder_with(fact_expenses=historical_expenses, raw_expenses=raw_expenses)
    )
    assert rows(
        outliers_df, "amount", "median_amount", "median_deviation"
    ) == to_multiset((D("60.51"), 10.5, 5), (D("-39.51"), 10.5, 5))
