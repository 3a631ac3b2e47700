"""Test SCD Type 2 history, customer deduplication and pending sales recovery across multiple runs."""

import pytest

from tallystar import Store
from tallystar.model import DIM_CUSTOMER, FACT_SALES
from tallystar.plans.dimensions import MERGED_CUSTOMERS, merge_duplicate_customers
from tallystar.plans.history import build_dimension_history
from tallystar.plans.pending import PENDING_SALES, recover_uncosted_sales
from tests.compare import collect_by_key, rows, values
from tests.tables import customer, make_january_calendar, product, sale, stored_sale


def make_store_failing_at(spark, folder, job, stage):
    def fail_at_stage(event):
        if (event.job, event.stage) == (job, stage):
            raise InterruptedError

    return Store(spark, folder, parallel=False, listener=fail_at_stage)


def test_dimension_history_adds_new_versions_and_is_idempotent(spark, folder_with):
    warehouse = folder_with(dim_customer=[customer(1, "A")])
    initial_rows = [
        customer(1, "A"),
        customer(1, "B"),
        customer(1, None),
        customer(1, "B"),
        customer(2, "X"),
    ]
    extended_rows = [
        *initial_rows,
        customer(1, "B"),
        customer(1, "A"),
        customer(3, "Y"),
    ]
    for raw_customers in (initial_rows, extended_rows, extended_rows):
        history_df = build_dimension_history(
            spark, folder_with(raw_customers=raw_customers), warehouse
        )[DIM_CUSTOMER]
    versions = rows(
        history_df,
        "customer_id",
        "version_no",
        "from_seq",
        "to_seq",
        "is_current",
        "segment",
    )
    assert sorted(versions.elements()) == [
        (1, 1, None, 2, False, "A"),
        (1, 2, 2, 7, False, "B"),
        (1, 3, 7, None, True, "A"),
        (2, 1, 5, None, True, "X"),
        (3, 1, 8, None, True, "Y"),
    ]
    assert values(Store(spark, warehouse).snapshot().read(DIM_CUSTOMER), "segment") == [
        "A"
    ]


def test_customer_merge_is_atomic_and_idempotent(spark, folder_with):
    duplicate_customers = [
        customer(2),
        customer(3, name=" ANA", region="Sur"),
        customer(4, "X", "ana", "Sur", "2020-01-01"),
    ]
    folder = folder_with(
        dim_date=make_january_calendar(),
        dim_customer=[
            *duplicate_customers,
            customer(5, "X", "Ana", "Este", "2021-01-01"),
        ],
        fact_sales=[
            stored_sale(date_key, customer_id)
            for date_key, customer_id in ((99, 3), (None, 4), (99, 5), (99, 77))
        ],
    )
    with pytest.raises(InterruptedError):
        merge_duplicate_customers(
            spark,
            make_store_failing_at(
                spark, folder, "merge_duplicate_customers", "write dim_customer"
            ),
        )
    assert values(
        Store(spark, folder).snapshot().read(DIM_CUSTOMER), "customer_id"
    ) == [2, 3, 4, 5]

    assert [merge_duplicate_customers(spark, folder).count() for _ in range(2)] == [
        2,
        0,
    ]
    snapshot = Store(spark, folder).snapshot()
    assert values(snapshot.read(DIM_CUSTOMER), "customer_id") == [2, 5]
    assert values(snapshot.read(FACT_SALES), "customer_id") == [2, 2, 5, 77]
    assert collect_by_key(
        snapshot.read(MERGED_CUSTOMERS), "customer_id", "surviving_id"
    ) == {3: 2, 4: 2}


def test_pending_sales_load_exactly_once_across_failures_and_reruns(spark, folder_with):
    sales = [
        sale(day, product=product_id)
        for product_id in (10, 11, 12, 13)
        for day in ("2024-01-20", "2030-01-01")
    ]
    products = [product(10), product(11, "1.00"), product(11, None)]
    folder = folder_with(
        dim_date=make_january_calendar(),
        dim_product=[product(12, "0.00")],
        raw_products=products,
        raw_sales=sales,
    )
    with pytest.raises(InterruptedError):
        recover_uncosted_sales(
            spark,
            folder,
            make_store_failing_at(
                spark, folder, "recover_pending_sales", "write fact_sales"
            ),
        )
    candidates_df = recover_uncosted_sales(spark, folder, folder)
    expected_cost_sources = [(11, "earlier_row"), (12, "warehouse"), (13, "none")]
    assert rows(candidates_df, "product_id", "cost_source") == dict.fromkeys(
        expected_cost_sources, 2
    )
    assert values(
        Store(spark, folder).snapshot().read(PENDING_SALES), "source_seq"
    ) == [7, 8]

    recover_uncosted_sales(
        spark,
        folder_with(raw_products=[*products, product(13, "2.00")], raw_sales=sales),
        folder,
    )
    snapshot = Store(spark, folder).snapshot()
    assert rows(snapshot.read(FACT_SALES), "product_id", "total_cost") == {
        (10, 4): 2,
        (11, 1): 2,
        (12, 0): 2,
        (13, 2): 2,
    }
    assert snapshot.read(PENDING_SALES).isEmpty()
