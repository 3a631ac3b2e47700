"""Verify that rows are written and counted exactly once when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, udf

from tallystar import Delivery, Store, full_load
from tallystar.model import EXPENSES, FACT_EXPENSES
from tests.compare import values
from tests.tables import make_january_calendar

NUM_ROWS = 4_000


@pytest.fixture
def expenses(spark):
    date_col = lit("2024-01-15").cast("timestamp_ntz").alias("expense_date")
    select_exprs = [
        "id AS source_seq",
        "id AS expense_id",
        "1.25 AS amount",
        "'Rent' AS expense_type",
    ]
    return spark.range(NUM_ROWS, numPartitions=2).select(
        *map(expr, select_exprs), date_col
    )


def test_full_load_writes_rows_exactly_once_after_task_retry(
    spark, folder_with, expenses
):
    @udf("string", useArrow=False)
    def fail_late_on_first_attempt(expense_id):
        if (
            expense_id % (NUM_ROWS // 2) == 1_900
            and TaskContext.get().attemptNumber() == 0
        ):
            raise ConnectionError
        return "Rent"

    warehouse = Store(spark, folder_with(dim_date=make_january_calendar()))
    flaky_df = expenses.withColumn(
        "expense_type", fail_late_on_first_attempt("expense_id")
    )
    audit = full_load(
        spark, Delivery({EXPENSES: flaky_df}), warehouse, tables=[FACT_EXPENSES]
    )
    assert audit[FACT_EXPENSES].rows_inserted == NUM_ROWS
    assert values(warehouse.snapshot().read(FACT_EXPENSES), "expense_id") == list(
        range(NUM_ROWS)
    )
