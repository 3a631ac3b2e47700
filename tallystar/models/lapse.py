"""Customer lapse (churn) prediction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    when,
)

from tallystar.functions.dates import day_literal
from tallystar.model import FACT_SALES
from tallystar.models import is_held_out
from tallystar.operators.marks import read_mark
from tallystar.reports.facts import read_dated_facts
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, read_store

RECENT_DAYS = (90, 365)
REGULARISATION = 0.003
MAX_ITERATIONS = 30
TOLERANCE = 1e-3


def predict_customer_lapse(
    spark: SparkSession, warehouse: str | Store, *, horizon_days: int = 180
) -> DataFrame:
    """Backtest each customer's `lapse_score` as of a cutoff `horizon_days` before the latest stored sale.

    A customer is labelled `lapsed` if they made no purchases after the cutoff. A logistic regression is
    trained on purchase history up to the cutoff, excluding `held_out` customers.
    """
    snapshot = read_store(spark, warehouse)
    last_day = read_mark(snapshot, FACT_SALES)
    cutoff = day_literal(last_day and last_day - timedelta(days=horizon_days))
    days_before = datediff(cutoff, "calendar_date")
    sales_df = read_dated_facts(snapshot, FACT_SALES).withColumn(
        "age", when(days_before >= 0, days_before)
    )
    history_df = sales_df.groupBy("customer_id").agg(
        bool_and(col("age").isNotNull()).alias("lapsed"),
        count("age").alias("sales"),
        F.min("age").alias("silence"),
        F.max("age").alias("tenure"),
        *(count_if(col("age") < days).alias(f"sales_{days}") for days in RECENT_DAYS),
    )
    customers_df = stage(
        history_df.filter("sales > 0").withColumn("held_out", is_held_out(history_df))
    )
    score = _fit_score_expression(customers_df.filter("NOT held_out"))
    return customers_df.select(
        "customer_id", "held_out", "lapsed", score.alias("lapse_score")
    )


def _fit_score_expression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, or a constant if there are fewer than two classes."""
    features = _build_features()
    examples_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        expr("double(lapsed) AS label"),
    )
    lapse_rate = examples_df.agg(avg("label")).first()[0]
    if lapse_rate in (None, 0.0, 1.0):
        return lit(0.5 if lapse_rate is None else lapse_rate)
    model = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(examples_df)
    log_odds = sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-(log_odds + model.intercept)))


def _build_features() -> list[Column]:
    """Build log-scaled features: sale counts, recency, tenure and sales missed at the customer's historical rate."""
    missed_sales = expr("silence * sales / (tenure - silence + 90)")
    recent_columns = (f"sales_{days}" for days in RECENT_DAYS)
    return [
        log1p(feature)
        for feature in ("sales", "silence", "tenure", *recent_columns, missed_sales)
    ]
