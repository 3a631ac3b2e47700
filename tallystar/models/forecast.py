"""Daily revenue forecasts per category, based on trend and weekly and yearly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, datediff, lit

from tallystar.functions.dates import day_literal
from tallystar.reports.facts import aggregate_daily_category_sales
from tallystar.session import register_pickle_by_value
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, read_store

register_pickle_by_value(__name__)

DAYS_PER_YEAR = 365.25
HALF_LIFE_YEARS = 2
YEARLY_HARMONICS = 3
RECENT_DAYS = 42
# Shrinks trend and seasonality towards zero, so that a category with few sales gets a flat forecast.
RIDGE_PENALTY = 8.0
NEWTON_STEPS = 25
REVENUE_POWERS = np.linspace(1.0, 1.5, 21)


def forecast_category_revenue(
    spark: SparkSession, warehouse: str | Store, *, horizon_days: int = 28
) -> DataFrame:
    """Backtest each category's revenue forecast on the last `horizon_days`, training only on earlier days.

    The output includes each day's `actual_revenue` and, as a baseline, the `naive_revenue` from
    `horizon_days` earlier. Spark aggregates sales to one row per category and day; each category's
    time series, whose length is bounded by the calendar, is then fitted within a single task.
    """
    daily_df = stage(aggregate_daily_category_sales(read_store(spark, warehouse)))
    last_day = daily_df.agg(F.max("calendar_date")).first()[0] or date.max
    first_test_day = day_literal(last_day - timedelta(days=horizon_days - 1))
    daily_df = daily_df.withColumn("day_no", datediff("calendar_date", first_test_day))

    train_df = daily_df.filter("day_no < 0").selectExpr(
        "category", "day_no", "sale_count", "double(gross_revenue)"
    )
    forecast_df = train_df.groupBy("category").applyInPandas(
        lambda pdf: _forecast_series(pdf, horizon_days),
        "category string, day_no int, forecast_revenue double",
    )

    def lag_revenue(alias: str, lag_days: int) -> DataFrame:
        lagged_df = daily_df.selectExpr(
            "category", f"day_no + {lag_days} AS day_no", f"gross_revenue AS {alias}"
        )
        return lagged_df.filter("day_no >= 0")

    join_keys = ["category", "day_no"]
    backtest_df = forecast_df.join(lag_revenue("actual", 0), join_keys, "left").join(
        lag_revenue("naive", horizon_days), join_keys, "left"
    )
    return backtest_df.select(
        "category",
        date_add(first_test_day, "day_no").alias("calendar_date"),
        coalesce("actual", lit(0)).alias("actual_revenue"),
        coalesce("naive", lit(0)).alias("naive_revenue"),
        "forecast_revenue",
    )


def _forecast_series(pdf: pd.DataFrame, horizon_days: int) -> pd.DataFrame:
    """Forecast one category's daily sale counts and convert them to median revenue.

    Counts show seasonality much more clearly than revenue, which is dominated by a few large sales.
    """
    days = np.arange(pdf["day_no"].min(), horizon_days)
    is_train = days < 0
    train_pdf = pdf.set_index("day_no")[["sale_count", "gross_revenue"]].reindex(
        days[is_train], fill_value=0
    )
    decay_weights = 0.5 ** (-days[is_train] / DAYS_PER_YEAR / HALF_LIFE_YEARS)

    features = _build_features(days)
    coefficients = _fit_poisson_regression(
        features[is_train], train_pdf["sale_count"].to_numpy(float), decay_weights
    )
    expected_counts = _clipped_exp(features @ coefficients)
    scale, power = _fit_revenue_curve(
        expected_counts[is_train], train_pdf["gross_revenue"].to_numpy(), decay_weights
    )
    forecast = max(scale, 0.0) * expected_counts[~is_train] ** power
    return pd.DataFrame(
        {
            "category": pdf["category"].iloc[0],
            "day_no": days[~is_train],
            "forecast_revenue": forecast,
        }
    )


def _build_features(days: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, trend in years, recent level shift, weekday and yearly Fourier terms.

    Higher harmonics are scaled down so that the ridge penalty shrinks them more.
    """
    years = days / DAYS_PER_YEAR
    harmonics = range(1, YEARLY_HARMONICS + 1)
    fourier_terms = [
        trig_fn(2 * np.pi * k * years) / k**2
        for k in harmonics
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [
            np.ones(len(days)),
            years,
            days >= -RECENT_DAYS,
            np.eye(7)[days % 7],
            *fourier_terms,
        ]
    )


def _clipped_exp(log_rate: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_rate, -40, 40))


def _fit_poisson_regression(
    features: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    penalty = np.diag([1e-9] + [RIDGE_PENALTY] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    coefficients[0] = np.log(counts.mean())
    for _ in range(NEWTON_STEPS):
        rate = _clipped_exp(features @ coefficients)
        gradient = features.T @ (weights * (counts - rate)) - penalty @ coefficients
        step = np.linalg.solve(
            (features.T * (weights * rate)) @ features + penalty, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _fit_revenue_curve(
    expected_counts: np.ndarray, revenue: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the `scale` and `power` that minimise the weighted absolute error of `scale * expected_counts ** power`.

    The power can exceed 1 because a typical high-volume day includes a large sale and a low-volume day does not.
    """
    fits = []
    for power in REVENUE_POWERS:
        predictor = expected_counts**power
        scale = _weighted_median(revenue / predictor, predictor * weights)
        fits.append((weights @ np.abs(revenue - scale * predictor), scale, power))
    return min(fits)[1:]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return float(
        values[order][np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    )
