"""Tests for approximate results: sketch error bounds and model quality on holdout data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tallystar import Store, incremental_load
from tallystar.definitions import get_sql_definition, get_partial_sql_definition
from tallystar.model import FACT_SALES
from tallystar.models.clusters import cluster_customers
from tallystar.models.forecast import forecast_category_revenue
from tallystar.models.lapse import predict_customer_lapse
from tallystar.models.segments import predict_missing_segment
from tallystar.plans.loads import clear_warehouse
from tallystar.quality.keys import approx_heavy_keys
from tallystar.quality.linking import link_duplicate_customers
from tallystar.reports.customers import count_active_customers
from tallystar.reports.sales import approx_sale_value_percentiles
from tallystar.trials.loads import run_audit
from tallystar.trials.upkeep import approx_active_customers
from tests.compare import collect_by_key, connect_duckdb, to_multiset, rows, values
from tests.tables import (
    customer,
    make_january_calendar,
    make_edge_case_tables,
    product,
    sale,
    stored_sale,
    write_tables,
)

LONG_CALENDAR = [(day, date(2022, 1, 1) + timedelta(days=day)) for day in range(600)]


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    return {
        "small": str(samples / "sf0.01"),
        "large": str(samples / "sf0.1"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=2)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["small", "odd", "empty"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(params=["small", "large"])
def sample(request, folders):
    return folders[request.param]


def exact(function, folder):
    return connect_duckdb(folder).sql(get_partial_sql_definition(function)).fetchall()


def test_approx_active_customers_is_within_five_percent(spark, folder):
    exact_counts = exact(approx_active_customers, folder)
    estimates = {
        tuple(row[:3]): row[3]
        for row in approx_active_customers(spark, folder).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts
    }


def test_customer_sketches_reflect_appends_and_overwrites(spark, folder_with):
    folder = folder_with(
        dim_date=make_january_calendar(),
        fact_sales=[stored_sale(99, 1), stored_sale(99, 2)],
        raw_products=[product(10)],
        raw_sales=[sale("2024-01-09", 2), sale("2024-01-09", 3)],
    )

    def get_totals():
        estimates_df = count_active_customers(spark, folder)
        return list(
            rows(estimates_df.filter("grain = 'all'"), "sale_count", "active_customers")
        )

    assert get_totals() == get_totals() == [(2, 2)]
    incremental_load(spark, folder, Store(spark, folder), tables=[FACT_SALES])
    assert get_totals() == [(4, 3)]
    clear_warehouse(spark, folder)
    assert get_totals() == []


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    revenues = dict(exact(approx_sale_value_percentiles, folder))
    actual = approx_sale_value_percentiles(spark, folder).collect()
    assert sorted(row.pct for row in actual) == sorted(
        [1, 25, 50, 75, 99] * len(revenues)
    )
    for category, percentile, size, value in actual:
        group = revenues[category]
        assert size == len(group) and value in group
        assert (
            sum(revenue < value for revenue in group)
            <= (percentile / 100 + 0.005) * size
        )
        assert (
            sum(revenue <= value for revenue in group)
            >= (percentile / 100 - 0.005) * size
        )


def test_approx_heavy_keys_returns_only_heavy_hitters(spark, folder):
    counts = {row[:2]: row[2:] for row in exact(approx_heavy_keys, folder)}
    heavy_hitters = {
        tuple(row[:2]): row for row in approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, (count, total) in counts.items() if count >= 0.005 * total
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        count, total = counts[key]
        assert count >= 0.004 * total and row.total_rows == total
        assert abs(row.estimated_rows - count) <= 0.001 * total


def test_audit_accounts_for_every_row(spark, folder):
    assert rows(run_audit(spark, folder).drop("run_id", "logged_at")) == dict.fromkeys(
        exact(run_audit, folder), 1
    )


def test_record_linkage_handles_skewed_names(shuffling_spark, folder_with):
    ids = random.Random(4).sample(range(1_000), 300)
    chained = [
        customer(ids.pop(), "s", "Chain", f"r{n // 2}", date(2020, 1, 1 + (n + 1) // 2))
        for n in range(40)
    ]
    skewed = [
        customer(ids.pop(), "s", " CROWD", f"r{n % 6}", date(2020, 1, 1 + n % 9))
        for n in range(200)
    ]
    others = [
        customer(ids.pop(), "s", name) for name in ["", " ", "pair", "Pair", "single"]
    ]
    folder = folder_with(raw_customers=chained + skewed + others)
    expected = to_multiset(
        connect_duckdb(folder)
        .sql(get_sql_definition(link_duplicate_customers))
        .to_arrow_table()
    )
    assert (
        rows(link_duplicate_customers(shuffling_spark, folder, few_namesakes=5))
        == expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_pdf = forecast_category_revenue(spark, sample).toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() < 0.9 * (
        forecast_pdf.naive_revenue.astype(float) - actual
    ).abs().sum()


def test_forecast_covers_every_category_and_test_day(spark, folder):
    expected = exact(forecast_category_revenue, folder)
    forecasts = forecast_category_revenue(spark, folder).collect()
    assert sorted(tuple(row[:4]) for row in forecasts) == sorted(expected)
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecasts)


def test_forecast_has_no_test_period_leakage(spark, folder_with):
    def run_forecast(test_revenue):
        sales = [
            stored_sale(day, revenue=10 if day < 572 else test_revenue)
            for day in range(600)
        ]
        folder = folder_with(
            dim_date=LONG_CALENDAR, dim_product=[product(10)], fact_sales=sales
        )
        return collect_by_key(
            forecast_category_revenue(spark, folder),
            "calendar_date",
            "forecast_revenue",
        )

    baseline = run_forecast(10)
    assert baseline == run_forecast(9_999) and list(baseline.values()) == pytest.approx(
        [10] * 28
    )


def test_segment_prediction_beats_majority_class_baseline(spark, sample):
    customers_pdf = predict_missing_segment(spark, sample).toPandas()
    eval_pdf = customers_pdf[
        customers_pdf.known_segment.notna() & (customers_pdf.sale_count >= 5)
    ]
    baseline_accuracy = eval_pdf.known_segment.value_counts(normalize=True).max()
    assert (
        eval_pdf.predicted_segment == eval_pdf.known_segment
    ).mean() > baseline_accuracy + 0.3


def test_predicts_segment_for_all_customers_outside_training_set(spark, folder):
    customers = exact(predict_missing_segment, folder)
    predictions = predict_missing_segment(spark, folder).collect()
    assert sorted(tuple(row[:3]) for row in predictions) == sorted(
        row[:3] for row in customers if not row[3]
    )
    assert {row.predicted_segment for row in predictions} <= {
        segment for _, segment, _, is_train in customers if is_train
    }


@pytest.mark.parametrize(
    ("others", "expected"),
    [([], None), ([customer(1, "A"), customer(2, "B"), customer(3, "B")], "B")],
)
def test_segment_prediction_falls_back_to_majority_class_without_sales(
    spark, folder_with, others, expected
):
    folder = folder_with(
        raw_customers=[customer(5, "A"), customer(10, "A"), customer(7, None), *others]
    )
    assert (
        values(predict_missing_segment(spark, folder), "predicted_segment")
        == [expected] * 3
    )


def test_segment_prediction_handles_many_rare_classes(spark, folder_with):
    ids = range(1, 601)
    folder = folder_with(
        raw_customers=[customer(key, f"segment {(key - 1) // 5}") for key in ids],
        raw_products=[
            product(product_id, category=f"category {product_id}")
            for product_id in range(120)
        ],
        raw_sales=[
            sale("2024-01-01", key, (key - 1) // 5) for key in ids for _ in range(5)
        ],
    )
    holdout_pdf = predict_missing_segment(spark, folder).toPandas()
    assert (
        len(holdout_pdf) == 120
        and (holdout_pdf.predicted_segment == holdout_pdf.known_segment).mean() > 0.95
    )


def test_lapse_scores_meet_holdout_auc_threshold(spark, sample):
    holdout_pdf = predict_customer_lapse(spark, sample).filter("held_out").toPandas()
    score_diffs = np.subtract.outer(
        *(
            holdout_pdf.lapse_score[holdout_pdf.lapsed == label].to_numpy()
            for label in (True, False)
        )
    )
    assert (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2 >= 0.8


def test_lapse_scores_cover_all_customers_with_sales_by_cutoff(spark, folder):
    expected = exact(predict_customer_lapse, folder)
    predictions = predict_customer_lapse(spark, folder).collect()
    assert sorted(tuple(row[:3]) for row in predictions) == sorted(expected)
    assert all(0 <= row.lapse_score <= 1 for row in predictions)


def test_lapse_scores_have_no_holdout_label_leakage(spark, folder_with):
    history = [
        stored_sale(day, key) for key in range(1, 41) for day in range(0, 10 * key, 25)
    ]
    post_cutoff_sales = [stored_sale(599, key) for key in range(21, 41) if key % 5]

    def compute_scores(*extra_sales):
        folder = folder_with(
            dim_date=LONG_CALENDAR,
            fact_sales=[*history, *post_cutoff_sales, *extra_sales],
        )
        return collect_by_key(
            predict_customer_lapse(spark, folder), "customer_id", "lapse_score"
        )

    assert compute_scores() == pytest.approx(
        compute_scores(stored_sale(590, 5), stored_sale(500, 10), stored_sale(500, 39))
    )


def best_multistart_kmeans_cost(points, num_clusters=5, num_starts=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_starts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("name", ["small", "large", "odd"])
def test_clustering_converges_to_near_optimal_cost(spark, folders, name):
    clustered_df = cluster_customers(spark, folders[name])
    assert sorted(rows(clustered_df.drop("cluster_no")).elements()) == sorted(
        exact(cluster_customers, folders[name])
    )

    customers_pdf = clustered_df.toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "sale_count", "gross_revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers_pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    distances = (
        (points[:, None] - [points[labels == label].mean(axis=0) for label in range(5)])
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.1 * best_multistart_kmeans_cost(points)


@pytest.mark.parametrize(
    ("revenues", "used"),
    [
        ([], 0),
        ([7] * 9, 1),
        ([1, 1, 2, -3, 0], 3),
        ([0, 1000, 1001, 1002, 1003, 1003], 5),
        ([0, *range(1000, 1009)], 5),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, folder_with, revenues, used):
    sales = [
        stored_sale(99, key, revenue=revenue) for key, revenue in enumerate(revenues)
    ]
    labels = values(
        cluster_customers(
            spark, folder_with(dim_date=make_january_calendar(), fact_sales=sales)
        ),
        "cluster_no",
    )
    assert len(labels) == len(revenues) and set(labels) == set(range(used))
