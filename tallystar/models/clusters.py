"""K-means clustering of customers by recency, frequency and revenue (RFM)."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
)

from tallystar.functions.dates import day_literal
from tallystar.functions.money import sum_columns
from tallystar.model import FACT_SALES
from tallystar.operators.marks import read_mark
from tallystar.reports.facts import read_dated_facts, sale_count
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, read_store

FEATURE_COLUMNS = {"x": "recency_days", "y": "sale_count", "z": "gross_revenue"}
AXES = list(FEATURE_COLUMNS)

# Initial centroids are chosen on a grid of at most 41 ** 3 cells. Units are standard deviations.
GRID_STEP, GRID_EDGE = 0.25, 5.0
STARTS, STEPS_PER_START = 12, 25

CONVERGENCE_THRESHOLD = 0.995
MAX_ITERATIONS = 100

Point = Sequence[float]


def cluster_customers(
    spark: SparkSession, warehouse: str | Store, *, clusters: int = 5
) -> DataFrame:
    """Return the recency in days, sale count, revenue and `cluster_no` of each customer with sales.

    Distances are computed on the log-transformed, standardised features. k-means is sensitive to
    initialisation, so multiple restarts run on a fixed-size grid summary, and only the best result is
    refined over all customers until the assignments converge.
    """
    snapshot = read_store(spark, warehouse)
    recency = datediff(
        day_literal(read_mark(snapshot, FACT_SALES)), F.max("calendar_date")
    ).alias("recency_days")
    sales_by_customer = read_dated_facts(snapshot, FACT_SALES).groupBy("customer_id")
    rfm_df = stage(
        sales_by_customer.agg(recency, sale_count(), *sum_columns("gross_revenue"))
    )
    points_df = _standardise_features(rfm_df)
    centroids = _refine_centroids(
        points_df, _init_centroids(points_df, clusters), clusters
    )
    return points_df.select(
        *rfm_df.columns, _nearest_centroid(centroids).alias("cluster_no")
    )


def _standardise_features(rfm_df: DataFrame) -> DataFrame:
    log_df = rfm_df.withColumns(
        {
            axis: expr(f"log1p(greatest({name}, 0))")
            for axis, name in FEATURE_COLUMNS.items()
        }
    )
    stats_df = log_df.selectExpr(
        *(
            f"array(avg({axis}), stddev_pop({axis}), max({axis}) - min({axis}))"
            for axis in AXES
        )
    )
    return log_df.withColumns(
        {
            axis: (col(axis) - mean) / stddev if value_range else lit(0.0)
            for axis, (mean, stddev, value_range) in zip(AXES, stats_df.first())
        }
    )


def _init_centroids(points_df: DataFrame, clusters: int) -> list[Point]:
    bins = (
        expr(f"floor(least(greatest({axis}, -{GRID_EDGE}), {GRID_EDGE}) / {GRID_STEP})")
        for axis in AXES
    )
    grid_df = points_df.groupBy(*bins).agg(
        count(lit(1)).alias("size"), *(avg(axis).alias(axis) for axis in AXES)
    )
    grid = np.array(sorted(grid_df.select(*AXES, "size").collect()))
    if not len(grid):
        return [[0.0] * len(AXES)]
    rng = np.random.default_rng(0)
    runs = [
        _weighted_k_means(grid[:, :-1], grid[:, -1], clusters, rng)
        for _ in range(STARTS)
    ]
    return min(runs, key=lambda result: result[0])[1].tolist()


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < clusters and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(STEPS_PER_START):
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], clusters: int
) -> list[Point]:
    """Run Lloyd's algorithm over all customers until nearly all cluster assignments are stable."""
    previous: list[Point] | None = None
    for _ in range(MAX_ITERATIONS):
        stats = _describe_clusters(points_df, centroids, previous)
        if previous and sum(row.stayed for row in stats) >= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            return previous
        means = {row.cluster_no: row.mean for row in stats}
        if len(means) < clusters and (
            to_split := _find_cluster_to_split(points_df, centroids)
        ):
            del means[to_split.cluster_no]
            previous = None
            centroids = [*means.values(), to_split.lowest, to_split.highest]
        else:
            previous = centroids
            centroids = list(means.values()) or centroids
    warnings.warn(
        f"the clusters have not settled after {MAX_ITERATIONS} passes", stacklevel=3
    )
    return centroids


def _describe_clusters(
    points_df: DataFrame, centroids: list[Point], previous: list[Point] | None
) -> list[Row]:
    assigned_df = points_df.select(
        *AXES,
        _nearest_centroid(centroids).alias("cluster_no"),
        _nearest_centroid(previous or centroids).alias("before"),
    )
    stats_df = assigned_df.groupBy("cluster_no").agg(
        count(lit(1)).alias("size"),
        count_if(col("cluster_no") == col("before")).alias("stayed"),
        array(*map(avg, AXES)).alias("mean"),
    )
    return sorted(stats_df.collect())


def _find_cluster_to_split(points_df: DataFrame, centroids: list[Point]) -> Row | None:
    """Return the largest cluster with at least two distinct points, along with its min and max points."""
    bounds_df = points_df.groupBy(_nearest_centroid(centroids).alias("cluster_no")).agg(
        count(lit(1)).alias("size"),
        F.min(array(*AXES)).alias("lowest"),
        F.max(array(*AXES)).alias("highest"),
    )
    return (
        bounds_df.filter("lowest <> highest")
        .orderBy(desc("size"), "cluster_no")
        .first()
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to each row, breaking ties by lowest index."""

    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, centroid)
        )

    distances = expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
