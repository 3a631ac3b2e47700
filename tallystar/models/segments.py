"""Naive Bayes prediction of missing customer segments from purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    log2,
    max_by,
    min_by,
    pmod,
    rint,
    sqrt,
    struct,
)

from tallystar.functions.money import list_price, safe_divide
from tallystar.model import CUSTOMERS, PRODUCTS, SALES
from tallystar.models import is_held_out
from tallystar.operators.lookup import lookup
from tallystar.operators.upsert import get_latest_row_per_key
from tallystar.session import run_in_parallel
from tallystar.sources.delivery import Delivery, read_sheets
from tallystar.storage.scratch import stage

# Features are hashed into this many buckets, which bounds the number of weights per segment.
FEATURE_BUCKETS = 2**14
FEATURES_PER_SALE = 3
SIZE_BINS_PER_DOUBLING = 3
DISCOUNT_BIN_WIDTH = 0.025
SMOOTHING = 1.0
# Per-customer feature counts above this are damped, so that a catch-all account cannot dominate its segment.
DAMPING_THRESHOLD = 25


def predict_missing_segment(spark: SparkSession, source: str | Delivery) -> DataFrame:
    """Return a `predicted_segment` for customers with no segment and for held-out customers.

    Each sale yields three features: product category, quantity and discount from the list price.
    The model is the frequency of each feature per segment, so training is a single grouped count. It covers
    every segment, however rare, and is kept as a DataFrame.
    """
    sheets = read_sheets(spark, source, [CUSTOMERS, PRODUCTS, SALES])
    latest_df = get_latest_row_per_key(
        sheets[CUSTOMERS].filter("customer_id IS NOT NULL"), "customer_id", ["segment"]
    )
    customers_df, customer_features_df = run_in_parallel(
        spark,
        lambda: stage(latest_df.select("customer_id", "segment")),
        lambda: stage(_count_customer_features(sheets[SALES], sheets[PRODUCTS])),
    )
    is_train = col("segment").isNotNull() & ~is_held_out(customers_df)
    train_df = customers_df.filter(is_train)
    to_score_df = customers_df.filter(~is_train)
    segment_sizes_df = train_df.groupBy("segment").agg(count(lit(1)).alias("trainers"))
    weights_df, most_common_segment = run_in_parallel(
        spark,
        lambda: stage(
            _count_segment_features(customer_features_df.join(train_df, "customer_id"))
        ),
        lambda: segment_sizes_df.agg(
            min_by("segment", struct(-col("trainers"), "segment"))
        ).first()[0],
    )
    features_df = customer_features_df.join(to_score_df, "customer_id", "semi")
    totals_df = features_df.groupBy("customer_id").agg(
        F.sum("count").alias("traits_shown")
    )
    predictions_df = _predict_segments(
        features_df, totals_df, weights_df, segment_sizes_df
    )
    return (
        to_score_df.join(totals_df, "customer_id", "left")
        .join(predictions_df, "customer_id", "left")
        .select(
            "customer_id",
            col("segment").alias("known_segment"),
            expr(f"coalesce(traits_shown, 0) DIV {FEATURES_PER_SALE} AS sale_count"),
            coalesce("likeliest", lit(most_common_segment)).alias("predicted_segment"),
        )
    )


def _count_customer_features(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count the occurrences of each hashed feature in each customer's sales."""
    latest_df = get_latest_row_per_key(
        products_df, "product_id", ["category", "unit_cost", "markup_pct"]
    )
    price = (
        list_price(col("unit_cost"), col("markup_pct"))
        .cast("double")
        .alias("list_price")
    )
    enriched_df = lookup(
        sales_df, latest_df.select("product_id", "category", price), "product_id"
    )
    features = {
        "category": col("category"),
        "size": floor(
            SIZE_BINS_PER_DOUBLING * log2(F.abs(col("quantity").cast("double")))
        ),
        "discount": rint(
            safe_divide(col("unit_price"), col("list_price")) / DISCOUNT_BIN_WIDTH
        ),
    }
    buckets = (
        pmod(F.hash(lit(name), value), lit(FEATURE_BUCKETS))
        for name, value in features.items()
    )
    features_df = enriched_df.select(
        "customer_id", explode(array(*buckets)).alias("trait")
    )
    return features_df.groupBy("customer_id", "trait").count()


def _count_segment_features(labelled_df: DataFrame) -> DataFrame:
    """Sum the damped feature counts per segment. Only observed (feature, segment) pairs are returned."""
    damped_count = least(col("count"), sqrt(DAMPING_THRESHOLD * col("count")))
    return labelled_df.groupBy("trait", "segment").agg(
        F.sum(damped_count).alias("evidence")
    )


def _predict_segments(
    features_df: DataFrame,
    totals_df: DataFrame,
    weights_df: DataFrame,
    segment_sizes_df: DataFrame,
) -> DataFrame:
    """Return each customer's most probable segment as `likeliest`, among segments sharing a feature with them.

    Every feature starts at the segment's smoothed log probability for an unseen feature, and observed features
    add a correction. This keeps the join sparse and avoids a cross join of segments and features.
    """
    num_features = weights_df.select("trait").distinct().count()
    unseen_log_prob = log(
        SMOOTHING / (F.sum("evidence") + SMOOTHING * num_features)
    ).alias("unseen")
    segments_df = stage(
        weights_df.groupBy("segment")
        .agg(unseen_log_prob)
        .join(segment_sizes_df, "segment")
    )
    correction = F.sum(col("count") * log1p(col("evidence") / SMOOTHING)).alias("bonus")
    matches_df = (
        lookup(features_df, weights_df, "trait", "inner")
        .groupBy("customer_id", "segment")
        .agg(correction)
    )
    candidates_df = lookup(
        matches_df.join(totals_df, "customer_id"), segments_df, "segment", "inner"
    )
    score = log("trainers") + col("traits_shown") * col("unseen") + col("bonus")
    return candidates_df.groupBy("customer_id").agg(
        max_by("segment", struct(score, "segment")).alias("likeliest")
    )
