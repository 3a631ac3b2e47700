"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, and no task has to hold an entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from tallystar.operators.lookup import lookup
from tallystar.storage.scratch import stage


def find_connected_components(
    df: DataFrame,
    src_column: str,
    dst_column: str,
    *,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. The roots themselves are omitted.

    `broadcast_bytes` is passed to `lookup` for the joins in each step.
    """
    oriented_df = df.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges_df = stage(oriented_df.filter("high > low").distinct())
    while True:
        large_star_df = _large_star(edges_df, broadcast_bytes)
        edges_df = _small_star(large_star_df, broadcast_bytes)
        if large_star_df.unionByName(edges_df).filter("moved").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")


def _large_star(edges_df: DataFrame, broadcast_bytes: int | None) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = lookup(
        edges_df,
        _find_parents(edges_df, key="low"),
        "low",
        broadcast_bytes=broadcast_bytes,
    )
    return _dedupe_and_stage_edges(
        joined_df.selectExpr(
            "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
        )
    )


def _small_star(edges_df: DataFrame, broadcast_bytes: int | None) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined_df = lookup(
        edges_df,
        _find_parents(edges_df, key="high"),
        "high",
        broadcast_bytes=broadcast_bytes,
    )
    return _dedupe_and_stage_edges(
        joined_df.selectExpr(
            "IF(low = parent, high, low) AS high",
            "parent AS low",
            "low > parent AS moved",
        )
    )


def _find_parents(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(key, "parent")


def _dedupe_and_stage_edges(edges_df: DataFrame) -> DataFrame:
    return stage(edges_df.groupBy("high", "low").agg(bool_or("moved").alias("moved")))
