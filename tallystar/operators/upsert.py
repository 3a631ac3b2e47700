"""Upsert rows by key without keeping history (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tallystar.model import SEQ_COLUMN, Dimension
from tallystar.operators.cleaning import drop_incomplete
from tallystar.operators.lookup import lookup

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def get_latest_row_per_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` and `source_seq` from each key's latest row, with the key's row count as `sheet_rows`.

    Uses an aggregate rather than a window so that skewed keys are partially aggregated before the shuffle.
    """
    latest_df = df.groupBy(key).agg(
        max_by(struct(*columns), SEQ_COLUMN).alias("last"),
        F.max(SEQ_COLUMN).alias(SEQ_COLUMN),
        count(lit(1)).alias("sheet_rows"),
    )
    return latest_df.select(key, "last.*", SEQ_COLUMN, "sheet_rows")


def get_latest_complete_rows(sheet_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest complete row for each key, so an incomplete update never overwrites earlier values."""
    return get_latest_row_per_key(
        drop_incomplete(sheet_df), dimension.key, dimension.attributes
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge `source_df` into `target_df`, updating matched keys and inserting new ones.

    Both inputs must have one row per key. The result has the key, the attributes, the `outcome` (inserted,
    updated, unchanged or kept), the previous attributes as the struct `before`, and any other source columns.
    """
    extra_columns = [
        name for name in source_df.columns if name != key and name not in attributes
    ]
    before_df = target_df.select(key, struct(*attributes).alias("before"))
    after_df = source_df.select(key, struct(*attributes).alias("after"), *extra_columns)
    before, after = col("before"), col("after")
    outcome = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), KEPT)
        .when(before == after, UNCHANGED)
        .otherwise(UPDATED)
    )
    merged_df = before_df.join(after_df, key, "full").withColumns(
        {"outcome": outcome, "now": coalesce(after, before)}
    )
    return merged_df.select(key, "now.*", "outcome", "before", *extra_columns)


def upsert_rows_only(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert without the change-tracking columns. The target is not shuffled when the source is small."""
    return lookup(target_df, source_df.select(key), key, "anti").unionByName(source_df)


def upsert_dimension(
    target_df: DataFrame, sheet_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert the latest complete sheet row for each key into an existing dimension."""
    return upsert(
        target_df,
        get_latest_complete_rows(sheet_df, dimension),
        dimension.key,
        dimension.attributes,
    )
