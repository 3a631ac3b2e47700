"""High-water marks for incremental loads: find a fact table's latest loaded date and select newer source rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_date

from tallystar.frames import union_all
from tallystar.functions.dates import day_literal, to_epoch_day, to_calendar_date
from tallystar.model import DIM_DATE, Fact
from tallystar.operators.calendar import join_calendar_date
from tallystar.storage.snapshot import Snapshot


def get_high_water_mark(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return a single row whose `mark` is the latest fact date, or null if there is none."""
    return join_calendar_date(facts_df.select("date_key"), calendar_df).agg(
        F.max("calendar_date").alias("mark")
    )


def read_mark(stored: Snapshot, fact: Fact) -> date | None:
    """Return a stored fact table's watermark as a Python date, so that filters on it can be pushed down.

    Unpartitioned writes record their last date in metadata, which avoids a scan. Otherwise the watermark is
    computed from the latest partition.
    """
    latest_piece = max(
        stored.pieces(fact), key=lambda piece: piece.last_day, default=None
    )
    if latest_piece is None or latest_piece.first_day > latest_piece.last_day:
        return None
    if not (latest_piece.foreign or latest_piece.is_period):
        return latest_piece.last_day
    return (
        get_high_water_mark(stored.read_newest(fact), stored.read(DIM_DATE))
        .first()
        .mark
    )


def is_after_watermark(date_column: str, watermark: date | None) -> Column:
    """Return a predicate for dates strictly after the watermark, or for any non-null date if there is none."""
    return (
        to_calendar_date(date_column) > day_literal(watermark)
        if watermark
        else col(date_column).isNotNull()
    )


def filter_after_watermark(
    df: DataFrame, date_column: str, watermark: date | None
) -> DataFrame:
    """Return rows dated after the watermark, or all rows on an initial load with no watermark."""
    return df.filter(is_after_watermark(date_column, watermark)) if watermark else df


def count_rows_by_watermark(
    df: DataFrame, date_column: str, watermark: date | None
) -> DataFrame:
    """Count `rows_read`, `rows_skipped` (up to the watermark) and `rows_waiting` (after it), scanning only dates."""
    return df.agg(
        F.count(lit(1)).alias("rows_read"),
        count_if(to_calendar_date(date_column) <= day_literal(watermark)).alias(
            "rows_skipped"
        ),
        count_if(is_after_watermark(date_column, watermark)).alias("rows_waiting"),
    )


def count_by_day(
    dfs: Sequence[DataFrame], date_column: str
) -> list[Counter[int | None]]:
    """Count each DataFrame's rows by epoch day in one job. The result size scales with distinct dates, not rows."""
    day = unix_date(to_calendar_date(date_column)).alias("day")
    days_df = union_all(
        df.select(lit(index).alias("frame"), day) for index, df in enumerate(dfs)
    )
    counts: list[Counter[int | None]] = [Counter() for _ in dfs]
    for index, epoch_day, row_count in (
        days_df.groupBy("frame", "day").count().collect()
    ):
        counts[index][epoch_day] = row_count
    return counts


def filter_counts_through_day(
    counts: Counter[int | None], last_day: date
) -> Counter[int]:
    """Return the daily counts dated on or before `last_day`."""
    max_day = to_epoch_day(last_day)
    return Counter(
        {
            day: count
            for day, count in counts.items()
            if day is not None and day <= max_day
        }
    )
