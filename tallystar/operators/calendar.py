"""Date key lookups and date dimension maintenance. Keys are opaque: resolve them to dates only by joining."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence

from tallystar.functions.dates import to_calendar_date
from tallystar.operators.lookup import lookup

# Large enough for any yyyymmdd value.
KEY_BLOCK_SIZE = 100_000_000
# Fits every date in the years 1 to 9999. The calendar does not grow with data volume, so it is broadcast
# up to this size regardless of the session's broadcast threshold.
CALENDAR_BROADCAST_BYTES = 64 * 2**20

_calendar_lookup = partial(lookup, broadcast_bytes=CALENDAR_BROADCAST_BYTES)


def resolve_date_key(
    df: DataFrame, calendar_df: DataFrame, date_column: str
) -> DataFrame:
    """Add `date_key` and `calendar_date` to each row; both are null if the date is not in the calendar.

    Duplicate calendar dates resolve to their lowest key to avoid join fan-out.
    """
    keys_df = calendar_df.groupBy("calendar_date").agg(
        F.min("date_key").alias("date_key")
    )
    joined_df = _calendar_lookup(
        df.withColumn("calendar_date", to_calendar_date(date_column)),
        keys_df,
        "calendar_date",
    )
    return joined_df.withColumn(
        "calendar_date", expr("IF(date_key IS NULL, NULL, calendar_date)")
    )


def join_calendar_date(
    facts_df: DataFrame, calendar_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `calendar_date` to each fact. Facts with a null or unmatched key are dropped unless `how` is `left`."""
    return _calendar_lookup(
        facts_df, calendar_df.select("date_key", "calendar_date"), "date_key", how
    )


def select_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Select each row's date as a single `calendar_date` column."""
    return df.select(to_calendar_date(date_column).alias("calendar_date"))


def generate_date_range(dates_df: DataFrame) -> DataFrame:
    """Return one `calendar_date` row per day from the earliest to the latest date in `dates_df`."""
    range_df = dates_df.agg(
        sequence(F.min("calendar_date"), F.max("calendar_date")).alias("days")
    )
    return range_df.select(explode("days").alias("calendar_date"))


def build_missing_calendar_rows(
    calendar_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Build calendar rows for the dates in `dates_df` that are not in the calendar yet.

    Each new key is the date as yyyymmdd, offset into the first key block that contains no existing keys.
    """
    used_blocks = {
        row[0]
        for row in calendar_df.selectExpr(f"date_key DIV {KEY_BLOCK_SIZE}")
        .distinct()
        .collect()
    }
    offset = KEY_BLOCK_SIZE * next(
        block for block in count() if block not in used_blocks
    )
    distinct_dates_df = dates_df.filter("calendar_date IS NOT NULL").distinct()
    yyyymmdd = expr(
        "10000L * year(calendar_date) + 100 * month(calendar_date) + day(calendar_date)"
    )
    missing_df = distinct_dates_df.join(calendar_df, "calendar_date", "anti")
    return missing_df.select((yyyymmdd + offset).alias("date_key"), "calendar_date")
