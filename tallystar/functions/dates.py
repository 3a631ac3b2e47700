"""Date helpers. Source timestamps have no time zone, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, to_date, trunc, year


def to_calendar_date(column: str, pattern: str | None = None) -> Column:
    """Convert a timestamp, date or string column to a date. Strings are parsed as ISO unless `pattern` is given.

    Invalid date strings raise an error in ANSI mode; `parsing.parse_iso_date` returns null instead.
    """
    return to_date(column, pattern) if pattern else col(column).cast("date")


def day_literal(day: date | None) -> Column:
    """Create a date literal, passed as a string to avoid time zone shifts and calendar rebasing."""
    return lit(day.isoformat() if day else None).cast("date")


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's `unix_date`."""
    return (day - date(1970, 1, 1)).days


def month_start(column: str = "calendar_date") -> Column:
    """Truncate a column to the first day of the month, aliased as `month_start`."""
    return trunc(to_calendar_date(column), "month").alias("month_start")


def to_month_index(column: str) -> Column:
    """Return the months since year 0, so subtracting two indices gives the difference in calendar months."""
    return year(column) * 12 + month(column)


def latest(*days: date | None) -> date | None:
    """Return the latest date, ignoring None values."""
    return max(filter(None, days), default=None)
