"""Strict parsing of string cells. Values that are malformed or overflow the target type become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    rint,
    timestamp_add,
    timestamp_diff,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Common spreadsheet placeholders for missing values.
NULL_MARKERS = ("NA", "N/A", "NULL")

NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]"
ISO_DATE_PATTERN = rf"\A{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}:[0-5][0-9])?\z"
ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]+)?)?)?\z"
)

# Epoch for spreadsheet serial dates. The bounds cover years 1 to 9999, in seconds relative to the epoch.
SERIAL_DATE_EPOCH = "1899-12-30"
SECONDS_PER_DAY = 86_400
MIN_SERIAL_SECONDS = -693_593 * SECONDS_PER_DAY
MAX_SERIAL_SECONDS = 2_958_466 * SECONDS_PER_DAY - 1


def nullify_missing(text: Column, null_words: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and exact matches of `null_words` with null."""
    return when(~text.isin("", *null_words), text)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` string, optionally followed by a valid `HH:mm:ss` time, as a date."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a string as `timestamp_ntz` using the first matching Spark datetime pattern."""
    # Parse as UTC so that times in a DST gap of the session time zone are not shifted.
    candidates = (
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        for pattern in date_formats
    )
    micros = unix_micros(coalesce(*candidates, lit(None).cast("timestamp")))
    timestamp = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(year(timestamp).between(1, 9999), timestamp)


def fits_decimal_scale(text: Column, data_type: DataType) -> Column:
    """Check that a numeric string has only zeros beyond the decimal type's scale. Always true for other types."""
    if not isinstance(data_type, DecimalType):
        return lit(True)
    return ~text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*+[1-9]")


def parse_text(
    text: Column, data_type: DataType, date_formats: Sequence[str] = ()
) -> Column:
    """Parse a string column as `data_type`.

    Dates must match `date_formats` or ISO format. Numbers must be ASCII digits with an optional minus sign and
    decimal point. Decimals are rounded half away from zero. Integers may be written as `007` or `7.0`.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (DateType, TimestampNTZType)):
        iso_value = when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast(data_type))
        return (
            coalesce(parse_timestamp(text, date_formats).cast(data_type), iso_value)
            if date_formats
            else iso_value
        )
    if isinstance(data_type, IntegralType):
        return regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_spreadsheet_number(
    raw_value: Column, data_type: DataType, day_offset: Column
) -> Column:
    """Parse the raw value of a numeric spreadsheet cell as `data_type`.

    Dates are serial numbers shifted by `day_offset`. The fractional part is the time, rounded to the nearest second.
    """
    if isinstance(data_type, (DateType, TimestampNTZType)):
        seconds = rint((raw_value.try_cast("double") + day_offset) * SECONDS_PER_DAY)
        timestamp = timestamp_add(
            "SECOND",
            seconds.try_cast("bigint"),
            lit(SERIAL_DATE_EPOCH).cast("timestamp_ntz"),
        )
        return when(
            seconds.between(MIN_SERIAL_SECONDS, MAX_SERIAL_SECONDS),
            timestamp.cast(data_type),
        )
    if isinstance(data_type, IntegralType):
        number = raw_value.try_cast(DecimalType(38, 18))
        return coalesce(
            raw_value.try_cast(data_type),
            when(number % 1 == 0, number.try_cast(data_type)),
        )
    return raw_value.try_cast(data_type)


def to_serial_date(timestamp: Column) -> Column:
    """Convert a timestamp to a spreadsheet serial date with one-second precision."""
    seconds = timestamp_diff(
        "SECOND", lit(SERIAL_DATE_EPOCH).cast("timestamp_ntz"), timestamp
    )
    return (seconds.cast(DecimalType(20, 4)) / SECONDS_PER_DAY).cast(
        DecimalType(18, 10)
    )
