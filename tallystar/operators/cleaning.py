"""Conform source sheets to the warehouse schema and check rows for completeness."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StructField,
)

from tallystar.frames import quoted
from tallystar.model import SEQ_COLUMN, Sheet

# Replaces the extra columns that are not loaded: true if all are populated, else null, making the row incomplete.
EXTRAS_FILLED = "extras_filled"
# Relative tolerance for floating-point representation error in single and double precision.
FLOAT_NOISE, DOUBLE_NOISE = 1e-7, 1e-14


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns."""


def require_columns(columns: Iterable[str], sheet: Sheet, location: str = "") -> None:
    """Raise an error listing required columns found under neither their source header nor their warehouse name."""
    columns = set(columns)
    missing = [
        f"{header} ({name})"
        for name, header in sheet.headers.items()
        if not {name, header} & columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{location or sheet.name} lacks required columns: {', '.join(missing)}"
        )


def require_conformed(columns: Iterable[str], sheet: Sheet, location: str = "") -> None:
    """Raise unless `source_seq` and every required column are present under their warehouse names."""
    columns = set(columns)
    if missing := [name for name in sheet.schema.names if name not in columns]:
        raise MissingColumnsError(
            f"{location or sheet.name} lacks required columns: {', '.join(missing)}"
        )


def require_source_seq(df: DataFrame, sheet: Sheet) -> None:
    """Raise unless the source supplies an integer `source_seq`, for jobs where file and row order is not enough."""
    if not isinstance(df.schema[SEQ_COLUMN].dataType, IntegralType):
        raise MissingColumnsError(f"{sheet.name} lacks required columns: {SEQ_COLUMN}")


def conform_to_schema(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Rename source headers to warehouse names and cast to the sheet's declared types.

    Extra columns are kept at the end, because a missing value in one of them also makes a row incomplete.
    """
    source_fields = {field.name: field for field in df.schema}
    require_columns(source_fields, sheet)
    select_exprs = (
        [source_fields.pop(SEQ_COLUMN).name] if SEQ_COLUMN in source_fields else []
    )
    for name, header in sheet.headers.items():
        field = source_fields.pop(name if name in source_fields else header)
        select_exprs.append(f"{lossless_cast_sql(field, sheet.types[name])} AS {name}")
    return df.selectExpr(*select_exprs, *map(quoted, source_fields))


def to_source_headers(
    df: DataFrame, sheet: Sheet, extra: Iterable[str] = ()
) -> DataFrame:
    """Select the sheet's columns in order, aliased to their source headers, followed by any `extra` columns."""
    return df.selectExpr(
        *(f"{name} AS {quoted(header)}" for name, header in sheet.headers.items()),
        *extra,
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for rows with no missing values. NaN counts as missing; empty strings and 'NA' do not."""
    return expr(
        " AND ".join(f"{_nan_to_null_sql(field)} IS NOT NULL" for field in df.schema)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with missing values. Unlike `na.drop`, this filter is pushed down to the scan."""
    return df.filter(is_complete(df))


def collapse_extra_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Replace any extra columns with `extras_filled`, so that files with different extra columns can be unioned."""
    extras_df = df.drop(*sheet.columns)
    return df.select(
        SEQ_COLUMN,
        *sheet.columns,
        when(is_complete(extras_df), True).alias(EXTRAS_FILLED),
    )


def list_null_columns(df: DataFrame) -> Column:
    """Return the comma-separated names of each row's null or NaN columns, in schema order."""
    null_column_names = (
        when(expr(f"{_nan_to_null_sql(field)} IS NULL"), field.name)
        for field in df.schema
    )
    return concat_ws(",", *null_column_names)


def lossless_cast_sql(field: StructField, target_type: DataType) -> str:
    """Build a SQL cast that raises instead of truncating to an integer or rounding to a smaller decimal scale."""
    value = _nan_to_null_sql(field)
    source_type = field.dataType
    type_sql = target_type.simpleString()
    source_scale = (
        source_type.scale
        if isinstance(source_type, DecimalType)
        else 0 if isinstance(source_type, IntegralType) else math.inf
    )
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = f"IF({value} % 1 <> 0, raise_error({value} || ' is not a whole number'), {value})"
    elif isinstance(target_type, DecimalType) and source_scale > target_type.scale:
        is_lossy = f"{value} <> CAST({value} AS {type_sql})"
        if not isinstance(source_type, DecimalType):
            tolerance = (
                FLOAT_NOISE if isinstance(source_type, FloatType) else DOUBLE_NOISE
            )
            is_lossy = f"abs(CAST({value} AS {type_sql}) - double({value})) > {tolerance} * abs(double({value}))"
        error_message = f"{value} || ' has more than {target_type.scale} decimal places; declare the places of its column'"
        value = f"IF({is_lossy}, raise_error({error_message}), {value})"
    return f"CAST({value} AS {type_sql})"


def _nan_to_null_sql(field: StructField) -> str:
    is_floating = isinstance(field.dataType, (FloatType, DoubleType))
    return f"nanvl({quoted(field.name)}, NULL)" if is_floating else quoted(field.name)
