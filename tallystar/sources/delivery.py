"""Common entry point for load jobs to read sheets in any supported format."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from tallystar.functions.parsing import NULL_MARKERS
from tallystar.model import COLUMN_TYPES, ID_COLUMNS, SHEETS, Sheet
from tallystar.operators.cleaning import require_conformed
from tallystar.sources import bundle
from tallystar.sources.workbooks import WorkbookScan, workbook_files
from tallystar.storage import files

FORMATS = (*bundle.FORMATS, "xlsx")
TYPES_FILE = "_types.json"


@dataclass(frozen=True)
class Delivery:
    """Conformed but uncleaned sheets, with their source location and any rejected workbook files."""

    sheets: Mapping[Sheet, DataFrame]
    refused_files: DataFrame | None = None
    location: str | None = None

    def __post_init__(self) -> None:
        for sheet, df in self.sheets.items():
            require_conformed(df.columns, sheet)


def read_delivery(
    spark: SparkSession,
    source: str | Delivery,
    source_format: str = "parquet",
    sheets: Iterable[Sheet] = SHEETS,
    *,
    date_formats: Sequence[str] = (),
    null_words: Sequence[str] | None = None,
    places: Mapping[str, int] | None = None,
) -> Delivery:
    """Read sheets from a `parquet` or `csv` bundle, or from a folder of `xlsx` workbooks.

    An existing `Delivery` is returned unchanged, so jobs can run on arbitrary DataFrames. Exports are read
    with the price, quantity and ID types they were written with.

    Args:
        date_formats: Spark patterns such as `dd/MM/yyyy` for parsing date strings. ISO dates are always accepted.
        null_words: Cell values treated as null. Defaults to none for CSV, and NA, N/A and NULL for workbooks.
        places: Decimal scale for columns that need more than the default, such as `unit_price` or `quantity`.
    """
    if isinstance(source, Delivery):
        return source
    stored_types = _read_type_metadata(spark, source)
    sheets = [
        _apply_type_metadata(sheet, stored_types).with_places(places or {})
        for sheet in sheets
    ]
    if source_format == "xlsx":
        null_words = NULL_MARKERS if null_words is None else null_words
        scan = WorkbookScan(
            workbook_files(spark, source), sheets, null_words, date_formats
        )
        return Delivery(
            {sheet: scan.stacked_rows(sheet) for sheet in sheets},
            scan.refused_files(),
            source,
        )
    datasets = bundle.read_bundle(
        spark, source, sheets, source_format, null_words or (), date_formats
    )
    return Delivery(datasets, location=source)


def read_sheets(
    spark: SparkSession, source: str | Delivery, sheets: Iterable[Sheet] = SHEETS
) -> dict[Sheet, DataFrame]:
    """Read only the requested sheets from a Parquet bundle or an existing `Delivery`."""
    sheets = list(sheets)
    sheet_dfs = read_delivery(spark, source, sheets=sheets).sheets
    return {sheet: sheet_dfs[sheet] for sheet in sheets}


def read_sheet(spark: SparkSession, source: str | Delivery, sheet: Sheet) -> DataFrame:
    """Read a single sheet from a Parquet bundle or an existing `Delivery`."""
    return read_sheets(spark, source, [sheet])[sheet]


def get_source_location(source: str | Delivery) -> str:
    """Return the source path, from which jobs derive the default warehouse location."""
    if not (location := source.location if isinstance(source, Delivery) else source):
        raise ValueError(
            "these sheets have no location, so the warehouse must be given"
        )
    return location


def write_type_metadata(
    spark: SparkSession, sheets: Mapping[Sheet, DataFrame], folder: str
) -> None:
    """Write a sidecar schema of decimal and string ID columns, since CSV and workbooks do not preserve these types."""
    fields = {
        name: df.schema[name] for sheet, df in sheets.items() for name in sheet.columns
    }
    stored_fields = [
        fields[name]
        for name in fields
        if isinstance(fields[name].dataType, DecimalType)
    ]
    stored_fields += [
        fields[name]
        for name in ID_COLUMNS
        if name in fields and fields[name].dataType == StringType()
    ]
    files.create_text_atomically(
        spark, f"{folder}/{TYPES_FILE}", StructType(stored_fields).json()
    )


def _read_type_metadata(spark: SparkSession, folder: str) -> dict[str, DataType]:
    if not files.exists(spark, path := f"{folder}/{TYPES_FILE}"):
        return {}
    return {
        field.name: field.dataType
        for field in StructType.fromJson(json.loads(files.read_text(spark, path)))
    }


def _apply_type_metadata(sheet: Sheet, stored_types: Mapping[str, DataType]) -> Sheet:
    """Apply stored types to columns that still have their default type, so caller overrides take precedence."""
    default_typed_columns = [
        name for name in stored_types if sheet.types.get(name) == COLUMN_TYPES[name]
    ]
    return sheet.retyped(**{name: stored_types[name] for name in default_typed_columns})
