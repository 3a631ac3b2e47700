"""Read and write bundles: locations with one Parquet or CSV dataset per sheet.

A dataset is a file or a folder named after its sheet (`Transacciones`) or its table (`raw_sales`).
Its columns may use source headers or warehouse column names, in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallystar.frames import count_input_files, create_empty_df, quoted, union_all
from tallystar.functions.parsing import parse_timestamp, nullify_missing
from tallystar.model import SEQ_COLUMN, SHEETS, Sheet
from tallystar.operators.cleaning import (
    MissingColumnsError,
    conform_to_schema,
    collapse_extra_columns,
    require_columns,
    to_source_headers,
)
from tallystar.session import map_in_parallel
from tallystar.sources.layouts import FileLayouts
from tallystar.sources.task_files import csv_header, parquet_columns
from tallystar.storage.snapshot import MissingTableError, Snapshot
from tallystar.storage.store import Store, read_store

# `csv-lines` is CSV without multiline values, which lets Spark split a large file across tasks.
FORMATS = ("parquet", "csv", "csv-lines")

# RFC 4180 quoting, which preserves whitespace, quotes, backslashes and line breaks.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**CSV_DIALECT, "mode": "FAILFAST"}
# Multiline CSV files are not splittable, so cap the number of records per file.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "quoteAll": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 1_000_000,
}
DATE_TYPES = (DateType, TimestampNTZType)


def read_bundle(
    spark: SparkSession,
    location: str | Store,
    sheets: Iterable[Sheet] = SHEETS,
    file_format: str = "parquet",
    null_words: Sequence[str] = (),
    date_formats: Sequence[str] = (),
) -> dict[Sheet, DataFrame]:
    """Read each sheet, uncleaned, with warehouse column names and declared types. Raises if any file lacks a column.

    A dataset without `source_seq` is ordered by file name, then row position. In CSV, empty values and
    any of `null_words` are read as null. Date strings are parsed with `date_formats`, falling back to ISO.
    """
    _check_format(file_format, FORMATS)
    snapshot = read_store(spark, location)
    read_csv = partial(
        _read_csv,
        null_words=null_words,
        text_dates=bool(date_formats),
        line_breaks=file_format == "csv",
    )
    read_layouts = _read_parquet if file_format == "parquet" else read_csv

    def read_dataset(sheet: Sheet) -> DataFrame:
        raw_dfs = read_layouts(spark, _find_dataset_paths(snapshot, sheet), sheet)
        conformed_dfs = [
            conform_to_schema(_with_iso_dates(df, sheet, date_formats), sheet)
            for df in raw_dfs
        ]
        if len(conformed_dfs) > 1:
            return union_all(collapse_extra_columns(df, sheet) for df in conformed_dfs)
        return (
            conformed_dfs[0] if conformed_dfs else create_empty_df(spark, sheet.schema)
        )

    return map_in_parallel(spark, sheets, read_dataset)


def write_bundle(
    spark: SparkSession,
    sheets: Mapping[Sheet, DataFrame],
    folder: str,
    file_format: str = "parquet",
) -> None:
    """Write each sheet to a new folder, using its source headers as column names, followed by any extra columns."""
    _check_format(file_format, ("parquet", "csv"))
    options = CSV_WRITE_OPTIONS if file_format == "csv" else {}

    def write_dataset(sheet: Sheet) -> None:
        extra_columns = [
            quoted(name) for name in sheets[sheet].columns if name not in sheet.columns
        ]
        output_df = to_source_headers(sheets[sheet], sheet, extra=extra_columns)
        output_df.write.format(file_format).options(**options).save(
            f"{folder}/{sheet.name}"
        )

    map_in_parallel(spark, sheets, write_dataset)


def _check_format(file_format: str, supported_formats: Sequence[str]) -> None:
    if file_format not in supported_formats:
        raise ValueError(
            f"the format must be one of {', '.join(supported_formats)}, not {file_format!r}"
        )


def _find_dataset_paths(snapshot: Snapshot, sheet: Sheet) -> list[str]:
    for name in (sheet.table, sheet.name, f"{sheet.table}.csv", f"{sheet.name}.csv"):
        if name in snapshot.tables:
            return [segment.path for segment in snapshot.tables[name].pieces]
    raise MissingTableError(
        f"{snapshot.location} has neither {sheet.name} nor {sheet.table}"
    )


def _get_declared_types(sheet: Sheet) -> dict[str, DataType]:
    types_by_header = {
        header: sheet.types[name] for name, header in sheet.headers.items()
    }
    return {**types_by_header, **{field.name: field.dataType for field in sheet.schema}}


def _with_source_seq(df: DataFrame, row_index: Column) -> DataFrame:
    if SEQ_COLUMN in df.columns:
        return df
    source_position = struct(
        "_metadata.file_path", "_metadata.file_block_start", row_index.alias("place")
    )
    return df.withColumn(SEQ_COLUMN, source_position)


def _with_iso_dates(
    df: DataFrame, sheet: Sheet, date_formats: Sequence[str]
) -> DataFrame:
    if not date_formats:
        return df
    declared_types = _get_declared_types(sheet)
    date_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and isinstance(declared_types.get(name), DATE_TYPES)
    ]
    iso_dates = {
        name: parse_timestamp(trim(name), date_formats).cast("string")
        for name in date_columns
    }
    return df.withColumns(
        {name: coalesce(iso_dates[name], name) for name in date_columns}
    )


def _require_columns_in_all_files(
    layouts: FileLayouts, sheet: Sheet, partition_columns: Iterable[str] = ()
) -> None:
    has_seq_column = any(SEQ_COLUMN in layout for layout in layouts.examples)
    for layout, file in layouts.examples.items():
        require_columns([*layout, *partition_columns], sheet, file)
        if has_seq_column and SEQ_COLUMN not in layout:
            raise MissingColumnsError(
                f"{file} lacks {SEQ_COLUMN}, by which the other files order their rows"
            )


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], sheet: Sheet
) -> list[DataFrame]:
    """Return one DataFrame per file layout. Spark infers the schema from one file, so the rest are checked too."""
    declared_types = _get_declared_types(sheet)

    def read_files(
        files: Sequence[str], file_schema: StructType, **options: str | None
    ) -> DataFrame:
        schema = StructType(
            [
                _resolve_parquet_field(field, declared_types.get(field.name))
                for field in file_schema
            ]
        )
        return _with_source_seq(
            spark.read.schema(schema).options(**options).parquet(*files),
            col("_metadata.row_index"),
        )

    inferred_df = spark.read.parquet(*paths)
    if count_input_files(inferred_df) > 1:
        layouts = FileLayouts(spark, paths, parquet_columns)
        _require_columns_in_all_files(
            layouts, sheet, set(inferred_df.columns).difference(*layouts.examples)
        )
        if len(layouts.examples) > 1:
            read_options = {"basePath": paths[0]} if len(paths) == 1 else {}
            file_groups = layouts.paths().values()
            return [
                read_files(
                    files,
                    spark.read.options(**read_options).parquet(*files).schema,
                    **read_options,
                )
                for files in file_groups
            ]
    else:
        require_columns(inferred_df.columns, sheet, *inferred_df.inputFiles())
    return [read_files(paths, inferred_df.schema)]


def _resolve_parquet_field(
    file_field: StructField, declared_type: DataType | None
) -> StructField:
    """Use the declared type if the reader can produce it directly; otherwise keep the file's type to cast later."""
    can_widen = (
        isinstance(file_field.dataType, IntegralType) and declared_type == LongType()
    )
    return (
        StructField(file_field.name, declared_type)
        if can_widen or file_field.dataType == declared_type
        else file_field
    )


def _read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    sheet: Sheet,
    null_words: Sequence[str],
    text_dates: bool,
    line_breaks: bool,
) -> list[DataFrame]:
    """Return one DataFrame per file layout. Spark binds CSV columns by position, so each needs its own schema."""
    layouts = FileLayouts(spark, paths, csv_header)
    declared_types = _get_declared_types(sheet)
    dfs = []
    _require_columns_in_all_files(layouts, sheet)

    def get_read_type(name: str) -> DataType:
        """Use a string type where a later cast must do the parsing: the CSV reader would parse "12,50" as 1250."""
        data_type = declared_types.get(name, StringType())
        needs_cast = (
            null_words
            or isinstance(data_type, DecimalType)
            or text_dates
            and isinstance(data_type, DATE_TYPES)
        )
        return StringType() if needs_cast else data_type

    for header, files in layouts.paths().items():
        column_names = [
            name if name and name not in header[:index] else f"_c{index}"
            for index, name in enumerate(header)
        ]
        schema = StructType(
            [
                StructField(
                    name, LongType() if name == SEQ_COLUMN else get_read_type(name)
                )
                for name in column_names
            ]
        )
        reader = spark.read.schema(schema).options(
            **CSV_READ_OPTIONS, multiLine=line_breaks
        )
        df = _with_source_seq(reader.csv(files), monotonically_increasing_id())
        if null_words:
            data_columns = (name for name in column_names if name != SEQ_COLUMN)
            df = df.withColumns(
                {
                    name: nullify_missing(col(quoted(name)), null_words)
                    for name in data_columns
                }
            )
        dfs.append(df)
    return dfs
