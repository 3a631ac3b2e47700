"""Read and write folders of .xlsx workbooks. Workbooks are not splittable, so parallelism is per file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    datediff,
    expr,
    floor,
    forall,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallystar.frames import create_empty_df, estimate_scan_bytes, union_all
from tallystar.functions import parsing
from tallystar.model import FACTS, SEQ_COLUMN, SHEETS, Sheet
from tallystar.operators.cleaning import EXTRAS_FILLED
from tallystar.operators.lookup import lookup
from tallystar.operators.running import with_running_totals
from tallystar.sources import workbook_tasks, xlsx
from tallystar.sources.workbook_tasks import OK, UNREADABLE
from tallystar.storage import files as storage
from tallystar.storage.scratch import create_scratch_folder, stage

PACKED_FILES_TABLE = "workbook_files"
FILE_SCHEMA = "file_seq bigint, file_name string, file_bytes binary"
FILE_KEY_COLUMNS = ["file_seq", "file_name"]
LAYOUT_COLUMNS = [
    "sheet_name",
    "verdict",
    "missing_headers",
    "extra_headers",
    "data_rows",
    "damage",
    "file_digest",
]
# Decoded records are staged in numbered partitions: this one for layouts, then one per sheet.
LAYOUT_PARTITION = 0

# Well below the xlsx row limit, so each file opens quickly and fits comfortably in a single read task.
ROWS_PER_WORKBOOK = 200_000
# Number of input partitions combined into one bucket when shuffling a month's rows.
PARTITIONS_PER_BUCKET = 2
# Decoding is expensive per byte, so input below this size per core is repartitioned across all cores.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 * 2**20
REPARTITION_BYTES_PER_TASK = 4 * 2**20


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbooks in a folder as `file_seq` (arrival order), `file_name` and `file_bytes`.

    The folder contains either individual .xlsx files or a `workbook_files` Parquet table into which many small
    files have been packed. The path of a single workbook is also accepted.
    """
    for packed_path in (
        f"{folder}/{PACKED_FILES_TABLE}",
        f"{folder}/{PACKED_FILES_TABLE}.parquet",
    ):
        if storage.exists(spark, packed_path):
            return (
                spark.read.schema(FILE_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(packed_path)
            )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return from_binary_files(reader.load(folder))


def from_binary_files(binary_df: DataFrame, first_seq: int = 1) -> DataFrame:
    """Convert `binaryFile` rows to the `workbook_files` schema, numbered by modification time, then path."""
    order_by = ["modificationTime", "path"]
    listing_df = with_running_totals(
        binary_df.selectExpr(*order_by, "1 AS files"), ["files"], order_by
    )
    file_seq_df = stage(
        listing_df.select(
            "path", (col("running_files") + first_seq - 1).alias("file_seq")
        )
    )
    numbered_df = lookup(binary_df, file_seq_df, "path", "inner", probe=file_seq_df)
    return numbered_df.selectExpr(
        "file_seq", "path AS file_name", "content AS file_bytes"
    )


def inspect_sheet_layouts(
    files_df: DataFrame, sheets: Iterable[Sheet] = SHEETS
) -> DataFrame:
    """Return one row per file and sheet with its validation status, missing and extra headers, and data row count."""
    return _decode(files_df, sheets, with_rows=False).select(
        *FILE_KEY_COLUMNS, *LAYOUT_COLUMNS
    )


class WorkbookScan:
    """Selected sheets from a set of workbooks, decoded once and staged as typed rows.

    A file is accepted only if it is readable and each of `sheets` has its required headers in row 1. Empty,
    error and unparseable cells become null, as do cells that exactly match one of `null_words`. Date strings
    are parsed with `date_formats`, falling back to ISO.
    """

    def __init__(
        self,
        files_df: DataFrame,
        sheets: Iterable[Sheet] = SHEETS,
        null_words: Sequence[str] = parsing.NULL_MARKERS,
        date_formats: Sequence[str] = (),
    ):
        self._spark = files_df.sparkSession
        self._sheets = list(sheets)
        self._folder = f"{create_scratch_folder(self._spark, 'workbooks')}/records"
        sheet_no = array_position(
            lit([sheet.name for sheet in self._sheets]), col("sheet_name")
        )
        extras_filled = forall(
            "extra_cells", lambda cell: _parse_cell_text(cell, null_words).isNotNull()
        )
        types = {
            name: sheet.types[name] for sheet in self._sheets for name in sheet.columns
        }
        cells_df = _decode(files_df, self._sheets, with_rows=True).withColumns(
            _map_cells_to_columns(self._sheets)
        )
        records_df = cells_df.select(
            when(col("verdict").isNull(), sheet_no)
            .otherwise(LAYOUT_PARTITION)
            .alias("part"),
            *FILE_KEY_COLUMNS,
            *LAYOUT_COLUMNS,
            "row_no",
            *(
                _parse_cell_value(col(name), dtype, null_words, date_formats).alias(
                    name
                )
                for name, dtype in types.items()
            ),
            when(extras_filled, True).alias(EXTRAS_FILLED),
        )
        records_df.write.partitionBy("part").parquet(self._folder)
        self._schema = records_df.drop("part").schema

    def numbered_rows(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's rows with their source file and their `row_no` within that file."""
        return self._part(
            self._sheets.index(sheet) + 1,
            [*FILE_KEY_COLUMNS, "row_no", *sheet.columns, EXTRAS_FILLED],
        )

    def stacked_rows(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's rows from all files, with a `source_seq` column that orders them by file, then row."""
        source_seq = struct(*FILE_KEY_COLUMNS, "row_no").alias(SEQ_COLUMN)
        return self.numbered_rows(sheet).select(
            source_seq, *sheet.columns, EXTRAS_FILLED
        )

    def layouts(self) -> DataFrame:
        """Return the same result as `inspect_sheet_layouts` without decoding the files again."""
        return self._part(LAYOUT_PARTITION, [*FILE_KEY_COLUMNS, *LAYOUT_COLUMNS])

    def refused_files(self) -> DataFrame:
        """Return each file rejected as unreadable or for an invalid layout, with the `reason`."""
        layout_detail = concat_ws(" ", "sheet_name", "missing_headers")
        detail = when(col("verdict") == UNREADABLE, col("damage")).otherwise(
            layout_detail
        )
        reasons = sort_array(collect_set(concat_ws(": ", "verdict", detail)))
        invalid_df = self.layouts().filter(col("verdict") != OK)
        return invalid_df.groupBy(*FILE_KEY_COLUMNS).agg(
            concat_ws("; ", reasons).alias("reason")
        )

    def _part(self, partition_no: int, columns: Sequence[str]) -> DataFrame:
        path = f"{self._folder}/part={partition_no}"
        schema = StructType([self._schema[name] for name in columns])
        if not storage.exists(self._spark, path):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(path)


def _decode(files_df: DataFrame, sheets: Iterable[Sheet], with_rows: bool) -> DataFrame:
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_scan_bytes(files_df)
    if input_bytes < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE:
        files_df = files_df.repartition(
            max(cores, input_bytes // REPARTITION_BYTES_PER_TASK), *FILE_KEY_COLUMNS
        )
    required_headers = {sheet.name: list(sheet.headers.values()) for sheet in sheets}
    decode = partial(
        workbook_tasks.decode_files, required=required_headers, with_rows=with_rows
    )
    return files_df.mapInArrow(decode, from_arrow_schema(workbook_tasks.RECORD_SCHEMA))


def _parse_cell_text(cell: Column, null_words: Sequence[str]) -> Column:
    return when(
        ~cell.startswith(xlsx.ERROR),
        parsing.nullify_missing(substr(cell, lit(2)), null_words),
    )


def _parse_cell_value(
    cell: Column,
    data_type: DataType,
    null_words: Sequence[str],
    date_formats: Sequence[str],
) -> Column:
    parsed_text = parsing.parse_text(
        _parse_cell_text(cell, null_words), data_type, date_formats
    )
    if data_type == StringType():
        return parsed_text
    parsed_number = parsing.parse_spreadsheet_number(
        substr(cell, lit(2)), data_type, col("day_offset")
    )
    return when(cell.startswith(xlsx.NUMBER), parsed_number).otherwise(parsed_text)


def _map_cells_to_columns(sheets: Iterable[Sheet]) -> dict[str, Column]:
    """Map each column name to an expression that selects its cell, or null for sheets without that column."""
    cells_by_column = defaultdict(list)
    for sheet in sheets:
        in_sheet = col("sheet_name") == sheet.name
        for index, name in enumerate(sheet.columns):
            cells_by_column[name].append(when(in_sheet, expr(f"cells[{index}]")))
    return {name: coalesce(*cells) for name, cells in cells_by_column.items()}


def write_workbooks(
    sheets: Mapping[Sheet, DataFrame], folder: str, max_rows: int = ROWS_PER_WORKBOOK
) -> None:
    """Write the sheets to workbooks, with fact rows partitioned by month. Every workbook contains all sheets.

    Rows without a month, such as dimension rows, go to separate workbooks. A workbook holds at most
    `max_rows` rows, so a large month is split into multiple files, written by multiple tasks.
    """
    if not 0 < max_rows < xlsx.MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet holds from 1 to {xlsx.MAX_SHEET_ROWS - 1} rows below its headers"
        )
    layouts = {
        sheet.name: {
            header: _get_cell_kind(df.schema[name].dataType)
            for name, header in sheet.headers.items()
        }
        for sheet, df in sheets.items()
    }
    cells_df = union_all(
        _serialize_cells(sheet, df, layouts[sheet.name]) for sheet, df in sheets.items()
    )
    # Salt with `lane` to spread a large month across tasks, even if its rows compress to almost nothing.
    rebalanced_df = cells_df.hint("rebalance", "shard", "lane").drop("lane")
    # Sort by every column so that a retried task splits its rows into the same files.
    sorted_df = rebalanced_df.sortWithinPartitions(*rebalanced_df.columns)

    write = partial(
        workbook_tasks.write_files, folder=folder, layouts=layouts, max_rows=max_rows
    )
    file_count = sorted_df.mapInArrow(write, "file_name string").count()
    storage.create_text_atomically(
        cells_df.sparkSession, f"{folder}/_SUCCESS", f"{file_count} workbooks\n"
    )


def _get_cell_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return xlsx.NUMBER
    return {DateType(): xlsx.DAY, TimestampNTZType(): xlsx.MOMENT}.get(
        data_type, xlsx.TEXT
    )


def _serialize_cells(
    sheet: Sheet, df: DataFrame, layout: Mapping[str, str]
) -> DataFrame:
    def serialize_column(name: str, cell_kind: str) -> Column:
        if cell_kind == xlsx.DAY:
            return datediff(name, lit(parsing.SERIAL_DATE_EPOCH)).cast("string")
        return (
            parsing.to_serial_date(col(name)) if cell_kind == xlsx.MOMENT else col(name)
        ).cast("string")

    date_columns = [fact.date_column for fact in FACTS if fact.sheet == sheet]
    months = (
        substring_index(col(date_column).cast("string"), "-", 2)
        for date_column in date_columns
    )
    cells = [
        serialize_column(name, layout[header]) for name, header in sheet.headers.items()
    ]
    return df.select(
        floor(spark_partition_id() / PARTITIONS_PER_BUCKET).alias("lane"),
        coalesce(*months, lit(sheet.name)).alias("shard"),
        lit(sheet.name).alias("sheet_name"),
        *(cell.alias(f"cell_{index}") for index, cell in enumerate(cells)),
    )
