"""Full load from manually maintained CSV sheets that quarantines unparseable rows instead of failing the run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, struct, trim, when
from pyspark.sql.types import StringType

from tallystar.frames import quoted
from tallystar.functions import parsing
from tallystar.model import (
    FACT_SALES,
    SEQ_COLUMN,
    SHEETS,
    STAR_TABLES,
    Sheet,
    StarTable,
)
from tallystar.plans.audit import TableAudit, require_loadable_rows
from tallystar.plans.intake import get_quarantine_table
from tallystar.plans.loads import Load
from tallystar.sources.bundle import read_bundle
from tallystar.sources.delivery import Delivery
from tallystar.storage.scratch import stage
from tallystar.storage.store import Store, open_store

INVALID, ORIGINAL = "invalid_columns", "_original"


def full_load_from_csv(
    spark: SparkSession,
    source: str,
    warehouse: str | Store,
    *,
    date_formats: Sequence[str] = (),
    null_words: Sequence[str] = parsing.NULL_MARKERS,
    places: Mapping[str, int] | None = None,
    text_ids: bool = False,
    one_line_rows: bool = False,
    extend_calendar: bool = False,
    period: str | None = None,
    allow_empty: bool = False,
) -> dict[StarTable, TableAudit]:
    """Overwrite the dimension and fact tables with the complete, valid rows of the CSV sheets.

    Values are never rounded: a number that exceeds its column's decimal scale (`places`) is invalid. Rows with an
    invalid cell are written unmodified to `quarantined_<table>`, with their `invalid_columns`. The files are
    parsed once. See `read_delivery` and `full_load` for the options; `one_line_rows` selects the `csv-lines` format.
    """
    with open_store(spark, warehouse).run("full_load_from_csv") as run:
        raw_dfs = read_bundle(
            spark,
            source,
            map(Sheet.as_text, SHEETS),
            "csv-lines" if one_line_rows else "csv",
        )

        def parse_and_quarantine(sheet: Sheet) -> DataFrame:
            configured_sheet = sheet.with_text_ids(text_ids).with_places(places or {})
            parsed_df = stage(
                parse_text_cells(
                    raw_dfs[sheet], configured_sheet, date_formats, null_words
                )
            )
            run.replace(
                get_quarantine_table(sheet),
                parsed_df.filter(col(INVALID) != "").select(f"{ORIGINAL}.*", INVALID),
            )
            return parsed_df.drop(INVALID, ORIGINAL)

        delivery = Delivery(
            dict(
                zip(
                    SHEETS,
                    run.perform(
                        *(partial(parse_and_quarantine, sheet) for sheet in SHEETS)
                    ),
                )
            )
        )
        audits = Load(run, delivery, STAR_TABLES, replacing=True, period=period).apply(
            extend_calendar
        )
        for table, audit in audits.items():
            run.log.note(f"read {table.sheet.name}", row_count=audit.rows_read)
            run.log.note(f"drop from {table.sheet.name}", row_count=audit.rows_dropped)
        if not allow_empty:
            require_loadable_rows(
                delivery,
                {table: audit.rows_inserted for table, audit in audits.items()},
            )
        return audits


def parse_text_cells(
    raw_df: DataFrame,
    sheet: Sheet,
    date_formats: Sequence[str],
    null_words: Sequence[str],
) -> DataFrame:
    """Parse a conformed text sheet into the sheet's schema, setting missing and invalid cells to null.

    Dates and numbers are trimmed before parsing; strings are not. `invalid_columns` lists each row's invalid
    cells. Invalid rows keep all their raw values, keyed by source header, in the `_original` struct.
    """
    cells = {
        name: parsing.nullify_missing(col(quoted(name)), null_words)
        for name in raw_df.drop(SEQ_COLUMN).columns
    }
    # Extra columns that differ between files have already been merged into a single non-string column.
    cells |= {
        name: col(quoted(name))
        for name, dtype in raw_df.drop(SEQ_COLUMN).dtypes
        if dtype != "string"
    }

    def parse_column(name: str) -> Column:
        cell = trim(cells[name])
        dtype = sheet.types[name]
        if name == FACT_SALES.date_column:
            return coalesce(
                parsing.parse_timestamp(cell, date_formats),
                parsing.parse_iso_date(cell).cast(dtype),
            )
        return when(
            parsing.fits_decimal_scale(cell, dtype),
            parsing.parse_text(cell, dtype, date_formats),
        )

    columns_to_parse = [
        name for name in sheet.columns if sheet.types[name] != StringType()
    ]
    raw_struct = struct(
        *(
            col(quoted(name)).alias(sheet.headers.get(name, name))
            for name in raw_df.columns
        )
    )
    parsed_columns = (
        parse_column(name).alias(name) if name in columns_to_parse else cell.alias(name)
        for name, cell in cells.items()
    )
    parsed_df = raw_df.select(SEQ_COLUMN, *parsed_columns, raw_struct.alias(ORIGINAL))

    def header_if_invalid(name: str) -> Column:
        raw_value = parsing.nullify_missing(
            col(ORIGINAL)[sheet.headers[name]], null_words
        )
        return when(isnull(name) & raw_value.isNotNull(), sheet.headers[name])

    validated_df = parsed_df.withColumn(
        INVALID, concat_ws(",", *map(header_if_invalid, columns_to_parse))
    )
    return validated_df.withColumn(ORIGINAL, when(col(INVALID) != "", col(ORIGINAL)))
