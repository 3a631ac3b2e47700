"""Full and incremental loads of a Parquet warehouse.

Both drop incomplete rows, look up each sale's cost in the product sheet and preserve existing date keys.
Each commits all of its tables atomically, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, date_from_unix_date, expr, lit, to_json
from pyspark.sql.types import StructType

from tallystar.frames import create_local_df, quoted, union_with_label
from tallystar.functions.dates import latest
from tallystar.model import (
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    SEQ_COLUMN,
    STAR_TABLES,
    Dimension,
    Fact,
    Sheet,
    StarTable,
    Table,
    get_required_sheets,
)
from tallystar.operators.calendar import build_missing_calendar_rows, resolve_date_key
from tallystar.operators.keys import find_duplicate_keys
from tallystar.operators.marks import (
    filter_after_watermark,
    count_by_day,
    is_after_watermark,
    read_mark,
    filter_counts_through_day,
)
from tallystar.operators.measures import select_loadable_rows
from tallystar.operators.upsert import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    upsert_dimension,
    get_latest_complete_rows,
)
from tallystar.plans.audit import (
    TableAudit,
    append_audit_records,
    require_loadable_rows,
)
from tallystar.sources.delivery import Delivery, read_delivery
from tallystar.storage.run import Run
from tallystar.storage.snapshot import MissingTableError, Snapshot
from tallystar.storage.store import Store, open_store

DUPLICATE_IDS = Table("repeated_ids")
REJECTED_FILES = Table("refused_files")


def get_future_dated_table(fact: Fact) -> Table:
    """Return the quarantine table for a fact's future-dated source rows."""
    return Table(f"held_{fact.sheet.table}")


def full_load(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    *,
    source_format: str = "parquet",
    tables: Sequence[StarTable] = STAR_TABLES,
    extend_calendar: bool = False,
    period: str | None = None,
    allow_empty: bool = False,
) -> dict[StarTable, TableAudit]:
    """Overwrite the dimension and fact tables with the cleaned source sheets.

    Duplicate customer and product ids are recorded in the `repeated_ids` table, and rejected workbooks
    in `refused_files`.

    Args:
        source_format: `parquet`, `csv`, `csv-lines` or `xlsx`.
        tables: the tables to load; all others are left unchanged.
        extend_calendar: add missing fact dates to the calendar. Otherwise those facts get a null date key.
        period: partition the facts by `month`, `quarter` or `year` from now on. This costs one shuffle and
            enables partition pruning in repairs and reports.
        allow_empty: commit the tables even if one or all of the sheets have no loadable rows.
    """
    with open_store(spark, warehouse).run("full_load") as run:
        delivery = _read_delivery(run, source, source_format, tables)
        audits = Load(run, delivery, tables, replacing=True, period=period).apply(
            extend_calendar
        )
        if not allow_empty:
            require_loadable_rows(
                delivery,
                {table: audit.rows_inserted for table, audit in audits.items()},
            )
        return audits


def incremental_load(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    *,
    source_format: str = "parquet",
    tables: Sequence[StarTable] = STAR_TABLES,
    extend_calendar: bool = False,
    period: str | None = None,
    run_date: date | None = None,
) -> dict[StarTable, TableAudit]:
    """Upsert the dimensions and append the rows dated after each fact's watermark (its latest stored date).

    Existing facts are never rewritten. A missing or empty fact table has no watermark, so all valid rows
    are loaded. See `full_load` for the shared arguments.

    Args:
        run_date: quarantine facts dated after this date in `held_raw_sales` and `held_raw_expenses`.
            Without it, a single mistyped year advances the watermark and blocks all later loads.
    """
    with open_store(spark, warehouse).run("incremental_load") as run:
        facts = [fact for fact in FACTS if fact in tables]
        delivery, *watermarks = run.perform(
            partial(_read_delivery, run, source, source_format, tables),
            *(partial(logged_mark, run, fact) for fact in facts),
        )
        load = Load(
            run,
            delivery,
            tables,
            marks=dict(zip(facts, watermarks)),
            period=period,
            run_date=run_date,
        )
        return load.apply(extend_calendar)


def clear_warehouse(spark: SparkSession, warehouse: str | Store) -> None:
    """Truncate both fact tables and both dimension tables, leaving the calendar intact."""
    with open_store(spark, warehouse).run("clear_warehouse") as run:
        for table in reversed(STAR_TABLES):
            run.clear(table)


def logged_mark(run: Run, fact: Fact) -> date | None:
    """Read a fact's watermark from the run's starting snapshot and log it."""
    watermark = read_mark(run.before, fact)
    run.log.note(f"read mark of {fact.name}", mark=watermark)
    return watermark


def read_calendar(snapshot: Snapshot) -> DataFrame:
    """Read the calendar or raise. Without it, facts would get no date key and be reloaded on every run."""
    if DIM_DATE.name not in snapshot.tables:
        raise MissingTableError(
            f"{snapshot.location} has no calendar; build one or let the load extend it"
        )
    return snapshot.read(DIM_DATE)


def report_repeated_ids(
    run: Run, sheets: Mapping[Sheet, DataFrame], dimensions: Iterable[Dimension]
) -> None:
    """Write the duplicate ids in the dimensions' source sheets to the `repeated_ids` table."""
    duplicates = {
        table.sheet.table: find_duplicate_keys(sheets[table.sheet], table.key)
        for table in dimensions
    }
    with_string_keys = {
        name: df.withColumn("key_value", expr("string(key_value)"))
        for name, df in duplicates.items()
    }
    run.replace(DUPLICATE_IDS, union_with_label(with_string_keys, "table_name"))


def normalize_source_position(df: DataFrame) -> DataFrame:
    """Move a (file, row number) `source_seq` struct to `source_place` as JSON, so one table fits every format."""
    if not isinstance(df.schema[SEQ_COLUMN].dataType, StructType):
        return df
    return df.withColumns(
        {SEQ_COLUMN: lit(None).cast("bigint"), "source_place": to_json(SEQ_COLUMN)}
    )


def _read_delivery(
    run: Run, source: str | Delivery, source_format: str, tables: Sequence[StarTable]
) -> Delivery:
    delivery = read_delivery(
        run.spark, source, source_format, get_required_sheets(tables)
    )
    run.log.note("read sheets")
    return delivery


@dataclass(frozen=True)
class _FactIncrement:
    """A fact sheet's loadable rows after the watermark, with row counts from a single daily aggregation."""

    rows: DataFrame
    due_by_day: Counter[int]
    audit: TableAudit


@dataclass(frozen=True)
class Load:
    """The write steps of one load. A full load is an incremental load that ignores existing data."""

    run: Run
    delivery: Delivery
    tables: Sequence[StarTable]
    marks: Mapping[Fact, date | None] = field(default_factory=dict)
    replacing: bool = False
    period: str | None = None
    run_date: date | None = None

    def apply(self, extend_calendar: bool = False) -> dict[StarTable, TableAudit]:
        """Write the tables and their audit records."""
        dimensions = [table for table in DIMENSIONS if table in self.tables]
        facts = [table for table in FACTS if table in self.tables]
        steps = [partial(self._load_dimension, dimension) for dimension in dimensions]
        if facts and extend_calendar:
            increments = self.run.perform(
                *(partial(self._count_arrivals, fact, with_days=True) for fact in facts)
            )
            calendar = self._calendar_with(
                {day for increment in increments for day in increment.due_by_day}
            )
            steps += [
                partial(self._load_fact, fact, calendar, increment)
                for fact, increment in zip(facts, increments)
            ]
        elif facts:
            calendar = read_calendar(self.run.before)
            steps += [partial(self._load_fact, fact, calendar) for fact in facts]
        if self.replacing and dimensions:
            steps.append(
                partial(report_repeated_ids, self.run, self.delivery.sheets, dimensions)
            )
        if self.delivery.refused_files is not None:
            steps.append(
                partial(self.run.replace, REJECTED_FILES, self.delivery.refused_files)
            )

        audits = dict(zip([*dimensions, *facts], self.run.perform(*steps)))
        append_audit_records(self.run, audits.values())
        return audits

    def _load_dimension(self, dimension: Dimension) -> TableAudit:
        source_df = self.delivery.sheets[dimension.sheet]
        if self.replacing or not self.run.before.pieces(dimension):
            dimension_df = get_latest_complete_rows(source_df, dimension).withColumn(
                "outcome", lit(INSERTED)
            )
        else:
            dimension_df = upsert_dimension(
                self.run.before.read(dimension), source_df, dimension
            )
        count_exprs = {
            "rows_skipped": expr("coalesce(sum(sheet_rows - 1), 0)"),
            "rows_inserted": count_if(col("outcome") == INSERTED),
            "rows_updated": count_if(col("outcome").isin(UPDATED, UNCHANGED)),
        }
        metrics = self.run.replace(dimension, dimension_df, observe=count_exprs).figures
        row_counts = {name: metrics[name] for name in count_exprs}
        return TableAudit(
            table_name=dimension.name, rows_read=source_df.count(), **row_counts
        )

    def _count_arrivals(self, fact: Fact, with_days: bool) -> _FactIncrement:
        """Build and count a fact's increment. Later steps reuse this plan, so hot keys are detected only once."""
        source_df = self.delivery.sheets[fact.sheet]
        watermark = self.marks.get(fact)
        loadable_df = select_loadable_rows(
            fact,
            filter_after_watermark(source_df, fact.date_column, watermark),
            self.delivery.sheets,
        )
        if not with_days:
            return _FactIncrement(
                loadable_df,
                Counter(),
                TableAudit(table_name=fact.name, rows_read=source_df.count()),
            )
        read_counts, loadable_counts = count_by_day(
            [source_df, loadable_df], fact.date_column
        )
        due_counts = (
            filter_counts_through_day(loadable_counts, self.run_date)
            if self.run_date
            else loadable_counts
        )
        audit = TableAudit(
            table_name=fact.name,
            rows_read=read_counts.total(),
            rows_skipped=(
                filter_counts_through_day(read_counts, watermark).total()
                if watermark
                else 0
            ),
            rows_held=loadable_counts.total() - due_counts.total(),
            mark_before=watermark,
            mark_after=watermark,
        )
        self.run.log.note(
            f"count new rows of {fact.name}", row_count=due_counts.total()
        )
        return _FactIncrement(loadable_df, due_counts, audit)

    def _load_fact(
        self, fact: Fact, calendar: DataFrame, increment: _FactIncrement | None = None
    ) -> TableAudit:
        increment = increment or self._count_arrivals(
            fact, with_days=not self.replacing
        )
        df, audit = increment.rows, increment.audit
        if audit.rows_held:
            is_future = is_after_watermark(fact.date_column, self.run_date)
            self._hold(fact, df.filter(is_future))
            df = df.filter(~is_future)
        if not (increment.due_by_day or self.replacing):
            self.run.log.note(f"skip {fact.name}", row_count=0)
            return audit

        retained_pieces = () if self.replacing else self.run.before.pieces(fact)
        dated_df = resolve_date_key(df, calendar, fact.date_column)
        write_result = self.run.replace(
            fact, dated_df, keep=retained_pieces, period=self.period
        )
        new_watermark = latest(audit.mark_before, write_result.figures["last_day"])
        return replace(
            audit, rows_inserted=write_result.row_count, mark_after=new_watermark
        )

    def _hold(self, fact: Fact, df: DataFrame) -> None:
        sheet_columns = map(quoted, self.delivery.sheets[fact.sheet].columns)
        quarantined_df = df.select(
            lit(self.run.log.run_id).alias("run_id"), *sheet_columns
        )
        self.run.append(
            get_future_dated_table(fact), normalize_source_position(quarantined_df)
        )

    def _calendar_with(self, epoch_days: Iterable[int]) -> DataFrame:
        calendar = self.run.before.read(DIM_DATE)
        days_df = create_local_df(
            self.run.spark, ({"day": day} for day in epoch_days), "day int"
        )
        missing_df = build_missing_calendar_rows(
            calendar, days_df.select(date_from_unix_date("day").alias("calendar_date"))
        )
        return calendar.unionByName(self.run.append(DIM_DATE, missing_df).read())
