"""Table writes for a single job run. They are not visible to readers until the store publishes them."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, trunc
from pyspark.sql.types import StructType

from tallystar.frames import quoted
from tallystar.model import Fact, Table
from tallystar.operators.cleaning import lossless_cast_sql
from tallystar.session import run_in_parallel
from tallystar.storage import files
from tallystar.storage.runlog import RunLog
from tallystar.storage.snapshot import (
    PERIOD_COLUMN,
    TableManifest,
    TableSegment,
    Snapshot,
    read_segments,
)

Result = TypeVar("Result")

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
# Spark's folder name for a null partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """The segments produced by one write, and the metrics observed during it.

    The metrics in `figures` always include `row_count`, plus `first_day` and `last_day` for a fact table.
    """

    spark: SparkSession
    pieces: tuple[TableSegment, ...]
    schema: StructType
    figures: Mapping[str, Any]

    @property
    def row_count(self) -> int:
        return self.figures["row_count"]

    def read(self) -> DataFrame:
        """Read back the written rows, including trace columns."""
        return read_segments(self.spark, self.pieces, self.schema)


class Run:
    """A job run that writes each table at most once, under `folder`. `before` is the snapshot it started from.

    Values set in `progress` are published atomically with the tables.
    """

    def __init__(self, before: Snapshot, folder: str, log: RunLog, parallel: bool):
        self.spark = before.spark
        self.before = before
        self.folder = folder
        self.log = log
        self.changes: dict[str, TableManifest] = {}
        self.progress: dict[str, Any] = {}
        self._parallel = parallel

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        keep: Sequence[TableSegment] = (),
        trace: Sequence[str] = (),
        observe: Mapping[str, Column] | None = None,
        period: str | None = None,
    ) -> WriteResult:
        """Overwrite the table with `df`. For a fact table, `df` must also include `calendar_date`.

        Args:
            keep: existing segments to retain. If given, the table's existing columns and types are preserved too.
            trace: extra columns to write to the files but exclude from the table schema.
            observe: aggregate metrics to compute during the write.
            period: partition a fact table by `month`, `quarter` or `year`, in this and all later writes.
        """
        columns = table.columns or [name for name in df.columns if name not in trace]
        period = period or self.before.contents(table).period
        if period not in (None, *MONTHS_PER_PERIOD):
            raise ValueError(
                f"period must be one of {', '.join(MONTHS_PER_PERIOD)}, not {period!r}"
            )
        if keep:
            df = _cast_to_schema(df, self.before.schema(table))
        result = self._write(table, df, [*columns, *trace], observe or {}, period)
        existing_fields = (
            {field.name: field for field in self.before.schema(table)} if keep else {}
        )
        schema = StructType(
            list(
                (
                    existing_fields | {name: result.schema[name] for name in columns}
                ).values()
            )
        )
        self.changes[table.name] = TableManifest(
            (*keep, *result.pieces), schema, period
        )
        self.log.note(f"write {table.name}", row_count=result.row_count)
        return result

    def append(
        self, table: Table, df: DataFrame, *, trace: Sequence[str] = ()
    ) -> WriteResult:
        """Append rows to a table without rewriting its existing files."""
        return self.replace(table, df, keep=self.before.pieces(table), trace=trace)

    def clear(self, table: Table) -> None:
        """Truncate the table, keeping its schema and partitioning."""
        self.changes[table.name] = TableManifest(
            (), self.before.schema(table), self.before.contents(table).period
        )
        self.log.note(f"clear {table.name}")

    def perform(self, *steps: Callable[[], Result]) -> list[Result]:
        """Run independent steps in parallel or sequentially, depending on the store's `parallel` option."""
        return (
            run_in_parallel(self.spark, *steps)
            if self._parallel
            else [step() for step in steps]
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        columns: Sequence[str],
        observe: Mapping[str, Column],
        period: str | None,
    ) -> WriteResult:
        folder = f"{self.folder}/{table.name}"
        schema = StructType([df.schema[name] for name in columns]).toNullable()
        aggregates = {"row_count": count(lit(1)), **observe}
        if isinstance(table, Fact):
            aggregates |= {
                "first_day": F.min("calendar_date"),
                "last_day": F.max("calendar_date"),
            }
        if period:
            # Rebalance to write a few evenly sized files per partition and split skewed partitions across tasks.
            df = df.withColumn(PERIOD_COLUMN, trunc("calendar_date", period)).hint(
                "rebalance", PERIOD_COLUMN
            )

        # Observe after the last shuffle, where Spark does not double-count retried tasks.
        observation = Observation()
        partition_columns = [PERIOD_COLUMN] if period else []
        df = df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        df.select(*map(quoted, columns), *partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(folder)
        metrics = observation.get

        if period:
            segments = [
                _build_period_segment(folder, name, period)
                for name in files.list_folder(self.spark, folder)
            ]
        else:
            segments = (
                [_build_unpartitioned_segment(folder, metrics)]
                if metrics["row_count"]
                else []
            )
        return WriteResult(self.spark, tuple(segments), schema, metrics)


def _build_unpartitioned_segment(
    folder: str, metrics: Mapping[str, Any]
) -> TableSegment:
    first_day = metrics.get("first_day", date.min)
    last_day = metrics.get("last_day", date.max)
    return (
        TableSegment(folder, first_day, last_day)
        if first_day
        else TableSegment.undated(folder)
    )


def _build_period_segment(
    folder: str, partition_name: str, period: str
) -> TableSegment:
    partition_value = partition_name.removeprefix(f"{PERIOD_COLUMN}=")
    if partition_value == NULL_PARTITION_VALUE:
        return TableSegment.undated(f"{folder}/{partition_name}")
    first_day = date.fromisoformat(partition_value)
    year = first_day.year
    last_month = first_day.month + MONTHS_PER_PERIOD[period] - 1
    return TableSegment(
        f"{folder}/{partition_name}",
        first_day,
        date(year, last_month, monthrange(year, last_month)[1]),
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    target_types = {field.name: field.dataType for field in schema}
    mismatched = [
        field
        for field in df.schema
        if target_types.get(field.name, field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: expr(lossless_cast_sql(field, target_types[field.name]))
            for field in mismatched
        }
    )
