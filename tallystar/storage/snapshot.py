"""Versioned snapshots of a set of tables, listing the Parquet folders that make up each table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallystar.frames import create_empty_df, quoted, union_all
from tallystar.model import Fact, Table

PERIOD_COLUMN = "period"


class MissingTableError(LookupError):
    """Raised when a required table does not exist at a location."""


@dataclass(frozen=True)
class TableSegment:
    """A folder of table data and the date range it covers, which is unbounded by default.

    A `foreign` segment is external data that was not written by a run, and may have its own partition folders.
    """

    path: str
    first_day: date = date.min
    last_day: date = date.max
    foreign: bool = False

    @classmethod
    def undated(cls, path: str) -> TableSegment:
        """Create a segment with an empty date range, for fact rows whose date is null."""
        return cls(path, first_day=date.max, last_day=date.min)

    @property
    def is_period(self) -> bool:
        """Whether this is a period partition. If so, its range is the period's bounds, not its rows' min and max."""
        return self.path.rpartition("/")[2].startswith(f"{PERIOD_COLUMN}=")

    def overlaps(self, first_day: date, last_day: date) -> bool:
        """Return whether the segment overlaps the given inclusive date range."""
        return max(self.first_day, first_day) <= min(self.last_day, last_day)


@dataclass(frozen=True)
class TableManifest:
    """Table metadata: its segments, the schema they were written with, and the partition period, if any."""

    pieces: tuple[TableSegment, ...] = ()
    schema: StructType | None = None
    period: str | None = None


def read_segments(
    spark: SparkSession, segments: Sequence[TableSegment], schema: StructType
) -> DataFrame:
    """Read the given segments with an explicit schema."""
    # Read each external segment separately, since one scan cannot span different partition layouts.
    path_groups = [[segment.path] for segment in segments if segment.foreign]
    if managed_paths := [segment.path for segment in segments if not segment.foreign]:
        path_groups.append(managed_paths)
    if not path_groups:
        return create_empty_df(spark, schema)
    return union_all(
        spark.read.schema(schema).parquet(*paths) for paths in path_groups
    ).select(*map(quoted, schema.names))


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables as of one run. Later runs never change the data it reads."""

    spark: SparkSession
    location: str
    version: int
    tables: Mapping[str, TableManifest]
    progress: Mapping[str, Any] = field(default_factory=dict)

    def contents(self, table: Table) -> TableManifest:
        """Return the table's manifest, or an empty one if the table was never written."""
        return self.tables.get(table.name, TableManifest())

    def pieces(self, table: Table) -> tuple[TableSegment, ...]:
        """Return the table's segments."""
        return self.contents(table).pieces

    def schema(self, table: Table) -> StructType:
        """Return the table's stored schema, falling back to its declared schema."""
        if stored_schema := self.contents(table).schema:
            return stored_schema
        if not table.columns:
            raise MissingTableError(f"{self.location} has no table {table.name}")
        return StructType(
            [StructField(column, table.types[column]) for column in table.columns]
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table. Returns an empty DataFrame for a declared table that was never written."""
        return read_segments(self.spark, self.pieces(table), self.schema(table))

    def read_near(self, fact: Fact, first_day: date, last_day: date) -> DataFrame:
        """Read only the segments that overlap the date range. Callers must still filter the rows."""
        segments = [
            segment
            for segment in self.pieces(fact)
            if segment.overlaps(first_day, last_day)
        ]
        return read_segments(self.spark, segments, self.schema(fact))

    def read_newest(self, fact: Fact) -> DataFrame:
        """Read only the segments that may contain the fact table's latest date."""
        start_dates = [
            segment.first_day
            for segment in self.pieces(fact)
            if segment.first_day <= segment.last_day
        ]
        return self.read_near(fact, max(start_dates, default=date.min), date.max)

    def to_json(self) -> str:
        """Serialize the snapshot to JSON. Paths under its location are relative, so the location can be moved."""
        tables = {
            name: {
                "schema": manifest.schema.jsonValue() if manifest.schema else None,
                "period": manifest.period,
                "pieces": [
                    [
                        segment.path.removeprefix(f"{self.location}/"),
                        segment.first_day,
                        segment.last_day,
                        segment.foreign,
                    ]
                    for segment in manifest.pieces
                ],
            }
            for name, manifest in self.tables.items()
        }
        document = {
            "version": self.version,
            "tables": tables,
            "progress": self.progress,
        }
        return json.dumps(document, default=date.isoformat)

    @classmethod
    def from_json(cls, spark: SparkSession, location: str, text: str) -> Snapshot:
        """Deserialize the output of `to_json`, resolving relative paths against `location`."""

        def parse_segment(
            path: str, first_day: str, last_day: str, foreign: bool
        ) -> TableSegment:
            absolute_path = path if ":/" in path else f"{location}/{path}"
            return TableSegment(
                absolute_path,
                date.fromisoformat(first_day),
                date.fromisoformat(last_day),
                foreign,
            )

        document = json.loads(text)
        tables = {
            name: TableManifest(
                tuple(parse_segment(*entry) for entry in table["pieces"]),
                StructType.fromJson(table["schema"]) if table["schema"] else None,
                table["period"],
            )
            for name, table in document["tables"].items()
        }
        return cls(spark, location, document["version"], tables, document["progress"])
