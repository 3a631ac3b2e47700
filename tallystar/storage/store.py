"""A table store with atomic multi-table commits, used for a warehouse, a staging area or a report.

Parquet cannot be updated in place, so a run writes new folders and then publishes a small version file
that lists the active ones. Readers use the latest version file and never see a partially applied run.

    <location>/data/<run id>/<table>/     data written by each run
    <location>/versions/<number>.json     the folders that make up each table
    <location>/runs/                      the run log
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import Table
from tallystar.storage import files, runlog
from tallystar.storage.run import Run
from tallystar.storage.snapshot import (
    PERIOD_COLUMN,
    TableManifest,
    MissingTableError,
    TableSegment,
    Snapshot,
)

DATA, VERSIONS, RUNS = "data", "versions", "runs"


class ConcurrentRunError(RuntimeError):
    """Raised when a concurrent run has modified a table that this run is writing."""


class Store:
    """A versioned set of tables at a location.

    Until the first version is published, each `<name>` or `<name>.parquet` entry there is treated as a table.

    Args:
        parallel: whether a run writes its tables in parallel or sequentially.
        listener: called after each stage of a run. If it raises, the run aborts without publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        parallel: bool = True,
        listener: runlog.Listener | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, os.fspath(location))
        self._parallel = parallel
        self._listener = listener

    def is_published(self) -> bool:
        """Return whether any run has published tables to this store."""
        return files.exists(self.spark, f"{self.location}/{VERSIONS}")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        if versions := files.list_folder(self.spark, f"{self.location}/{VERSIONS}"):
            snapshot_json = files.read_text(
                self.spark, f"{self.location}/{VERSIONS}/{versions[-1]}"
            )
            return Snapshot.from_json(self.spark, self.location, snapshot_json)
        tables = {
            name.removesuffix(".parquet"): TableManifest(
                (TableSegment(f"{self.location}/{name}", foreign=True),)
            )
            for name in files.list_folder(self.spark, self.location)
            if name not in (DATA, VERSIONS, RUNS)
        }
        return Snapshot(self.spark, self.location, 0, tables)

    @contextmanager
    def run(self, job: str) -> Iterator[Run]:
        """Start a run. Its writes are published when the block exits without an exception."""
        with runlog.RunLog(
            self.spark, job, f"{self.location}/{RUNS}", self._listener
        ) as log:
            run = Run(
                self.snapshot(),
                f"{self.location}/{DATA}/{log.run_id}",
                log,
                self._parallel,
            )
            yield run
            self._publish(run.before, run.changes, run.progress)

    def fork(self, location: str, tables: Iterable[Table]) -> Store:
        """Shallow-clone the given tables into a new store. Data files are shared, not copied."""
        manifests = self.snapshot().tables
        clone = Store(self.spark, location)
        shared_manifests = {
            table.name: manifests[table.name]
            for table in tables
            if table.name in manifests
        }
        clone._publish(clone.snapshot(), shared_manifests, {})
        return clone

    def run_log(self) -> DataFrame:
        """Return the logged events of all runs."""
        return runlog.read_events(self.spark, f"{self.location}/{RUNS}")

    def runs(self) -> DataFrame:
        """Return one row per run, with its completion state."""
        return runlog.summarize_runs(self.run_log())

    def unused_folders(self) -> list[str]:
        """List the table folders that the latest snapshot does not reference, for use by a retention policy.

        They are not deleted, because a run in progress, an older snapshot or a fork may still need them.
        """
        manifests = self.snapshot().tables.values()
        active_folders = {
            segment.path.rsplit(f"/{PERIOD_COLUMN}=", 1)[0]
            for manifest in manifests
            for segment in manifest.pieces
        }
        data_folder = f"{self.location}/{DATA}"
        run_folders = [
            f"{data_folder}/{name}"
            for name in files.list_folder(self.spark, data_folder)
        ]
        table_folders = [
            f"{folder}/{name}"
            for folder in run_folders
            for name in files.list_folder(self.spark, folder)
        ]
        return [folder for folder in table_folders if folder not in active_folders]

    def _publish(
        self,
        base: Snapshot,
        changes: Mapping[str, TableManifest],
        progress: Mapping[str, Any],
    ) -> None:
        while changes or progress:
            merged_tables = {**base.tables, **changes}
            merged_progress = {**base.progress, **progress}
            new_snapshot = Snapshot(
                self.spark,
                self.location,
                base.version + 1,
                merged_tables,
                merged_progress,
            )
            path = f"{self.location}/{VERSIONS}/{new_snapshot.version:012d}.json"
            try:
                files.create_text_atomically(self.spark, path, new_snapshot.to_json())
                return
            except FileExistsError:
                latest = self.snapshot()
            if conflicts := [
                name
                for name in changes
                if latest.tables.get(name) != base.tables.get(name)
            ]:
                raise ConcurrentRunError(
                    f"another run changed {', '.join(conflicts)} in {self.location}"
                )
            base = latest


def open_store(spark: SparkSession, location: str | Store) -> Store:
    """Open the store at a location. An existing `Store` is returned as is, so jobs can use its options."""
    return location if isinstance(location, Store) else Store(spark, location)


def read_store(spark: SparkSession, location: str | Store) -> Snapshot:
    """Return a store's latest snapshot. Raises if it has no tables, so a mistyped path is not read as empty."""
    snapshot = open_store(spark, location).snapshot()
    if not snapshot.tables:
        raise MissingTableError(f"{snapshot.location} holds no tables")
    return snapshot
