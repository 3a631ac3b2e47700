"""Run log that records the stages and timings of each run as JSON Lines, queryable with Spark."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallystar.frames import create_empty_df
from tallystar.storage import files

logger = logging.getLogger("tallystar")

STARTED = "started"
FINISHED = "finished"
FAILED = "failed"
UNFINISHED = "unfinished"
EVENT_SCHEMA = (
    "run_id string, job string, stage string, logged_at timestamp, elapsed_seconds double, "
    "row_count bigint, mark date"
)


@dataclass(frozen=True)
class Event:
    """A completed stage of a run. `elapsed_seconds` is measured from the start of the run."""

    run_id: str
    job: str
    stage: str
    logged_at: datetime
    elapsed_seconds: float
    row_count: int | None = None
    mark: date | None = None


Listener = Callable[[Event], None]


class RunLog:
    """Context manager that records the events of one run.

    Events are sent to the `tallystar` logger and, if `folder` is set, written to files there. The start
    event is flushed immediately, so even a killed run appears in the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        folder: str | None = None,
        listener: Listener | None = None,
    ):
        self.run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        self._spark = spark
        self._job = job
        self._folder = folder
        self._listener = listener
        self._began = time.monotonic()
        self._unsaved: list[Event] = []

    def __enter__(self) -> RunLog:
        self._save(STARTED)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._save(FAILED if exc_type else FINISHED)

    def note(self, stage: str, **metrics: int | date | None) -> None:
        """Record a completed stage, with an optional `row_count` or watermark (`mark`), and notify the listener."""
        event = self._record(stage, **metrics)
        if self._listener:
            self._listener(event)

    def _record(self, stage: str, **metrics: int | date | None) -> Event:
        elapsed = time.monotonic() - self._began
        event = Event(
            self.run_id,
            self._job,
            stage,
            datetime.now(timezone.utc),
            elapsed,
            **metrics,
        )
        self._unsaved.append(event)
        details = "".join(f" {name}={value}" for name, value in metrics.items())
        logger.info(
            "%s %s +%.2fs %s%s", self._job, self.run_id, elapsed, stage, details
        )
        return event

    def _save(self, state: str) -> None:
        self._record(state)
        lines = [
            json.dumps(asdict(event), default=lambda value: value.isoformat())
            for event in self._unsaved
        ]
        self._unsaved.clear()
        if self._folder:
            files.create_text_atomically(
                self._spark,
                f"{self._folder}/{self.run_id}-{state}.json",
                "\n".join(lines),
            )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read all events from a log folder."""
    if not files.exists(spark, folder):
        return create_empty_df(spark, EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).json(folder)


def summarize_runs(events_df: DataFrame) -> DataFrame:
    """Aggregate events to one row per run, with state `finished`, `failed` or `unfinished` (killed or running)."""
    terminal_state = F.max(when(col("stage").isin(FINISHED, FAILED), col("stage")))
    return events_df.groupBy("run_id", "job").agg(
        F.min("logged_at").alias("started_at"),
        F.max("elapsed_seconds").alias("elapsed_seconds"),
        coalesce(terminal_state, lit(UNFINISHED)).alias("state"),
    )
