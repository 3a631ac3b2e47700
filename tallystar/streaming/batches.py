"""Shared streaming utilities: file sources, settings persisted on first start, and exactly-once commits."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallystar.model import Sheet
from tallystar.operators.cleaning import MissingColumnsError
from tallystar.sources.layouts import (
    fail_on_sentinels,
    fail_on_missing_columns,
    with_sentinel_defaults,
)
from tallystar.sources.reach import can_executors_open
from tallystar.storage import files
from tallystar.storage.run import Run
from tallystar.storage.store import Store

# Matches the missing-columns error, whether it was raised by a Python task or by Spark itself.
MISSING_COLUMNS_PATTERN = re.compile(
    r"(?:ValueError:|\[USER_RAISED_EXCEPTION\]) (.+? lacks required columns: \w+(?:, \w+)*)"
)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that discovers new files recursively."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default Spark ignores files more than a week older than the newest, which would drop late deliveries.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_sheet_stream(
    spark: SparkSession,
    landing: str,
    sheet: Sheet,
    files_per_batch: int | None,
    predicate: Column | None = None,
) -> DataFrame:
    """Stream the Parquet files in `<landing>/<table>` using the sheet's declared schema.

    Files must have warehouse column names and `source_seq`. A file with a missing column fails the stream
    before its micro-batch is committed, so its rows are loaded once the file is fixed. `predicate` is pushed
    down to the scan and must not filter out all-null rows.
    """
    reader = build_file_stream_reader(spark, files_per_batch)
    folder = f"{landing}/{sheet.table}"
    predicate = lit(True) if predicate is None else predicate
    if can_executors_open(spark, folder):
        return fail_on_missing_columns(
            reader.schema(sheet.schema).parquet(folder).filter(predicate)
        )
    return fail_on_sentinels(
        reader.schema(with_sentinel_defaults(sheet.schema)).parquet(folder)
    ).filter(predicate)


def load_or_init_settings(
    spark: SparkSession, path: str, init_settings: Callable[[], Mapping[str, Any]]
) -> Mapping[str, Any]:
    """Load the settings at `path`, creating them with `init_settings` on the stream's first start."""
    if not files.exists(spark, path):
        files.create_text_atomically(spark, path, json.dumps(init_settings()))
    return json.loads(files.read_text(spark, path))


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if match := MISSING_COLUMNS_PATTERN.search(str(exc)):
            raise MissingColumnsError(match[1]) from exc
        raise
    finally:
        query.stop()


def publish_each_batch(
    stream: DataFrame,
    store: Store,
    progress: str,
    job: str,
    process_batch: Callable[[Run, DataFrame], None],
) -> None:
    """Process all available data, committing each micro-batch to the store as one run.

    The batch ID is committed together with the rows, which makes the write idempotent. If Spark stops
    between that commit and its own checkpoint, the replayed batch is recognized by its ID and skipped.
    """
    stream_metadata = load_or_init_settings(
        store.spark, f"{progress}/{job}/stream.json", lambda: {"id": uuid4().hex}
    )
    progress_key = f"{job} {stream_metadata['id']}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.run(job) as run:
            if batch_id <= run.before.progress.get(progress_key, -1):
                run.log.note(f"skip replayed batch {batch_id}")
                return
            process_batch(run, batch)
            run.progress[progress_key] = batch_id

    run_available_now(
        stream.writeStream.foreachBatch(commit_batch), f"{progress}/{job}/checkpoint"
    )
