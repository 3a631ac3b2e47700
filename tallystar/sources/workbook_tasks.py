"""Executor-side functions that decode workbooks into records of cell text and write rows to workbooks."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tallystar.session import register_pickle_by_value
from tallystar.sources.task_files import create_whole
from tallystar.sources.xlsx import ERROR, SimpleRowBatch, Workbook, build_workbook

register_pickle_by_value(__name__)

OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_HEADERS = "missing_headers"
RECORDS_PER_BATCH = 10_000

# Each record is either a sheet layout (`verdict` is set) or a data row (`cells` is set).
RECORD_SCHEMA = pa.schema(
    {
        "file_seq": pa.int64(),
        "file_name": pa.string(),
        "sheet_name": pa.string(),
        "verdict": pa.string(),
        "missing_headers": pa.string(),
        "extra_headers": pa.string(),
        "data_rows": pa.int64(),
        "damage": pa.string(),
        "file_digest": pa.binary(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "extra_cells": pa.list_(pa.string()),
        "day_offset": pa.int32(),
    }
)

Record = dict[str, Any]


class _FileRecordBuffer:
    """Buffer one file's records as Arrow batches, since none can be emitted until the whole file has been parsed."""

    def __init__(self, file: Record):
        self._file = {"file_seq": file["file_seq"], "file_name": file["file_name"]}
        self._packed: list[pa.RecordBatch] = []
        self._loose: list[Record] = []

    def add(self, record: Record) -> None:
        if len(self._loose) == RECORDS_PER_BATCH:
            self._pack()
        self._loose.append(record | self._file)

    def add_many(self, shared_fields: Record, **columns: pa.Array) -> None:
        """Append a batch of records that differ only in `columns`."""
        [num_rows], shared_fields = (
            set(map(len, columns.values())),
            shared_fields | self._file,
        )
        for field in RECORD_SCHEMA:
            if field.name not in columns:
                columns[field.name] = pa.repeat(
                    pa.scalar(shared_fields.get(field.name), field.type), num_rows
                )
        self._pack()
        self._packed.append(pa.RecordBatch.from_pydict(columns, RECORD_SCHEMA))

    def batches(self) -> list[pa.RecordBatch]:
        self._pack()
        return self._packed

    def _pack(self) -> None:
        if self._loose:
            self._packed.append(
                pa.RecordBatch.from_struct_array(
                    pa.array(self._loose, pa.struct(RECORD_SCHEMA))
                )
            )
            self._loose = []


def decode_files(
    batches: Iterator[pa.RecordBatch],
    required: Mapping[str, Sequence[str]],
    with_rows: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a layout record for each file and each sheet in `required`.

    If `with_rows` is set, also yield the data rows of files that have all required sheets and headers.
    """
    for batch in batches:
        for index in range(batch.num_rows):
            [file] = batch.slice(index, 1).to_pylist()
            yield from _decode_file(file, required, with_rows).batches()


def _decode_file(
    file: Record, required: Mapping[str, Sequence[str]], with_rows: bool
) -> _FileRecordBuffer:
    buffer = _FileRecordBuffer(file)
    try:
        workbook = Workbook(file["file_bytes"])
        layouts = [
            _read_sheet(workbook, *sheet, buffer if with_rows else None)
            for sheet in required.items()
        ]
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives and malformed XML raise many exception types; none of them should fail the job.
        layouts = [
            {"sheet_name": name, "verdict": UNREADABLE, "damage": repr(exc)}
            for name in required
        ]
    if any(layout["verdict"] != OK for layout in layouts):
        buffer = _FileRecordBuffer(file)
    digest = hashlib.sha256(file["file_bytes"]).digest()
    for layout in layouts:
        buffer.add({**layout, "file_digest": digest})
    return buffer


def _read_sheet(
    workbook: Workbook,
    name: str,
    headers: Sequence[str],
    buffer: _FileRecordBuffer | None,
) -> Record:
    """Return the sheet's layout record and append its rows to `buffer`, if given, with cells in `headers` order."""
    if name not in workbook.sheets:
        return {"sheet_name": name, "verdict": MISSING_SHEET}
    column_by_header, columns, extra_columns, row_count = {}, [], [], 0
    shared_fields = {"sheet_name": name, "day_offset": workbook.day_offset}
    for chunk in workbook.rows(name):
        if isinstance(chunk, SimpleRowBatch):
            row_count += len(chunk.numbers)
            if buffer is not None:
                extras = chunk.cells(extra_columns, ERROR)
                buffer.add_many(
                    shared_fields,
                    row_no=chunk.numbers,
                    cells=chunk.cells(columns),
                    extra_cells=extras,
                )
            continue
        row_no, cells = chunk
        if row_no == 1:
            column_by_header = {
                cell[1:]: column for column, cell in reversed(cells.items())
            }
            columns = [column_by_header.get(header) for header in headers]
            extra_columns = [column for column in cells if column not in columns]
            continue
        row_count += 1
        if buffer is not None:
            buffer.add(
                {
                    **shared_fields,
                    "row_no": row_no,
                    "cells": [cells.get(column) for column in columns],
                    "extra_cells": [
                        cells.get(column, ERROR) for column in extra_columns
                    ],
                }
            )
    missing = set(headers) - set(column_by_header)
    return {
        "sheet_name": name,
        "verdict": MISSING_HEADERS if missing else OK,
        "missing_headers": ",".join(sorted(missing)),
        "extra_headers": ",".join(sorted(set(column_by_header) - set(headers))),
        "data_rows": row_count,
    }


def write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    layouts: Mapping[str, Mapping[str, str]],
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Write sorted (shard, sheet name, cell texts) rows to workbooks and yield the file names.

    A new file starts with each shard and after `max_rows` rows. File names depend only on the shard, partition
    and row position, so a retried task overwrites the output of its previous attempt.
    """
    for (shard, file_index), chunks in groupby(
        _split_batches_by_file(batches, max_rows), itemgetter(0)
    ):
        file_name = (
            f"{shard}-part-{TaskContext.get().partitionId():05d}-{file_index:03d}.xlsx"
        )
        with create_whole(f"{folder}/{file_name}") as file:
            file.write(build_workbook(layouts, map(itemgetter(1), chunks)))
        yield pa.record_batch({"file_name": [file_name]})


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[tuple[str, int], tuple[str, pa.RecordBatch]]]:
    """Split batches at sheet and file boundaries, yielding ((shard, file index), (sheet name, cell texts))."""
    shard_row_counts = Counter()
    for batch in batches:
        shards, sheets = batch.columns[:2]
        cells = batch.select(range(2, batch.num_columns))
        start = 0
        run_ends = {
            end
            for names in (shards, sheets)
            for end in pc.run_end_encode(names).run_ends.to_pylist()
        }
        for end in sorted(run_ends):
            shard = shards[start].as_py()
            sheet = sheets[start].as_py()
            while start < end:
                file_index, rows_in_file = divmod(shard_row_counts[shard], max_rows)
                chunk_size = min(end - start, max_rows - rows_in_file)
                yield (shard, file_index), (sheet, cells.slice(start, chunk_size))
                shard_row_counts[shard] += chunk_size
                start += chunk_size
