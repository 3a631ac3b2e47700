"""File access from Python tasks, where the Hadoop client is unavailable.

When `content` is provided, readers use it instead of opening the file.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs, parquet

from tallystar.session import register_pickle_by_value

register_pickle_by_value(__name__)

CODEC_BY_SUFFIX = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def can_open(path: str) -> bool:
    """Return whether Arrow can find a file or directory at the path."""
    try:
        filesystem, fs_path = _resolve_filesystem(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _open(path: str, content: bytes | pa.Buffer | None) -> pa.NativeFile:
    if content is not None:
        return pa.BufferReader(content)
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_raw(path: str, content: bytes | pa.Buffer | None = None) -> BinaryIO:
    """Open a file as a byte stream without decompressing it, regardless of its extension."""
    return pa.input_stream(_open(path, content), compression=None, buffer_size=4 << 20)


def csv_header(path: str, content: bytes | None = None) -> list[str]:
    """Return the header row of a CSV file. Only the start of the file is read."""
    with pa.input_stream(
        _open(path, content), CODEC_BY_SUFFIX.get(path.rpartition(".")[2])
    ) as stream:
        lines = io.TextIOWrapper(
            stream, encoding="utf-8-sig", errors="replace", newline=""
        )
        return next(filter(None, csv.reader(lines)), [])


def parquet_columns(path: str, content: bytes | None = None) -> list[str]:
    """Return a Parquet file's column names, or an empty list for a zero-byte file. Only the footer is read."""
    with _open(path, content) as file:
        return parquet.read_schema(file).names if file.size() else []


@contextmanager
def create_whole(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
