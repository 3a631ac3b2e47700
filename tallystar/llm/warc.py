"""Read and write WARC archives of web pages. Each task streams its own files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnull,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm import warc_records
from tallystar.llm.columns import row_key, sanitize_text
from tallystar.llm.staging import join_staged, materialize
from tallystar.llm.warc_records import CorruptArchiveError
from tallystar.sources.reach import get_fallback_content, can_executors_open
from tallystar.sources.task_files import create_whole, open_raw
from tallystar.storage import files

RECORD_SCHEMA = """
    archive string, offset long, record_id string, record_type string, page_id long, url string,
    captured_at string, refers_to_record string, payload_bytes long, payload_digest string, payload binary,
    problem string
"""
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
BATCH_BYTES = 8 << 20
# A gzip member ends with the most significant byte of its uncompressed size, which is zero for records under 16 MB.
GZIP_MEMBER_LAST_BYTE = b"\0"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to a new or empty folder, one archive per partition, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` is written as
    a `response` and its duplicates as `revisit` records. All other pages are responses. Null ids sort last, ties
    are broken by the smallest URL, and identical rows produce identical records. Null `html` becomes an empty
    payload, a missing `url` becomes `about:blank`, and other columns are ignored. Empty input writes no records.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = (
        _write_in_tasks
        if can_executors_open(spark, folder)
        else _write_with_text_writer
    )
    return write(_assign_originals(pages, min_revisit_bytes), folder, date)


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Recursively read a folder's `.warc.gz` files into one row per record, verifying lengths and digests.

    `payload` is the HTTP body as stored, or null if `payloads` is false. `payload_digest` has no algorithm prefix.
    In `strict` mode, corrupt data fails the job with an error naming the archive. Otherwise it produces a row with
    `problem` set, and reading resumes at the next record, or at the next archive if the gzip stream is corrupt.

    Tasks stream the archives, except on file systems that only Spark can open, where each is loaded in full.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_entries = (
            entry for batch in batches for entry in zip(batch["path"], batch["content"])
        )
        archives = (
            (path.as_py(), content.as_buffer()) for path, content in file_entries
        )
        rows, buffered_bytes = [], 0
        for row in _iter_archive_rows(archives, max_record_bytes):
            if strict and "problem" in row:
                raise CorruptArchiveError(f"{row['archive']}: {row['problem']}")
            buffered_bytes += 1000 + row.get("payload_bytes", 0)
            rows.append(row if payloads else {**row, "payload": None})
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark bin-packs the files into tasks by size and does not open them as long as only their paths are selected.
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    content = get_fallback_content(spark, folder, col("content")).alias("content")
    return files_df.select("path", content).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with each revisit resolved against the response it refers to.

    A revisit takes the response's `payload` and `payload_bytes`, and its `page_id` as `refers_to`.
    All three are null if the response is not in `records`.
    """
    records = materialize(
        records.filter(col("record_type").isin("response", "revisit"))
    )
    is_revisit = col("record_type") == "revisit"
    referenced_ids = (
        records.filter(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    responses = records.filter(~is_revisit).join(referenced_ids, "record_id", "semi")
    responses = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        first(struct("page_id", "payload_bytes", "payload")).alias("response")
    )
    payload_columns = {
        name: when(is_revisit, col("response")[name]).otherwise(col(name))
        for name in ("payload_bytes", "payload")
    }
    resolved = join_staged(
        records, materialize(responses), "refers_to_record"
    ).withColumns(payload_columns)
    return resolved.select(*records.columns, col("response.page_id").alias("refers_to"))


def _assign_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with a `record` key and, for duplicate payloads, the `original` page that stores the payload."""
    url = coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    pages = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        sanitize_text("html").alias("html"),
    )
    pages = pages.withColumn("digest", sha2("html", 256))
    pages = pages.withColumn("record", row_key("page_id", concat("digest", "url")))
    sort_key = struct(isnull("page_id").alias("unnumbered"), "page_id", "url", "record")
    by_digest = pages.filter(octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(sort_key).alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined = join_staged(pages, materialize(duplicates.drop("pages")), "digest")
    return joined.select(
        "page_id",
        "url",
        "record",
        "original",
        col("html").cast("binary").alias("payload"),
    )


def _write_in_tasks(pages: DataFrame, folder: str, date: str) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            # The file name depends only on the partition id, so a retried task overwrites its own archive.
            with create_whole(
                f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz"
            ) as stream:
                for record_count, page in enumerate(chain([first_row], rows), 1):
                    stream.write(_page_record(page, date))
            yield pa.record_batch({"records": [record_count]})

    return (
        pages.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _write_with_text_writer(pages: DataFrame, folder: str, date: str) -> int:
    """Write gzip members as text lines with their last byte as the line separator, since Spark has no binary writer."""

    def encode_line(page: dict[str, Any]) -> bytes:
        members = _page_record(page, date)
        if not members.endswith(GZIP_MEMBER_LAST_BYTE):
            padding_fields = {
                "WARC-Type": "metadata",
                "WARC-Record-ID": _format_record_id(page["record"][::-1]),
                "WARC-Date": date,
            }
            members += warc_records.build_compressed_record(padding_fields, b"")
        return members.removesuffix(GZIP_MEMBER_LAST_BYTE)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"line": pa.array(map(encode_line, batch.to_pylist()), pa.binary())}
            )

    lines = pages.mapInArrow(encode_partition, "line binary").select(
        col("line").cast("string")
    )
    lines.write.mode("append").text(
        folder, compression="none", lineSep=GZIP_MEMBER_LAST_BYTE.decode()
    )
    for name in files.list_folder(pages.sparkSession, folder):
        files.rename(
            pages.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}.warc.gz",
        )
    return pages.count()


def _page_record(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["record"] != page["record"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_records.compute_warc_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(original["record"])
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return warc_records.build_compressed_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _format_record_id(key: bytes) -> str:
    return f"<{UUID(bytes=key, version=3).urn}>"


def _escape_target_uri(url: str) -> str:
    return UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url)


def _iter_archive_rows(
    archives: Iterable[tuple[str, pa.Buffer | None]], max_record_bytes: int
) -> Iterator[dict[str, Any]]:
    for path, content in archives:
        with open_raw(path, content) as stream:
            try:
                for offset, member in warc_records.iter_gzip_members(
                    stream, max_record_bytes
                ):
                    yield {
                        "archive": path,
                        "offset": offset,
                        **_parse_record_row(member, offset),
                    }
            except CorruptArchiveError as error:
                yield {"archive": path, "problem": str(error)}


def _parse_record_row(member: bytes, offset: int) -> dict[str, Any]:
    try:
        fields, payload = warc_records.parse_record(member)
    except CorruptArchiveError as error:
        return {"problem": f"at byte {offset}, {error}"}
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": warc_records.parse_long(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": payload,
    }
