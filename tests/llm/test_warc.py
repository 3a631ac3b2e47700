"""Test writing and reading WARC archives, including the handling of corrupt ones."""

import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tallystar.llm import warc, warc_records
from tallystar.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    iter_gzip_members,
    parse_record,
)
from tests.compare import rows, values
from tests.llm.corpus import table

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"


def pages(spark, records, **options):
    return table(
        spark, records, page_id=pa.int64(), url=pa.string(), html=pa.string(), **options
    )


def test_edge_case_pages_round_trip_with_revisits_resolved(shuffling_spark, tmp_path):
    large_payload = Random(0).randbytes(1_500_000).hex()
    expected = [
        (9, "http://a/", WARC_LIKE_PAYLOAD, "revisit", 3),
        (3, "http://b/", WARC_LIKE_PAYLOAD, "response", None),
        (3, "http://b/", WARC_LIKE_PAYLOAD, "response", None),
        (3, "http://c/", WARC_LIKE_PAYLOAD, "revisit", 3),
        (None, "http://d/", WARC_LIKE_PAYLOAD, "revisit", 3),
        (None, "http://e/", "alone", "response", None),
        (5, None, None, "response", None),
        (6, "http://f/\r\nWARC-Type: x", "", "revisit", 5),
        (-(2**63), "http://g/é", large_payload, "response", None),
        *(
            (page_id, "http://h/", "hot", "revisit", 100)
            for page_id in range(101, 3_000)
        ),
        (100, "http://h/", "hot", "response", None),
    ]
    archive_dir = str(tmp_path / "two words")
    pages_df = pages(shuffling_spark, [row[:3] for row in expected], clashing=True)
    assert warc.write_archives(pages_df, archive_dir) == len(expected)
    records_df = warc.resolve_revisits(warc.read_archives(shuffling_spark, archive_dir))
    assert rows(
        records_df, "page_id", "payload", "payload_bytes", "record_type", "refers_to"
    ) == Counter(
        (page_id, (html or "").encode(), len((html or "").encode()), *rest)
        for page_id, _, html, *rest in expected
    )
    assert {"about:blank", "http://f/%0D%0AWARC-Type:%20x", "http://g/é"} < set(
        values(records_df, "url")
    )


def test_small_payloads_can_skip_deduplication_and_offsets_point_to_gzip_members(
    spark, tmp_path
):
    pages_df = pages(spark, [(n, "u", "abc"[: 2 + n % 2]) for n in range(4)])
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert [
        record.page_id for record in records if record.record_type == "revisit"
    ] == [3]
    for record in records:
        content = (tmp_path / record.archive.rpartition("/")[2]).read_bytes()
        assert (
            record.record_id.encode() in gzip.decompress(content[record.offset :])[:120]
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), str(tmp_path))


def test_reads_archives_from_spark_only_filesystem(spark, tmp_path, mounted):
    warc.write_archives(
        pages(spark, [(n, "u", f"{WARC_LIKE_PAYLOAD}{n % 7}") for n in range(40)]),
        str(tmp_path),
    )
    direct, via_spark = (
        rows(warc.read_archives(spark, archive_dir).drop("archive"))
        for archive_dir in (str(tmp_path), mounted)
    )
    assert via_spark == direct and direct.total() == 40


def test_writes_archives_to_spark_only_filesystem(spark, tmp_path, mounted):
    texts = [
        None,
        "",
        WARC_LIKE_PAYLOAD,
        WARC_LIKE_PAYLOAD,
        "\0",
        "long " * 3_400_000,
        *(Random(n).randbytes(99).hex() for n in range(40)),
    ]
    pages_df = pages(spark, [(n, "u", text) for n, text in enumerate(texts)])
    captured_at = datetime(2024, 1, 1)
    for archive_dir in (f"{tmp_path}/direct", f"{mounted}/handed"):
        assert warc.write_archives(
            pages_df, archive_dir, captured_at=captured_at
        ) == len(texts)

    direct, via_spark = (
        warc.read_archives(spark, f"{tmp_path}/{name}") for name in ("direct", "handed")
    )
    direct, via_spark = rows(direct.drop("archive", "offset")), rows(
        via_spark.drop("archive", "offset")
    )
    assert direct.total() == len(texts) and direct <= via_spark
    assert [record_type for _, record_type, *_ in (via_spark - direct).elements()] == [
        "metadata"
    ]


def test_empty_input_produces_no_records(spark, tmp_path, mounted):
    for archive_dir in (f"{tmp_path}/direct", f"{mounted}/handed"):
        assert warc.write_archives(pages(spark, []), archive_dir) == 0
        assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).isEmpty()


def test_retried_task_writes_records_exactly_once(spark, tmp_path, monkeypatch):
    original_page_record = warc._page_record

    def fail_on_first_attempt(page, date):
        if page["page_id"] % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return original_page_record(page, date)

    monkeypatch.setattr(warc, "_page_record", fail_on_first_attempt)
    warc.write_archives(
        pages(spark, [(n, "u", str(n)) for n in range(200)]), str(tmp_path)
    )
    assert values(warc.read_archives(spark, str(tmp_path)), "page_id") == list(
        range(200)
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 100_000])
def test_finds_gzip_members_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    first = gzip.compress(b"one" * 99)
    second = gzip.compress(b"")
    members = list(iter_gzip_members(io.BytesIO(first + second + first), 1_000))
    assert members == [
        (0, b"one" * 99),
        (len(first), b""),
        (len(first + second), b"one" * 99),
    ]
    with pytest.raises(CorruptArchiveError, match="holds over"):
        list(iter_gzip_members(io.BytesIO(first), 100))


def test_parses_record_from_third_party_writer():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nWARC-Block-Digest: SHA-256:{digest}"
    fields, payload = parse_record(
        f"{header}\r\nContent-Length:2\r\n\r\nhi\r\n\r\n".encode()
    )
    assert (fields["note"], payload) == ("two lines", b"hi")


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    # The corrupt records are synthetic.
    valid_record = build_compressed_record({"WARC-Type": "resource"}, b"content")
    archives = {
        "block": gzip.compress(
            gzip.decompress(valid_record).replace(b"content", b"CONTENT")
        )
        + valid_record,
        "payload": build_compressed_record(
            {"WARC-Payload-Digest": "sha1:AAAA"}, b"content"
        ),
        "length": gzip.compress(
            gzip.decompress(valid_record).replace(b"Length: 7", b"Length: 6")
        ),
        "cut": valid_record + valid_record[:-5],
        "text": b"not an archive",
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match=r"\.warc\.gz: "):
        warc.read_archives(spark, str(tmp_path)).collect()

    records = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    errors = {
        row.archive.rpartition("/")[2].removesuffix(".warc.gz"): row.problem
        for row in records
        if row.problem
    }
    expected_substrings = {
        "block": "block-d",
        "payload": "payload-d",
        "length": "Length",
        "cut": "cut off",
        "text": "unreadable",
    }
    assert all(
        substring in errors[name] for name, substring in expected_substrings.items()
    )
    assert [row.payload for row in records if not row.problem] == [b"content"] * 2
