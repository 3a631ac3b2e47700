"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 32 << 10
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


class CorruptArchiveError(ValueError):
    """Raised when an archive has invalid compression, framing or digests."""


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting null fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's stream offset and decompressed contents, keeping one member in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        start = offset
        decompressor = zlib.decompressobj(GZIP_WBITS)
        member = bytearray()
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise CorruptArchiveError(f"the gzip member at byte {start} is cut off")
            try:
                member += decompressor.decompress(pending)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at byte {start} is unreadable: {error}"
                ) from error
            if len(member) > max_bytes:
                raise CorruptArchiveError(
                    f"the gzip member at byte {start} holds over {max_bytes} bytes"
                )
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, bytes(member)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields (keyed by lowercase name) and payload, verifying Content-Length and digests."""
    header, _, body = member.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    length = parse_long(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        raise CorruptArchiveError("not a WARC record")
    if body[length:] != BLANK_LINE:
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )

    payload = block = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block[HTTP_HEADER_END_PATTERN.search(block).end() :]
    _verify_digest(block, fields, "warc-block-digest")
    # Revisit and segmented records do not contain the full payload, so their payload digest cannot be verified.
    if fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields:
        _verify_digest(payload, fields, "warc-payload-digest")
    return fields, payload


def parse_long(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is missing or invalid."""
    number = int(value) if value and re.fullmatch("-?[0-9]{1,19}", value) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(data: bytes, fields: Mapping[str, str], name: str) -> None:
    if name not in fields:
        return
    label, _, expected = fields[name].partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptArchiveError(f"{name} uses the unknown algorithm {label}")
    digest = hashlib.new(algorithm, data).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise CorruptArchiveError(f"{name} does not match")
