"""Shuffle arrays in bulk. A message is a row with an `address`, a `sender` and one column of packed arrays.

For operators that produce one value per token, the overhead of a row per value would far exceed the data itself.
Tasks therefore pre-aggregate their input and send a single compressed row to each destination.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.frames import union_all

# Per-array header: dtype, byte width of the largest value, and length.
HEADER_FORMAT = "<3sBI"

Inbox = dict[str, dict[int, bytes]]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays one byte plane at a time, since the high bytes of small values barely vary."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        unsigned = np.ascontiguousarray(array).view(f"<u{array.itemsize}")
        width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(
                struct.pack(HEADER_FORMAT, array.dtype.str.encode(), width, len(array))
            )
        )
        for plane in unsigned.view(np.uint8).reshape(-1, array.itemsize).T[:width]:
            chunks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    offset = 0
    arrays = []
    while offset < len(data):
        dtype_code, width, length = struct.unpack_from(HEADER_FORMAT, data, offset)
        offset += struct.calcsize(HEADER_FORMAT)
        dtype = np.dtype(dtype_code.decode())
        values = np.zeros((length, dtype.itemsize), np.uint8)
        for plane in range(width):
            values[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(values.reshape(-1).view(dtype))
    return arrays


def concat_messages(by_sender: dict[int, bytes]) -> list[np.ndarray]:
    """Unpack messages of the same kind and concatenate their corresponding arrays in sender order."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, by_sender.values()))]


def select_messages(df: DataFrame, kind: str, alias: str | None = None) -> DataFrame:
    """Select messages of one kind, optionally under an alias. Each kind has its own column, so the others are pruned."""
    return df.filter(isnotnull(kind)).select(
        "address", "sender", col(kind).alias(alias or kind)
    )


def deliver(
    handler: Callable[[int, Inbox], Iterable[dict[str, Any]]],
    output_ddl: str,
    *messages: DataFrame,
) -> DataFrame:
    """Call `handler` once per address with its messages, keyed by kind and sorted by sender, and return the rows it yields.

    Output rows have the columns in `output_ddl`, plus `address` and `sender`, which default to the receiving address.
    """
    schema = StructType.fromDDL(f"address long, sender long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        address = group["address"][0].as_py()
        senders = group["sender"].to_pylist()
        inbox = {
            kind: dict(
                sorted(
                    message
                    for message in zip(senders, group[kind].to_pylist())
                    if message[1] is not None
                )
            )
            for kind in group.column_names[2:]
        }
        rows = [
            {"address": address, "sender": address, **row}
            for row in handler(address, inbox)
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    return union_all(messages).groupBy("address").applyInArrow(process_group, schema)
