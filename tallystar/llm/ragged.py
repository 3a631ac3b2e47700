"""Ragged arrays stored as flat `values` plus `offsets`: list i is `values[offsets[i]:offsets[i + 1]]`.

This matches Arrow's memory layout, so tasks can process a whole batch of texts without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def batches(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_binary(array: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    _, offsets_buffer, data = (large_array := array.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists are treated as empty."""
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
