"""Tokenize batches of texts into 64-bit word and shingle hashes, ignoring ASCII case."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallystar.llm import ragged

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Each word's hash and byte range, plus the offsets that delimit each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunks, each mixed with its distance from the end of the range."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    offsets = ragged.lengths_to_offsets(chunk_counts)
    positions = np.arange(0, 8 * offsets[-1], 8) + np.repeat(
        starts - 8 * offsets[:-1], chunk_counts
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_view[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip")
    return ragged.segment_sums(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO), offsets
    )


def split_words(
    data: bytes, text_offsets: np.ndarray, separators: bytes = WHITESPACE_BYTES
) -> WordSpans:
    """Split texts into words: maximal runs of non-separator bytes that do not cross a text boundary."""
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(
        hash_spans(data.lower(), starts, ends),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of `size` consecutive words and return the hashes with their per-text offsets.

    A text with fewer than `size` words produces one shingle, and an empty text produces none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    starts = ragged.concat_ranges(offsets[:-1], counts)
    text_lengths = np.repeat(lengths, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(size):
        shingles = mix64(
            shingles + hashes.take(starts + step, mode="clip") * (text_lengths > step)
        )
    return shingles, ragged.lengths_to_offsets(counts)
