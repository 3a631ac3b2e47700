"""Split texts into short passages and extract hashed word features and style features for each."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallystar.llm import ragged
from tallystar.llm.words import WHITESPACE_BYTES, split_words

PASSAGE_WORDS = 48
WORD_BUCKETS = 1 << 14
SHORT_WORD_BYTES = 3
# Bytes are counted per group. All remaining bytes, mostly from non-ASCII letters, fall into one extra group.
BYTE_GROUPS = (
    WHITESPACE_BYTES.decode(),
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
BYTE_TO_GROUP = bytes(
    next(
        (index for index, group in enumerate(BYTE_GROUPS) if chr(byte) in group),
        len(BYTE_GROUPS),
    )
    for byte in range(256)
)


class PassageBags(NamedTuple):
    """Texts represented as bags of passages, with a `style` feature vector and a list of hashed `words` per passage."""

    style: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    passage_counts: np.ndarray

    def pick(self, text_idx: np.ndarray) -> PassageBags:
        """Return the bags for the texts at the given indices."""
        passage_idx = ragged.concat_ranges(
            ragged.lengths_to_offsets(self.passage_counts)[text_idx],
            self.passage_counts[text_idx],
        )
        word_idx = ragged.concat_ranges(
            ragged.lengths_to_offsets(self.word_counts)[passage_idx],
            self.word_counts[passage_idx],
        )
        return PassageBags(
            self.style[passage_idx],
            self.words[word_idx],
            self.word_counts[passage_idx],
            self.passage_counts[text_idx],
        )


def build_passage_bags(texts: pa.Array) -> PassageBags:
    """Featurize texts as non-overlapping passages, each a line or a chunk of a long line. Texts without words have none."""
    data, text_offsets = ragged.from_binary(texts)
    words = split_words(data, text_offsets)
    line_breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    line_offsets = np.union1d(words.bounds, np.searchsorted(words.starts, line_breaks))
    passage_starts = np.flatnonzero(
        ragged.concat_ranges(0, np.diff(line_offsets)) % PASSAGE_WORDS == 0
    )
    passage_offsets = np.append(passage_starts, len(words.hashes))
    word_counts = np.diff(passage_offsets)
    word_lengths = words.ends - words.starts

    word_keys = (
        ragged.parent_indices(passage_offsets).view(np.uint64) << 32
        | words.hashes >> 32
    )
    sorted_keys = np.sort(word_keys)
    word_flags = [
        word_keys == np.roll(word_keys, 1),
        sorted_keys == np.roll(sorted_keys, 1),
        word_lengths <= SHORT_WORD_BYTES,
    ]
    word_flags[0][:1] = word_flags[1][:1] = False
    word_ratios = [
        ragged.segment_sums(flags, passage_offsets, np.float32) / word_counts
        for flags in word_flags
    ]
    passage_bytes = ragged.segment_sums(word_lengths, passage_offsets)
    byte_ratios = (
        _count_byte_groups(data, words.starts[passage_starts])[:, 1:]
        / passage_bytes[:, None]
    )
    style = np.column_stack(
        [
            np.sqrt(byte_ratios),
            *word_ratios,
            np.log(word_counts),
            np.log(passage_bytes / word_counts),
        ]
    )
    word_buckets = (words.hashes % WORD_BUCKETS).astype(np.int32)
    return PassageBags(
        style.astype(np.float32),
        word_buckets,
        word_counts,
        np.diff(np.searchsorted(passage_starts, words.bounds)),
    )


def _count_byte_groups(data: bytes, starts: np.ndarray) -> np.ndarray:
    n_groups = len(BYTE_GROUPS) + 1
    offsets = np.append(starts, len(data))
    flat_idx = (
        ragged.parent_indices(offsets) * n_groups
        + np.frombuffer(data.translate(BYTE_TO_GROUP), np.uint8)[offsets[0] :]
    )
    return np.bincount(flat_idx, minlength=len(starts) * n_groups).reshape(-1, n_groups)
