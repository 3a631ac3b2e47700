"""A pair of Bloom filters for detecting potentially duplicate hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# All bits for a hash are stored in one 64-bit word, so a lookup needs a single memory access.
HASH_BIT_SHIFTS = (46, 52, 58)


@dataclass
class DuplicateBloomFilter:
    """Tracks duplicate hashes. `twice` has no false negatives, even for duplicates split across merged filters."""

    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def empty(cls, num_words: int) -> DuplicateBloomFilter:
        """Create a pair of empty filters with `num_words` 64-bit words each."""
        return cls(np.zeros(num_words, np.uint64), np.zeros(num_words, np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        """Record one occurrence for each element of `hashes`."""
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        duplicates = unique_hashes[(counts > 1) | holds(self.once, unique_hashes)]
        np.bitwise_or.at(self.twice, *_get_bit_positions(duplicates, len(self.twice)))
        np.bitwise_or.at(self.once, *_get_bit_positions(unique_hashes, len(self.once)))

    def merge(self, other: DuplicateBloomFilter) -> DuplicateBloomFilter:
        """Return the merged filters. Hashes present in both inputs are marked as duplicates."""
        return DuplicateBloomFilter(
            self.once | other.once, self.twice | other.twice | self.once & other.once
        )


def holds(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in a single Bloom filter. False positives are possible."""
    word_idx, masks = _get_bit_positions(hashes, len(bloom_filter))
    return bloom_filter[word_idx] & masks == masks


def _get_bit_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in HASH_BIT_SHIFTS]
    )
    return (hashes % num_words).astype(np.intp), masks
