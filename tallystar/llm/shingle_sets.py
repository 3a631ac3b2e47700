"""Shingle sets stored as sorted hash arrays, so the first k values of a set are its bottom-k sketch."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa

from tallystar.llm import ragged
from tallystar.llm.words import hash_shingles, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two texts' shingle sets, as a percentage.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        sketch_size: Number of smallest shingle hashes kept in a text's sketch.
        miss_probability: Maximum probability that the sketch filter misses a given near-duplicate pair.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def least_full_overlap(self) -> int:
        """Return the minimum overlap of near duplicates in a full union sketch, allowing for `miss_probability`."""
        size, prob = self.sketch_size, self.percent / 100
        tails = accumulate(
            comb(size, hits) * prob**hits * (1 - prob) ** (size - hits)
            for hits in range(size)
        )
        return max(1, sum(tail <= self.miss_probability for tail in tails))

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle hashes in ascending order."""
        return pa.array(self._sets(texts), pa.list_(pa.int64()))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's `set_digest` (identical for equal shingle sets), `n_shingles` and `sketch`."""
        sets = self._sets(texts)
        return ragged.to_structs(
            set_digest=pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in sets], pa.binary()
            ),
            n_shingles=pa.array(map(len, sets), pa.int64()),
            sketch=pa.array(
                [hashes[: self.sketch_size] for hashes in sets], pa.list_(pa.int64())
            ),
        )

    def spanning_links(self, candidates: pa.Table) -> pa.Table:
        """Return edges connecting near duplicates in a bounded table of `node`, `shingles`, `least_overlap`, `is_guest`.

        Rows where `is_guest` is false are compared with rows where it is true; if it is null, all pairs are compared.
        Pairs that are already connected are skipped. Each node produces at most one edge, whose `other` is the
        smallest node in its connected component.
        """
        candidates = candidates.sort_by("is_guest")
        nodes = candidates["node"].to_numpy()
        min_overlap = candidates["least_overlap"].to_numpy()
        sides = candidates["is_guest"].to_pylist()
        right_start = sides.count(False)
        left_count = len(sides) - sides.count(True)
        sets = _ShingleSets(candidates["shingles"].combine_chunks(), self.sketch_size)
        sizes, roots = sets.sizes, nodes.copy()
        for left in range(left_count):
            others = np.arange(max(left + 1, right_start), len(nodes))
            smaller = np.minimum(sizes[left], sizes[others])
            larger = np.maximum(sizes[left], sizes[others])
            others = others[
                (roots[others] != roots[left])
                & (100 * smaller >= self.percent * larger)
            ]
            if not len(others):
                continue
            sets.compare_with(left)
            required_overlap = np.maximum(min_overlap[left], min_overlap[others])
            others = others[sets.union_sketch_overlaps(others) >= required_overlap]
            intersections = sets.intersections(others)
            matches = others[
                100 * intersections
                >= self.percent * (sizes[left] + sizes[others] - intersections)
            ]
            if len(matches):
                merged_roots = np.append(roots[matches], roots[left])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(*ragged.from_binary(texts))
        hashes, offsets = hash_shingles(words.hashes, words.bounds, self.shingle_words)
        sorted_hashes = (
            np.sort(hashes[start:end].view(np.int64))
            for start, end in pairwise(offsets.tolist())
        )
        return [values[ragged.run_offsets(values)[:-1]] for values in sorted_hashes]


class _ShingleSets:
    """Shingle sets with a shared dictionary encoding, for comparison against one selected set at a time."""

    def __init__(self, sets: pa.Array, sketch_size: int) -> None:
        hashes, self.bounds = ragged.from_lists(sets)
        self.shingles, unique_hashes = pd.factorize(hashes)
        self.sizes = np.diff(self.bounds)
        self.slots = np.arange(sketch_size)
        prefixes = self.shingles.take(self.bounds[:-1, None] + self.slots, mode="clip")
        self.sketches = np.where(
            self.slots < self.sizes[:, None], prefixes, len(unique_hashes)
        )
        self.rank_in_chosen = np.zeros(len(unique_hashes) + 1, np.int32)
        self.chosen = self.shingles[:0]

    def compare_with(self, index: int) -> None:
        self.rank_in_chosen[self.chosen] = 0
        self.chosen = self.shingles[self.bounds[index] : self.bounds[index + 1]]
        self.rank_in_chosen[self.chosen] = np.arange(1, len(self.chosen) + 1)

    def union_sketch_overlaps(self, others: np.ndarray) -> np.ndarray:
        """Count how many of the k smallest values in each union with the selected set belong to both sets."""
        ranks = self.rank_in_chosen[self.sketches[others]]
        is_shared = ranks > 0
        rank_in_union = ranks + self.slots + 1 - is_shared.cumsum(axis=1)
        return np.count_nonzero(is_shared & (rank_in_union <= len(self.slots)), axis=1)

    def intersections(self, others: np.ndarray) -> np.ndarray:
        other_shingles = self.shingles[
            ragged.concat_ranges(self.bounds[others], self.sizes[others])
        ]
        return ragged.segment_sums(
            self.rank_in_chosen[other_shingles] > 0,
            ragged.lengths_to_offsets(self.sizes[others]),
            np.int64,
        )
