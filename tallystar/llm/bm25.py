"""A BM25 inverted index that finds every entry above a score threshold with block-max WAND (Ding and Suel, 2011).

All posting lists are split at the same entry positions into blocks of eight entries, and each block stores its
maximum weight. Queries are processed in batches. A block is skipped if the sum of the query's block maxima is
below the threshold. In the remaining blocks, the WAND cursors advance from pivot to pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tallystar.llm import ragged

K1, B = 1.2, 0.75
BLOCK_SIZE = 8
# Maps a block's postings bitmask to its cursor position: the lowest set bit, or BLOCK_SIZE if the mask is empty.
LOWEST_SET_BIT = np.array(
    [BLOCK_SIZE]
    + [(bits & -bits).bit_length() - 1 for bits in range(1, 1 << BLOCK_SIZE)]
)
CELLS_AT_ONCE = 1 << 18
SCORE_TOLERANCE = 1e-9


class Bm25Index:
    """A BM25 index over entries given as lists of word hashes. Scores are normalized by each entry's self-score.

    An entry's threshold is the lower of `min_share` and the minimum score of any `window_size` consecutive words,
    so a query that quotes that many words always matches it. Weights are stored divided by their entry's threshold.
    """

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, min_share: float, window_size: int
    ) -> None:
        lengths = np.diff(bounds)
        term_ids, vocabulary = pd.factorize(words)
        keys = term_ids * len(lengths) + ragged.parent_indices(bounds)
        postings, posting_ids, term_freqs = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, len(lengths))
        doc_freqs = np.bincount(term_ids)
        idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = lengths[entry_ids] * len(lengths) / len(words)
        weights = (
            idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_lengths))
        )
        self_scores = np.bincount(entry_ids, weights, len(lengths))
        min_window_scores = _min_window_scores(
            posting_ids, weights, bounds, window_size
        )
        thresholds = np.minimum(min_share * self_scores, min_window_scores) * (
            1 - SCORE_TOLERANCE
        )
        self.threshold_shares = thresholds / self_scores

        # Entries with similar thresholds have similar weights, so sorting by threshold keeps the block maxima tight.
        self.entry_at = np.argsort(thresholds, kind="stable")
        self.block_count = len(lengths) // BLOCK_SIZE + 1
        blocks, slots = np.divmod(np.argsort(self.entry_at)[entry_ids], BLOCK_SIZE)
        cells, cell_ids = np.unique(
            term_ids * self.block_count + blocks, return_inverse=True
        )
        self.terms = pd.Index(vocabulary)
        self.cell_bounds = np.searchsorted(
            cells // self.block_count, np.arange(len(vocabulary) + 1)
        )
        self.cell_blocks = cells % self.block_count
        self.cell_weights = np.zeros((len(cells), BLOCK_SIZE))
        self.cell_weights[cell_ids, slots] = weights / thresholds[entry_ids]
        self.cell_maxima = self.cell_weights.max(axis=1)
        self.cell_postings = np.packbits(self.cell_weights > 0, bitorder="little")

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is not in the index."""
        return self.terms.get_indexer(words)

    def search(
        self, term_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query, entry and score of each match above the threshold. Queries list distinct term ids."""
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        cell_counts = np.diff(self.cell_bounds)[term_ids]
        cells_per_query = ragged.segment_sums(cell_counts, bounds)
        for batch in ragged.batches(cells_per_query + self.block_count, CELLS_AT_ONCE):
            term_slice = slice(bounds[batch.start], bounds[batch.stop])
            cells = ragged.concat_ranges(
                self.cell_bounds[term_ids[term_slice]], cell_counts[term_slice]
            )
            query_offsets = np.arange(batch.stop - batch.start) * self.block_count
            pair_ids = np.repeat(
                query_offsets, cells_per_query[batch]
            ) + self.cell_blocks.take(cells)
            is_candidate = np.bincount(pair_ids, self.cell_maxima.take(cells)) >= 1
            selected = np.flatnonzero(is_candidate.take(pair_ids))
            for pair_id, slot, score in self._pivot(
                np.flatnonzero(is_candidate), pair_ids[selected], cells[selected]
            ):
                query, block = np.divmod(pair_id, self.block_count)
                entry = self.entry_at[block * BLOCK_SIZE + slot]
                matches.append(
                    (batch.start + query, entry, score * self.threshold_shares[entry])
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _pivot(
        self, pair_ids: np.ndarray, cell_pair_ids: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple]:
        """Run WAND on all (query, block) pairs at once. Each cell is one term's cursor within a block."""
        pair_index = np.searchsorted(pair_ids, cell_pair_ids)
        postings = self.cell_postings[cells]
        while len(cells):
            cursors = pair_index * BLOCK_SIZE + LOWEST_SET_BIT[postings]
            maxima = np.bincount(
                cursors, self.cell_maxima[cells], len(pair_ids) * BLOCK_SIZE
            ).reshape(-1, BLOCK_SIZE)
            # The pivot is the first entry where the cumulative upper bound of the cursors reaches the threshold.
            pivots = np.count_nonzero(maxima.cumsum(axis=1) < 1, axis=1)
            has_pivot = pivots[pair_index] < BLOCK_SIZE
            pair_index = pair_index[has_pivot]
            cells = cells[has_pivot]
            postings = postings[has_pivot]

            scores = np.bincount(
                pair_index, self.cell_weights[cells, pivots[pair_index]], len(pair_ids)
            )
            yield pair_ids[scores >= 1], pivots[scores >= 1], scores[scores >= 1]
            postings = postings & -(2 << pivots[pair_index])
            pair_index = pair_index[postings > 0]
            cells = cells[postings > 0]
            postings = postings[postings > 0]


def _min_window_scores(
    posting_ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return each entry's minimum score over windows of `size` words, or infinity if the entry is shorter."""
    window_counts = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = ragged.concat_ranges(bounds[:-1], window_counts)
    # Query terms are deduplicated, so a word adds nothing if its previous occurrence is in the same window.
    repeat_gaps = (
        pd.Series(np.arange(len(posting_ids)))
        .groupby(posting_ids)
        .diff()
        .fillna(size)
        .to_numpy()
    )
    scores = sum(
        weights[posting_ids[starts + offset]] * (repeat_gaps[starts + offset] > offset)
        for offset in range(size)
    )
    min_scores = np.full(len(window_counts), np.inf)
    np.minimum.at(
        min_scores, np.repeat(np.arange(len(window_counts)), window_counts), scores
    )
    return min_scores
