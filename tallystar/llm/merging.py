"""Byte pair encoding (BPE): repeatedly merge a piece's adjacent tokens, lowest rank first and leftmost on ties."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from tallystar.llm import ragged

NO_RANK = 2**31 - 1
ID_BYTES = 4
# Vectorized merging is quadratic in piece length, so longer pieces use a heap.
MAX_VECTORIZED_LENGTH = 96
CACHED_PIECES = 400_000


class PairMerger:
    """Encodes pieces as token ids, packed as little-endian 32-bit integers, and caches the results."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pair_to_rank = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs = pd.Index(pair_to_rank, np.int64)
        self.pair_ranks = np.array([*pair_to_rank.values(), NO_RANK])
        self.cache: dict[bytes, bytes] = {}

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece. Pieces already in the vocabulary skip merging."""
        if not 0 < len(self.cache) <= len(self.ranks) + CACHED_PIECES:
            self.cache = {
                token: rank.to_bytes(ID_BYTES, "little")
                for token, rank in self.ranks.items()
            }
        cache = self.cache
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if uncached := [
            piece
            for piece in distinct
            if piece not in cache and len(piece) <= MAX_VECTORIZED_LENGTH
        ]:
            cache.update(
                zip(
                    uncached,
                    self._merge_in_step(uncached).to_numpy(zero_copy_only=False),
                )
            )
        packed = [cache.get(piece) or self._merge_by_heap(piece) for piece in distinct]
        return pa.array(packed, pa.binary()).take(dict_encoded.indices)

    def _merge_in_step(self, pieces: list[bytes]) -> pa.Array:
        """Merge pieces in vectorized passes. Each pass applies one merge per piece and removes finished pieces."""
        data, offsets = ragged.from_binary(pa.array(pieces))
        ids = self.byte_ranks[np.frombuffer(data, np.uint8)]
        piece_idx = ragged.parent_indices(offsets)
        ranks = self._ranks_with_next(ids, piece_idx, np.arange(len(ids)))
        finished_ids, finished_piece_idx = [], []
        while len(ids):
            offsets = ragged.run_offsets(piece_idx)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            can_merge = best >> 32 != NO_RANK
            keep_mask = np.repeat(can_merge, np.diff(offsets))
            finished_ids.append(ids[~keep_mask])
            finished_piece_idx.append(piece_idx[~keep_mask])

            merge_idx = best[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = ranks[merge_idx]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            ids = ids[keep_mask]
            piece_idx = piece_idx[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_with_next(ids, piece_idx, stale)

        piece_idx = np.concatenate(finished_piece_idx)
        ids = np.concatenate(finished_ids)[np.argsort(piece_idx, kind="stable")]
        return ragged.to_binary(
            ids.astype("<u4"),
            ID_BYTES * ragged.lengths_to_offsets(np.bincount(piece_idx)),
        )

    def _ranks_with_next(
        self, ids: np.ndarray, piece_idx: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(ids) - 1)
        ranks = self.pair_ranks[self.pairs.get_indexer(ids[left] << 32 | ids[right])]
        return np.where(
            (right > left) & (piece_idx[left] == piece_idx[right]), ranks, NO_RANK
        )

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Merge one piece as a linked list of byte ranges. Queued merges are skipped if either token has changed."""
        token_end = list(range(1, len(piece) + 2))
        prev_start = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_end[start]) < len(piece):
                if (
                    rank := self.ranks.get(piece[start : token_end[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_end[middle]))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        ids = [
            self.ranks[piece[start:end]]
            for start, end in enumerate(token_end[:-1])
            if end
        ]
        return np.array(ids, "<u4").tobytes()
