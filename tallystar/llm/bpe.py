"""Byte-level BPE encoding and decoding as column expressions that need no shuffle.

Null text is encoded as an empty string, and null ids decode to empty bytes. Each row is processed in full and
independently, regardless of its length, its id, duplicate rows or other columns. Empty input produces empty
output.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from tallystar.llm import ragged
from tallystar.llm.columns import apply_in_slices, sanitize_text
from tallystar.llm.merging import ID_BYTES, PairMerger
from tallystar.llm.pretokenizer import Pretokenizer

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class BytePairCodec:
    """A byte-level BPE tokenizer in which each token's merge rank is also its id. There are no special tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pretokenizer = Pretokenizer()
        self._merger = PairMerger(ranks)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS_FILE, folder: str | None = None
    ) -> BytePairCodec:
        """Load a file of base64 tokens and ranks, by default from `$TOKENIZER_DIR`. Only the driver needs the file."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token `ids` and their starting byte `offsets` in the UTF-8 text.

        Decoding `ids[i:j]` returns the bytes from `offsets[i]` up to `offsets[j]`.
        """
        return apply_in_slices(
            self._encode_with_offsets,
            sanitize_text(text),
            "ids array<int>, offsets array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. An out-of-vocabulary id raises an error."""
        ids = coalesce(ids, array()).cast("array<bigint>")
        return apply_in_slices(
            lambda id_lists: self._decode(*ragged.from_lists(id_lists)), ids, "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of `packed_ids` (little-endian uint32) and `decoded` bytes."""
        return apply_in_slices(
            self._round_trip, sanitize_text(text), "packed_ids binary, decoded binary"
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = ragged.from_binary(texts)
        piece_bounds = self._pretokenizer.piece_bounds(data, text_bounds)
        packed, packed_bounds = ragged.from_binary(
            self._merger.packed_ids(ragged.to_binary(data, piece_bounds))
        )
        return (
            np.frombuffer(packed, "<i4"),
            packed_bounds[np.searchsorted(piece_bounds, text_bounds)] // ID_BYTES,
        )

    def _decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_bounds = ragged.from_binary(tokens)
        return ragged.to_binary(data, token_bounds[bounds])

    def _encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self._encode(texts)
        starts = ragged.lengths_to_offsets(
            pc.binary_length(self._tokens).take(ids).to_numpy()
        )
        offsets = (
            starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        return ragged.to_structs(
            ids=ragged.to_lists(ids, bounds), offsets=ragged.to_lists(offsets, bounds)
        )

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self._encode(texts)
        return ragged.to_structs(
            packed_ids=ragged.to_binary(ids, ID_BYTES * bounds),
            decoded=self._decode(ids, bounds),
        )
