"""Detect benchmark contamination in a batch of texts using BM25 retrieval and n-gram overlap verification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm import ragged
from tallystar.llm.bm25 import Bm25Index
from tallystar.llm.words import GOLDEN_RATIO, hash_shingles, split_words

# Items are indexed in chunks that start at most STRIDE words apart. Passages start every STRIDE words and are
# twice that long, so any STRIDE consecutive words fall within a single passage.
STRIDE = 64
ASCII_NON_WORD_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNICODE_NON_WORD_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
WORDS_PER_BATCH = 1 << 20
LEAK_METRICS_SCHEMA = (
    "bm25: double, question_overlap: double, answer_overlap: double, overlap: double"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a text leaks a benchmark item. Matching ignores case and punctuation.

    Attributes:
        min_bm25: fraction of an item's BM25 score against itself that a passage must reach to retrieve the item.
        phrase_words: n-gram size. An item's word overlaps if it is part of an n-gram that also occurs in the text.
            A question or answer shorter than this must match in full.
        min_overlap: fraction of a retrieved item's words that must overlap for it to count as leaked.
        min_side_overlap: alternative to `min_overlap`, applied to the question or the answer alone.
        min_words: minimum number of overlapping words for either threshold. Shorter items must match in full.
        quote_words: a match of this many consecutive words always counts as a leak, regardless of item length.
    """

    min_bm25: float = 0.3
    phrase_words: int = 5
    min_overlap: float = 0.5
    min_side_overlap: float = 0.8
    min_words: int = 8
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not 2 * self.phrase_words - 1 <= self.quote_words <= STRIDE:
            raise ValueError(
                f"quote_words must lie between 2 * phrase_words - 1 and {STRIDE}"
            )


class BenchmarkIndex:
    """Search index over benchmark items. Each item i has two sides: its question (2i) and its answer (2i + 1)."""

    def __init__(
        self,
        item_ids: pa.Array,
        questions: pa.Array,
        answers: pa.Array,
        rule: ContaminationRule,
    ) -> None:
        interleaved_idx = np.arange(2 * len(questions)).reshape(2, -1).T.ravel()
        self.item_ids, self.rule = item_ids, rule
        self.words, self.side_bounds = _hash_words(
            pa.concat_arrays([questions, answers]).take(interleaved_idx)
        )
        # Treat an item without an answer as a completion task, using its second half as the answer.
        starts = self.side_bounds[:-1:2]
        answer_starts = self.side_bounds[1::2]
        ends = self.side_bounds[2::2]
        is_completion = (answer_starts == ends) & (
            ends - starts >= 2 * rule.phrase_words
        )
        answer_starts[is_completion] = (starts + ends + 1)[is_completion] // 2

        # Index a side separately if it can leak on its own, unless it already makes up much of a short item.
        index_separately = ~is_completion & (
            np.minimum(answer_starts - starts, ends - answer_starts) >= rule.min_words
        )
        span_offsets = np.union1d(
            self.side_bounds[::2], answer_starts[index_separately]
        )
        lengths = np.diff(span_offsets)
        chunk_counts = -(-lengths // STRIDE)
        relative_starts = (
            ragged.concat_ranges(0, chunk_counts)
            * np.repeat(lengths, chunk_counts)
            // np.repeat(chunk_counts, chunk_counts)
        )
        chunk_starts = np.repeat(span_offsets[:-1], chunk_counts) + relative_starts
        self.item_of_part = np.searchsorted(ends, chunk_starts, "right")
        # Overlap adjacent chunks so that any `quote_words` consecutive words fall within a single chunk.
        chunk_ends = np.append(chunk_starts, len(self.words))[1:] + rule.quote_words - 1
        chunk_sizes = np.minimum(chunk_ends, ends[self.item_of_part]) - chunk_starts
        chunk_words = self.words[ragged.concat_ranges(chunk_starts, chunk_sizes)]
        self.index = Bm25Index(
            chunk_words,
            ragged.lengths_to_offsets(chunk_sizes),
            rule.min_bm25,
            rule.quote_words,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the `item_id` and `LEAK_METRICS_SCHEMA` fields of every item leaked by each text."""
        words, offsets = _hash_words(texts)
        candidates = self._retrieve(words, offsets)
        text_idx = candidates["text"].to_numpy()
        item_idx = candidates["item"].to_numpy()
        side_idx = (2 * item_idx[:, None] + [0, 1]).ravel()
        rule = self.rule
        count_overlap = partial(self._overlapped_words, words, offsets)
        overlap_counts = count_overlap(
            np.repeat(text_idx, 2), side_idx, self.side_bounds, rule.phrase_words
        ).reshape(-1, 2)
        lengths = np.diff(self.side_bounds)[side_idx].reshape(-1, 2)

        side_overlap = overlap_counts / np.maximum(lengths, 1)
        overlap = overlap_counts.sum(1) / lengths.sum(1)
        is_item_match = (overlap >= rule.min_overlap) & (
            overlap_counts.sum(1) >= np.minimum(lengths.sum(1), rule.min_words)
        )
        is_leaked = is_item_match | (
            (side_overlap >= rule.min_side_overlap) & (overlap_counts >= rule.min_words)
        ).any(1)
        is_partial = ~is_leaked & overlap_counts.any(1)
        is_leaked[is_partial] = (
            count_overlap(
                text_idx[is_partial],
                item_idx[is_partial],
                self.side_bounds[::2],
                rule.quote_words,
            )
            > 0
        )
        leak_records = ragged.to_structs(
            item_id=self.item_ids.take(item_idx[is_leaked]),
            bm25=candidates["bm25"].to_numpy()[is_leaked],
            question_overlap=side_overlap[is_leaked, 0],
            answer_overlap=side_overlap[is_leaked, 1],
            overlap=overlap[is_leaked],
        )
        return ragged.to_lists(
            leak_records,
            np.searchsorted(text_idx[is_leaked], np.arange(len(texts) + 1)),
        )

    def _retrieve(self, words: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
        """Query the index with every passage and return the maximum `bm25` score per (`text`, `item`) pair."""
        passage_offsets = ragged.lengths_to_offsets(
            np.maximum((np.diff(offsets) - 1) // STRIDE, 1)
        )
        term_ids = self.index.term_numbers(words)
        in_vocab_idx = np.flatnonzero(term_ids >= 0)
        text_idx = ragged.parent_indices(offsets)[in_vocab_idx]
        first_passage = passage_offsets[text_idx]
        last_passage = passage_offsets[text_idx + 1] - 1
        stride_idx = first_passage + (in_vocab_idx - offsets[text_idx]) // STRIDE
        keys = np.sort(
            (
                np.stack(
                    [
                        np.maximum(stride_idx - 1, first_passage),
                        np.minimum(stride_idx, last_passage),
                    ]
                )
                << 32
                | term_ids[in_vocab_idx]
            ).ravel()
        )
        keys = keys[ragged.run_offsets(keys)[:-1]]
        term_offsets = np.searchsorted(keys, np.arange(passage_offsets[-1] + 1) << 32)

        passage_idx, chunk_idx, scores = self.index.search(
            keys & 0xFFFFFFFF, term_offsets
        )
        hits = {
            "text": ragged.parent_indices(passage_offsets)[passage_idx],
            "item": self.item_of_part[chunk_idx],
            "bm25": scores,
        }
        return pd.DataFrame(hits).groupby(["text", "item"], as_index=False).max()

    def _overlapped_words(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        span_idx: np.ndarray,
        span_offsets: np.ndarray,
        ngram_size: int,
    ) -> np.ndarray:
        """Count the span's words covered by shared n-grams for each (text, span) pair. A span is a side or an item."""
        lengths = np.diff(span_offsets)[span_idx]
        sizes = np.minimum(lengths, ngram_size)
        overlap_counts = np.zeros(len(span_idx), np.int64)
        for size in np.unique(sizes[sizes > 0]):
            pairs = np.flatnonzero(sizes == size)
            unique_text_idx = np.unique(text_idx[pairs])
            text_ngrams = np.sort(
                _hash_ngrams(words, offsets, unique_text_idx, unique_text_idx, size)[0]
            )
            for batch in ragged.batches(lengths[pairs], WORDS_PER_BATCH):
                span_ngrams, pair_offsets = _hash_ngrams(
                    self.words,
                    span_offsets,
                    span_idx[pairs[batch]],
                    text_idx[pairs[batch]],
                    size,
                )
                match_idx = np.flatnonzero(
                    text_ngrams.take(
                        np.searchsorted(text_ngrams, span_ngrams), mode="clip"
                    )
                    == span_ngrams
                )
                pair_idx = ragged.parent_indices(pair_offsets)[match_idx]
                # Count only the words not already covered by the previous matching n-gram.
                new_word_counts = np.minimum(
                    np.diff(match_idx + pair_idx * size, prepend=-size), size
                )
                overlap_counts[pairs[batch]] = np.bincount(
                    pair_idx, new_word_counts, len(pair_offsets) - 1
                )
        return overlap_counts


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash case-folded alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        f"({UNSPACED_SCRIPT_PATTERN})|{UNICODE_NON_WORD_PATTERN}",
        r" \1 ",
    )
    words = split_words(
        *ragged.from_binary(pc.replace_substring(normalized, "ß", "ss")),
        ASCII_NON_WORD_BYTES,
    )
    return words.hashes, words.bounds


def _hash_ngrams(
    words: np.ndarray,
    offsets: np.ndarray,
    selected_idx: np.ndarray,
    text_idx: np.ndarray,
    ngram_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of the selected word lists, salting each list's hashes with its text index."""
    lengths = np.diff(offsets)[selected_idx]
    selected_words = words[ragged.concat_ranges(offsets[selected_idx], lengths)]
    hashes, ngram_offsets = hash_shingles(
        selected_words, ragged.lengths_to_offsets(lengths), ngram_size
    )
    return (
        hashes
        + np.repeat(text_idx.astype(np.uint64) * GOLDEN_RATIO, np.diff(ngram_offsets)),
        ngram_offsets,
    )
