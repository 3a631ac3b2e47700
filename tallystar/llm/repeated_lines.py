"""Line-level deduplication of boilerplate shared across documents, such as notices and footers.

The first pass builds two Bloom filters, for line hashes seen at least once and at least twice. The second
pass shuffles only the candidate lines that match the second filter, confirms duplicates by SHA-256 and picks
the document that keeps each one. The filters only reduce shuffle size; they never affect which lines are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallystar.llm import ragged
from tallystar.llm.bloom import DuplicateBloomFilter, holds
from tallystar.llm.columns import (
    apply_in_slices,
    bind_once,
    row_key,
    iter_slices,
    sanitize_text,
)
from tallystar.llm.parcels import pack_arrays, unpack
from tallystar.llm.staging import join_staged, materialize
from tallystar.llm.words import WHITESPACE_BYTES, hash_spans

LINES_PER_FILTER_WORD = 4
SEGMENT_WORDS = 1 << 12


class _HashedLines(NamedTuple):
    texts: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines whose key appears in at least `min_documents` documents from all but one of those documents.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased. Null or empty text counts as one
    empty line. Rows with the same `doc_id` count as one document but are cleaned individually. The same
    applies to rows with a null ID, which never keep a duplicate line. Texts are never truncated, and empty
    input yields no rows.

    Attributes:
        min_length: minimum key length in code points. Lines with shorter keys are always kept.
        keep: whether the smallest (`first`) or largest (`last`) `doc_id` keeps its copies of a duplicate line.
        max_filter_bytes: maximum size of each Bloom filter, one of which is broadcast. Filters use two bytes per
            line up to this limit. Beyond it, more false positives are shuffled, but the result is unchanged.
    """

    min_documents: int = 3
    min_length: int = 20
    keep: Literal["first", "last"] = "first"
    max_filter_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "min_documents must be at least 2, and keep must be 'first' or 'last'"
            )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_lines`, `n_dropped` and deduplicated `text`. Other columns are ignored."""
        return self._cleaned(documents.select("doc_id", "text")).select(
            "row.doc_id", "n_lines", "n_dropped", "text"
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return all rows and columns, regardless of column names, updating `text` only where lines are dropped."""
        text = when(col("n_dropped") > 0, col("text")).otherwise(col("row.text"))
        return (
            self._cleaned(documents)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def suspects(self, documents: DataFrame) -> DataFrame:
        """Return candidate lines that may occur in multiple rows: `row_key`, `doc_id`, line `number` and key `digest`."""
        texts = documents.select("doc_id", sanitize_text("text").alias("text"))
        broadcast_filter = documents.sparkSession.sparkContext.broadcast(
            self._seen_twice(texts.select("text"))
        )
        find_candidates = partial(
            _find_candidate_duplicates, self.min_length, broadcast_filter
        )
        candidates = apply_in_slices(
            find_candidates, col("text"), "array<struct<number: int, key: string>>"
        )
        keyed_rows = texts.select(
            row_key("doc_id", "text").alias("row_key"),
            "doc_id",
            candidates.alias("lines"),
        )
        # Unlike inline, inline_outer adds no inferred filter on the array, which would make Spark run the lookup twice.
        lines = keyed_rows.select("row_key", "doc_id", inline_outer("lines")).filter(
            isnotnull("key")
        )
        return lines.select(
            "row_key", "doc_id", "number", unhex(sha2("key", 256)).alias("digest")
        )

    def _cleaned(self, documents: DataFrame) -> DataFrame:
        candidates = materialize(self.suspects(documents))
        retained_doc_id = F.min("doc_id") if self.keep == "first" else F.max("doc_id")
        doc_count = count_distinct(struct("doc_id"))
        key_stats = candidates.groupBy("digest").agg(
            doc_count.alias("holders"), retained_doc_id.alias("keeper")
        )
        duplicate_keys = materialize(
            key_stats.filter(col("holders") >= self.min_documents).drop("holders")
        )
        dropped_lines = join_staged(
            candidates, duplicate_keys, "digest", "inner"
        ).filter("doc_id IS DISTINCT FROM keeper")
        dropped_lines = materialize(
            dropped_lines.groupBy("row_key").agg(collect_set("number").alias("dropped"))
        )

        rows = documents.select(
            struct("*").alias("row"), row_key("doc_id", "text").alias("row_key")
        )
        text = sanitize_text("row.text")
        deduplicated_text = bind_once(split(text, "\n"), _join_remaining_lines)
        return join_staged(rows, dropped_lines, "row_key").select(
            "row",
            size(split(text, "\n")).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
            when(isnull("dropped"), text).otherwise(deduplicated_text).alias("text"),
        )

    def _seen_twice(self, texts: DataFrame) -> np.ndarray:
        """Build the seen-twice Bloom filter by merging per-partition filters, segment by segment, on the executors."""
        line_count = texts.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
        num_words = max(
            1, min(line_count // LINES_PER_FILTER_WORD, self.max_filter_bytes // 8)
        )
        segments = texts.mapInArrow(
            partial(_build_filter_segments, self.min_length, num_words),
            "start long, filters binary",
        )
        merged = segments.groupBy("start").applyInArrow(
            _merge_segment, "start long, twice binary"
        )
        duplicate_filter = np.zeros(num_words, np.uint64)
        for start, packed in merged.collect():
            [duplicate_filter[start : start + SEGMENT_WORDS]] = unpack(packed)
        return duplicate_filter


def _build_filter_segments(
    min_length: int, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = DuplicateBloomFilter.empty(words)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            lines = _hash_long_lines(texts, min_length)
            _, unique_indices = np.unique(
                lines.hashes + lines.texts.view(np.uint64), return_index=True
            )
            filters.add(lines.hashes[unique_indices])
    for start in range(0, words, SEGMENT_WORDS):
        segment = slice(start, start + SEGMENT_WORDS)
        yield pa.record_batch(
            {
                "start": [start],
                "filters": [pack_arrays(filters.once[segment], filters.twice[segment])],
            }
        )


def _find_candidate_duplicates(
    min_length: int, twice: Broadcast, texts: pa.Array
) -> pa.Array:
    lines = _hash_long_lines(texts, min_length)
    match_indices = np.flatnonzero(holds(twice.value, lines.hashes))
    entries = ragged.to_structs(
        number=lines.numbers[match_indices].astype(np.int32),
        key=lines.keys.take(match_indices),
    )
    return ragged.to_lists(
        entries, np.searchsorted(lines.texts[match_indices], np.arange(len(texts) + 1))
    )


def _hash_long_lines(texts: pa.Array, min_length: int) -> _HashedLines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE_BYTES.decode()))
    long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    line_offsets = ragged.lengths_to_offsets(lines.value_lengths().to_numpy())
    text_indices = ragged.parent_indices(line_offsets)[long_indices]
    keys = keys.take(long_indices)
    data, offsets = ragged.from_binary(keys)
    return _HashedLines(
        text_indices,
        long_indices - line_offsets[text_indices],
        keys,
        hash_spans(data, offsets[:-1], offsets[1:]),
    )


def _merge_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_filters = (
        DuplicateBloomFilter(*unpack(packed.as_py()))
        for batch in batches
        for packed in batch["filters"]
    )
    yield pa.record_batch(
        {
            "start": [key[0].as_py()],
            "twice": [
                pack_arrays(reduce(DuplicateBloomFilter.merge, partial_filters).twice)
            ],
        }
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")
