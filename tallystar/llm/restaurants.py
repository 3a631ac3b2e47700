"""Task-side message handlers for training and scoring the Pitman-Yor bigram language model.

Messages go to three kinds of receivers, each of bounded size:

- a *block* holds a few megabytes of documents, encoded as indexes into a block-local vocabulary;
- a *word shard* holds a hash partition of the words: their counts and their seating in the parent restaurant;
- a *pair shard* holds a hash partition of the (context, word) pairs: the dishes of the context restaurants.

Senders deduplicate words and pairs before sending, so frequent keys do not skew the receivers.
Responses preserve request order and need no keys. A word's id is `rank * word_shards + shard`.
Each word has two table-count *slots* in its shard: `2 * rank` as a context and `2 * rank + 1` as a dish.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tallystar.llm import ragged
from tallystar.llm.columns import SLICE_BYTES, iter_slices
from tallystar.llm.parcels import Inbox, concat_messages, pack_arrays, unpack
from tallystar.llm.seating import sample_table_counts
from tallystar.llm.words import mix64, split_words

BLOCK_BYTES = 12 << 20
# Hash of the end-of-text token. It also serves as the context of a text's first word.
END_TOKEN = 0
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

RowIterator = Iterator[dict[str, Any]]


@dataclass(frozen=True)
class PitmanYorConfig:
    """Prior hyperparameters and Gibbs sampler settings for the bigram model.

    Attributes:
        discount, strength: Pitman-Yor parameters of each context restaurant.
        parent_discount, parent_strength: Parameters of the shared parent restaurant, whose base distribution is
            uniform over the known words plus one unknown word.
        burn_in: Number of sweeps to discard before sampling.
        samples: Number of seatings, one per sweep after burn-in, whose predictions are averaged.
    """

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in must not be negative"
            )


class ParentRestaurant(NamedTuple):
    """Parent restaurant state after a sweep: its totals and the random draws shared by all shards in the next sweep."""

    sweep: int
    customers: int
    tables: int
    table_rate: float
    weight_per_word: float
    total_weight: float


@dataclass(frozen=True)
class RestaurantFranchise:
    """Message handlers for blocks, word shards and pair shards, listed in execution order."""

    prior: PitmanYorConfig
    word_shards: int
    pair_shards: int

    def cut_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize (`doc_id`, `text`, `trains`) rows into blocks and send word hashes and counts to the word shards."""
        schema = pa.schema(
            {
                "address": "int64",
                "sender": "int64",
                "block": "binary",
                "spellings": "binary",
            }
        )
        for block_id, documents in enumerate(
            _rebatch(batches), TaskContext.get().partitionId() << 32
        ):
            rows = [
                {"address": block_id, "sender": block_id, **row}
                for row in self._cut_block(documents)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _cut_block(self, documents: pa.RecordBatch) -> RowIterator:
        parts = (
            split_words(*ragged.from_binary(texts))
            for texts in iter_slices(documents["text"])
        )
        parts = [
            (
                np.insert(words.hashes, words.bounds[1:], END_TOKEN),
                np.diff(words.bounds) + 1,
            )
            for words in parts
        ]
        hashes, lengths = map(np.concatenate, zip(*parts))
        tokens, vocabulary = pd.factorize(hashes)
        is_train = documents["trains"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[np.repeat(is_train, lengths)], minlength=len(vocabulary)
        )
        shards = (vocabulary % self.word_shards).view(np.int64)
        ids = documents["doc_id"].fill_null(0)
        has_id = documents["doc_id"].is_valid()
        yield {
            "block": pack_arrays(
                tokens,
                lengths,
                is_train,
                shards,
                ids.to_numpy(),
                has_id.to_numpy(zero_copy_only=False),
            )
        }
        yield from _scatter("spellings", shards, vocabulary, counts)

    def number_words(self, _: int, inbox: Inbox) -> RowIterator:
        """Word shard: rank words by their total `counts` and send each block the `ranks` of its vocabulary."""
        sizes, (hashes, counts) = _concat_with_sizes(inbox["spellings"])
        codes, unique_hashes = pd.factorize(hashes)
        totals = _sum_by_index(codes, counts, len(unique_hashes))
        rank_order = np.lexsort((unique_hashes, -totals))
        yield {
            "counts": pack_arrays(totals[rank_order]),
            "tokens": totals.sum(),
            "words": np.count_nonzero(totals),
        }
        for block_id, part in _parts(sizes, np.argsort(rank_order)[codes]):
            yield {"address": block_id, "ranks": pack_arrays(*part)}

    def list_pairs(self, _: int, inbox: Inbox) -> RowIterator:
        """Block: send its distinct `pairs` and their counts in the training texts to the pair shards."""
        block = _TokenBlock(self, inbox)
        counts = np.bincount(
            block.pair_of_token[np.repeat(block.trains, block.lengths)],
            minlength=len(block.words),
        )
        yield from _scatter(
            "pairs",
            block.pair_shards,
            block.ids[block.contexts],
            block.ids[block.words],
            counts,
        )

    def open_restaurants(self, _: int, inbox: Inbox) -> RowIterator:
        """Pair shard: aggregate customer counts per dish and initialize the seating.

        A dish with one customer always has one table, so these are counted once, as `fixed`. Dishes with more are
        stored as `dishes` for sampling, and the `slots` they use are sent to the word shards. `routes` encodes each
        block's pairs as 0 (no customers), 1 (one customer), or 2 plus the pair's index in the stored dishes.
        """
        sizes, (contexts, words, counts) = _concat_with_sizes(inbox["pairs"])
        contexts, context_ids = pd.factorize(contexts, sort=True)
        words, word_ids = pd.factorize(words, sort=True)
        keys, dish_indexes = np.unique(
            contexts * len(word_ids) + words, return_inverse=True
        )
        customers = _sum_by_index(dish_indexes, counts, len(keys))
        del contexts, words, counts

        def get_slots(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            context, word = np.divmod(keys[mask], len(word_ids))
            ranks, shards = np.divmod(
                np.stack([context_ids[context], word_ids[word]]), self.word_shards
            )
            indexes, slot_keys = pd.factorize(
                (shards << 32 | 2 * ranks + [[0], [1]]).ravel(), sort=True
            )
            return indexes, slot_keys >> 32, slot_keys & 0xFFFFFFFF

        indexes, shards, slots = get_slots(customers == 1)
        yield from _scatter("fixed", shards, slots, np.bincount(indexes))
        indexes, shards, slots = get_slots(is_repeated := customers > 1)
        tables = np.ceil(customers[is_repeated] ** self.prior.discount).astype(np.int64)
        yield {"dishes": pack_arrays(customers[is_repeated], indexes, shards)}
        yield from _scatter("slots", shards, slots)
        yield from _scatter(
            "tallies", shards, _sum_by_index(indexes, np.tile(tables, 2), len(shards))
        )
        for block_id, part in _parts(
            sizes,
            np.where(is_repeated, np.cumsum(is_repeated) + 1, customers)[dish_indexes],
        ):
            yield {"sender": block_id, "routes": pack_arrays(*part)}

    def reseat_parent(
        self, previous: ParentRestaurant, shard: int, inbox: Inbox
    ) -> RowIterator:
        """Word shard: resample the parent seating, with one customer per context table, and send the next `draws`."""
        prior = self.prior
        rng = np.random.default_rng([self.prior.seed, previous.sweep + 1, shard, 1])
        [counts] = concat_messages(inbox["counts"])
        table_counts = np.zeros(2 * len(counts), np.int64)
        for slots, tables in map(unpack, inbox["fixed"].values()):
            table_counts[slots] += tables
        if previous.sweep < 0:
            yield {"fixed": pack_arrays(np.arange(len(table_counts)), table_counts)}
        slots_by_shard = {
            sender: unpack(packed)[0] for sender, packed in inbox["slots"].items()
        }
        for sender, slots in slots_by_shard.items():
            table_counts[slots] += unpack(inbox["tallies"][sender])[0]

        context_tables = table_counts[0::2]
        customers = table_counts[1::2]
        tables = sample_table_counts(
            customers,
            np.full(len(counts), previous.table_rate),
            prior.parent_discount,
            rng,
        )
        auxiliaries = rng.gamma(prior.strength / prior.discount + context_tables)
        weights = rng.gamma(customers - prior.parent_discount * tables)
        totals = {
            "customers": customers.sum(),
            "tables": tables.sum(),
            "weight": weights.sum(),
        }
        yield {"seating": pack_arrays(context_tables, customers, tables), **totals}
        draws = np.column_stack([auxiliaries, weights]).astype(np.float32).ravel()
        for sender, slots in slots_by_shard.items():
            yield {"address": sender, "draws": pack_arrays(draws[slots])}

    def reseat_contexts(
        self, parent: ParentRestaurant, shard: int, inbox: Inbox
    ) -> RowIterator:
        """Pair shard: resample each dish's table count and send the per-slot sums to the word shards as `tallies`."""
        customers, indexes, shards = concat_messages(inbox["dishes"])
        tables = self._context_tables(parent, shard, customers, indexes, inbox["draws"])
        yield from _scatter(
            "tallies", shards, _sum_by_index(indexes, np.tile(tables, 2), len(shards))
        )

    def _context_tables(
        self,
        parent: ParentRestaurant,
        shard: int,
        customers: np.ndarray,
        indexes: np.ndarray,
        draws: dict[int, bytes],
    ) -> np.ndarray:
        """Sample table counts with a deterministic seed, so a seating can be recomputed instead of stored."""
        if not len(customers):
            return customers
        auxiliaries, weights = (
            concat_messages(draws)[0].astype(float)[indexes].reshape(2, -1)
        )
        rates = (
            self.prior.discount
            * auxiliaries
            * (weights + parent.weight_per_word)
            / parent.total_weight
        )
        rng = np.random.default_rng([self.prior.seed, parent.sweep + 1, shard, 2])
        return sample_table_counts(customers, rates, self.prior.discount, rng)

    def answer_pairs(
        self, parents: list[ParentRestaurant], shard: int, inbox: Inbox
    ) -> RowIterator:
        """Pair shard: send each block its pairs' customer counts and their table counts summed over the samples."""
        customers, indexes, _ = concat_messages(inbox["dishes"])
        tables = sum(
            self._context_tables(
                parent, shard, customers, indexes, inbox[f"draws_{parent.sweep}"]
            )
            for parent in parents
        )
        customers, tables = np.append([0, 1], customers), np.append(
            [0, len(parents)], tables
        )
        for block_id, packed in inbox["routes"].items():
            [route] = unpack(packed)
            yield {
                "address": block_id,
                "pair_answers": pack_arrays(customers[route], tables[route]),
            }

    def answer_words(
        self, parents: list[ParentRestaurant], _: int, inbox: Inbox
    ) -> RowIterator:
        """Word shard: send each block its words' counts and their seating in each sample."""
        columns = concat_messages(inbox["counts"])
        columns += [
            column
            for parent in parents
            for column in concat_messages(inbox[f"seating_{parent.sweep}"])
        ]
        for block_id, packed in inbox["ranks"].items():
            [ranks] = unpack(packed)
            yield {
                "address": block_id,
                "word_answers": pack_arrays(*(column[ranks] for column in columns)),
            }

    def score_block(
        self,
        parents: list[ParentRestaurant],
        train_tokens: int,
        vocab_size: int,
        _: int,
        inbox: Inbox,
    ) -> RowIterator:
        """Block: average each pair's predictive probability over the samples and sum log probabilities per document."""
        prior = self.prior
        block = _TokenBlock(self, inbox)
        counts, *seatings = _gather(block.word_shards, inbox["word_answers"])
        customers, summed_tables = _gather(block.pair_shards, inbox["pair_answers"])
        mass = len(parents) * customers - prior.discount * summed_tables
        for parent, context_tables, parent_customers, tables in zip(
            parents, *(seatings[i::3] for i in range(3))
        ):
            base_mass = (
                prior.parent_strength + prior.parent_discount * parent.tables
            ) / (vocab_size + 1)
            parent_probs = parent_customers - prior.parent_discount * tables + base_mass
            parent_probs /= prior.parent_strength + parent.customers
            mass += (prior.strength + prior.discount * context_tables)[
                block.contexts
            ] * parent_probs[block.words]
        bigram_probs = mass / (len(parents) * (prior.strength + counts[block.contexts]))
        unigram_probs = (counts + BASE_SMOOTHING) / (
            train_tokens + BASE_SMOOTHING * (vocab_size + 1)
        )

        offsets = ragged.lengths_to_offsets(block.lengths)
        columns = {
            "doc_id": np.where(block.has_id, block.doc_ids, None),
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": ragged.segment_sums(
                (counts > 0)[block.tokens], offsets, np.int64
            ),
            "base_score": ragged.segment_sums(
                np.log10(unigram_probs)[block.tokens], offsets
            ),
            "score": ragged.segment_sums(
                np.log10(bigram_probs)[block.pair_of_token], offsets
            ),
        }
        return (
            dict(zip(columns, row))
            for row in zip(*(column.tolist() for column in columns.values()))
        )


class _TokenBlock:
    """A block's tokens and distinct pairs as indexes into its local vocabulary, which `ids` maps to global word ids."""

    def __init__(self, franchise: RestaurantFranchise, inbox: Inbox) -> None:
        (
            self.tokens,
            self.lengths,
            self.trains,
            self.word_shards,
            self.doc_ids,
            self.has_id,
        ) = concat_messages(inbox["block"])
        [ranks] = _gather(self.word_shards, inbox["ranks"])
        self.ids = ranks * franchise.word_shards + self.word_shards
        pairs, self.pair_of_token = np.unique(
            np.roll(self.tokens, 1) * len(ranks) + self.tokens, return_inverse=True
        )
        self.contexts, self.words = np.divmod(pairs, len(ranks))
        ids = self.ids.view(np.uint64)
        self.pair_shards = (
            mix64(mix64(ids)[self.contexts] + ids[self.words]) % franchise.pair_shards
        ).view(np.int64)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `BLOCK_BYTES`, regardless of Spark's input batch size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in ragged.batches(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            buffered.append(batch[row_slice])
            if sum(part.nbytes for part in buffered) >= BLOCK_BYTES:
                yield pa.concat_batches(buffered)
                buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _argsort_by_destination(destinations: np.ndarray) -> np.ndarray:
    return np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )


def _scatter(kind: str, destinations: np.ndarray, *arrays: np.ndarray) -> RowIterator:
    """Partition the arrays by destination and yield one message per destination."""
    order = _argsort_by_destination(destinations)
    for start, end in pairwise(ragged.run_offsets(destinations[order])):
        yield {
            "address": destinations[order[start]],
            kind: pack_arrays(*(array[order[start:end]] for array in arrays)),
        }


def _gather(destinations: np.ndarray, responses: dict[int, bytes]) -> list[np.ndarray]:
    """Concatenate the responses to a `_scatter` over these destinations and restore the original element order."""
    positions = np.empty(len(destinations), np.int64)
    positions[_argsort_by_destination(destinations)] = np.arange(len(destinations))
    return [array[positions] for array in concat_messages(responses)]


def _concat_with_sizes(
    packed_by_sender: dict[int, bytes],
) -> tuple[dict[int, int], list[np.ndarray]]:
    messages = {sender: unpack(packed) for sender, packed in packed_by_sender.items()}
    sizes = {sender: len(arrays[0]) for sender, arrays in messages.items()}
    return sizes, [np.concatenate(parts) for parts in zip(*messages.values())]


def _parts(
    sizes: dict[int, int], *arrays: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each sender with its slice of the arrays, which must be aligned with the concatenated messages."""
    for sender, (start, end) in zip(
        sizes, pairwise(ragged.lengths_to_offsets(list(sizes.values())))
    ):
        yield sender, [array[start:end] for array in arrays]


def _sum_by_index(indexes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indexes, values, size).astype(np.int64)
