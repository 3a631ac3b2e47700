"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus.

Each context (the preceding word) has its own Chinese restaurant process, and all contexts share one parent.
Seating arrangements are drawn by a blocked Gibbs sampler, one Spark job per sweep, and a token's probability
is its mean predictive probability over the final samples. The model includes every word and bigram in the
training texts. Neither is ever broadcast or collected: only a few aggregates reach the driver.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tallystar.llm.columns import sanitize_text
from tallystar.llm.parcels import deliver, select_messages
from tallystar.llm.restaurants import (
    BLOCK_BYTES,
    RestaurantFranchise,
    ParentRestaurant,
    PitmanYorConfig,
)
from tallystar.llm.staging import materialize

PAIR_SHARDS_PER_WORD_SHARD = 4
RESTAURANT_SCHEMA = (
    "dishes binary, routes binary, fixed binary, slots binary, tallies binary"
)
SWEEP_SCHEMA = "fixed binary, seating binary, draws binary, customers long, tables long, weight double"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class _SweepState(NamedTuple):
    parent: ParentRestaurant
    parcels: DataFrame

    def numbered(self, kind: str) -> DataFrame:
        return select_messages(self.parcels, kind, f"{kind}_{self.parent.sweep}")


def score_documents(
    documents: DataFrame,
    trains: Column,
    config: PitmanYorConfig = PitmanYorConfig(),
    *,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `trains` is true, then score every row.

    Texts are tokenized into words, with A to Z lowercased, plus one end token. The output columns are `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (the log10
    probability under a smoothed unigram baseline), `score` (the log10 probability under this model) and `perplexity`.

    A null or empty text yields only the end token, and long texts are not truncated. Each row is counted and scored
    separately, even if its id is null or duplicated. A null `trains` is treated as false; with no training rows, every
    token maps to the unknown word and scores 0. Other columns are ignored, and empty input gives empty output.

    Args:
        shard_bytes: bytes of input text per model shard. A task needs about twenty times as much memory.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        trains.eqNullSafe(True).alias("trains"),
    )
    pair_shards = 1 + _collect_totals(texts, octet_length("text") + 1)[0] // shard_bytes
    franchise = RestaurantFranchise(
        config, -(-pair_shards // PAIR_SHARDS_PER_WORD_SHARD), pair_shards
    )

    block_schema = "address long, sender long, block binary, spellings binary"
    tokenized = materialize(texts.mapInArrow(franchise.cut_blocks, block_schema))
    vocab_schema = "ranks binary, counts binary, tokens long, words long"
    vocabulary = materialize(
        deliver(
            franchise.number_words,
            vocab_schema,
            select_messages(tokenized, "spellings"),
        )
    )
    train_tokens, vocab_size = _collect_totals(vocabulary, "tokens", "words")
    blocks = select_messages(tokenized, "block")
    ranks = select_messages(vocabulary, "ranks")
    counts = select_messages(vocabulary, "counts")
    pairs = deliver(franchise.list_pairs, "pairs binary", blocks, ranks)
    restaurants = materialize(
        deliver(franchise.open_restaurants, RESTAURANT_SCHEMA, pairs)
    )

    chain = _run_gibbs_chain(franchise, restaurants, counts, vocab_size)
    samples = chain[-config.samples :]
    preceding_sweeps = chain[-config.samples - 1 : -1]
    pair_responses = deliver(
        partial(franchise.answer_pairs, [sweep.parent for sweep in preceding_sweeps]),
        "pair_answers binary",
        select_messages(restaurants, "dishes"),
        select_messages(restaurants, "routes"),
        *(sweep.numbered("draws") for sweep in preceding_sweeps),
    )
    parents = [sweep.parent for sweep in samples]
    word_responses = deliver(
        partial(franchise.answer_words, parents),
        "word_answers binary",
        counts,
        ranks.selectExpr("sender AS address", "address AS sender", "ranks"),
        *(sweep.numbered("seating") for sweep in samples),
    )
    score_block = partial(franchise.score_block, parents, train_tokens, vocab_size)
    return deliver(
        score_block,
        SCORE_SCHEMA,
        blocks,
        ranks,
        materialize(pair_responses),
        word_responses,
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _run_gibbs_chain(
    franchise: RestaurantFranchise,
    restaurants: DataFrame,
    counts: DataFrame,
    vocab_size: int,
) -> list[_SweepState]:
    """Return the state after initialization and after each sweep. A sweep resamples the contexts, then their parent."""
    config = franchise.prior
    rng = np.random.default_rng(franchise.prior.seed)
    dishes, fixed, slots, tallies = (
        select_messages(restaurants, kind)
        for kind in ("dishes", "fixed", "slots", "tallies")
    )

    def sample_parent(
        sweep: int, customers: int, tables: int, weight: float
    ) -> ParentRestaurant:
        table_rate = config.parent_discount * rng.gamma(
            config.parent_strength / config.parent_discount + tables
        )
        base_weight = rng.gamma(
            config.parent_strength + config.parent_discount * tables
        )
        support_size = vocab_size + 1
        return ParentRestaurant(
            sweep,
            customers,
            tables,
            table_rate / support_size,
            base_weight / support_size,
            weight + base_weight,
        )

    chain = []
    parent = sample_parent(-1, vocab_size, vocab_size, 0.0)
    for sweep in range(1 + config.burn_in + config.samples):
        resampled = deliver(
            partial(franchise.reseat_parent, parent),
            SWEEP_SCHEMA,
            counts,
            fixed,
            slots,
            tallies,
        )
        messages = materialize(resampled)
        parent = sample_parent(
            sweep, *_collect_totals(messages, "customers", "tables", "weight")
        )
        chain.append(_SweepState(parent, messages))
        fixed = select_messages(chain[0].parcels, "fixed")
        draws = select_messages(messages, "draws")
        tallies = deliver(
            partial(franchise.reseat_contexts, parent), "tallies binary", dishes, draws
        )
    return chain


def _collect_totals(df: DataFrame, *columns: Column | str) -> list:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]
