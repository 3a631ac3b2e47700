"""Tests for the Pitman-Yor model: the sampler against exact enumeration, and the scores against their formulas."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tallystar.definitions import get_partial_sql_definition
from tallystar.llm.language_model import score_documents
from tallystar.llm.queries.documents import score_language
from tallystar.llm.restaurants import PitmanYorConfig
from tallystar.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    next_log_stirling,
    sample_table_counts,
)
from tests.llm.corpus import make_edge_case_rows, table, words_of


def enumerate_seatings(num_customers):
    """Yield the table sizes of every Chinese restaurant process seating of `num_customers` customers."""
    if num_customers == 0:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


def draws(num_customers, rate, discount, num_samples=40_000):
    return sample_table_counts(
        np.full(num_samples, num_customers),
        np.full(num_samples, rate),
        discount,
        np.random.default_rng(0),
    )


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            0.9 * math.gamma(size - 0.6) / math.gamma(1 - 0.6) for size in sizes
        )
    assert np.bincount(draws(6, 0.9, 0.6)) / 40_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )
    assert (
        draws(0, 5.0, 0.5, 3).tolist() == [0] * 3
        and draws(1, 5.0, 0.5, 3).tolist() == [1] * 3
    )


@pytest.mark.parametrize(
    ("rate", "discount"), list(product([0.01, 30.0, 500.0, 50_000.0], [0.5, 0.85]))
)
def test_sampler_approximates_exact_conditional_for_large_counts(rate, discount):
    num_customers = MAX_EXACT_CUSTOMERS + 1
    log_stirling = np.zeros(1)
    while len(log_stirling) < num_customers:
        log_stirling = next_log_stirling(log_stirling, discount)
    table_counts = np.arange(1, num_customers + 1)
    log_weights = log_stirling + table_counts * np.log(rate)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    std = np.average((table_counts - mean) ** 2, weights=weights) ** 0.5
    sampled_counts = draws(num_customers, rate, discount)
    assert abs(
        sampled_counts.mean() - mean
    ) < 1.5 and sampled_counts.std() == pytest.approx(std, rel=0.1, abs=0.2)


def test_scores_match_predictive_formula_when_seating_is_unique(spark):
    config = PitmanYorConfig(burn_in=0, samples=2)
    train_tokens = ["", "a", "b", "c", ""]

    def predict_probability(context, word):
        base_mass = (config.parent_strength + 4 * config.parent_discount) / 5
        parent_prob = (
            (word in train_tokens) * (1 - config.parent_discount) + base_mass
        ) / (config.parent_strength + 4)
        discounted_count = ((context, word) in pairwise(train_tokens)) * (
            1 - config.discount
        )
        context_seen = context in train_tokens
        return (
            discounted_count
            + (config.strength + config.discount * context_seen) * parent_prob
        ) / (config.strength + context_seen)

    texts = ["A b c", "a b", "c new a", None]
    scores = (
        score_documents(table(spark, enumerate(texts)), col("doc_id") == 0, config)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(
            math.log10(predict_probability(*bigram))
            for bigram in pairwise(["", *words_of(text), ""])
        )
        for text in texts
    ]
    assert [row.score for row in scores] == pytest.approx(expected)
    assert scores[1].perplexity == pytest.approx(10 ** (-expected[1] / 3))


def test_text_probabilities_sum_to_one_with_many_shards(shuffling_spark):
    rng = np.random.default_rng(0)
    vocabulary = [*"abcdefg", "unknown"]
    train_texts = [
        " ".join(rng.choice(vocabulary[:-1], rng.integers(12), p=[0.7] + [0.05] * 6))
        for _ in range(700)
    ]
    eval_texts = ["", *vocabulary, *map(" ".join, product(vocabulary, vocabulary))]
    documents_df = table(
        shuffling_spark, [*enumerate(eval_texts), *((-1, text) for text in train_texts)]
    )
    scored_df = score_documents(
        documents_df,
        col("doc_id") < 0,
        PitmanYorConfig(burn_in=1, samples=2),
        shard_bytes=700,
    )
    probs = (
        10 ** scored_df.filter("held_out").orderBy("doc_id").toPandas().score.to_numpy()
    )
    # Appending a word multiplies a text's probability by a factor that depends only on that word and the previous one.
    empty_prob, one_word_probs = probs[0], probs[1:9]
    factors = probs[9:].reshape(8, 8) / one_word_probs[:, None]
    assert empty_prob + (
        one_word_probs @ np.linalg.inv(np.eye(8) - factors)
    ).sum() == pytest.approx(1, abs=1e-9)


def test_scores_each_edge_case_row_individually(spark):
    documents_df = table(spark, make_edge_case_rows(), clashing=True)
    scores = score_documents(
        documents_df, col("doc_id") > 3, PitmanYorConfig(burn_in=0, samples=1)
    ).collect()
    expected = [
        (doc_id, (doc_id or 0) <= 3, len(words_of(text)) + 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(tuple(row[:3]) for row in scores) == Counter(expected)
    assert {row.train_tokens for row in scores} == {
        sum(num_tokens for _, held_out, num_tokens in expected if not held_out)
    }
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("documents", [[], [(1, "two words")]])
def test_handles_empty_training_set(spark, documents):
    scores = score_documents(
        table(spark, documents), lit(False), PitmanYorConfig(burn_in=0, samples=1)
    ).collect()
    assert [tuple(row) for row in scores] == [(1, True, 3, 0, 0, 0, 0, 1)] * len(
        documents
    )


def test_sample_counts_match_duckdb_and_model_beats_unigram_baseline(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    ids = [
        str(doc_id)
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    connection.from_df(
        pd.DataFrame(
            {"id": ids, "crc": [zlib.crc32(id_str.encode()) for id_str in ids]}
        )
    ).create_view("crcs")
    connection.execute(
        "CREATE MACRO crc32(wanted) AS (SELECT crc FROM crcs WHERE id = wanted)"
    )
    expected_pdf = (
        connection.sql(get_partial_sql_definition(score_language))
        .to_arrow_table()
        .sort_by("doc_id")
        .to_pandas()
    )

    scored_pdf = (
        score_language(spark, str(samples / "sf0.01"))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        scored_pdf[expected_pdf.columns], expected_pdf, rtol=1e-9
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf.score.sum() > 0.9 * held_out_pdf.base_score.sum()
