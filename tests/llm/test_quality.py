"""Test the quality classifier's gradients, attention weights and accuracy on held-out labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallystar.llm import quality
from tallystar.llm.attention import GatedAttention
from tallystar.llm.passages import build_passage_bags
from tallystar.llm.quality import QualityModel
from tallystar.llm.queries.documents import score_quality
from tests.compare import values
from tests.llm.corpus import make_edge_case_rows, generate_prose, table, words_of

# Synthetic spam, formatted like any other line so that only its vocabulary distinguishes it.
SPAM = (
    "Casino winner of the jackpot, bonus to casino and jackpot winner. Bonus in casino"
)


def document(seed, spam_index=None):
    return "\n".join(
        SPAM if line_index == spam_index else generate_prose(f"{seed} {line_index}", 14)
        for line_index in range(8)
    )


def labels(spark, records):
    return spark.createDataFrame(records, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, document(n, None if n % 2 else n // 2 % 8)) for n in range(100, 500)]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (5, 7),
        (9_999, 0),
    ]
    documents_df = table(spark, [*texts, *make_edge_case_rows()], clashing=True)
    return QualityModel.train(
        documents_df,
        labels(spark, [*((n, n % 2) for n, _ in texts), *edge_case_labels]),
    )


def test_passages_split_on_newlines_and_word_limit():
    bags = build_passage_bags(pa.array(["a b\n\n c", "", "w " * 100, " "]))
    assert bags.passage_counts.tolist() == [
        2,
        0,
        3,
        0,
    ] and bags.word_counts.tolist() == [2, 1, 48, 48, 4]


def test_gradients_match_finite_differences():
    bags = build_passage_bags(pa.array([document(1, 2), document(2), "ONE!! line"]))
    targets = np.array([0, 1, 0.5])
    network = GatedAttention(bags)
    rng = np.random.default_rng(0)
    initial_weights = {
        name: rng.normal(0, 0.3, weights.shape)
        for name, weights in network.weights.items()
    }

    def compute_loss(**overrides):
        network.weights = initial_weights | overrides
        scores = network.forward(bags).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    compute_loss()
    for name, gradient in network.gradients(bags, targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss(
            **{name: initial_weights[name] + step}
        ) - compute_loss(**{name: initial_weights[name] - step})
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_learns_to_locate_spam_passage_from_document_labels(spark, model):
    unseen_df = table(
        spark, [(spam_index, document("unseen", spam_index)) for spam_index in range(9)]
    )
    for spam_index, score, attention in unseen_df.select(
        "doc_id", model.score("text"), model.attention("text")
    ).collect():
        assert sum(attention) == pytest.approx(1)
        assert (
            score > 0.7
            if spam_index == 8
            else (score < 0.3 and np.argmax(attention) == spam_index)
        )


def test_scores_edge_case_rows(spark, model):
    scored_rows = (
        table(spark, make_edge_case_rows(), clashing=True)
        .select("text", model.score("text"))
        .collect()
    )
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 < score <= 1 if words_of(text) else score == 0 for text, score in scored_rows
    )


def test_untrained_model_accepts_any_text_with_words(spark):
    untrained_model = QualityModel.train(table(spark, []), labels(spark, []))
    scored_df = table(spark, [(1, None), (2, SPAM)]).withColumn(
        "score", untrained_model.score("text")
    )
    assert values(scored_df, "score") == [0, 1]


def test_training_sample_respects_row_and_size_limits(spark):
    documents_df = table(
        spark, [(0, "x" * 5_000), *((n, "x" * 99) for n in range(1, 60))]
    )
    labels_df = spark.range(60).selectExpr("id AS doc_id", "1.0D AS label")
    assert len(quality._sample_training_data(documents_df, labels_df, 20, 10**6)) == 20
    assert (
        quality._sample_training_data(documents_df, labels_df, 60, 1_000)[
            "text"
        ].to_pylist()
        == ["x" * 99] * 10
    )


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    labels_pdf = pd.read_parquet(sample_dir / "labels.parquet")
    scores_pdf = (
        score_quality(spark, str(sample_dir))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    documents_pdf = pd.read_parquet(
        sample_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    documents_pdf[::-1].to_parquet(tmp_path / "documents.parquet")
    rescored_pdf = (
        score_quality(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert np.allclose(rescored_pdf.score, scores_pdf.score, atol=1e-5)
