"""Multiple-instance quality classifier that learns passage weights from document-level labels.

The model is trained on a size-limited sample of the labelled documents. Scoring covers every passage of
every text and runs as a column expression, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tallystar.frames import create_local_df, quoted
from tallystar.llm import ragged
from tallystar.llm.attention import GatedAttention
from tallystar.llm.columns import apply_in_slices, iter_slices, sanitize_text
from tallystar.llm.passages import PassageBags, build_passage_bags


@dataclass(frozen=True)
class QualityModel:
    """Document quality classifier. `network` is None if there was no usable training data."""

    network: GatedAttention | None

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_documents: int = 8_000,
        max_bytes: int = 32 << 20,
    ) -> QualityModel:
        """Train on full documents, sampled by a hash of `doc_id` and capped at `max_documents` and `max_bytes`.

        Labels other than 0 and 1, null IDs and texts without words are skipped. Multiple labels for one ID
        are averaged. Only `doc_id`, `text` and the label are read, so other column names cannot conflict.
        """
        label_value = col(quoted(label)).cast("double")
        valid_labels = (
            labels.filter(label_value.isin(0, 1))
            .groupBy("doc_id")
            .agg(avg(label_value).alias("label"))
        )
        sample = _sample_training_data(
            documents.select("doc_id", sanitize_text("text").alias("text")),
            valid_labels,
            max_documents,
            max_bytes,
        )
        bag_batches = [
            build_passage_bags(texts)
            for texts in iter_slices(sample["text"].combine_chunks())
        ]
        if not any(len(bags.words) for bags in bag_batches):
            return cls(None)
        bags = PassageBags(*map(np.concatenate, zip(*bag_batches)))
        has_words = bags.passage_counts > 0
        examples = bags._replace(passage_counts=bags.passage_counts[has_words])
        return cls(
            GatedAttention(examples).fit(
                examples, sample["label"].to_numpy()[has_words]
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed from the text alone and without truncation.

        Null text or text without words scores 0. A model with no training examples scores all other text 1.
        Duplicate texts get the same score regardless of ID. Empty input yields no rows.
        """
        return apply_in_slices(
            partial(_predict_scores, self.network), sanitize_text(text), "double"
        )

    def attention(self, text: Column | str) -> Column:
        """Return each passage's attention weight. Passages are lines that contain words, with long lines split."""
        if not self.network:
            raise ValueError("the model has seen no labelled text")
        return apply_in_slices(
            partial(_compute_attention_weights, self.network),
            sanitize_text(text),
            "array<double>",
        )


def _predict_scores(network: GatedAttention | None, texts: pa.Array) -> pa.Array:
    bags = build_passage_bags(texts)
    return pa.array(
        (bags.passage_counts > 0) * (network.forward(bags).scores if network else 1.0)
    )


def _compute_attention_weights(network: GatedAttention, texts: pa.Array) -> pa.Array:
    bags = build_passage_bags(texts)
    return ragged.to_lists(
        network.forward(bags).attention, ragged.lengths_to_offsets(bags.passage_counts)
    )


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Select the sample by ID and size, so no text is shuffled and only sampled texts are collected to the driver."""
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + 1).alias("bytes")
    )
    sampled_rows = []
    for candidate in (
        doc_sizes.join(labels, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        .collect()
    ):
        if candidate.bytes <= max_bytes:
            max_bytes -= candidate.bytes
            sampled_rows.append({"doc_id": candidate.doc_id, "label": candidate.label})
    sampled_labels = create_local_df(
        texts.sparkSession, sampled_rows, "doc_id long, label double"
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
