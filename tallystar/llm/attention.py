"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as `h = tanh(W [style, mean word embedding] + b)` and assigned the attention weight
`softmax(w . (tanh(V h) * sigmoid(U h)))` within its text. The text's score is a logistic function of the
attention-weighted sum of its passages. Labels are per text; the model learns which passages matter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallystar.llm import ragged
from tallystar.llm.passages import WORD_BUCKETS, PassageBags

WORD_WIDTH, PASSAGE_WIDTH, GATE_WIDTH = 4, 24, 12
STEPS, TEXTS_PER_STEP = 700, 48
LEARNING_RATE, WEIGHT_PENALTY = 0.02, 1e-4
# Decay rates for Adam's first and second moment estimates.
ADAM_BETAS = 0.9, 0.99
# Prevents standardization from amplifying near-constant features.
MIN_FEATURE_STD = 0.1


class ForwardPass(NamedTuple):
    """Activations of a forward pass, from passage inputs to text scores."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention:
    """Gated attention network with randomly initialized weights and standardized input features."""

    def __init__(self, train_bags: PassageBags, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        self.centre = train_bags.style.mean(0)
        self.spread = np.maximum(train_bags.style.std(0), MIN_FEATURE_STD)
        shapes = {
            "encoder": (len(self.centre) + WORD_WIDTH, PASSAGE_WIDTH),
            "content": (PASSAGE_WIDTH, GATE_WIDTH),
            "gate": (PASSAGE_WIDTH, GATE_WIDTH),
            "attention": (GATE_WIDTH,),
            "output": (PASSAGE_WIDTH,),
        }
        weights = {
            name: self.random.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zero_init_shapes = {
            "words": (WORD_BUCKETS, WORD_WIDTH),
            "encoder_bias": PASSAGE_WIDTH,
            "output_bias": 1,
        }
        weights |= {name: np.zeros(shape) for name, shape in zero_init_shapes.items()}
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def forward(self, bags: PassageBags) -> ForwardPass:
        """Encode the passages, apply attention pooling and score each text."""
        weights = self.weights
        offsets = ragged.lengths_to_offsets(bags.passage_counts)
        word_sums = ragged.segment_sums(
            weights["words"].take(bags.words, axis=0),
            ragged.lengths_to_offsets(bags.word_counts),
        )
        word_means = word_sums / bags.word_counts[:, None].astype(np.float32)
        inputs = np.hstack([(bags.style - self.centre) / self.spread, word_means])
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        # Both factors are bounded by 1 in magnitude, so the logits are far too small to overflow exp.
        exp_logits = np.exp((content * gate) @ weights["attention"], dtype=float)
        attention = exp_logits / np.repeat(
            ragged.segment_sums(exp_logits, offsets), bags.passage_counts
        )
        pooled = ragged.segment_sums(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardPass(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight. `d_x` denotes dLoss/dx."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_passage_logit = attention * np.repeat(d_logit, bags.passage_counts)
        d_attn_logit = d_passage_logit * (
            (encoded - np.repeat(pooled, bags.passage_counts, axis=0))
            @ weights["output"]
        )
        d_gated = np.outer(d_attn_logit, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_passage_logit, weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = d_encoded * (1 - encoded**2)
        d_word = (
            d_preactivation
            @ weights["encoder"][-WORD_WIDTH:].T
            / bags.word_counts[:, None]
        )
        d_embeddings = [
            np.bincount(bags.words, np.repeat(grad, bags.word_counts), WORD_BUCKETS)
            for grad in d_word.T
        ]
        return {
            "words": np.column_stack(d_embeddings),
            "encoder": inputs.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attn_logit,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def fit(self, train_bags: PassageBags, labels: np.ndarray) -> GatedAttention:
        """Train with Adam on random mini-batches of texts, decaying the learning rate linearly to zero."""
        first_moment, second_moment = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in ADAM_BETAS
        )
        for step in range(1, STEPS + 1):
            batch_indices = self.random.integers(len(labels), size=TEXTS_PER_STEP)
            bias_correction = (1 - ADAM_BETAS[1] ** step) ** 0.5 / (
                1 - ADAM_BETAS[0] ** step
            )
            step_size = LEARNING_RATE * (1 - step / STEPS) * bias_correction
            for name, gradient in self.gradients(
                train_bags.pick(batch_indices), labels[batch_indices]
            ).items():
                gradient = gradient + WEIGHT_PENALTY * self.weights[name]
                first_moment[name] += (1 - ADAM_BETAS[0]) * (
                    gradient - first_moment[name]
                )
                second_moment[name] += (1 - ADAM_BETAS[1]) * (
                    gradient**2 - second_moment[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return self


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
