"""Multiple-instance learning with gated attention (Ilse, Tomczak, Welling, 2018).

A document is a bag of passages. Each passage is encoded and given a gated attention weight, and the
attention-weighted mean of the encodings is scored. Labels exist only at the bag level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

from priceloom.llm.arrays import sizes_to_offsets, offsets_to_group_ids, concat_ranges

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BATCH_BAGS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class Activations(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``scores`` are per bag; all other fields are per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model, holding the feature mean (``centre``) and the layer ``weights`` by name."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        """Run the forward pass. ``offsets`` splits the rows of ``features`` into bags, which must be non-empty."""
        weights = self.weights
        bag_ids = offsets_to_group_ids(offsets)
        starts = offsets[:-1]
        inputs = features - self.centre
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        contents = np.tanh(encodings @ weights["content"])
        gates = _sigmoid(encodings @ weights["gate"])
        attention_logits = (contents * gates) @ weights["attention"]
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(
            inputs, encodings, contents, gates, attention, pooled, scores
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean cross-entropy loss over the bags and return the gradient of each weight."""
        weights = self.weights
        bag_ids = offsets_to_group_ids(offsets)
        inputs, encodings, contents, gates, attention, pooled, scores = self.forward(
            features, offsets
        )
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["output"])[bag_ids]
        grad_attention_logits = attention * (
            (encodings - pooled[bag_ids]) * grad_pooled
        ).sum(1)
        grad_gated = np.outer(grad_attention_logits, weights["attention"])
        grad_contents = grad_gated * gates * (1 - contents**2)
        grad_gates = grad_gated * contents * gates * (1 - gates)
        grad_via_attention = (
            grad_contents @ weights["content"].T + grad_gates @ weights["gate"].T
        )
        grad_encodings = (attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - encodings**2
        )
        return {
            "encoder": inputs.T @ grad_encodings,
            "encoder_bias": grad_encodings.sum(0),
            "content": encodings.T @ grad_contents,
            "gate": encodings.T @ grad_gates,
            "attention": grad_attention_logits @ (contents * gates),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def train_attention_model(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> GatedAttention:
    """Train with AdamW and linear learning rate decay. With no training bags, every score is 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = {
        "encoder": rng.normal(0, num_features**-0.5, (num_features, ENCODING_SIZE)),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        "attention": rng.normal(0, ATTENTION_SIZE**-0.5, ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    model = GatedAttention(features.sum(0, np.float64) / max(len(features), 1), weights)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step, bag_ids in enumerate(
        islice(_shuffled_batches(len(labels), rng), steps), 1
    ):
        bag_sizes = offsets[bag_ids + 1] - offsets[bag_ids]
        lr = LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = model.gradients(
            features[concat_ranges(offsets[bag_ids], bag_sizes)],
            sizes_to_offsets(bag_sizes),
            labels[bag_ids],
        )
        for name, gradient in gradients.items():
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * gradient,
                0.999 * exp_avg_sq[name] + 0.001 * gradient**2,
            )
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-4)
            )
            weights[name] -= lr * (update + WEIGHT_DECAY * weights[name])
    return model


def _shuffled_batches(num_bags: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    while num_bags:
        yield from np.array_split(rng.permutation(num_bags), -(-num_bags // BATCH_BAGS))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
