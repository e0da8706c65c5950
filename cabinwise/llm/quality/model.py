"""A softmax classifier over the mean of a text's feature embeddings.

The design follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Feature
types are weighted equally in the mean, so the more numerous n-grams do not dominate the words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.linalg import norm

from cabinwise.llm.quality.features import hashed_features, mean_values

# Clip gradients to this norm so that conflicting labels cannot make the weights diverge.
MAX_GRADIENT = 1.0

# A text's distinct buckets and the weight of each in its mean embedding.
Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Settings:
    """Hyperparameters and training limits for the quality model.

    `max_fit_rows` and `max_fit_bytes` limit the labelled training sample. Texts larger than
    `max_example_bytes` are excluded from the sample but scored normally. In each of the `epochs`,
    each of the `workers` runs SGD on its partition for at least `min_steps` steps, and the
    resulting models are averaged. The learning rate decays linearly to 0.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    ngram_lengths: range = range(2, 5)
    epochs: int = 4
    workers: int = 4
    min_steps: int = 2000
    learning_rate: float = 3.0
    max_fit_rows: int = 20_000
    max_fit_bytes: int = 64 << 20
    max_example_bytes: int = 2 << 20
    seed: int = 42


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier whose `weights` hold one embedding per bucket, then two class vectors."""

    settings: Settings
    weights: np.ndarray

    @classmethod
    def untrained(cls, settings: Settings) -> "QualityModel":
        weights = np.zeros(
            ((1 << settings.bucket_bits) + 2, settings.dimensions), np.float32
        )
        weights[-2:] = np.random.default_rng(settings.seed).normal(
            size=(2, settings.dimensions)
        )
        return cls(settings, weights)

    def bags(self, texts: pa.Array) -> list[Bag]:
        settings, bags = self.settings, []
        features = list(
            hashed_features(texts, settings.bucket_bits, settings.ngram_lengths)
        )
        for row in range(len(texts)):
            row_features = [
                ids[offsets[row] : offsets[row + 1]] for ids, offsets in features
            ]
            counts = np.array(list(map(len, row_features)))
            feature_weights = np.repeat(
                1 / (len(row_features) * np.maximum(counts, 1)), counts
            )
            buckets, inverse = np.unique(
                np.concatenate(row_features), return_inverse=True
            )
            bags.append(
                (buckets, np.bincount(inverse, feature_weights).astype(np.float32))
            )
        return bags

    def descend(self, bag: Bag, label: float, rate: float) -> None:
        """Take one step of stochastic gradient descent on the log loss of one text."""
        buckets, bucket_weights = bag
        class_vectors = self.weights[-2:]
        embeddings = self.weights.take(buckets, axis=0)
        mean = bucket_weights @ embeddings
        error = np.array([1 - label, label], np.float32) - _softmax(
            class_vectors @ mean
        )
        grad_norm = np.hypot(
            norm(bucket_weights) * norm(error @ class_vectors), norm(error) * norm(mean)
        )
        error *= rate / max(grad_norm / MAX_GRADIENT, 1)
        self.weights[buckets] = embeddings + np.outer(
            bucket_weights, error @ class_vectors
        )
        class_vectors += np.outer(error, mean)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of class 1 for each text."""
        # A two-class softmax depends only on the difference of the logits, which is linear.
        margins = self.weights[:-2] @ (self.weights[-1] - self.weights[-2])
        settings = self.settings
        means_by_type = mean_values(
            texts, margins, settings.bucket_bits, settings.ngram_lengths
        )
        logits = means_by_type.mean(axis=1)
        return pa.array(
            _softmax(np.column_stack([np.zeros_like(logits), logits]))[:, 1]
        )
