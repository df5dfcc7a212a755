"""Text quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Features come from both words and word shapes. A shape encodes the classes of a word's first and
last characters, its length, and whether it repeats the previous word. Shape n-grams let the model
detect all-caps text, symbol spam and repetition even in unseen words. Feature counts are normalized
by word count, so the score does not depend on text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventferry.llm.tasks import plain_text, value_slices, with_computed_columns
from eventferry.llm.training import Examples, sigmoid
from eventferry.llm.words import ByteClass, Words, mix64

# Lowercase letters, uppercase letters and digits each form a class; any other ASCII character is its own class.
_CHAR_CLASSES = np.select(
    [
        ByteClass(pattern).members
        for pattern in (rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]")
    ],
    list(b"aA0"),
    np.arange(256),
)
_MAX_SHAPE_LENGTH = 8


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``max_order`` words into ``2 ** bits`` features."""

    bits: int = 20
    max_order: int = 2

    def features(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row and feature indices for each n-gram order, first for words and then for word shapes."""
        for hashes in (words.hashes, _hash_word_shapes(words)):
            for order in range(1, self.max_order + 1):
                ngrams = words.windows(order, hashes)
                yield ngrams.rows, (ngrams.hashes >> np.uint64(64 - self.bits)).view(
                    np.int64
                )

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector for each text, as distinct feature indices and their values."""
        for batch_slice in value_slices(texts):
            words = Words(texts[batch_slice])
            keys = np.concatenate(
                [
                    rows << self.bits | features
                    for rows, features in self.features(words)
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            rows, features = keys >> self.bits, (keys & (1 << self.bits) - 1).astype(
                np.int32
            )
            splits = np.searchsorted(rows, np.arange(1, len(words.counts)))
            yield from zip(
                np.split(features, splits),
                np.split((counts / words.counts[rows]).astype(np.float32), splits),
            )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature, so its size is fixed by ``hashing.bits``."""

    hashing: FeatureHasher
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        dot_products = np.zeros(len(texts))
        for rows, features in self.hashing.features(words):
            dot_products += np.bincount(rows, self.weights[features], len(texts))
        return sigmoid(self.bias + dot_products / np.maximum(words.counts, 1))


class FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer with per-feature learning rates (McMahan et al., 2013)."""

    def __init__(
        self, n_features: int, *, alpha: float, beta: float, l1: float, l2: float
    ):
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2
        self._pull = np.zeros(n_features)
        self._squared_gradients = np.zeros(n_features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimize the regularized loss so far.

        A weight is exactly 0 when the magnitude of its FTRL accumulator ``z`` is at most ``l1``.
        """
        z = self._pull[features]
        denominator = (
            self.beta + np.sqrt(self._squared_gradients[features])
        ) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def update(
        self,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Apply the update for one training example. ``features`` must not contain duplicates."""
        weights = self.weights(features)
        gradients = sample_weight * (sigmoid(weights @ values) - label) * values
        old_sum_sq = self._squared_gradients[features]
        new_sum_sq = old_sum_sq + gradients**2
        self._pull[features] += (
            gradients
            - weights * (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.alpha
        )
        self._squared_gradients[features] = new_sum_sq


def fit_quality(
    examples: Examples,
    hasher: FeatureHasher = FeatureHasher(),
    *,
    epochs: int = 4,
    alpha: float = 1.0,
    beta: float = 0.01,
    l1: float = 0.002,
    l2: float = 0.001,
) -> QualityModel:
    """Train the classifier, where label 1 means high quality. With no examples, every text scores 0.5."""
    bias_feature = 1 << hasher.bits
    optimizer = FtrlOptimizer(bias_feature + 1, alpha=alpha, beta=beta, l1=l1, l2=l2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        # Recompute the vectors each epoch because they use several times as much memory as the texts.
        order = rng.permutation(len(examples))
        for row, (features, values) in zip(
            order, hasher.vectors(examples.texts.take(order))
        ):
            with_bias = np.append(features, bias_feature), np.append(values, 1.0)
            optimizer.update(*with_bias, examples.labels[row], examples.weights[row])
    weights = optimizer.weights()
    return QualityModel(hasher, weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the ``predicted`` label.

    ``predicted`` is 1 when ``score >= threshold``. Rows are scored independently, without a shuffle.
    Null or empty text is scored from the bias term alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_computed_columns(
        docs,
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        "score double",
        plain_text(),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_word_shapes(words: Words) -> np.ndarray:
    is_repeat = np.zeros(len(words), np.int64)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    first = _CHAR_CLASSES[words.data[words.byte_starts]]
    last = _CHAR_CLASSES[words.data[words.byte_ends - 1]]
    length = np.minimum(words.byte_ends - words.byte_starts, _MAX_SHAPE_LENGTH)
    return mix64(is_repeat << 24 | length << 16 | first << 8 | last)
