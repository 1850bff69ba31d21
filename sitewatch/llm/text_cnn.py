"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitewatch.llm.arrays import distinct, mix64
from sitewatch.llm.words import NOT_ALPHANUMERIC, split_words, word_rule

NUM_EMBEDDINGS = 1 << 18
EMBEDDING_SIZE = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Each word's embedding is summed with its prefix embedding to generalize to unseen inflections.
STEM_BYTES = 4

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH) < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]
_WORD_RULE = word_rule(NOT_ALPHANUMERIC)
_WINDOW_BATCH_SIZE = 8192

_TRAIN_BATCH_SIZE = 32
_TRAIN_STEPS = 600
_ADAM_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.05
_PRIOR_TEXTS = 8


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """Return an array per text with one row per word: the 32-bit word and stem hashes."""
    words = split_words(pc.utf8_lower(texts), _WORD_RULE)
    features = np.stack([words.hashes(), mix64(~words.heads(STEM_BYTES))], axis=1)
    return np.split(features.astype(np.uint32), words.bounds[1:-1])


@dataclass
class TextCnn:
    """A text CNN with embeddings, filters of several widths, max pooling and a logistic output.

    ``owners`` stores the feature hash assigned to each embedding slot. Any other hash maps to the
    all-zero last row, so a benign word does not inherit another's embedding on a slot collision.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 from each text's ``word_features``."""
        return self.forward(self.strongest_windows(texts))[0]

    def strongest_windows(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the embedding slots of the window selected by max pooling, per text and filter."""
        return np.stack([self._strongest_windows(features) for features in texts])

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return probabilities, pooled activations and window vectors."""
        vectors = self.embeddings[windows].sum(axis=3, dtype=np.float64)
        pooled = np.maximum(
            (vectors * self.filters).sum(axis=(2, 3)) + self.filter_bias, 0
        )
        logits = (pooled * self.output).sum(axis=1) + self.output_bias
        return 0.5 + 0.5 * np.tanh(logits / 2), pooled, vectors

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return summed log loss gradients for the dense parameters (by name) and window vectors."""
        probabilities, pooled, vectors = self.forward(windows)
        errors = probabilities - labels
        activation_grads = errors[:, None] * self.output * (pooled > 0)
        dense_grads = {
            "filters": np.einsum("tf,tfwe->fwe", activation_grads, vectors)
            * _KERNEL_MASK,
            "filter_bias": activation_grads.sum(axis=0),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }
        return dense_grads, activation_grads[:, :, None, None] * self.filters

    def _strongest_windows(self, features: np.ndarray) -> np.ndarray:
        num_windows = max(len(features), 1)
        slots = np.full((num_windows + _MAX_KERNEL_WIDTH - 1, 2), NUM_EMBEDDINGS)
        buckets = features % NUM_EMBEDDINGS
        slots[: len(features)] = np.where(
            self.owners.take(buckets) == features, buckets, NUM_EMBEDDINGS
        )
        kernel = self.filters.reshape(len(self.filters), -1)
        running_max = np.full(len(kernel), -np.inf)
        starts = np.zeros(len(kernel), np.intp)
        for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
            size = min(_WINDOW_BATCH_SIZE, num_windows - offset)
            word, stem = self.embeddings.take(
                slots[offset : offset + size + _MAX_KERNEL_WIDTH - 1].T, axis=0
            )
            vectors = word + stem
            activations = (
                kernel
                @ np.hstack([vectors[i : i + size] for i in range(_MAX_KERNEL_WIDTH)]).T
            )
            batch_max = activations.max(axis=1)
            starts = np.where(
                batch_max > running_max, offset + activations.argmax(axis=1), starts
            )
            running_max = np.maximum(running_max, batch_max)
        return slots[starts[:, None] + np.arange(_MAX_KERNEL_WIDTH)]


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fit the network to ``word_features`` and binary labels using minibatch gradient descent.

    Unless both classes are present, the model predicts a constant: the positive rate, smoothed
    with a slight bias towards 0.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if len(set(labels)) < 2:
        model.output[:] = 0
        model.output_bias[:] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return model

    _init_embeddings(model, texts, labels, rng)
    moments = {}
    for step in range(1, _TRAIN_STEPS + 1):
        batch = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        windows = model.strongest_windows([texts[i] for i in batch])
        dense_grads, vector_grads = model.gradients(windows, labels[batch])
        decay = 1 - step / (_TRAIN_STEPS + 1)
        for name, gradient in dense_grads.items():
            first_moment, second_moment = moments.get(name, (0, 0))
            moments[name] = first_moment, second_moment = (
                0.9 * first_moment + 0.1 * gradient,
                0.99 * second_moment + 0.01 * gradient**2,
            )
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            getattr(model, name)[...] -= decay * _ADAM_LEARNING_RATE * direction
        updates = (decay * _EMBEDDING_LEARNING_RATE * vector_grads).astype(np.float32)
        np.subtract.at(model.embeddings, windows, updates[:, :, :, None])
        model.embeddings[NUM_EMBEDDINGS] = 0
    return model


def _init_model(rng: np.random.Generator) -> TextCnn:
    filters = rng.normal(0, 0.1, (len(_KERNEL_MASK), _MAX_KERNEL_WIDTH, EMBEDDING_SIZE))
    filters[:, :, 0] += 1 / _KERNEL_MASK.sum(axis=1)
    return TextCnn(
        owners=np.zeros(NUM_EMBEDDINGS, np.uint32),
        embeddings=np.zeros((NUM_EMBEDDINGS + 1, EMBEDDING_SIZE), np.float32),
        filters=(filters * _KERNEL_MASK).astype(np.float32),
        filter_bias=np.zeros(len(_KERNEL_MASK)),
        output=np.full(len(_KERNEL_MASK), 1 / len(_KERNEL_MASK)),
        output_bias=np.array([-2.0]),
    )


def _init_embeddings(
    model: TextCnn,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Assign embedding slots and initialize each feature's first dimension to its log odds ratio.

    Max pooling propagates the gradient to only one window per filter. With purely random
    initialization, that window would rarely contain the one predictive word in a long text.
    """
    feature_sets = [distinct(features) for features in texts]
    features, doc_freq = np.unique(np.concatenate(feature_sets), return_counts=True)
    pos_features = np.sort(
        np.concatenate([hashes for hashes, label in zip(feature_sets, labels) if label])
    )
    pos_freq = np.diff(np.searchsorted(pos_features, features, "right"), prepend=0)
    prior = (pos_freq.sum() + 1) / (doc_freq.sum() + 2)
    odds = (pos_freq + _PRIOR_TEXTS * prior) / (
        doc_freq - pos_freq + _PRIOR_TEXTS * (1 - prior)
    )
    log_odds_ratio = np.log(odds * (1 - prior) / prior)

    ranked_idx = np.flatnonzero(doc_freq > 1)
    ranked_idx = ranked_idx[np.argsort(-log_odds_ratio[ranked_idx], kind="stable")]
    slots, first_idx = np.unique(
        features[ranked_idx] % NUM_EMBEDDINGS, return_index=True
    )
    model.owners[slots] = features[ranked_idx[first_idx]]
    model.embeddings[slots] = rng.normal(0, 0.01, (len(slots), EMBEDDING_SIZE))
    model.embeddings[slots, 0] = log_odds_ratio[ranked_idx[first_idx]]
