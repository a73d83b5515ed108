"""Multinomial logistic regression on document-level hashed word and byte features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waybill.llm.kernels.arrays import to_raw_bytes, iter_text_slices
from waybill.llm.kernels.learning import Adam, softmax
from waybill.llm.kernels.words import bucket_vectors, hash_words, split_lowercase_words

WORD_BUCKETS = 1024
NUM_FEATURES = WORD_BUCKETS + 256
TRAINING_STEPS = 120
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and posterior distribution over the domains."""
        word_counts, features = _extract_features(texts)
        # Use einsum instead of matmul so a row's rounding does not depend on the rest of the batch.
        return word_counts, softmax(
            np.einsum("tf,df->td", features, self.weights) + self.bias
        )


def train(
    domains: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    prior_shift: np.ndarray,
) -> DomainClassifier:
    """Fit to texts labelled with domain indices, then add ``prior_shift`` to the logits."""
    weights = np.zeros((len(domains), NUM_FEATURES), np.float32)
    bias = np.zeros(len(domains), np.float32)
    if len(labels):
        base_features = np.vstack(
            [_extract_features(texts[batch])[1] for batch in iter_text_slices(texts)]
        )
        features, targets = _augment_with_mixup(
            base_features, np.eye(len(domains), dtype=np.float32)[labels]
        )
        optimizer = Adam([weights, bias], LEARNING_RATE)
        for _ in range(TRAINING_STEPS):
            errors = (softmax(features @ weights.T + bias) - targets) / len(targets)
            optimizer.step(
                [errors.T @ features + WEIGHT_DECAY * weights, errors.sum(0)]
            )
    return DomainClassifier(domains, weights, bias + prior_shift.astype(np.float32))


def _augment_with_mixup(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append mixup examples so mixed-domain documents are not assigned entirely to one domain."""
    rng = np.random.default_rng(0)
    first, second = rng.integers(len(targets), size=(2, len(targets) // 2))
    ratio = rng.random((len(first), 1), np.float32)
    mixed_features = np.sqrt(
        ratio * features[first] ** 2 + (1 - ratio) * features[second] ** 2
    )
    mixed_targets = ratio * targets[first] + (1 - ratio) * targets[second]
    return np.vstack([features, mixed_features]), np.vstack([targets, mixed_targets])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_lowercase_words(texts)
    buckets = (hash_words(words.vocabulary) % WORD_BUCKETS).astype(np.intp)
    word_features = bucket_vectors(buckets[words.codes], words.offsets, WORD_BUCKETS)
    return np.diff(words.offsets), np.hstack(
        [word_features, bucket_vectors(*to_raw_bytes(texts), 256)]
    )
