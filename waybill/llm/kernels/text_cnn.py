"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word vector is the sum of the hash bucket embeddings of the word and its prefixes, so unseen word
forms stay close to related ones. Filters of several widths are convolved over the words, followed
by global max pooling and a logistic output layer. Only trained buckets are stored; all others have
a zero embedding.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waybill.llm.kernels.arrays import find_sorted, lengths_to_offsets, iter_text_slices
from waybill.llm.kernels.learning import Adam, sigmoid
from waybill.llm.kernels.words import hash_with_prefixes, split_lowercase_words

BUCKET_BITS = 28
PREFIX_BYTES = (4, 5, 6, 7)
# Positions convolved per block. Bounds memory use regardless of text length.
BLOCK_WORDS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``min_texts`` is a trained bucket's minimum document frequency."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 12
    min_texts: int = 2
    batch_texts: int = 32
    epochs: int = 3
    min_steps: int = 150
    rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass
class TextCnn:
    """A CNN for binary text classification.

    ``embeddings`` has one row for each of the sorted ``buckets``, plus a final row of zeros.
    ``filters`` holds one array of shape (width, filter, dimension) for each width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Texts without words get the baseline score."""
        words = split_lowercase_words(texts)
        embedding_ids = find_sorted(self.buckets, _hash_to_buckets(words.vocabulary))
        vectors, padded_ids, offsets = self._lay_out(
            embedding_ids, words.codes, words.offsets
        )
        maxima = np.full((len(self.weights), len(texts)), -np.inf, np.float32)
        for _, feature_maps, text_ids, text_starts in self._convolve(
            vectors, padded_ids, offsets
        ):
            block_maxima = np.maximum.reduceat(feature_maps, text_starts, axis=1)
            maxima[:, text_ids] = np.maximum(maxima[:, text_ids], block_maxima)
        return sigmoid(
            self._pooled(maxima.T).astype(np.float64) @ self.weights + self.bias
        )

    def gradients(self, embedding_ids, word_ids, word_offsets, labels):
        """Return log-loss gradients as (dense gradients, embedding row ids, word vector gradients).

        Max pooling backpropagates only to the window with each filter's maximum activation.
        """
        vectors, padded_ids, offsets = self._lay_out(
            embedding_ids, word_ids, word_offsets
        )
        maxima, max_positions = self._peaks(vectors, padded_ids, offsets)
        pooled = self._pooled(maxima)
        errors = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(labels)
        pool_grads = (errors[:, None] * self.weights * (pooled > 0)).astype(np.float32)

        filter_grads = []
        vector_grads = np.zeros_like(vectors)
        num_banks = len(self.filters)
        for bank, positions, grad in zip(
            self.filters,
            np.hsplit(max_positions, num_banks),
            np.hsplit(pool_grads, num_banks),
        ):
            windows = padded_ids[positions + np.arange(len(bank))[:, None, None]]
            filter_grads.append(np.einsum("tf,wtfd->wfd", grad, vectors[windows]))
            np.add.at(vector_grads, windows, np.einsum("tf,wfd->wtfd", grad, bank))
        dense_grads = [
            *filter_grads,
            pool_grads.sum(0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        active_words = np.flatnonzero(vector_grads[:-1].any(1))
        return dense_grads, embedding_ids[active_words], vector_grads[active_words]

    def dense_arrays(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.weights, self.bias]

    def _pooled(self, maxima: np.ndarray) -> np.ndarray:
        return np.maximum(maxima + self.filter_bias, 0)

    def _lay_out(self, embedding_ids, word_ids, word_offsets):
        """Return vocabulary vectors, a padded sequence of indices into them, and text offsets.

        Padding is inserted before each text and after the last, so no window spans two texts.
        """
        vectors = sum(self.embeddings[column] for column in embedding_ids.T)
        vectors = np.vstack([vectors, self.embeddings[-1]])
        padding = max(map(len, self.filters))
        offsets = word_offsets + padding * np.arange(len(word_offsets))
        return (
            vectors,
            np.insert(word_ids, np.repeat(word_offsets, padding), len(embedding_ids)),
            offsets,
        )

    def _convolve(self, vectors, padded_ids, offsets):
        """Yield each block's start, feature maps, text ids and block-relative text offsets."""
        overlap = max(map(len, self.filters)) - 1
        for start in range(0, offsets[-1], BLOCK_WORDS):
            size = min(BLOCK_WORDS, offsets[-1] - start)
            block = vectors.take(padded_ids[start : start + size + overlap], axis=0)
            feature_maps = [
                sum(
                    taps @ block[shift : shift + size].T
                    for shift, taps in enumerate(bank)
                )
                for bank in self.filters
            ]
            first_text_id = np.searchsorted(offsets, start, "right") - 1
            text_ids = np.arange(first_text_id, np.searchsorted(offsets, start + size))
            yield start, np.vstack(feature_maps), text_ids, np.maximum(
                offsets[text_ids] - start, 0
            )

    def _peaks(self, vectors, padded_ids, offsets):
        """Return the max activation per text and filter, and its window start in ``padded_ids``."""
        maxima = np.full((len(offsets) - 1, len(self.weights)), -np.inf, np.float32)
        max_positions = np.zeros(maxima.shape, np.int64)
        for start, feature_maps, text_ids, text_starts in self._convolve(
            vectors, padded_ids, offsets
        ):
            for text_id, text_start, segment in zip(
                text_ids, text_starts, np.hsplit(feature_maps, text_starts[1:])
            ):
                positions = segment.argmax(1)
                segment_maxima = segment[np.arange(len(segment)), positions]
                is_new_max = segment_maxima > maxima[text_id]
                maxima[text_id, is_new_max] = segment_maxima[is_new_max]
                max_positions[text_id, is_new_max] = (
                    start + text_start + positions[is_new_max]
                )
        return maxima, max_positions


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> TextCnn:
    """Fit a network to texts labelled 0 or 1. With no training data, every score is 1/3."""
    rng = np.random.default_rng(config.seed)
    word_buckets, encoded_texts = _encode_texts(texts)
    buckets, bucket_scores = _compute_bucket_scores(
        word_buckets, encoded_texts, labels, config.min_texts
    )
    model = _init_model(buckets, bucket_scores, labels, config, rng)
    if len(np.unique(labels)) < 2:
        return model

    embedding_ids = find_sorted(buckets, word_buckets)
    optimizer = Adam(model.dense_arrays(), config.rate)
    steps_per_epoch = -(-len(labels) // config.batch_texts)
    epochs = range(max(config.epochs, -(-config.min_steps // steps_per_epoch)))
    permutations = (rng.permutation(len(labels)) for _ in epochs)
    batches = [
        batch
        for order in permutations
        for batch in np.array_split(order, steps_per_epoch)
    ]
    for step, batch in enumerate(batches):
        batch_words = [encoded_texts[text_id] for text_id in batch]
        encoded = pa.array(np.concatenate(batch_words)).dictionary_encode()
        dense_grads, active_rows, word_grads = model.gradients(
            embedding_ids[encoded.dictionary.to_numpy()],
            encoded.indices.to_numpy(),
            lengths_to_offsets(list(map(len, batch_words))),
            labels[batch],
        )
        # Decay the learning rate in the second half so the last few batches do not bias all scores.
        lr_scale = min(1, 2 * (1 - step / len(batches)))
        optimizer.step(dense_grads, lr_scale)
        updates = lr_scale * config.embedding_rate * word_grads[:, None]
        np.subtract.at(model.embeddings, active_rows, updates)
        model.embeddings[-1] = 0
    return model


def _hash_to_buckets(vocabulary: pa.Array) -> np.ndarray:
    return (hash_with_prefixes(vocabulary, PREFIX_BYTES) >> (64 - BUCKET_BITS)).astype(
        np.int32
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash buckets for each word id, and each text encoded as word ids."""
    word_buckets = [_hash_to_buckets(pa.array([], pa.string()))]
    encoded_texts = []
    for batch in iter_text_slices(texts):
        words = split_lowercase_words(texts[batch])
        encoded_texts += np.split(
            words.codes + sum(map(len, word_buckets)), words.offsets[1:-1]
        )
        word_buckets.append(_hash_to_buckets(words.vocabulary))
    return np.vstack(word_buckets), encoded_texts


def _compute_bucket_scores(word_buckets, encoded_texts, labels, min_texts):
    """Return the buckets to train, scored by how far their positive rate exceeds the base rate.

    These scores initialize the embeddings. Max pooling updates a filter only from its top window,
    so with random initialization it would be slow to find a few predictive words in a long text.
    """
    buckets, bucket_indices = np.unique(word_buckets, return_inverse=True)
    counts = np.zeros((2, len(buckets)))
    for word_ids, label in zip(encoded_texts, labels):
        counts[label, bucket_indices[word_ids].ravel()] += 1
    is_frequent = counts.sum(0) >= min_texts
    doc_counts = counts.sum(0)[is_frequent]
    positive_rate = counts[1, is_frequent] / counts.sum(0)[is_frequent]
    # Lower bound of the Wilson score interval with z = 3.
    margin = 3 * np.sqrt(doc_counts * positive_rate * (1 - positive_rate) + 2.25)
    lower_bound = (doc_counts * positive_rate + 4.5 - margin) / (doc_counts + 9)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return buckets[is_frequent], np.maximum(lower_bound - base_rate, 0) / (
        1 - base_rate
    )


def _init_model(buckets, bucket_scores, labels, config: TrainingConfig, rng) -> TextCnn:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    embeddings = sample_normal(0.01, len(buckets) + 1, config.dimensions)
    embeddings[:-1, 0] = bucket_scores
    embeddings[-1] = 0
    filters = [
        sample_normal(0.1, width, config.filters_per_width, config.dimensions)
        for width in config.widths
    ]
    for bank in filters:
        bank[:, :, 0] += 1 / len(bank)
    num_filters = len(config.widths) * config.filters_per_width
    positives = labels.sum()
    bias = np.log([(positives + 1) / (len(labels) - positives + 2)])
    return TextCnn(
        buckets,
        embeddings,
        filters,
        -abs(sample_normal(0.3, num_filters)),
        np.zeros(num_filters),
        bias,
    )
