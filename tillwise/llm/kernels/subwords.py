"""A text classifier over averaged embeddings of hashed subwords (Joulin et al., 2017), and its calibration."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.kernels.text import (
    ALPHABETIC_TABLE,
    SPACE,
    get_bytes_and_offsets,
    normalize_case_and_symbols,
)

# Subword lengths in UTF-8 bytes. The spaces around a word are included to distinguish prefixes and suffixes.
SUBWORD_BYTES = (2, 3, 4, 6)
# Learning rate multiplier for the weights, since each step updates all of them but only a few embeddings.
WEIGHT_LEARNING_RATE = 0.02
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_subwords(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield the hash buckets of all subwords in text order and the per-text offsets."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            space, normalize_case_and_symbols(texts), space, empty
        )
    )
    normalized = data.tobytes().translate(ALPHABETIC_TABLE) + b" " * 8
    is_letter = np.frombuffer(normalized, np.uint8) != SPACE
    size = len(data)
    byte_windows = np.ndarray(size, "<u8", normalized, strides=(1,)).copy()
    for length in SUBWORD_BYTES:
        in_one_word = is_letter[:size] | is_letter[1 : size + 1]
        for shift in range(1, length - 1):
            in_one_word &= is_letter[shift : size + shift]
        starts = np.flatnonzero(in_one_word)
        hashes = (byte_windows[starts] & np.uint64((1 << 8 * length) - 1)) * _MULTIPLIER
        yield (hashes >> (64 - bucket_bits)).view(np.int64), np.searchsorted(
            starts, offsets
        )


class Example(NamedTuple):
    """One training text: its distinct subword `buckets`, their relative frequencies (`shares`), and its label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


class SubwordBatch:
    """Hashed subword features for a batch of texts."""

    def __init__(self, texts: pa.Array, bucket_bits: int):
        self._by_length = list(hash_subwords(texts, bucket_bits))
        self._bits = bucket_bits
        self.counts = sum(np.diff(offsets) for _, offsets in self._by_length)

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct buckets, their relative frequencies, and the per-text offsets."""
        flat_indices = np.concatenate(list(self._cells(np.arange(len(self.counts)))))
        flat_indices, bucket_counts = np.unique(flat_indices, return_counts=True)
        text_indices, buckets = np.divmod(flat_indices, 1 << self._bits)
        frequencies = (bucket_counts / self.counts[text_indices]).astype(np.float32)
        return (
            buckets.astype(np.int32),
            frequencies,
            np.searchsorted(text_indices, np.arange(len(self.counts) + 1)),
        )

    def mean_rows(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `table` over each text's subwords. Texts without subwords get zeros."""
        return self._means(
            table.take(buckets, axis=0) for buckets, _ in self._by_length
        )

    def marked_shares(self, bitsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each text i, return the fraction of its subwords whose bucket is set in the packed `bitsets[rows[i]]`."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        bits = np.unpackbits(bitsets[unique_rows])
        return self._means(
            bits.take(indices).astype(np.int32)[:, None]
            for indices in self._cells(inverse)
        )[:, 0]

    def _cells(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            np.repeat(rows << self._bits, np.diff(offsets)) + buckets
            for buckets, offsets in self._by_length
        )

    def _means(self, values_by_length: Iterable[np.ndarray]) -> np.ndarray:
        total = 0
        for values, (_, offsets) in zip(values_by_length, self._by_length):
            sums = np.zeros((len(self.counts), values.shape[1]))
            non_empty = np.flatnonzero(np.diff(offsets))
            sums[non_empty] = np.add.reduceat(
                values, offsets[non_empty], dtype=values.dtype
            )
            total = total + sums
        return total / np.maximum(self.counts, 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sgd_step(
    embeddings: np.ndarray, weights: np.ndarray, example: Example, learning_rate: float
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss of a whole text.

    Each layer's learning rate is divided by the squared norm of its input. This makes the update to the mean
    embedding independent of text length and keeps the weights stable as the embeddings grow.
    """
    buckets, frequencies, label = example
    rows = embeddings.take(buckets, axis=0)
    hidden = frequencies @ rows
    error = softmax((hidden @ weights)[None])[0]
    error[label] -= 1
    rows -= np.outer(
        frequencies,
        weights @ error * np.float32(learning_rate / (frequencies @ frequencies)),
    )
    embeddings[buckets] = rows
    weights -= np.outer(
        hidden,
        error
        * np.float32(WEIGHT_LEARNING_RATE * learning_rate / (1 + hidden @ hidden)),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that maximizes the likelihood of the held-out labels.

    As in Platt scaling, labels are smoothed with one pseudo-error to avoid overconfidence on an error-free sample.
    """
    smoothing = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        nll = -np.log(softmax(logits / temperature) + 1e-300)
        return (1 - smoothing) * nll[
            np.arange(len(labels)), labels
        ].mean() + smoothing * nll.mean()

    return float(min(np.geomspace(1 / 16, 16, 81), key=loss))


def fit_confidence_threshold(
    confidences: np.ndarray, chance_level: float, false_rejection_rate: float
) -> float:
    """Estimate the confidence threshold for a target `false_rejection_rate` from correct held-out predictions.

    A new confidence falls below the i-th smallest of n with probability i / (n + 1), and never below `chance_level`.
    The threshold is interpolated between these points, so it adapts to samples of any size.
    """
    quantiles = np.append(chance_level, np.sort(confidences))
    return float(
        np.interp(
            false_rejection_rate * len(quantiles), np.arange(len(quantiles)), quantiles
        )
    )


def fit_familiarity_thresholds(
    familiarity: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """For each class, return the midpoint of the median familiarity of in-class and out-of-class held-out texts.

    `familiarity` has a row per text and a column per class. A class's typical subwords are built without the other
    classes, so their texts serve as a proxy for an unknown class. A class without texts gets 0.
    """
    thresholds = np.zeros(familiarity.shape[1])
    for label in np.unique(labels):
        in_class = familiarity[labels == label, label]
        out_of_class = familiarity[labels != label, label]
        thresholds[label] = (
            np.median(in_class) + (np.median(out_of_class) if len(out_of_class) else 0)
        ) / 2
    return thresholds
