"""Shingle sets, MinHash signatures, and exact Jaccard comparison of a bounded number of sets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillwise.llm.kernels.text import (
    WHITESPACE_TABLE,
    mix64,
    lengths_to_offsets,
    hash_words,
)
from tillwise.runtime.arrays import concat_ranges

# Maximum probability that the signature prefilter rejects a pair whose similarity equals the threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, or the whole text if it is shorter. Two
    texts match if the Jaccard similarity of their sets is at least `threshold`. A pair with similarity s shares no
    band with probability (1 - s ** band_rows) ** n_bands: by default 3e-6 at 0.8 and 7e-9 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as `(numerator, denominator)`, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values that qualifies a pair for exact comparison."""
        n = self.n_bands * self.band_rows
        p = Fraction(*self.ratio)
        cdf = 0
        for n_matches in range(n):
            cdf += math.comb(n, n_matches) * p**n_matches * (1 - p) ** (n - n_matches)
            if cdf > SIGNATURE_FALSE_NEGATIVE_RATE:
                return n_matches
        return n

    def reaches(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts both arrays and columns."""
        numerator, denominator = self.ratio
        return (
            intersection_size * denominator
            >= (size + other_size - intersection_size) * numerator
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        word_hashes, n_words = hash_words(texts, WHITESPACE_TABLE)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short one still produces one full shingle.
        padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = hashes * _MULTIPLIER + padded[shift : shift + len(hashes)]
        counts = np.maximum(n_words - padding, n_words > 0)
        shingles = mix64(
            hashes[
                np.repeat(lengths_to_offsets(n_words + padding)[:-1], counts)
                + concat_ranges(counts)
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, dtype=bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], np.diff(
            lengths_to_offsets(is_first[:-1])[offsets]
        )

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature with universal hash functions a * x + b modulo 2 ** 32, for odd a."""
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.n_bands * self.band_rows, 2)
        )
        keys = (shingles ^ shingles >> 32).astype(np.uint32)
        hashed = np.empty(len(shingles), np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        signatures = np.zeros((len(coefficients), len(sizes)), np.uint32)
        for row, (factor, offset) in zip(signatures, coefficients.astype(np.uint32)):
            np.add(np.multiply(keys, factor | 1, out=hashed), offset, out=hashed)
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return signatures.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket."""
        buckets = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + signatures[:, row :: self.band_rows])
        return buckets.view(np.int64)

    def spanning_links(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        signatures: np.ndarray,
        labels: np.ndarray,
        probes: np.ndarray,
    ) -> np.ndarray:
        """Return edges from `probes` to matching sets that form a spanning forest over the components in `labels`."""
        _, shingle_ids = np.unique(shingles, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        labels = labels.copy()
        in_probe = np.zeros(len(shingle_ids), dtype=bool)
        edges = []
        for probe in probes:
            candidates = np.flatnonzero(labels != labels[probe])
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self.least_agreement
            ]
            if not len(candidates):
                continue
            probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingle_ids] = True
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_ids], offsets[:-1], dtype=np.int64
            )[candidates]
            in_probe[probe_shingle_ids] = False
            matches = candidates[
                self.reaches(intersection_sizes, sizes[probe], sizes[candidates])
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [(probe, neighbor) for neighbor in matches[first_indices]]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        return np.array(edges, np.int64).reshape(-1, 2)


def compute_set_digests(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit digest of each set as two 64-bit halves."""
    offsets = lengths_to_offsets(sizes)
    prefix_sums = [
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        for terms in (shingles, mix64(shingles))
    ]
    return tuple(np.diff(totals[offsets]).view(np.int64) for totals in prefix_sums)
