"""Cache tokenizer results so they are computed once per distinct word instead of once per occurrence."""

from collections.abc import Callable, Iterable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillwise.llm.kernels.text import binary_column, get_bytes_and_offsets

# Cache size limit per Python worker, enough for about a million words.
CACHE_BYTES = 32 << 20
# Larger batches contain more repeated words, so they benefit more from deduplication.
SEGMENT_BATCH_BYTES = 2 << 20

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer file and return a getter that caches `build(content)` across tasks on each worker."""
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_or_build


class SegmentCache:
    """Memoizes a function from strings to numeric sequences per segment. Splitting must not change a text's result.

    `compute` takes a list of segments and returns the values for each as raw bytes of `dtype`.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], dtype: type):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._known = self._numbers = pa.array([], pa.binary())

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and their offsets for the texts in `data` delimited by `offsets`.

        `split_mask[i]` is true if a new segment may start between bytes i and i + 1.
        """
        # Arrow's allocator would otherwise retain the memory of stale copies of the cache.
        pa.default_memory_pool().release_unused()
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = binary_column(data, bounds).dictionary_encode()
        values, ends = get_bytes_and_offsets(
            self._numbers_of(encoded.dictionary)
            .cast(pa.large_binary())
            .take(encoded.indices)
        )
        return (
            values.view(self._dtype),
            ends[np.searchsorted(bounds, offsets)] // self._dtype.itemsize,
        )

    def _numbers_of(self, segments: pa.Array) -> pa.Array:
        # A hash table would triple the cache's size, so hash the few input segments and probe with the cached keys.
        matches = pc.index_in(self._known, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_segments = segments.take(misses)
        computed = pa.array(
            self._compute(new_segments.cast(pa.string()).to_pylist()), pa.binary()
        )
        self._known = pa.concat_arrays([self._known, new_segments])
        self._numbers = pa.concat_arrays([self._numbers, computed])
        values = self._numbers.take(cache_indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._known.nbytes + self._numbers.nbytes > CACHE_BYTES:
            retained = slice(len(self._known) * 3 // 4)
            self._known, self._numbers = self._known[retained], self._numbers[retained]
        return values
