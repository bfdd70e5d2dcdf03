"""Utilities for converting Arrow text columns to bytes, words and word hashes."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.runtime.arrays import slice_by_weight, concat_ranges

SPACE = 0x20
# Bytes of text per kernel call. Keeps intermediate arrays small regardless of Spark's batch size.
BATCH_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: Iterable[int]) -> bytes:
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TABLE = _make_translation_table(string.whitespace.encode())
ALPHANUMERIC_TABLE = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC_TABLE = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices of about `target_bytes` each. Texts are never split, so a long text produces a larger slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and its row offsets, including the end offset."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of `data` between `offsets`, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def normalize_case_and_symbols(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII symbols with spaces, which a byte translation table cannot do."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in text order, and the word count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != SPACE
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word)
    lengths = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1 - starts

    byte_windows = np.ndarray(len(data), "<u8", normalized, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        word_bytes = byte_windows[positions] << (
            64 - 8 * np.minimum(remaining, 8)
        ).view(np.uint64)
        return mix64(word_bytes + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * (concat_ranges(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
