"""Varint (LEB128) encoding of small non-negative integers in binary columns: seven bits per byte, low bits first."""

import numpy as np
import pyarrow as pa

from tillwise.llm.kernels.text import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode `values` as one binary row per slice between `offsets`, or as a single row if `offsets` is None."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 128
        continued = np.flatnonzero(values > 127)
        positions = positions[continued] + 1
        values = values[continued] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return binary_column(data, byte_offsets[[0, -1] if offsets is None else offsets])


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into a flat array of integers and the per-row offsets into it."""
    data, offsets = get_bytes_and_offsets(column)
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_positions - 1] > 127)
    positions = last_positions[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
    return values, np.searchsorted(last_positions, offsets)
