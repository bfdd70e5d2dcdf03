"""Conversions between Arrow columns and NumPy arrays inside tasks."""

import numpy as np
import pyarrow as pa


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column in row order, and the length of each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(
        zero_copy_only=False
    ), lists.value_lengths().to_numpy().astype(np.int64)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values, lengths = flatten_list_column(column)
    return values.astype(dtype).reshape(len(lengths), lengths.max(initial=0))


def to_list_column(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list column from the rows of a matrix, or from a flat array split by `lengths`."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values.ravel()
    )


def to_single_row_list(column: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Pack a column of any type into a single-row list column, preserving nulls."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pa.ListArray.from_arrays([0, len(values)], values)


def unpack_row(row: pa.Table) -> dict[str, np.ndarray]:
    """Return a single-row table's list columns as arrays keyed by name. An empty table yields empty arrays."""
    return {
        field.name: flatten_list_column(row[field.name])[0]
        for field in row.schema
        if pa.types.is_list(field.type)
    }


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def run_positions(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each length in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is at most `max_weight`."""
    starts = run_starts(
        (np.cumsum(weights, dtype=np.int64) - weights) // max_weight
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]
