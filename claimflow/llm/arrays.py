"""Utilities for ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int32)
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``matrix_to_binary``. Requires at least one row."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_window_minimizers(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of the minima of all sliding windows of ``window_size`` unsigned values, including ties.

    Zero is a sentinel for a gap: windows that contain one yield no minimizer.
    """
    window_minima = _sliding_window_reduce(
        np.minimum, np.pad(values, window_size - 1), window_size
    )
    return np.flatnonzero(
        (_sliding_window_reduce(np.maximum, window_minima, window_size) == values)
        & (values > 0)
    )
