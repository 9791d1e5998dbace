"""Vectorized operations on Arrow list columns, using flat NumPy arrays to process a whole batch at once."""

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def group_by_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into one list per row index, preserving their order."""
    return to_lists(
        values[np.argsort(row_indices, kind="stable")],
        np.bincount(row_indices, minlength=n_rows),
    )


def truncate_lists(lists: pa.ListArray, max_length: int) -> pa.ListArray:
    """Truncate each list to its first `max_length` values."""
    lengths = list_lengths(lists)
    if lengths.max(initial=0) <= max_length:
        return lists
    new_lengths = np.minimum(lengths, max_length)
    mask = np.repeat(
        np.tile([True, False], len(lists)),
        np.column_stack([new_lengths, lengths - new_lengths]).ravel(),
    )
    return to_lists(lists.flatten().to_numpy()[mask], new_lengths)


def concat_lists(left: pa.ListArray, right: pa.ListArray) -> pa.ListArray:
    """Concatenate two list arrays row by row."""
    row_indices = np.concatenate([parent_indices(left), parent_indices(right)])
    values = np.concatenate([left.flatten().to_numpy(), right.flatten().to_numpy()])
    return group_by_row(row_indices, values, len(left))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def count_below(sorted_offsets: pa.ListArray, limits: pa.ListArray) -> pa.ListArray:
    """Count the offsets below each limit, row by row. Offsets must be 32-bit and in ascending order."""
    limit_rows = parent_indices(limits)
    lengths = list_lengths(sorted_offsets)
    keys = (parent_indices(sorted_offsets) << 32) + sorted_offsets.flatten().to_numpy()
    positions = np.searchsorted(
        keys, (limit_rows << 32) + limits.flatten().fill_null(0).to_numpy()
    )
    return to_lists(
        (positions - (np.cumsum(lengths) - lengths)[limit_rows]).astype(np.int32),
        list_lengths(limits),
    )


def pad_lists(
    lists: pa.ListArray, pad_value: int, side: str = "right"
) -> tuple[np.ndarray, np.ndarray]:
    """Pad the lists to equal length, returning the matrix and a mask of its non-padding positions."""
    lengths = list_lengths(lists)
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    mask = mask if side == "right" else mask[:, ::-1].copy()
    matrix = np.full(mask.shape, pad_value, np.int64)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix, mask
