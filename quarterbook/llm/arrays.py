"""Ragged array helpers for use within a task. Lists are stored as a flat values array plus boundary offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be in range. Skipping the bounds check is about twice as fast."""
    return table.take(indices, mode="wrap")


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and remove its duplicates. ``values`` is sorted in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1 : len(values)] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    return values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
