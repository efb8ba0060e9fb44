"""NumPy helpers for ragged arrays and conversions to and from Arrow."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive sublist, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sublist for each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(lengths := stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total cost, excluding each slice's last element, is below ``budget``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(costs)]))


def to_binary_array(content: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``content``, split at the 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists have length 0."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return flatten_list_array(lists)[0].reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
