"""NumPy and Arrow utilities used inside Spark tasks.

Ragged arrays are stored flat: row ``r`` is ``values[offsets[r] : offsets[r + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def breaks_to_offsets(breaks: np.ndarray, size: int) -> np.ndarray:
    """Return offsets that split ``size`` values after each position where ``breaks`` is true."""
    if not size:
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(breaks) + 1, [size]])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return breaks_to_offsets(changes, len(columns[0]))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, sorted by value, and each value's dense rank.

    Values must be non-negative 64-bit integers. Equivalent to the index and inverse arrays from
    ``np.unique``, but several times faster.
    """
    order, sorted_values = _stable_sort(values.view(np.uint64))
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[np.flatnonzero(is_first)], ranks


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted values.

    ``sort`` is much faster than ``argsort``, so each value's index is packed into its low bits.
    A second pass fixes the order of values that differ only in the overwritten bits.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values << 64 - int(values.max(initial=1)).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fixup_order = np.argsort(sorted_values, kind="stable")
        return order[fixup_order], sorted_values[fixup_order]
    return order, sorted_values


def argsort_by_group(group_ids: np.ndarray, group_count: int) -> np.ndarray:
    """Return stable sort indices by group ID. Downcasting small IDs enables NumPy's radix sort."""
    return np.argsort(group_ids.astype(np.min_scalar_type(group_count)), kind="stable")


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An entry that exceeds the limit gets its own slice.
    """
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def single(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged numeric array into a binary column to avoid per-element overhead in Spark."""
    values = np.ascontiguousarray(values)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets, treating nulls as empty."""
    column = single(column).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_byte_planes(values: np.ndarray) -> pa.Array:
    """Encode integers as a single list of binary byte planes for better compression.

    The least significant plane comes first. High-order planes that are all zero are omitted.
    """
    width = (
        int(values.view(f"u{values.itemsize}").max(initial=1)).bit_length() + 7
    ) // 8
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].ravel()
    return to_lists(
        pack(planes, len(values) * np.arange(width + 1)), np.array([0, width])
    )


def from_byte_planes(column: pa.Array, dtype) -> np.ndarray:
    """Decode integers encoded by ``to_byte_planes``."""
    planes, offsets = unpack(column.flatten(), np.uint8)
    values = np.zeros(offsets[1], dtype)
    for byte_index, plane in enumerate(np.split(planes, offsets[1:-1])):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and offsets, treating null lists as empty."""
    column = single(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
