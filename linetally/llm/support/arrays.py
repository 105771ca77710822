"""Helpers for ragged arrays stored as flat data plus offsets. Sequence ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's last item, is below ``limit``."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return [slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)])]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def group_indices_by_label(labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct label with its indices in ascending order. Labels must be small non-negative integers."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = run_starts(labels[order])
    return list(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Return the index of the first input span and the end position for each merged span.
    """
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > max_ends[:-1]
    return np.flatnonzero(is_group_start), max_ends[np.roll(is_group_start, -1)]


def flatten_binary_array(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (data or pa.py_buffer(b""))[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``, taking its length from the first field."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result
