"""Ragged arrays: variable-length sequences stored as flat values plus offsets, like Arrow strings and lists."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    return sorted_values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_bytes(
    strings: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy `dtype` view of a string or binary array's data, along with its offsets."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array holding the raw bytes of each sequence."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
