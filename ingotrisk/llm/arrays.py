"""Helpers for handling ragged arrays within a task as flat NumPy arrays plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return ``0, 1, ..., length - 1`` for each length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``target_size`` by less than their last row."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def whole(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(strings: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    strings = whole(strings.cast(pa.large_binary()))
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_values(column: ArrowColumn) -> pa.Array:
    """Flatten a list column into a single array of its elements."""
    return whole(pc.list_flatten(column))


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()
