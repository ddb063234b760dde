"""Minimizer hashing and depth-limited radix sort for sliding windows over a byte array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ingotrisk.llm.arrays import (
    build_byte_strings,
    changes,
    lengths_to_offsets,
    segment_indices,
)

_DIGIT_BYTES = 4
# Compute anchors in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 2**15
# Odd multipliers derived from the golden ratio, used to mix hash bits.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes with a most-significant-digit radix sort.

    Returns the sort order and a mask, in that order, marking the first suffix of each group. A
    group holds all occurrences of one window. Each pass reads only the suffixes still tied.
    """
    digits = _sliding_big_endian_ints(data, _DIGIT_BYTES)
    order = np.arange(len(starts), dtype=np.int32)
    is_group_start = order == 0
    tied = order.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        suffixes = order[tied]
        keys = np.cumsum(is_group_start[tied], dtype=np.uint64) << (8 * _DIGIT_BYTES)
        keys |= digits[starts[suffixes] + offset] >> (
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        key_order = np.argsort(keys, kind="stable")
        order[tied] = suffixes[key_order]
        is_group_start[tied] = is_new_key = changes(keys[key_order])
        tied = tied[~(is_new_key & np.roll(is_new_key, -1))]
    return order, is_group_start


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start offset."""
    words = _sliding_big_endian_ints(data, 8)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ (words[starts + offset] >> (8 * max(offset + 8 - length, 0)))
        ) * _MIX_64
        hashes ^= hashes >> 32
    return hashes * _MIX_64


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, as parallel arrays of start offset, window count and anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> WindowRuns:
        """Select runs by index array or boolean mask."""
        return WindowRuns(*(column[selector] for column in self))

    def split(self, max_windows: int) -> WindowRuns:
        """Split the runs so that each has at most ``max_windows`` windows."""
        n_parts = -(-self.counts // max_windows)
        parts = WindowRuns(*(np.repeat(column, n_parts) for column in self))
        offsets = segment_indices(n_parts) * max_windows
        return WindowRuns(
            parts.starts + offsets,
            np.minimum(parts.counts - offsets, max_windows),
            parts.anchors,
        )

    def texts(self, data: np.ndarray, window: int) -> pa.Array:
        """Return the bytes covered by each run's windows."""
        lengths = self.counts + window - 1
        max_length = lengths.max(initial=window)
        rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[
            self.starts
        ]
        return build_byte_strings(
            rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
        )


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> WindowRuns:
    """Group consecutive windows that share an anchor into runs of at most ``window`` windows.

    Windows that cross a text boundary are excluded. A window's anchor is the hash of its
    minimizer: the leftmost half-length substring with the lowest hash. The anchor depends only on
    the window's bytes, so equal windows share it, and it stays constant for about a quarter of
    the window length.
    """
    n_windows = len(data) - window + 1
    if n_windows <= 0:
        return WindowRuns(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
    positions, anchors = [], []
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        chunk_positions, chunk_anchors = _find_anchor_changes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
        )
        positions.append(chunk_start + chunk_positions)
        anchors.append(chunk_anchors)
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = changes(anchors)
    positions = positions[changed]
    anchors = anchors[changed]

    window_start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([positions, offsets, window_start_limits]), kind="stable"
    )
    boundaries = boundaries[changes(boundaries)]
    starts = boundaries[:-1]
    runs = WindowRuns(
        starts,
        np.diff(boundaries),
        anchors[np.searchsorted(positions, starts, "right") - 1],
    )
    within_text = (
        starts < window_start_limits[np.searchsorted(offsets, starts, "right") - 1]
    )
    return runs.take(within_text).split(window)


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and anchor of each window whose anchor differs from the previous one."""
    length = max(window // 2, 1)
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(length):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * _MIX_32 + hashes[step:]
    minimizers = ((hashes * _MIX_32).astype(np.uint64) << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window - length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    positions = np.flatnonzero(changes(minimizers))
    anchors = hash_substrings(
        data, minimizers[positions].astype(np.uint32).astype(np.int64), length
    )
    changed = changes(anchors)
    return positions[changed], anchors[changed]


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from one element to ``width`` elements."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _sliding_big_endian_ints(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the big-endian integer starting at each byte offset, zero-padded past the end."""
    padded = np.append(data, np.zeros(n_bytes, np.uint8))
    return np.ndarray(len(data), f">u{n_bytes}", padded, strides=(1,))
