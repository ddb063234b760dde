"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

The first level stores the low bits of every value. A continuation bitmap flags the values that
need more bits, and only those have a chunk on the next level. A value's index on that level is the
number of set bits before its own, which a rank directory returns in constant time. Small values
therefore take few bits, and any value can be read without decoding its neighbours.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEVEL_TYPE = "struct<width: int, chunks: binary, more: binary, ranks: binary>"

_WORD = np.dtype("<u8")
_WORDS_PER_RANK = 8


class Level(NamedTuple):
    """One encoded level, packed into little-endian 64-bit words, least significant bit first.

    ``chunks`` packs as many whole ``width``-bit chunks into each word as fit. ``more`` is the
    continuation bitmap, with one bit per chunk. ``ranks`` stores a 32-bit count of the set bits
    before every 512th bit. The last level has no bitmap or rank directory.
    """

    width: int
    chunks: bytes
    more: bytes = b""
    ranks: bytes = b""


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of ``values``."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 32 / (64 * _WORDS_PER_RANK)
    best_by_bit: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = int(np.count_nonzero(values >= 1 << low)) if low else len(values)
        best_by_bit[low] = min(
            (
                n_chunks * (64 / (64 // (high - low)) + flag_bits * (high < n_bits))
                + suffix_cost,
                [high - low, *widths],
            )
            for high, (suffix_cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def encode(values: np.ndarray) -> list[Level]:
    """Encode ``values`` as a list of levels, lowest bits first."""
    values, levels = values.astype(np.uint32), []
    *widths, last_width = optimal_widths(values)
    for width in widths:
        has_more = values > _low_bits_mask(width)
        bitmap = np.packbits(
            _pad_and_reshape(has_more, 64 * _WORDS_PER_RANK), bitorder="little"
        ).view(_WORD)
        counts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(
            Level(width, _pack_bits(values, width), bitmap.tobytes(), ranks.tobytes())
        )
        values = np.compress(has_more, values) >> width
    return [*levels, Level(last_width, _pack_bits(values, last_width))]


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values in their original order."""
    level, *higher_levels = levels
    words = np.frombuffer(level.chunks, _WORD)
    lanes = np.empty((len(words), 64 // level.width), np.uint32)
    for lane in range(lanes.shape[1]):
        lanes[:, lane] = words >> (lane * level.width)
    values = lanes.ravel()[:count] & _low_bits_mask(level.width)
    if higher_levels:
        bitmap = np.unpackbits(np.frombuffer(level.more, np.uint8), bitorder="little")
        continued_indices = np.flatnonzero(bitmap.view(bool))
        values[continued_indices] |= (
            decode(higher_levels, len(continued_indices)) << level.width
        )
    return values


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, reading a fixed number of words per value and level."""
    level, *higher_levels = levels
    indices = indices.astype(np.uint64)
    word, lane = np.divmod(indices, 64 // level.width)
    chunks = np.frombuffer(level.chunks, _WORD)[word] >> (lane * level.width)
    values = (chunks & _low_bits_mask(level.width)).astype(np.uint32)
    if higher_levels:
        has_more = (
            np.frombuffer(level.more, _WORD)[indices // 64] >> (indices % 64)
        ) & 1 == 1
        values[has_more] |= (
            decode_at(higher_levels, _rank(level, indices[has_more])) << level.width
        )
    return values


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the continuation bitmap."""
    bitmap = np.frombuffer(level.more, _WORD).reshape(-1, _WORDS_PER_RANK)
    block, word = np.divmod(indices // 64, _WORDS_PER_RANK)
    full_counts = np.bitwise_count(bitmap[block]) * (
        np.arange(_WORDS_PER_RANK) < word[:, None]
    )
    partial_count = np.bitwise_count(bitmap[block, word] & _low_bits_mask(indices % 64))
    return (
        np.frombuffer(level.ranks, "<u4")[block]
        + full_counts.sum(axis=1)
        + partial_count
    )


def _low_bits_mask(n_bits: int | np.ndarray) -> int | np.ndarray:
    return (1 << n_bits) - 1


def _pad_and_reshape(values: np.ndarray, length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % length)).reshape(-1, length)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    lanes = _pad_and_reshape(values & _low_bits_mask(width), 64 // width)
    words = np.zeros(len(lanes), _WORD)
    for lane in range(lanes.shape[1]):
        words |= lanes[:, lane].astype(_WORD) << (lane * width)
    return words.tobytes()
