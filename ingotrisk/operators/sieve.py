"""Bloom filter that removes rows with no match in a downstream join before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 32 * 2**20

# Each key sets four bits in one 64-bit word, each selected by six bits of the key's hash.
_N_BITS, _BITS_PER_CHOICE = 4, 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze et al., 2007) over a table's keys, using built-in expressions.

    Spark only injects its own runtime filter for a selective predicate, and never pushes it through
    key-cleaning expressions. This filter is a plain predicate, so it can go anywhere in a plan.
    It has no false negatives and a false positive rate below 1%.
    """

    keys: Sequence[str]
    n_words: int
    words: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *,
        bytes_per_key: int = 2,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a Bloom filter from the keys of ``df``, treating null as a regular value.

        The size is capped at ``max_bytes``; keys beyond that capacity only raise the false positive
        rate. ``df`` is scanned once: the nonzero words are computed at the maximum size, used to
        estimate the number of keys, and then folded down to the size required.
        """
        max_words = _floor_power_of_two(max_bytes // 8)
        nonzero_words = (
            df.groupBy(_word_index(keys, max_words))
            .agg(F.bit_or(_bit_mask(keys)))
            .toArrow()
        )
        indices, masks = (column.to_numpy() for column in nonzero_words.columns)
        n_keys = int(np.bitwise_count(masks.view(np.uint64)).sum()) // _N_BITS
        n_words = min(2 * _floor_power_of_two(n_keys * bytes_per_key // 8), max_words)
        words = np.zeros(n_words, np.int64)
        np.bitwise_or.at(words, indices % n_words, masks)
        words_table = pa.table({"words": pa.ListArray.from_arrays([0, n_words], words)})
        return cls(keys, n_words, df.sparkSession.createDataFrame(words_table))

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter, without a join or a shuffle."""
        return df.filter(self._lets_pass())

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        return self.sift(df), df.filter(~self._lets_pass())

    def _lets_pass(self) -> Column:
        word = F.get(self.words.scalar(), _word_index(self.keys, self.n_words))
        return F.bitwise_not(word).bitwiseAND(_bit_mask(self.keys)) == 0


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit.bit_length() - 1, 0)


def _hash_keys(keys: Sequence[str]) -> Column:
    # Cast to string so that a value has the same hash regardless of its integer type.
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return (
        F.shiftrightunsigned(_hash_keys(keys), _N_BITS * _BITS_PER_CHOICE) % n_words
    ).cast("int")


def _bit_mask(keys: Sequence[str]) -> Column:
    def single_bit_mask(i: int) -> Column:
        bit_index = F.shiftright(_hash_keys(keys), i * _BITS_PER_CHOICE).bitwiseAND(63)
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
        )

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(single_bit_mask, range(_N_BITS))
    )
