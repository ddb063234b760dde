"""Cache tokenization so each distinct word is processed once per worker, not per occurrence."""

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import build_byte_strings, flatten_bytes, build_list_array

_MAX_REMEMBERED_BYTES = 64 * 2**20


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _byte_mask(string.whitespace.encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_INSIDE_WIDE_SPACE = _byte_mask(b"\x80\x81\x9a\xc2")


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replacing null text with ``""`` and invalid UTF-8 with U+FFFD."""
    return docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )


class ChunkCache:
    """Memoize a function that maps text to a list of numbers and can be applied chunk by chunk.

    Texts are split at the start of each whitespace run and where punctuation follows a letter or
    digit, but never inside a special token. For supported tokenizers, no word spans such a
    boundary, and text after it never affects the words before it. The cache size is bounded.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence[int]] | pa.ListArray],
        value_type: pa.DataType,
        special_tokens: Iterable[str],
    ):
        self._compute = compute
        self._opens_chunk = (_SPACE | _PUNCTUATION) & ~_byte_mask(
            "".join(special_tokens).encode()
        )
        self._list_type = pa.list_(value_type)
        self._known = pa.schema(
            {"chunk": pa.string(), "values": self._list_type}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        chunks = (
            build_byte_strings(data, boundaries).view(pa.string()).dictionary_encode()
        )
        results = self._results(chunks.dictionary).take(chunks.indices)
        return build_list_array(
            results.values,
            results.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._opens_chunk[data])
        prev_byte = data.take(candidates - 1, mode="clip")
        prev2_byte = data.take(candidates - 2, mode="clip")
        follows_non_space = (prev_byte > 0x20) & (
            (prev_byte < 0x80) | ~_INSIDE_WIDE_SPACE[prev2_byte]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            _SPACE[data[candidates]], follows_non_space, _ALPHANUMERIC[prev_byte]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _results(self, distinct_chunks: pa.Array) -> pa.ListArray:
        if self._known.get_total_buffer_size() > _MAX_REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        hit_indices = pc.index_in(self._known["chunk"], value_set=distinct_chunks)
        cached = self._known["values"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)

        misses = distinct_chunks.take(miss_indices)
        computed = pa.array(self._compute(misses.to_pylist()), self._list_type)
        self._known = pa.concat_tables(
            [self._known, pa.table({"chunk": misses, "values": computed})]
        )
        order = np.empty(len(distinct_chunks), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_chunks)
        )
        return pa.concat_arrays([*cached.chunks, computed]).take(order)
