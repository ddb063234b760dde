"""Exact substring deduplication across documents, using a depth-limited suffix radix sort.

Suffixes are sorted only on their first ``window`` bytes, so the groups that remain tied are
exactly the repeated windows. To distribute the sort without shuffling every suffix, the sort key
is prefixed with one extra digit: the window's anchor, a minimizer hash that it shares with
adjacent windows (see :func:`~ingotrisk.llm.radix.find_minimizer_runs`).

1. Documents are hash-partitioned into blocks, and anchors into buckets.
2. The first pass sorts on the anchor and shuffles only anchors. As in any radix sort, suffixes
   with a unique digit need no further passes.
3. The remaining suffixes are shuffled to their anchor's bucket as overlapping runs of text and
   sorted on their bytes. A skewed anchor gets a second digit, a hash of the window, which spreads
   its suffixes across all buckets. Duplicates within a block are resolved locally, so their text
   is not shuffled.
4. The repeated spans are sent back to their blocks and removed.

Hashes are used only for partitioning. Equality is always decided by comparing bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from ingotrisk.llm.arrays import (
    build_byte_strings,
    changes,
    lookup_indices,
    flatten_bytes,
    flatten_values,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    segment_indices,
)
from ingotrisk.llm.frames import get_shuffle_partitions, group_without_coalescing
from ingotrisk.llm.radix import (
    WindowRuns,
    find_minimizer_runs,
    hash_substrings,
    sort_suffixes,
)
from ingotrisk.operators.relational import measured_lookup
from ingotrisk.session import materialize

BLOCK_BYTES = 4 * 2**20
SKEW_THRESHOLD_RUNS = 2**14

_MAX_ID = np.iinfo(np.int64).max

# Each message between a block and a bucket, in either direction, is one row of parallel arrays.
_ANCHORS_SCHEMA = "block int, bucket int, digits array<int>, counts array<int>"
_TIES_SCHEMA = "block int, bucket int, digits array<int>, crowded array<boolean>"
_SPANS_SCHEMA = "block int, bucket int, starts array<int>, lengths array<int>"
_RUNS_SCHEMA = f"{_SPANS_SCHEMA}, doc_ids array<long>, texts binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def find_repeats(
    docs: DataFrame,
    window: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row, treating its text as UTF-8 bytes.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs in a document
    with a lower id. ``spans`` lists the maximal removed ranges as ``(start, end)`` byte offsets,
    and ``kept`` holds the remaining bytes. Null text is treated as empty. Rows with the same id
    are not deduplicated against each other, and null ids sort last.

    An anchor with more than ``crowded_runs`` runs is treated as skewed and split. Duplicate rows
    totalling more than ``block_bytes`` are sorted only once. Neither limit affects the result;
    together with the longest document, they bound the memory used per task.
    """
    result = _remove_repeated_spans(
        docs.select("doc_id", "text"), window, block_bytes, crowded_runs, False
    )
    return result.select("row.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    A partially covered character is removed entirely. Documents whose text is fully removed are
    dropped; those whose text was already null or empty are unchanged. All other columns pass
    through regardless of their names, and empty input gives an empty result.
    """
    result = _remove_repeated_spans(
        docs, window, BLOCK_BYTES, SKEW_THRESHOLD_RUNS, True
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    remaining = result.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    return remaining.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_repeated_spans(
    docs: DataFrame,
    window: int,
    block_bytes: int,
    crowded_runs: int,
    whole_characters: bool,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least one byte")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.xxhash64("doc_id", text).alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_id"),
        text.alias("text"),
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row"),
    )
    # Add a fixed per-row overhead, since a row uses memory even if its text is empty.
    estimated_bytes = F.sum(F.length("text") + 64)
    is_hot_key = (F.count("*") > 1) & (estimated_bytes > block_bytes)
    key_sizes = rows.groupBy("key").agg(
        estimated_bytes.alias("load"), is_hot_key.alias("is_crowd")
    )
    n_bytes, n_hot_keys = key_sizes.agg(
        F.zeroifnull(F.sum("load")), F.count_if("is_crowd")
    ).first()
    n_blocks = max(math.ceil(n_bytes / block_bytes), get_shuffle_partitions(docs))
    sorter = _SuffixSort(window, n_blocks, crowded_runs, whole_characters)
    if n_hot_keys:
        return _remove_spans_with_duplicates(
            rows, key_sizes.filter("is_crowd").select("key", "is_crowd"), sorter
        )
    return _sort_and_remove_spans(rows, sorter)


def _remove_spans_with_duplicates(
    rows: DataFrame, hot_keys: DataFrame, sorter: _SuffixSort
) -> DataFrame:
    """Deduplicate hot-key rows on id and text before sorting, then join the results back."""
    dedup_key = F.when(
        F.col("is_crowd"), F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    )
    rows = measured_lookup(rows, hot_keys, ["key"]).withColumn("crowd", dedup_key)
    hot_rows = rows.filter("is_crowd")
    is_regular = F.col("crowd").isNull()
    deduplicated = rows.filter(is_regular).unionByName(
        hot_rows.dropDuplicates(["crowd"])
    )
    result = materialize(
        _sort_and_remove_spans(
            deduplicated.withColumn("row", F.struct("crowd", "row")), sorter
        )
    )
    result = result.select("n_bytes", "spans", "kept", "row.*")
    hot_results = result.filter(~is_regular).drop("row")
    joined = measured_lookup(hot_rows.select("crowd", "row"), hot_results, ["crowd"])
    return result.filter(is_regular).unionByName(joined).drop("crowd")


def _sort_and_remove_spans(rows: DataFrame, sorter: _SuffixSort) -> DataFrame:
    block = F.pmod("key", F.lit(sorter.n_buckets)).cast("int").alias("block")
    rows = rows.select(block, "doc_id", "text", "row")
    # The blocks are read three times, but Spark reuses a single shuffle for all three.
    anchors = group_without_coalescing(rows, "block").applyInArrow(
        lambda block_rows: sorter.anchors(block_rows), _ANCHORS_SCHEMA
    )
    tied = group_without_coalescing(anchors, "bucket").applyInArrow(
        lambda messages: sorter.tied_anchors(messages), _TIES_SCHEMA
    )
    runs = group_without_coalescing(rows, "block").cogroup(
        group_without_coalescing(tied, "block")
    )
    runs = runs.applyInArrow(
        lambda block_rows, messages: sorter.tied_runs(block_rows, messages),
        _RUNS_SCHEMA,
    )
    spans = group_without_coalescing(runs, "bucket").applyInArrow(
        lambda messages: sorter.repeated_spans(messages), _SPANS_SCHEMA
    )
    cogrouped = group_without_coalescing(rows, "block").cogroup(
        group_without_coalescing(spans, "block")
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(rows.schema["row"])
    return cogrouped.applyInArrow(
        lambda block_rows, messages: sorter.cut(block_rows, messages), schema
    )


class _Block:
    """A block's texts, concatenated in a deterministic order so offsets match on every read."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].to_numpy()
        self.data, self.offsets = flatten_bytes(self.rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document and return them sorted."""
        starts, ends = np.sort(starts), np.sort(ends)
        is_new_span = changes(self.row_at(starts)) | (starts > np.roll(ends, 1))
        return starts[is_new_span], ends[np.roll(is_new_span, -1)]

    def widen(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand spans to UTF-8 character boundaries."""
        is_continuation = np.append((self.data & 0xC0) == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        return starts, ends


@dataclass(frozen=True)
class _SuffixSort:
    """The stages of the distributed sort. Each stage processes one block or one bucket."""

    window: int
    n_buckets: int
    crowded_runs: int
    whole_characters: bool

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Count the runs for each distinct anchor in a block."""
        block = _Block(rows)
        runs = find_minimizer_runs(block.data, block.offsets, self.window)
        addresses, counts = np.unique(self._addresses(runs.anchors), return_counts=True)
        digits = addresses.astype(np.int32)
        counts = counts.astype(np.int32)
        return _build_messages(
            block.number, addresses >> 32, digits=digits, counts=counts
        )

    def tied_anchors(self, messages: pa.Table) -> pa.Table:
        """Return, per block, the anchors with more than one run in the corpus, flagging skew."""
        digits = flatten_values(messages["digits"])
        anchor_codes = digits.dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchor_codes, _flatten_entries(messages, "counts"))[
            anchor_codes
        ]
        is_tied = totals > 1
        return _build_messages(
            _get_sender_ids(messages, "block", "digits")[is_tied],
            messages["bucket"][0].as_py(),
            digits=digits.filter(is_tied),
            crowded=totals[is_tied] > self.crowded_runs,
        )

    def tied_runs(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit a block's unresolved runs, plus its locally resolved spans with no id or text."""
        block = _Block(rows)
        runs = find_minimizer_runs(block.data, block.offsets, self.window)
        tied = (_get_sender_ids(messages, "bucket", "digits") << 32) | _flatten_entries(
            messages, "digits"
        ).view(np.uint32)
        skewed = tied[_flatten_entries(messages, "crowded")]
        runs = runs.take(lookup_indices(self._addresses(runs.anchors), tied) >= 0)
        runs, duplicates = self._first_and_later(block, runs)

        is_skewed = lookup_indices(self._addresses(runs.anchors), skewed) >= 0
        skewed_windows, duplicate_windows = self._first_and_later(
            block, runs.take(is_skewed).split(1)
        )
        skewed_windows = skewed_windows._replace(
            anchors=hash_substrings(block.data, skewed_windows.starts, self.window)
        )
        runs = WindowRuns(*map(np.append, runs.take(~is_skewed), skewed_windows))
        duplicates = WindowRuns(*map(np.append, duplicates, duplicate_windows))

        starts, ends = block.merge(
            duplicates.starts, duplicates.starts + duplicates.counts + self.window - 1
        )
        doc_ids = pa.array(block.doc_ids[block.row_at(runs.starts)])
        texts = runs.texts(block.data, self.window)
        outgoing = _build_messages(
            block.number,
            np.append(
                self._addresses(runs.anchors) >> 32, np.full(len(starts), block.number)
            ),
            starts=np.append(runs.starts, starts).astype(np.int32),
            lengths=np.append(runs.counts + self.window - 1, ends - starts).astype(
                np.int32
            ),
            doc_ids=pa.concat_arrays([doc_ids, pa.nulls(len(starts), pa.int64())]),
            texts=pa.concat_arrays([texts, pa.repeat(b"", len(starts))]),
        )
        return outgoing.drop_columns("texts").append_column(
            "texts", _compress_texts(outgoing["texts"])
        )

    def repeated_spans(self, messages: pa.Table) -> pa.Table:
        """Finish sorting a bucket and return, per block, the spans found in earlier documents."""
        starts = _flatten_entries(messages, "starts").copy()
        lengths = _flatten_entries(messages, "lengths").copy()
        nullable_doc_ids = flatten_values(messages["doc_ids"])
        unresolved = np.flatnonzero(nullable_doc_ids.is_valid())
        doc_ids = nullable_doc_ids.drop_null().to_numpy()
        texts = _decompress_texts(messages["texts"], lengths[unresolved])
        distinct_texts, text_codes, min_doc_ids = _deduplicate_texts(texts, doc_ids)
        span_offsets, span_lengths = self._repeated_parts(distinct_texts, min_doc_ids)

        # A run whose text also occurs in an earlier document keeps its full span.
        is_earliest = doc_ids == min_doc_ids[text_codes]
        starts[unresolved[is_earliest]] += span_offsets[text_codes[is_earliest]]
        lengths[unresolved[is_earliest]] = span_lengths[text_codes[is_earliest]]
        has_span = lengths > 0
        blocks = _get_sender_ids(messages, "block", "starts")[has_span]
        bucket = messages["bucket"][0].as_py()
        return _build_messages(
            blocks, bucket, starts=starts[has_span], lengths=lengths[has_span]
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Return a block's documents with their repeated spans and remaining bytes."""
        block = _Block(rows)
        starts = _flatten_entries(messages, "starts").astype(np.int64)
        spans = starts, starts + _flatten_entries(messages, "lengths")
        starts, ends = block.merge(
            *(block.widen(*spans) if self.whole_characters else spans)
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        remaining = block.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        n_spans_before = np.searchsorted(starts, block.offsets)
        doc_starts = block.offsets[block.row_at(starts)]
        relative_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "n_bytes": np.diff(block.offsets),
                "spans": build_list_array(relative_spans, n_spans_before),
                "kept": build_byte_strings(
                    remaining,
                    block.offsets - lengths_to_offsets(ends - starts)[n_spans_before],
                ),
                "row": block.rows["row"],
            }
        )

    def _addresses(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's bucket (high 32 bits) and digit (low 32 bits) into an int64."""
        buckets = (anchors >> 32) % self.n_buckets
        return ((buckets << 32) | (anchors & 0xFFFFFFFF)).view(np.int64)

    def _first_and_later(
        self, block: _Block, runs: WindowRuns
    ) -> tuple[WindowRuns, WindowRuns]:
        """Split a block's runs into originals and duplicates of an earlier document's run."""
        doc_ids = block.doc_ids[block.row_at(runs.starts)]
        _, text_codes, min_doc_ids = _deduplicate_texts(
            runs.texts(block.data, self.window), doc_ids
        )
        return runs.take(doc_ids == min_doc_ids[text_codes]), runs.take(
            doc_ids > min_doc_ids[text_codes]
        )

    def _repeated_parts(
        self, texts: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each run's span of windows that occur under a lower id.

        A run has at most ``window`` windows, so any subset of them covers one contiguous span.
        """
        data, offsets = flatten_bytes(texts)
        counts = np.diff(offsets) - self.window + 1
        run_ids = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        starts = (offsets[run_ids] + segment_indices(counts)).astype(np.int32)
        order, is_group_start = sort_suffixes(data, starts, self.window)

        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = order[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied]) - 1
        suffix_doc_ids = doc_ids[run_ids[suffixes]]
        repeated = np.sort(
            suffixes[
                suffix_doc_ids > _min_per_group(group_ids, suffix_doc_ids)[group_ids]
            ]
        )
        is_new_run = changes(run_ids[repeated])
        first = repeated[is_new_run]
        last = repeated[np.roll(is_new_run, -1)]
        span_offsets, span_lengths = np.zeros((2, len(texts)), np.int32)
        span_offsets[run_ids[first]] = starts[first] - offsets[run_ids[first]]
        span_lengths[run_ids[first]] = last - first + self.window
        return span_offsets, span_lengths


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, _MAX_ID)
    np.minimum.at(min_values, groups, values)
    return min_values


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each input's index into them, and the minimum id for each."""
    encoded = texts.dictionary_encode()
    text_codes = encoded.indices.to_numpy()
    return encoded.dictionary, text_codes, _min_per_group(text_codes, doc_ids)


def _build_messages(
    blocks: np.ndarray | int,
    buckets: np.ndarray | int,
    **entries: np.ndarray | pa.Array,
) -> pa.Table:
    """Group entries into one row of arrays per ``(block, bucket)`` pair."""
    keys = (np.asarray(blocks, np.int64) << 32) | buckets
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(changes(keys[order]))
    keys = keys[order[group_starts]]
    offsets = np.append(group_starts, len(order))
    arrays = {
        name: build_list_array(pa.array(values).take(order), offsets)
        for name, values in entries.items()
    }
    return pa.table(
        {
            "block": (keys >> 32).astype(np.int32),
            "bucket": keys.astype(np.int32),
            **arrays,
        }
    )


def _compress_texts(text_lists: pa.ChunkedArray) -> pa.Array:
    """Compress each list of texts into one value, since Spark's codec does poorly on short runs."""
    data, offsets = flatten_bytes(flatten_values(text_lists))
    bounds = offsets[lengths_to_offsets(list_lengths(text_lists))]
    compress = ZstdCompressor().compress
    return pa.array(
        [compress(data[start:end]) for start, end in pairwise(bounds)], pa.binary()
    )


def _decompress_texts(compressed: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    data = b"".join(map(ZstdDecompressor().decompress, compressed.to_pylist()))
    return build_byte_strings(
        np.frombuffer(data, np.uint8), lengths_to_offsets(lengths)
    )


def _flatten_entries(messages: pa.Table, list_col: str) -> np.ndarray:
    return flatten_values(messages[list_col]).to_numpy(zero_copy_only=False)


def _get_sender_ids(messages: pa.Table, sender_col: str, list_col: str) -> np.ndarray:
    """Return the id of the block or bucket that sent each entry of ``list_col``."""
    return np.repeat(
        messages[sender_col].to_numpy().astype(np.int64),
        list_lengths(messages[list_col]),
    )
