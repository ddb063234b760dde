"""Store a corpus as a single stream of token ids, with random access to any token.

The output folder contains two Parquet tables. Each row of ``segments`` holds a run of consecutive
documents: their ids and lengths, their tokens encoded with :mod:`~ingotrisk.llm.direct_codes`, the
``part`` (file) that contains the row, and the row's token ``offset`` within that part. ``parts``
holds the start position of each part in the stream. Parquet serves only as an uncompressed
container, so that Spark commits the files on any file system and retried tasks leave no partial
output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingotrisk.llm import direct_codes
from ingotrisk.llm.arrays import (
    build_byte_strings,
    flatten_bytes,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from ingotrisk.llm.chunks import ChunkCache, sanitize_texts
from ingotrisk.llm.frames import split_batches, cache_per_worker
from ingotrisk.llm.vocabulary import load_hf_tokenizer, read_tokenizer
from ingotrisk.operators.relational import fits_broadcast, measured_lookup
from ingotrisk.session import materialize

SEGMENT_TOKENS = 2**17

_SEGMENTS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    f"levels array<{direct_codes.LEVEL_TYPE}>"
)
_PARTS_SCHEMA = "part int, part_start long"
# Rows are large, so the writer must check the page size every few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "4",
}
_CHUNKS_PER_CALL = 256


@dataclass(frozen=True)
class TokenFiles:
    """A token stream stored in a folder that all executors can access."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
    ) -> TokenFiles:
        """Tokenize full texts with the ``tokenizers`` library and write them in ascending id order.

        ``end_id`` is appended to every document, so a null or empty text is stored as that single
        token. Every row is written: duplicate ids are ordered by text hash, and null ids sort
        last. Existing tables in the folder are never overwritten; Spark raises an error instead.
        Other columns are ignored regardless of name, and empty input writes no tokens.
        """
        spark = docs.sparkSession
        schema = StructType.fromDDL(_SEGMENTS_SCHEMA)
        get_encoder = cache_per_worker(
            spark, read_tokenizer(tokenizer_path), _build_cached_library_encoder
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            arrow_schema = to_arrow_schema(schema)
            for batch in split_batches(batches, "text"):
                for segment in _build_segments(
                    batch["doc_id"], get_encoder()(batch["text"]), end_id
                ):
                    row = {"part": partition_id, "offset": offset, **segment}
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)
                    offset += segment["n_tokens"]

        sort_keys = F.col("doc_id").asc_nulls_last(), F.col("digest")
        texts = sanitize_texts(docs).withColumn("digest", F.xxhash64("text"))
        output_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        output_df = output_df.mapInArrow(encode_partition, schema)
        output_df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

        segments = spark.read.schema(schema).parquet(f"{folder}/segments")
        part_sizes = (
            segments.groupBy("part")
            .agg(F.sum("n_tokens").alias("n"))
            .toArrow()
            .sort_by("part")
        )
        part_starts = lengths_to_offsets(part_sizes["n"].to_numpy())[:-1]
        parts = pa.table({"part": part_sizes["part"], "part_start": part_starts})
        spark.createDataFrame(parts).coalesce(1).write.parquet(f"{folder}/parts")
        return cls(spark, folder)

    def segments(self) -> DataFrame:
        """Return the stored segments, each with its ``start`` position in the stream."""
        segments = self.spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            f"{self.folder}/segments"
        )
        parts = self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.folder}/parts")
        start = (F.col("part_start") + F.col("offset")).alias("start")
        joined = segments.join(
            F.broadcast(parts) if fits_broadcast(parts) else parts, "part"
        )
        return joined.select("part", start, "n_tokens", "doc_ids", "lengths", "levels")

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document, including its end token.

        ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed``.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_segment_rows(batches):
                ids = direct_codes.decode(row["levels"], row["n_tokens"]).astype("<i4")
                offsets = lengths_to_offsets(row["lengths"])
                ids_per_doc = (
                    build_byte_strings(ids.view(np.uint8), 4 * offsets)
                    if packed
                    else build_list_array(ids, offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["start"] + offsets[:-1],
                        "n_tokens": row["lengths"],
                        "ids": ids_per_doc,
                    }
                )

        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return self.segments().mapInArrow(decode_documents, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position, token`` for each distinct ``position`` within the stream.

        Tokens are read only from parts that contain a requested position. Each one is fetched by
        random access, without decoding its whole segment.
        """
        position = F.col("position")
        start = F.col("start")
        last_position = start + F.col("n_tokens") - 1
        buckets = F.sequence(
            F.floor(start / SEGMENT_TOKENS), F.floor(last_position / SEGMENT_TOKENS)
        )
        segment_index = self.segments().withColumn("cell", F.explode(buckets))
        requested_offsets = materialize(
            positions.select(position, F.floor(position / SEGMENT_TOKENS).alias("cell"))
            .distinct()
            .join(segment_index, "cell")
            .where(position.between(start, last_position))
            .groupBy("part", "start")
            .agg(F.collect_list(position - start).alias("places"))
        )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_segment_rows(batches):
                offsets = np.array(row["places"])
                tokens = direct_codes.decode_at(row["levels"], offsets).astype(np.int32)
                yield pa.record_batch(
                    {"position": row["start"] + offsets, "token": tokens}
                )

        part_ids = requested_offsets.agg(F.collect_set("part")).first()[0]
        segments = (
            self.segments()
            .where(F.col("part").isin(part_ids))
            .select("part", "start", "levels")
        )
        matched_segments = measured_lookup(
            segments, requested_offsets, ["part", "start"], "inner"
        )
        return matched_segments.mapInArrow(read_tokens, "position long, token int")


def _iter_segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            [row] = batch.slice(i, 1).to_pylist()
            yield row | {
                "levels": [direct_codes.Level(**level) for level in row["levels"]]
            }


def _build_segments(
    doc_ids: pa.Array, id_lists: pa.ListArray, end_id: int
) -> Iterator[dict]:
    stream = np.insert(
        id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:], end_id
    )
    lengths = list_lengths(id_lists) + 1
    offsets = lengths_to_offsets(lengths)
    for doc_slice in slice_by_size(lengths, SEGMENT_TOKENS):
        ids = stream[offsets[doc_slice.start] : offsets[doc_slice.stop]]
        yield {
            "n_tokens": len(ids),
            "doc_ids": doc_ids[doc_slice].to_pylist(),
            "lengths": lengths[doc_slice].tolist(),
            "levels": [level._asdict() for level in direct_codes.encode(ids)],
        }


def _build_cached_library_encoder(source: str) -> Callable[[pa.Array], pa.ListArray]:
    encoder = _LibraryEncoder(source)
    return ChunkCache(encoder, pa.int32(), encoder.specials.values())


class _LibraryEncoder:
    """Encode text chunks to token ids using batched calls to the ``tokenizers`` library."""

    def __init__(self, source: str):
        self._library = load_hf_tokenizer(source)
        added_tokens = self._library.get_added_tokens_decoder()
        self.specials = {
            token_id: token.content for token_id, token in added_tokens.items()
        }
        # Without a normalizer, the tokens reproduce the input bytes exactly.
        preserves_bytes = self._library.normalizer is None
        self._joins = preserves_bytes and " " not in "".join(self.specials.values())
        vocab = self._library.get_vocab()
        self._n_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, token_id in vocab.items():
            self._n_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )

    def __call__(self, chunks: list[str]) -> pa.ListArray:
        joinable = [
            self._joins and chunk[0] == " " and not chunk[-1].isspace()
            for chunk in chunks
        ]
        separate_chunks = [
            chunk for chunk, is_joinable in zip(chunks, joinable) if not is_joinable
        ]
        encoded = pa.concat_arrays(
            [self._apart(separate_chunks), self._joined([*compress(chunks, joinable)])]
        )
        return encoded.take(
            np.argsort(np.argsort(joinable, kind="stable"), kind="stable")
        )

    def _apart(self, chunks: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for batch in batched(chunks, _CHUNKS_PER_CALL):
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return build_list_array(pa.array(ids, pa.int32()), lengths_to_offsets(lengths))

    def _joined(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks as concatenated text, which is faster than encoding them separately.

        Each chunk must start with a space and end with a non-whitespace character, so that no
        token crosses a chunk boundary.
        """
        ids = []
        for text in map("".join, batched(chunks, _CHUNKS_PER_CALL)):
            ids += self._library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        _, byte_offsets = flatten_bytes(pa.array(chunks, pa.string()))
        return build_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), byte_offsets)
        )
