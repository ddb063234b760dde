"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and is added to the inverted
files of the first few. A query probes the files of its own nearest pivots, ranks the candidates by
the footrule distance between the two pivot orders, and reranks the closest using the original
vectors (Amato, Gennaro and Savino, "MI-File", 2014).

The number of files to probe and the footrule threshold for reranking are calibrated against brute
force for a target recall. Inverted files and candidate lists are never truncated to a fixed length:
large files are processed in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ingotrisk.llm.arrays import (
    ArrowColumn,
    flatten_values,
    list_lengths,
    build_list_array,
    segment_indices,
)
from ingotrisk.llm.frames import bounded_sample, group_without_coalescing
from ingotrisk.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    to_scaled_matrix,
    row_norms,
)
from ingotrisk.operators.relational import (
    broadcast_lookup,
    fits_broadcast,
    salted_lookup,
)
from ingotrisk.session import materialize

# Tile dimensions, and the maximum number of elements that one step within a task produces.
_TILE_QUERIES, _TILE_ENTRIES = 1024, 2048
_MAX_BATCH_ELEMENTS = 2**20
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 64, 512
# Pivots with a higher cosine similarity than this are redundant.
_MAX_PIVOT_COSINE = 0.95
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class SearchParams(NamedTuple):
    """The number of inverted files to probe and the footrule distance threshold for reranking."""

    n_files: int
    max_footrule: int


@dataclass(frozen=True)
class PermutationIndex:
    """An index holding the pivots and ``(vec_id, embedding, order)`` for every valid vector.

    Entries and queries are dropped if their id is null or their vector is null, zero or non-finite.
    Rows are deduplicated by id, keeping the greatest vector, and other columns are ignored. Cosine
    similarity requires equal dimensions, so each dimension has its own inverted files. All
    dimensions share the pivots, which are zero-padded. An empty index returns no results.
    """

    pivots: np.ndarray
    entries: DataFrame
    order_length: int
    n_postings: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        max_pivots: int = 2**15,
        order_length: int = 64,
        n_postings: int = 8,
    ) -> PermutationIndex:
        """Index every vector by its ``order_length`` nearest pivots, in ``n_postings`` files.

        Pivots are chosen from a sample of ``8 * sqrt(n)`` of the ``n`` vectors, capped at
        ``max_pivots`` to bound the broadcast size.
        """
        valid_vectors = materialize(_get_valid_vectors(vectors))
        n_pivots = min(math.ceil(8 * math.sqrt(valid_vectors.count())), max_pivots)
        pivots = np.ones((1, 1), np.float32)
        if n_pivots:
            sample = bounded_sample(valid_vectors, "vec_id", n_pivots).toArrow()[
                "embedding"
            ]
            pivots = _drop_similar_vectors(
                _padded_unit_vectors(sample, list_lengths(sample).max())
            )
        order_length = min(order_length, len(pivots))
        entries = materialize(_with_pivot_order(valid_vectors, pivots, order_length))
        return cls(pivots, entries, order_length, min(n_postings, order_length))

    def calibrate(
        self, k: int, recall: float = 0.98, n_probes: int = 256
    ) -> SearchParams:
        """Return search parameters that achieve ``recall`` on ``n_probes`` sampled entries."""
        vectors = self.entries.select("vec_id", "embedding")
        probes = materialize(bounded_sample(vectors, "vec_id", n_probes, seed=1))
        queries = F.broadcast(probes.toDF("query_id", "query"))
        ground_truth = materialize(
            self._compare_with_all(probes, k).join(queries, "query_id")
        )
        pairs = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow()
        if not len(pairs):
            return SearchParams(1, 0)

        files_needed, distances = [], []
        width = self.pivots.shape[1]
        query_vectors, neighbours = (
            _padded_unit_vectors(pairs[name], width) for name in ("query", "embedding")
        )
        for query, order in zip(
            query_vectors, _nearest_pivots(neighbours, self.pivots, self.order_length)
        ):
            query_order = _nearest_pivots(query[None], self.pivots, len(self.pivots))
            files_needed.append(
                np.isin(query_order, order[: self.n_postings]).argmax() + 1
            )
            distances.append(
                footrule_distances(
                    query_order[:, : self.order_length], order[None]
                ).item()
            )
        # Split the allowed miss rate evenly between the two limits.
        limits = np.quantile(
            [files_needed, distances], (1 + recall) / 2, axis=1, method="higher"
        )
        return SearchParams(*map(int, limits))

    def search(
        self, queries: DataFrame, k: int, params: SearchParams | None = None
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` entries.

        Queries are ``(vec_id, embedding)`` rows and never match their own id. The score is the
        double-precision cosine similarity, with ties broken by the lower id. A query falls back to
        brute force over all entries of its dimension if its files hold fewer than ``k`` other
        entries or it has more dimensions than the pivots. ``params`` is calibrated if omitted.
        """
        n_files, max_footrule = params or self.calibrate(k)
        n_nearest = min(max(n_files, self.order_length), len(self.pivots))
        queries = materialize(
            _with_pivot_order(_get_valid_vectors(queries), self.pivots, n_nearest)
        )
        probes = _assign_inverted_files(
            queries.filter(F.size("embedding") <= self.pivots.shape[1]), n_files
        )
        probes = probes.withColumn("order", F.slice("order", 1, self.order_length))

        # Ties are broken by the lower id, so only a vector's first k + 1 duplicates can be returned.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        candidates = self.entries.withColumn("copy", duplicate_rank).filter(
            F.col("copy") <= k + 1
        )
        postings = _assign_inverted_files(
            materialize(candidates.drop("copy")), self.n_postings
        )
        results = materialize(_search_inverted_files(probes, postings, k, max_footrule))

        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        fallback_queries = queries.join(
            complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self._compare_with_all(fallback_queries, k)
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact results that :meth:`search` approximates, using tiled brute force."""
        return self._compare_with_all(_get_valid_vectors(queries), k)

    def recall(
        self, queries: DataFrame, k: int, params: SearchParams | None = None
    ) -> float:
        """Return the recall@k of :meth:`search`, or 1 if the queries have no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        results = self.search(queries, k, params).select(
            *join_keys, F.lit(1).alias("hit")
        )
        ground_truth = (
            self.exact_search(queries, k)
            .select(*join_keys)
            .join(results, join_keys, "left")
        )
        n_hits, n_true = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return n_hits / n_true if n_true else 1.0

    def _compare_with_all(self, queries: DataFrame, k: int) -> DataFrame:
        columns = "vec_id", "embedding", F.size("embedding").alias("file")
        return _search_inverted_files(
            queries.select(*columns), self.entries.select(*columns), k, None
        )


def footrule_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between the pivot orders of each query and entry.

    A pivot missing from one order is treated as ranked just past the end of that order.
    """
    length = queries.shape[1]
    ranks = np.arange(length, dtype=np.min_scalar_type(length))
    query_ranks = np.full(
        (max(queries.max(), entries.max()) + 1, len(queries)), length, ranks.dtype
    )
    query_ranks[queries, np.arange(len(queries))[:, None]] = ranks
    max_rank_sums = np.maximum(query_ranks[entries], ranks[:, None]).sum(
        axis=1, dtype=np.int32
    )
    return 2 * max_rank_sums.T - length * (length - 1)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.max("embedding").alias("embedding"))


def _assign_inverted_files(vectors: DataFrame, n_files: int) -> DataFrame:
    """Explode each vector to one row per nearest pivot, keying ``file`` by dimension and pivot."""
    dimension_offset = F.shiftleft(F.size("embedding").cast("long"), 32)
    exploded = vectors.withColumn("file", F.explode(F.slice("order", 1, n_files)))
    return exploded.withColumn("file", dimension_offset + F.col("file"))


def _padded_unit_vectors(embeddings: ArrowColumn, width: int) -> np.ndarray:
    """Normalize variable-length vectors, then zero-pad or truncate them to ``width``."""
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(embeddings), width), np.float32)
    for length in np.unique(lengths):
        mask = lengths == length
        matrix[mask, :length] = to_unit_vectors(embeddings.filter(mask))[:, :width]
    return matrix


def _batch_slices(n_rows: int, batch_size: int) -> Iterator[slice]:
    step = max(batch_size, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _drop_similar_vectors(sample: np.ndarray) -> np.ndarray:
    """Drop unit vectors that are too similar to an earlier one in the sample."""
    max_similarities = [
        np.tril(sample[rows] @ sample[: rows.stop].T, rows.start - 1).max(axis=1)
        for rows in _batch_slices(len(sample), _MAX_BATCH_ELEMENTS // len(sample))
    ]
    return sample[np.concatenate(max_similarities) <= _MAX_PIVOT_COSINE]


def _nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    distances = -(unit_vectors @ pivots.T)
    nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    sort_indices = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, sort_indices, axis=1).astype(np.int32)


def _with_pivot_order(
    vectors: DataFrame, pivots: np.ndarray, n_nearest: int
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _batch_slices(
                len(batch), _MAX_BATCH_ELEMENTS // len(broadcast_pivots.value)
            ):
                unit_vectors = _padded_unit_vectors(
                    batch["embedding"][rows], broadcast_pivots.value.shape[1]
                )
                orders = _nearest_pivots(
                    unit_vectors, broadcast_pivots.value, n_nearest
                )
                offsets = np.arange(len(orders) + 1) * n_nearest
                yield batch[rows].append_column(
                    "order", build_list_array(orders.ravel(), offsets)
                )

    schema = StructType([*vectors.schema]).add("order", ArrayType(IntegerType()))
    return vectors.mapInArrow(add_order, schema)


def _search_inverted_files(
    probes: DataFrame, postings: DataFrame, k: int, max_footrule: int | None
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the postings of the files it probes."""
    tagged_rows = probes.select("file", F.lit(True)).union(
        postings.select("file", F.lit(False))
    )
    shard_counts = materialize(
        tagged_rows.toDF("file", "asks")
        .groupBy("file")
        .agg(
            F.ceil(F.count_if("asks") / _TILE_QUERIES).alias("n_query_shard"),
            F.ceil(F.count_if(~F.col("asks")) / _TILE_ENTRIES).alias("n_entry_shard"),
        )
        .filter(F.least("n_query_shard", "n_entry_shard") > 0)
    )
    join = broadcast_lookup if fits_broadcast(shard_counts) else salted_lookup

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return join(df, shard_counts, ["file"], "inner").select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), F.col(f"n_{hash_col}")).alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}") - 1)).alias(
                replica_col
            ),
        )

    tile_keys = "file", "query_shard", "entry_shard"
    matches = (
        group_without_coalescing(
            assign_tiles(probes, "query_shard", "entry_shard"), *tile_keys
        )
        .cogroup(
            group_without_coalescing(
                assign_tiles(postings, "entry_shard", "query_shard"), *tile_keys
            )
        )
        .applyInArrow(
            lambda queries, entries: _search_tile(queries, entries, k, max_footrule),
            "query_id long, vec_id long, score double",
        )
    )
    # A pair matched in several files has the same score in each, so duplicates share a dense rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _search_tile(
    queries: pa.Table, entries: pa.Table, k: int, max_footrule: int | None
) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    if not len(entries):
        return results[0]
    entry_ids = entries["vec_id"].to_numpy()
    entry_matrix = to_scaled_matrix(entries["embedding"])
    for batch in (
        queries[rows] for rows in _batch_slices(len(queries), _QUERIES_AT_ONCE)
    ):
        query_ids = batch["vec_id"].to_numpy()
        is_candidate = query_ids[:, None] != entry_ids
        if max_footrule is not None:
            distances = footrule_distances(
                _pivot_order_matrix(batch), _pivot_order_matrix(entries)
            )
            # Always rerank the top k + 1, regardless of distance; one may be the query itself.
            kth = min(k, len(entries) - 1)
            threshold = np.maximum(
                np.partition(distances, kth, axis=1)[:, [kth]], max_footrule
            )
            is_candidate &= distances <= threshold
        query_idx, entry_idx = np.nonzero(is_candidate)
        scores = _pair_cosines(
            to_scaled_matrix(batch["embedding"]), entry_matrix, query_idx, entry_idx
        )
        ranked = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
        top_k = ranked[segment_indices(is_candidate.sum(axis=1)) < k]
        columns = [
            query_ids[query_idx[top_k]],
            entry_ids[entry_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _pivot_order_matrix(table: pa.Table) -> np.ndarray:
    return flatten_values(table["order"]).to_numpy().reshape(len(table), -1)


def _pair_cosines(
    queries: np.ndarray,
    entries: np.ndarray,
    query_idx: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Compute cosines of row pairs, using the same summation order in every tile to preserve ties."""
    dot_products = np.empty(len(query_idx))
    for pairs in _batch_slices(len(query_idx), _PAIRS_AT_ONCE):
        dot_products[pairs] = (
            queries[query_idx[pairs]] * entries[entry_idx[pairs]]
        ).sum(axis=1)
    return dot_products / (
        row_norms(queries)[query_idx] * row_norms(entries)[entry_idx]
    )
