"""K-means on integer vectors, using pairwise bisector tests to find the nearest centroid.

A point ``x`` is closer to centroid ``b`` than to ``a`` if and only if it lies on ``b``'s side of
their bisector: ``2 (b - a) . x - (b . b - a . a) > 0``. These normals and thresholds are
precomputed for every pair. Centroid 0 is the initial best match, and each later centroid replaces
the current best only if a single test shows it is strictly closer. Ties therefore go to the lowest
index, and only the distance to the nearest centroid is ever computed.

All arithmetic uses integers, so results are deterministic across partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import changes, flatten_values, build_list_array
from ingotrisk.llm.frames import cache_per_worker
from ingotrisk.session import materialize_as_parquet

# Every Python worker holds the normals of all centroid pairs in memory.
MAX_NORMAL_BYTES = 256 * 2**20

_MAX_BATCH_ELEMENTS = 2**16
_MAX_LONG = 2**63 - 1


class PairwiseBisectors:
    """Precomputed bisectors between each centroid and every lower-indexed centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids = _widen_if_overflow(centroids)
        squared_norms = (centroids * centroids).sum(axis=1)
        self.normals = [
            2 * (centroid - centroids[:i]) for i, centroid in enumerate(centroids)
        ]
        self.thresholds = [
            sq_norm - squared_norms[:i] for i, sq_norm in enumerate(squared_norms)
        ]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        labels = np.zeros(len(points), np.int32)
        batch_size = max(_MAX_BATCH_ELEMENTS // points.shape[1], 1)
        for start in range(0, len(points), batch_size):
            batch = points[start : start + batch_size]
            nearest = labels[start : start + batch_size]
            for candidate in range(1, len(self.centroids)):
                projections = np.einsum(
                    "ij,ij->i", batch, self.normals[candidate][nearest]
                )
                nearest[projections > self.thresholds[candidate][nearest]] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        diffs = points - self.centroids[labels]
        return (diffs * diffs).sum(axis=1)


@dataclass(frozen=True)
class Clustering:
    """A k-means model: centroids, one per row, and its materialized ``(vec_id, point)`` input."""

    centroids: np.ndarray
    points: DataFrame

    @classmethod
    def fit(
        cls, points: DataFrame, k: int, *, n_rounds: int = 5, seed: int = 0
    ) -> Clustering:
        """Run Lloyd's algorithm on the full output of :func:`quantize`.

        The initial centroids are the ``k`` points with the lowest SHA-256 of ``<seed>:<vec_id>``,
        in hash order, or all points if there are fewer. Null ids sort last, and duplicate ids are
        ordered by point. Each iteration sets every centroid to the floored mean of its points. The
        centroid of an empty cluster, such as the later of two identical centroids, is unchanged.
        Duplicate rows are all counted.

        Each iteration shuffles only per-cluster partial sums, so cluster skew is not a problem.
        """
        if k < 1 or n_rounds < 0:
            raise ValueError("k must be at least 1 and n_rounds at least 0")
        points = materialize_as_parquet(points.select("vec_id", "point"))
        id_hash = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        initial_rows = (
            points.withColumn("draw", id_hash)
            .orderBy(F.asc_nulls_last("draw"), "point")
            .take(k)
        )
        centroids = np.array([row.point for row in initial_rows], np.int64)
        if centroids.nbytes * len(centroids) // 2 > MAX_NORMAL_BYTES:
            raise ValueError(
                f"the bisectors of {k} centroids take over {MAX_NORMAL_BYTES} bytes"
            )
        clustering = cls(centroids, points)
        for _ in range(n_rounds):
            new_centroids = clustering._means()
            if np.array_equal(new_centroids, clustering.centroids):
                break
            clustering = cls(new_centroids, points)
        return clustering

    def assign(self, points: DataFrame | None = None) -> DataFrame:
        """Return ``vec_id, cluster, distance`` for the fitted points or others of equal dimension.

        ``distance`` is the exact squared distance, or null if it overflows a long. The result is
        empty if there are no centroids.
        """

        def assign_batch(
            bisectors: PairwiseBisectors, ids: pa.Array, vectors: np.ndarray
        ) -> dict:
            labels = bisectors.winners(vectors)
            distances = bisectors.distances(vectors, labels)
            nullable_distances = pa.array(
                distances, pa.int64(), mask=distances > _MAX_LONG
            )
            return {"vec_id": ids, "cluster": labels, "distance": nullable_distances}

        points = self.points if points is None else points
        return self._play(
            points, assign_batch, "vec_id long, cluster int, distance long"
        )

    def report(self) -> DataFrame:
        """Return :meth:`assign` plus each row's ``centroid``, ``cluster_inertia`` (the sum of
        distances in its cluster) and ``inertia`` (the overall sum). Sums overflowing a long are null.
        """
        assigned = materialize_as_parquet(self.assign())
        distance_sum = F.sum(F.col("distance").cast("decimal(38, 0)"))
        sum_if_no_nulls = F.when(F.count("distance") == F.count("*"), distance_sum)
        inertia_by_cluster = dict(
            assigned.groupBy("cluster").agg(sum_if_no_nulls).collect()
        )
        inertias = [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]
        *inertias, total_inertia = (
            None if inertia is None or inertia > _MAX_LONG else int(inertia)
            for inertia in [*inertias, None if None in inertias else sum(inertias)]
        )
        clusters = assigned.sparkSession.createDataFrame(
            pa.table(
                {
                    "cluster": np.arange(len(inertias), dtype=np.int32),
                    "cluster_inertia": pa.array(inertias, pa.int64()),
                    "inertia": pa.array([total_inertia] * len(inertias), pa.int64()),
                    "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
                }
            )
        )
        joined = assigned.join(F.broadcast(clusters), "cluster")
        return joined.select(*assigned.columns, *clusters.columns[1:])

    def _means(self) -> np.ndarray:
        def sum_by_cluster(
            bisectors: PairwiseBisectors, _: pa.Array, vectors: np.ndarray
        ) -> dict:
            labels = bisectors.winners(vectors)
            order = np.argsort(labels)
            group_starts = np.flatnonzero(changes(labels[order]))
            sums = np.add.reduceat(vectors[order], group_starts).ravel()
            sums = pa.array(sums.tolist(), pa.decimal128(38))
            return {
                "cluster": labels[order[group_starts]],
                "n": np.diff(group_starts, append=len(vectors)),
                "sums": build_list_array(
                    sums, np.arange(len(group_starts) + 1) * vectors.shape[1]
                ),
            }

        totals = (
            self._play(
                self.points,
                sum_by_cluster,
                "cluster int, n long, sums array<decimal(38, 0)>",
            )
            .select("cluster", "n", F.posexplode("sums").alias("axis", "sum"))
            .groupBy("cluster", "axis")
            .agg(F.sum("sum"), F.sum("n"))
        )
        means = self.centroids.copy()
        for cluster, axis, total, n in totals.collect():
            means[cluster, axis] = int(total) // n
        return means

    def _play(
        self, points: DataFrame, batch_fn: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply ``batch_fn(bisectors, ids, vectors)`` to each batch and return its columns."""
        if not len(self.centroids):
            return points.sparkSession.createDataFrame([], schema)
        get_bisectors = cache_per_worker(
            points.sparkSession, self.centroids, PairwiseBisectors
        )

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = (
                    flatten_values(batch["point"]).to_numpy().reshape(len(batch), -1)
                )
                yield pa.record_batch(
                    batch_fn(
                        get_bisectors(), batch["vec_id"], _widen_if_overflow(vectors)
                    )
                )

        return points.select(F.col("vec_id").cast("long"), "point").mapInArrow(
            map_batches, schema
        )


def quantize(vectors: DataFrame, length: int, scale: float = 256) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to ``(vec_id, point)``, scaling and flooring each component.

    Only vectors with exactly ``length`` components, all non-null and finite, are kept. Components
    that overflow a long are clamped to its range. Other columns are ignored.
    """
    # Spark orders NaN above infinity.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    point = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_vectors = vectors.filter((F.size("embedding") == length) & is_finite)
    return valid_vectors.select("vec_id", point.alias("point"))


def _widen_if_overflow(vectors: np.ndarray) -> np.ndarray:
    """Convert to Python integers if a dot product of two such vectors could overflow a long."""
    max_abs = max(int(vectors.max()), -int(vectors.min()))
    return (
        vectors
        if 4 * vectors.shape[1] * max_abs**2 <= _MAX_LONG
        else vectors.astype(object)
    )
