"""Test pairwise-bisector clustering against a brute-force reference using Python integers."""

import math
from hashlib import sha256

import numpy as np
import pytest

from ingotrisk.llm.clustering import Clustering, PairwiseBisectors, quantize
from tests.building import rows_of
from tests.llm.corpus import sort_rows
from tests.llm.test_vectors import table


def nearest(point, centroids) -> tuple[int, int]:
    """Return the nearest centroid's squared distance and index. Ties go to the lowest index."""
    distances = (
        sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_cluster_report(rows, k: int, n_rounds: int) -> list[tuple]:
    def sampling_key(row) -> tuple:
        vec_id, point = row
        return (
            vec_id is None,
            vec_id is None or sha256(f"0:{vec_id}".encode()).hexdigest(),
            point,
        )

    def as_long(value: int) -> int | None:
        return value if value < 2**63 else None

    points = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    centroids = [point for _, point in sorted(points, key=sampling_key)[:k]]
    for _ in range(n_rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        means = (
            [sum(axis) // len(members) for axis in zip(*members)]
            for members in clusters
        )
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    assignments = [(vec_id, *nearest(point, centroids)) for vec_id, point in points]
    inertias = [
        sum(d for _, d, label in assignments if label == cluster)
        for cluster in range(len(centroids))
    ]
    return sort_rows(
        (
            vec_id,
            label,
            *map(as_long, (distance, inertias[label], sum(inertias))),
            centroids[label],
        )
        for vec_id, distance, label in assignments
    )


def report(spark, rows, k: int, n_rounds: int, n_dims: int = 3) -> list[tuple]:
    points = quantize(table(spark, rows), n_dims)
    return rows_of(Clustering.fit(points, k, n_rounds=n_rounds).report())


def test_bisectors_select_nearest_centroid_and_break_ties_by_index():
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (30_000, 3))
    centroids = rng.integers(-2, 3, (25, 3))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        (distances == distances.min(axis=1, keepdims=True)).sum(axis=1) > 1
    ).mean() > 0.2
    bisectors = PairwiseBisectors(centroids)
    assignments = bisectors.winners(points)
    assert np.array_equal(assignments, distances.argmin(axis=1))
    assert np.array_equal(
        bisectors.distances(points, assignments), distances.min(axis=1)
    )


@pytest.mark.parametrize(("k", "n_rounds"), [(12, 4), (1, 1), (7, 0)])
def test_clusters_match_reference_kmeans(spark, k, n_rounds):
    vectors = np.random.default_rng(2).standard_normal((300, 3)) / 40
    # Duplicate vectors produce identical centroids, and only the first is assigned any points.
    vectors[::3] = vectors[0]
    rows = [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    rows += [rows[1], (1, [0.0] * 3, 1), (None, [-0.001, 0.5, 0.0], 1)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 4,
        *([x, 1.0, 1.0] for x in (None, np.nan, -np.inf)),
    ]
    invalid_rows = [(1000 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    assert report(spark, rows + invalid_rows, k, n_rounds) == reference_cluster_report(
        rows, k, n_rounds
    )


@pytest.mark.parametrize("size", [4e6, 1e16])
def test_clustering_is_exact_for_large_components(spark, size):
    vectors = np.random.default_rng(3).uniform(-size, size, (40, 3))
    vectors[::2] /= size
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    assert report(spark, rows, 5, 2) == reference_cluster_report(rows, 5, 2)


def test_fewer_points_than_k_yields_singleton_clusters(spark):
    rows = [(None, [1.0, 2.0, 3.0], 0), (5, [0.0, 0.0, 0.0], 0)]
    assert report(spark, rows, 40, 5) == reference_cluster_report(rows, 40, 5)
    assert report(spark, [], 40, 5) == []


def test_new_points_are_assigned_to_fitted_centroids(spark):
    model = Clustering.fit(
        quantize(table(spark, [(1, [0.0], 0), (2, [2.0], 0)]), 1, 1), 2
    )
    upper_cluster = model.centroids.tolist().index([2])
    new_points = quantize(table(spark, [(7, [1.0], 0), (8, [5.5], 0)]), 1, 1)
    assert rows_of(model.assign(new_points)) == [(7, 0, 1), (8, upper_cluster, 9)]
    with pytest.raises(ValueError, match="at least 1"):
        Clustering.fit(new_points, 0)
