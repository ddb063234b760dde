"""Cluster portfolios into peer groups by trading style using k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.session import materialize

STYLE_FEATURES = ("net_share", "open_share", "top_share")

# Initial centroids are fitted on a grid summary of the portfolios: at most 25**3 weighted points.
_GRID_STEPS = 24
_RANDOM_STARTS = 10
_MAX_ITERATIONS = 100
_CONVERGENCE_RATIO = 0.999


def compute_trading_styles(holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each portfolio's net, open and largest position as shares of its gross tonnes."""
    numerators = [
        F.sum("net_volume"),
        F.sum(F.abs("net_volume")),
        F.max("gross_volume"),
    ]
    gross = F.sum("gross_volume")
    shares = [
        F.try_divide(numerator, gross).alias(name)
        for numerator, name in zip(numerators, STYLE_FEATURES)
    ]
    return holdings.groupBy(*keys).agg(*shares).dropna(subset=list(STYLE_FEATURES))


def assign_peer_groups(styles: DataFrame, n_groups: int = 4) -> DataFrame:
    """Add each portfolio's ``cluster_id`` and its ``distance`` to the cluster mean.

    Multiple initializations are run on a bounded-size summary, where they are cheap. The best one
    is then refined on the full dataset until almost no assignments change.
    """
    styles = materialize(styles)
    summary = _build_grid_summary(styles)
    if len(summary) == 0:
        return styles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    centroids = _fit_weighted_kmeans(summary[:, 1:], summary[:, 0], n_groups)
    centroids, means = _run_lloyd_iterations(styles, centroids, n_groups)
    return styles.withColumn("cluster_id", _nearest_centroid(centroids)).withColumn(
        "distance", F.sqrt(F.get(_squared_distances(means), F.col("cluster_id")))
    )


def _run_lloyd_iterations(
    styles: DataFrame, centroids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the cluster means."""
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            styles.groupBy(_nearest_centroid(centroids))
            .agg(*map(F.avg, STYLE_FEATURES))
            .collect()
        )
        clusters = np.array(sorted(clusters))
        centroids = centroids[clusters[:, 0].astype(int)]
        means = clusters[:, 1:]
        unchanged_ratio, (max_sq_distance, *farthest_point) = styles.agg(
            F.avg(
                (_nearest_centroid(centroids) == _nearest_centroid(means)).cast("int")
            ),
            F.max(F.struct(F.array_min(_squared_distances(means)), *STYLE_FEATURES)),
        ).collect()[0]
        if len(means) < n_groups and max_sq_distance > 1e-24:
            centroids = np.vstack([means, farthest_point])
        elif unchanged_ratio >= _CONVERGENCE_RATIO:
            return centroids, means
        else:
            centroids = means
    raise ArithmeticError("the peer groups did not settle")


def _build_grid_summary(styles: DataFrame) -> np.ndarray:
    """Bin portfolios on a grid and return the count and feature means of each non-empty cell."""
    bounds = styles.agg(
        *[F.array(F.min(name), F.max(name)) for name in STYLE_FEATURES]
    ).collect()[0]
    bin_indices = [
        F.floor(
            F.try_divide((F.col(name) - low) * _GRID_STEPS, F.lit(high) - F.lit(low))
        )
        for name, (low, high) in zip(STYLE_FEATURES, bounds)
    ]
    cells = (
        styles.groupBy(F.struct(*bin_indices))
        .agg(F.count("*"), *map(F.avg, STYLE_FEATURES))
        .collect()
    )
    return np.array(sorted(row[1:] for row in cells))


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Fit weighted k-means, keeping the best of per-feature quantile and random initializations."""

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_centroids(labels: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS):
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            previous_labels = labels
            labels = sq_distances(centroids).argmin(axis=1)
            if (labels == previous_labels).all():
                break
        return centroids

    initial_labels = []
    for feature in points.T:
        order = np.argsort(feature)
        quantile_ranks = (
            np.cumsum(weights[order]) - weights[order] / 2
        ) / weights.sum()
        initial_labels.append(
            (quantile_ranks * n_groups).astype(int)[np.argsort(order)]
        )
    rng = np.random.default_rng(0)
    for _ in range(_RANDOM_STARTS):
        initial_labels.append(
            sq_distances(rng.permutation(points)[:n_groups]).argmin(axis=1)
        )
    return min(
        map(fit_centroids, initial_labels),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def sq_distance_to(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(STYLE_FEATURES, centroid)
        )

    return F.array(*map(sq_distance_to, centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
