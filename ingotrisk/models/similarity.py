"""Cosine similarity of instruments and metals, computed on their daily return vectors."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import INSTRUMENT_KEYS, instrument_label
from ingotrisk.models.cells import CellTree
from ingotrisk.models.proxy_index import ProxyIndex
from ingotrisk.operators.graphs import connected_components
from ingotrisk.operators.prices import (
    PriceHistory,
    has_eligible_returns,
    compute_clipped_returns,
)
from ingotrisk.operators.relational import lookup
from ingotrisk.session import create_local_df, materialize

log = logging.getLogger(__name__)

# Fraction of the true nearest neighbours that the proxy search should find.
_TARGET_RECALL = 0.95
_PROXY_SCHEMA = "instrument string, proxy_rank int, proxy string, similarity double"


def build_return_vectors(window: PriceHistory) -> DataFrame:
    """Build a unit ``vector`` of clipped returns per eligible instrument, filling nulls with 0."""
    filled_returns = F.transform("returns", lambda value: F.coalesce(value, F.lit(0.0)))
    return (
        get_eligible_returns(window)
        .select(
            "metal",
            instrument_label().alias("instrument"),
            filled_returns.alias("vector"),
        )
        .withColumn("vector", series.l2_normalize(F.col("vector")))
    )


def find_proxies(
    vectors: DataFrame, n_proxies: int = 3, cell_size: int = 64
) -> DataFrame:
    """Find each instrument's nearest neighbours among the instruments of other metals.

    ``vectors`` comes from :func:`build_return_vectors`. The search is approximate and probes only
    the nearest cells. The number of probes is calibrated against brute force beforehand, so the
    search adapts to the data and still runs only once. The returned similarities are exact.
    """
    vectors = materialize(vectors)
    if vectors.isEmpty():
        return create_local_df(vectors.sparkSession, _PROXY_SCHEMA, [])
    index = ProxyIndex.fit(vectors, cell_size)
    n_probes = index.width_for(_TARGET_RECALL, n_proxies)
    n_cells = len(index.centres)
    log.info("Searching %d of %d cells per instrument", min(n_probes, n_cells), n_cells)
    return index.search(n_probes, n_proxies).select(
        "instrument", "proxy_rank", "proxy", "similarity"
    )


def build_metal_vectors(window: PriceHistory) -> DataFrame:
    """Build a unit ``vector`` per metal from the mean daily returns of its eligible instruments.

    The vector is null if all the mean returns are zero.
    """
    dated_returns = F.arrays_zip(window.calendar.array.alias("price_date"), "returns")
    vector = F.col("vector")
    return (
        get_eligible_returns(window)
        .select("metal", F.inline(dated_returns))
        .groupBy("metal", "price_date")
        .agg(F.coalesce(F.avg("returns"), F.lit(0.0)).alias("mean_return"))
        .groupBy("metal")
        .agg(window.calendar.series(F.col("mean_return")).alias("vector"))
        .withColumn(
            "vector",
            F.when(series.sum_of_squares(vector) > 0, series.l2_normalize(vector)),
        )
    )


def find_correlation_clusters(
    vectors: DataFrame, min_cosine: float = 0.6, cell_size: int = 1024
) -> DataFrame:
    """Cluster metals into the connected components of their cosine similarity graph.

    ``vectors`` comes from :func:`build_metal_vectors`. Two metals share an edge if their
    similarity is at least ``min_cosine``. The result is exact: a cell is pruned only if it
    provably contains no edge. The full edge list is never materialized, because it grows
    quadratically in a dense cluster. Instead, each tile emits one row per connected metal, with
    its degree and the root of its local component.
    """
    vectors = materialize(vectors)
    tree = CellTree.fit(vectors.dropna(), "metal", cell_size)

    def find_tile_components(
        queries: pd.DataFrame, members: pd.DataFrame
    ) -> pd.DataFrame:
        names, codes = np.unique(
            [*queries["metal"], *members["metal"]], return_inverse=True
        )
        left = codes[: len(queries)]
        right = codes[len(queries) :]
        # Pairs within the same cell appear twice, as (a, b) and (b, a); count each only once.
        is_cross_cell = queries["home"].to_numpy() != members["cell"].iloc[0]
        is_similar = _compute_cross_metal_cosines(queries, members) >= min_cosine
        rows, columns = np.nonzero(
            is_similar & (is_cross_cell[:, None] | (left[:, None] < right))
        )
        edges = np.stack([left[rows], right[columns]])
        n_links = np.bincount(edges.ravel(), minlength=len(names))
        roots = names[_label_components(edges, len(names))]
        return pd.DataFrame({"metal": names, "root": roots, "n_links": n_links})[
            n_links > 0
        ]

    queries = tree.reachable_cells(min_cosine).where(F.col("cell") >= F.col("home"))
    schema = "metal string, root string, n_links bigint"
    tile_results = materialize(tree.visit(queries, find_tile_components, schema))
    components = connected_components(tile_results.select("metal", "root")).toDF(
        "metal", "component"
    )
    degrees = tile_results.groupBy("metal").agg(F.sum("n_links").alias("n_links"))
    clustered = lookup(
        lookup(vectors, components, ["metal"]), degrees, ["metal"]
    ).select(
        "metal",
        F.coalesce("component", "metal").alias("cluster_name"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    cluster_sizes = clustered.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(clustered, cluster_sizes, ["cluster_name"]).select(
        "metal", "cluster_name", "cluster_size", "n_links"
    )


def get_eligible_returns(window: PriceHistory) -> DataFrame:
    """Return each eligible instrument's clipped ``returns`` by date, with null where missing."""
    returns = window.calendar.series(F.col("daily_return"))
    return (
        compute_clipped_returns(window.prices)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(returns.alias("returns"), has_eligible_returns().alias("is_lively"))
        .where("is_lively")
    )


def _compute_cross_metal_cosines(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise cosines of two size-bounded batches; same-metal pairs get ``-inf``."""
    cosines = np.clip(np.stack(left["vector"]) @ np.stack(right["vector"]).T, -1, 1)
    metal_codes, _ = pd.factorize(pd.concat([left["metal"], right["metal"]]))
    cosines[metal_codes[: len(left), None] == metal_codes[len(left) :]] = -np.inf
    return cosines


def _label_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest node ID in its component; ``edges`` has shape (2, n)."""
    labels = np.arange(n_nodes)
    while (labels[edges[0]] != labels[edges[1]]).any():
        edge_labels = labels[edges]
        np.minimum.at(labels, edge_labels.max(axis=0), edge_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
