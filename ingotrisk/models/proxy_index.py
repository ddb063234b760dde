"""Inverted file (IVF) index for finding each unit vector's nearest neighbours in other metals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.operators.relational import compare_in_tiles, assign_tiles
from ingotrisk.session import materialize

# Centroids are fitted on a sample of at most 16,384 vectors. All vectors are indexed and searched.
_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 16
_KMEANS_ITERATIONS = 6
_N_TRIALS = 1000

# Cells are grouped into shards (the ``shelf`` column), so a query vector is shuffled once per shard
# regardless of how many cells it probes there.
_SHELF_SIZE = 24_000
_TILE_SIZE = 32_000
_COSINE_BATCH_SIZE = 2**20

_PAIR_SCHEMA = "instrument string, proxy string, similarity double, cell int"


@dataclass(frozen=True)
class ProxyIndex:
    """Approximate nearest-neighbour index of instruments by cosine similarity.

    ``members`` has the columns ``metal``, ``instrument``, ``vector`` and the nearest ``cell``.
    ``sole_metals`` maps each non-empty cell to its only metal, or to None if it has several.
    """

    members: DataFrame
    centres: np.ndarray
    sole_metals: dict[int, str | None]
    n_shelves: int

    @classmethod
    def fit(cls, vectors: DataFrame, cell_size: int) -> ProxyIndex:
        """Build an index with about ``cell_size`` or more vectors per cell.

        ``vectors`` must be materialized and non-empty.
        """
        n_rows = vectors.count()
        n_cells = min(math.ceil(n_rows / cell_size), _MAX_CELLS)
        sample = _sample_by_hash(vectors, n_cells * _SAMPLE_PER_CELL, "centres")
        centroids = _fit_spherical_kmeans(np.stack(sample["vector"]), n_cells)

        @F.pandas_udf("int")
        def nearest_cell(batch: pd.Series) -> pd.Series:
            return pd.Series((np.stack(batch) @ centroids.T).argmax(axis=1))

        members = materialize(vectors.withColumn("cell", nearest_cell("vector")))
        sole_metal = F.when(F.min("metal") == F.max("metal"), F.min("metal"))
        sole_metals = dict(sorted(members.groupBy("cell").agg(sole_metal).collect()))
        return cls(members, centroids, sole_metals, math.ceil(n_rows / _SHELF_SIZE))

    def width_for(self, recall: float, k: int) -> int:
        """Estimate how many cells to probe to reach ``recall`` on the ``k`` nearest neighbours.

        The estimate comes from a brute-force search for a sample of members. It is at least ``k``,
        so that every member gets ``k`` proxies whenever that many exist.
        """
        queries = _sample_by_hash(self.members, _N_TRIALS, "trials")

        def search_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
                yield _find_top_k_pairs(queries, batch, all_pairs, k)

        exact = (
            _keep_top_ranked(self.members.mapInPandas(search_exact, _PAIR_SCHEMA), k)
            .toArrow()
            .to_pandas()
        )
        ranked_cells = _rank_cells(queries, self.centres, self.sole_metals)
        probe_order = dict(zip(queries["instrument"], ranked_cells))
        probe_ranks = [
            (probe_order[instrument] == cell).argmax()
            for instrument, cell in zip(exact.instrument, exact.cell)
        ]
        return max(int(np.quantile(probe_ranks or [0], recall, method="higher")) + 1, k)

    def search(self, n_probes: int, k: int) -> DataFrame:
        """Return each member's top ``k`` proxies.

        Each member probes its ``n_probes`` nearest cells that contain another metal.
        """
        centroids = self.centres
        sole_metals = self.sole_metals
        n_shards = self.n_shelves

        @F.pandas_udf("array<int>")
        def nearest_cells(batch: pd.DataFrame) -> pd.Series:
            ranked_cells = _rank_cells(batch, centroids, sole_metals)
            return pd.Series(list(ranked_cells[:, :n_probes].astype(np.int32)))

        def search_tile(
            queries: pd.DataFrame, candidates: pd.DataFrame
        ) -> pd.DataFrame:
            probe_mask = np.zeros((len(centroids), len(queries)), bool)
            probe_mask[np.stack(queries["cells"]).T, np.arange(len(queries))] = True
            by_cell = candidates.groupby("cell").indices.items()
            blocks = (
                (np.flatnonzero(probe_mask[cell]), candidate_idx)
                for cell, candidate_idx in by_cell
            )
            return _find_top_k_pairs(queries, candidates, blocks, k)

        routed = self.members.withColumn(
            "cells", nearest_cells(F.struct("metal", "vector"))
        )
        shards = F.array_distinct(F.transform("cells", lambda cell: cell % n_shards))
        routed = materialize(routed.withColumn("shelves", shards))
        queries = routed.withColumn("shelf", F.explode("shelves")).drop("shelves")
        candidates = self.members.withColumn("shelf", F.col("cell") % n_shards)
        sides = assign_tiles(queries, candidates, ["shelf"], "instrument", _TILE_SIZE)
        return _keep_top_ranked(
            compare_in_tiles(sides, ["shelf"], search_tile, _PAIR_SCHEMA), k
        )


def _sample_by_hash(vectors: DataFrame, size: int, salt: str) -> pd.DataFrame:
    """Return a deterministic sample of up to ``size`` rows, selected and ordered by salted hash."""
    hashed = vectors.withColumn("draw", F.xxhash64("instrument", F.lit(salt)))
    max_hash = (
        hashed.select("draw").orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    )
    sample = hashed.where(F.col("draw") <= max_hash).limit(size).toArrow().to_pandas()
    return sample.sort_values("draw", ignore_index=True)


def _fit_spherical_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = sample[:n_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(sample, _SAMPLE_PER_CELL):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _rank_cells(
    queries: pd.DataFrame, centroids: np.ndarray, sole_metals: dict[int, str | None]
) -> np.ndarray:
    """Rank non-empty cells per query, nearest first; cells with only its own metal rank last."""
    cells = np.array(list(sole_metals))
    cosines = np.stack(queries["vector"]) @ centroids[cells].T
    metal_codes, _ = pd.factorize(pd.Series([*queries["metal"], *sole_metals.values()]))
    cosines[metal_codes[: len(queries), None] == metal_codes[len(queries) :]] = -np.inf
    return cells[np.argsort(-cosines, axis=1)]


def _find_top_k_pairs(
    left: pd.DataFrame,
    right: pd.DataFrame,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pd.DataFrame:
    """Return the ``k`` most similar right rows of a different metal for each left row.

    Rows are compared only within ``blocks``, each a pair of left and right row index arrays.
    """
    left_vectors = np.stack(left["vector"])
    right_vectors = np.stack(right["vector"])
    metal_codes, _ = pd.factorize(pd.concat([left["metal"], right["metal"]]))
    top_scores = np.full((len(left_vectors), k), -np.inf)
    top_idx = np.zeros((len(left_vectors), k), int)
    for left_idx, right_idx in blocks:
        right_block = right_vectors[right_idx].T
        n_batches = len(left_idx) * len(right_idx) // _COSINE_BATCH_SIZE + 1
        for rows in np.array_split(left_idx, n_batches):
            cosines = left_vectors[rows] @ right_block
            cosines[
                metal_codes[rows, None] == metal_codes[len(left_vectors) + right_idx]
            ] = -np.inf
            # Replace each row's lowest top-k score with its best remaining cosine while it improves.
            while len(rows):
                best_col = cosines.argmax(axis=1)
                worst_slot = top_scores[rows].argmin(axis=1)
                scores = cosines[np.arange(len(rows)), best_col]
                cosines[np.arange(len(rows)), best_col] = -np.inf
                is_better = scores > top_scores[rows, worst_slot]
                rows = rows[is_better]
                worst_slot = worst_slot[is_better]
                cosines = cosines[is_better]
                top_scores[rows, worst_slot], top_idx[rows, worst_slot] = (
                    scores[is_better],
                    right_idx[best_col[is_better]],
                )
    rows, slots = np.nonzero(np.isfinite(top_scores))
    return pd.DataFrame(
        {
            "instrument": left["instrument"].to_numpy()[rows],
            "proxy": right["instrument"].to_numpy()[top_idx[rows, slots]],
            "similarity": np.clip(top_scores[rows, slots], -1, 1),
            "cell": right["cell"].to_numpy()[top_idx[rows, slots]],
        }
    )


def _keep_top_ranked(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("instrument").orderBy(
        F.desc("similarity"), "proxy"
    )
    ranked = pairs.withColumn("proxy_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("proxy_rank") <= k)
