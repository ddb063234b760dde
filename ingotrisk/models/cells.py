"""Cluster unit vectors into cells with k-means, so similarity search probes only a few cells."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.operators.relational import (
    compare_in_tiles,
    measured_lookup,
    assign_tiles,
)
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import materialize

_MAX_FAN_OUT = 16
_TRAINING_PASSES = 2
_TILE_SIZE = 2048


@dataclass(frozen=True)
class CellTree:
    """A spherical k-means tree over rows with a unit ``vector`` column.

    Depth grows with the row count to keep cell size stable, and centroids stay in DataFrames.
    ``members`` holds the rows with their leaf ``cell``. Each entry of ``levels`` lists every cell's
    ``children``, with their centroid and ``radius`` (the largest angle from centroid to member).
    """

    members: DataFrame
    levels: tuple[DataFrame, ...]
    row_id: str
    n_cells: int

    @classmethod
    def fit(cls, vectors: DataFrame, row_id: str, cell_size: int) -> CellTree:
        """Fit the centroids on all rows, targeting about ``cell_size`` rows per cell."""
        members = materialize(vectors.withColumn("cell", F.lit(0).cast("long")))
        n_cells = max(math.ceil(members.count() / cell_size), 1)
        depth = max(math.ceil(math.log(n_cells, _MAX_FAN_OUT)), 1)
        fan_out = math.ceil(n_cells ** (1 / depth))
        levels = []
        for _ in range(depth):
            centroids = materialize(_fit_child_centres(members, row_id, fan_out))
            assigned = materialize(_with_nearest_child(members, centroids))
            children = assigned.groupBy("child").agg(
                F.acos(F.min("cosine")).alias("radius")
            )
            levels.append(
                materialize(_group_children_by_cell(children.join(centroids, "child")))
            )
            members = assigned.withColumn("cell", F.col("child")).select(
                *members.columns
            )
        return cls(members, tuple(levels), row_id, fan_out**depth)

    def reachable_cells(self, min_cosine: float) -> DataFrame:
        """Return one row per member and cell that may hold a neighbour within ``min_cosine``.

        Other cells are pruned using the triangle inequality.
        """
        max_angle = math.acos(min_cosine) + 1e-6
        return self._descend(
            lambda candidates: candidates.where(
                F.acos("cosine") - F.col("radius") <= max_angle
            )
        )

    def visit(
        self,
        queries: DataFrame,
        compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``compare`` to queries and the members of their ``cell``, in bounded-size tiles."""
        tiled = assign_tiles(
            materialize(queries), self.members, ["cell"], self.row_id, _TILE_SIZE
        )
        return compare_in_tiles(tiled, ["cell"], compare, schema)

    def _descend(self, select_children: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Traverse the tree from the root for each member; ``home`` is its assigned leaf cell."""
        frontier = self.members.withColumns(
            {"home": F.col("cell"), "cell": F.col("cell") * 0}
        )
        for level in self.levels:
            candidates = measured_lookup(frontier, level, ["cell"], "inner")
            candidates = candidates.select(
                *frontier.columns, F.inline("children")
            ).withColumns(
                {"cell": F.col("child"), "cosine": _cosine_similarity(F.col("centre"))}
            )
            frontier = select_children(candidates).select(*frontier.columns)
        return frontier


def _fit_child_centres(members: DataFrame, row_id: str, fan_out: int) -> DataFrame:
    row_hash = F.xxhash64(row_id, "cell")
    child_id = (F.col("cell") * fan_out + F.pmod(row_hash, F.lit(fan_out))).alias(
        "child"
    )
    centroids = members.groupBy("cell", child_id).agg(
        F.min_by("vector", row_hash).alias("centre")
    )
    for _ in range(_TRAINING_PASSES):
        sums = sum_series(
            _with_nearest_child(members, centroids), ["cell", "child"], "vector"
        )
        centroids = sums.select(
            "cell", "child", series.l2_normalize(F.col("vector")).alias("centre")
        )
    return centroids


def _group_children_by_cell(children: DataFrame) -> DataFrame:
    child = F.struct(*children.drop("cell").columns)
    return children.groupBy("cell").agg(F.collect_list(child).alias("children"))


def _with_nearest_child(members: DataFrame, centroids: DataFrame) -> DataFrame:
    def score_child(child: Column) -> Column:
        return F.struct(
            _cosine_similarity(child["centre"]).alias("cosine"),
            child["child"].alias("child"),
        )

    candidates = measured_lookup(
        members, _group_children_by_cell(centroids), ["cell"], "inner"
    )
    nearest = F.array_max(F.transform("children", score_child))
    return candidates.withColumn("nearest", nearest).select(
        *members.columns, "nearest.*"
    )


def _cosine_similarity(centroid: Column) -> Column:
    return F.greatest(
        F.least(series.dot_product(F.col("vector"), centroid), F.lit(1.0)), F.lit(-1.0)
    )
