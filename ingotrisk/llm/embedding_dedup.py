"""Find near-duplicate embeddings by counting LSH collisions on sorted 1-D random projections.

On each projection, a vector collides with the vectors inside a window centred on it. A pair is
verified by exact cosine similarity if it reaches the collision count that a pair at the threshold
almost surely reaches (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

Candidate pairs come from the windows of a few hash tables (the ``line`` column), each based on one
projection. A window alone covers a fixed fraction of all vectors, which would yield a quadratic
number of pairs. Each table therefore first groups vectors into cells, using randomly shifted grids
on additional projections, and sorts by cell and then by position. Grids are scaled to the spread of
each label's vectors, so a direction they all share does not skew the cell sizes. The number of
tables follows from the required recall. Cells that remain large, such as clusters of near
duplicates, are processed in tiles. Candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ingotrisk.functions.series import sum_of_squares
from ingotrisk.llm.arrays import (
    flatten_values,
    list_lengths,
    build_list_array,
    segment_indices,
    slice_by_size,
    whole,
)
from ingotrisk.llm.frames import group_without_coalescing
from ingotrisk.llm.linking import component_ids, local_connected_components
from ingotrisk.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    to_scaled_matrix,
    row_norms,
)
from ingotrisk.operators.relational import measured_lookup
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import materialize

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STDDEVS = 2.0
# Grid cell width, in standard deviations of a typical pair's projected distance. At this width a
# grid separates such a pair about half the time.
_GRID_CELL_STDDEVS = 1.6
_MAX_GRIDS = 48
# A sort key has the cell hash in its high bits and the position, in window steps, in its low bits.
_POSITION_BITS, _WINDOW_STEPS = 24, 1024
_PAIR_BATCH_SIZE = 2**14
_BUCKET_KEYS = ["peers", "line", "bucket"]


@dataclass(frozen=True)
class LshPlan:
    """LSH search settings and the parameters derived from them.

    A pair exactly at ``min_cosine`` is missed with probability at most ``miss_rate``, and more
    similar pairs are missed less often. Cells are hashed into buckets of about ``cell_size``
    vectors, and tiles have twice that many per side. ``spread`` is the root mean square distance
    between unit vectors.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-4
    n_projections: int = 32
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "min_cosine and miss_rate must lie strictly between 0 and 1"
            )

    @property
    def radius(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.min_cosine)

    @property
    def half_window(self) -> float:
        """The maximum projected distance at which two vectors collide."""
        return _WINDOW_STDDEVS * self.radius

    @property
    def min_collisions(self) -> int:
        """The required collision count, which uses at most half of the ``miss_rate`` budget."""
        p = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        n = self.n_projections
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate / 2 for prob in cdf)

    def layout(self, n_vectors: int, spread: float) -> tuple[int, int]:
        """Choose the numbers of grids and hash tables within the other half of ``miss_rate``.

        More grids yield fewer candidate pairs but need more tables, and each table shuffles every
        vector once. A cell larger than a tile shuffles its vectors again for each additional tile.
        The cheapest layout is chosen, assuming that shuffling one vector costs as much as
        processing ``cell_size`` pairs.
        """

        def same_cell_prob(distance: float, n_grids: int) -> float:
            ratio = self._mesh(spread) / distance / math.sqrt(2)
            return (
                math.erf(ratio) + math.expm1(-(ratio**2)) / ratio / math.sqrt(math.pi)
            ) ** n_grids

        def in_window_prob(distance: float) -> float:
            return math.erf(self.half_window / distance / math.sqrt(2))

        def required_tables(n_grids: int) -> int:
            log_miss_prob = math.log1p(
                -in_window_prob(self.radius) * same_cell_prob(self.radius, n_grids)
            )
            return math.ceil(math.log(self.miss_rate / 2) / log_miss_prob)

        def estimate_cost(n_grids: int) -> float:
            typical_dist = max(spread, self.radius)
            n_in_cell = n_vectors * same_cell_prob(typical_dist, n_grids)
            return required_tables(n_grids) * (
                self.cell_size + n_in_cell * (1 + in_window_prob(typical_dist)) / 2
            )

        best_n_grids = min(range(_MAX_GRIDS + 1), key=estimate_cost)
        return best_n_grids, required_tables(best_n_grids)

    def places(
        self, unit_vectors: np.ndarray, n_vectors: int, spread: float
    ) -> np.ndarray:
        """Compute each vector's sort key in every hash table, for a label with ``n_vectors``."""
        n_grids, n_tables = self.layout(n_vectors, spread)
        rng = np.random.default_rng([self.seed, 1])
        midpoint = 1 << (_POSITION_BITS - 1)
        sort_keys = np.empty((len(unit_vectors), n_tables), np.int64)
        for table_idx in range(n_tables):
            projected = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], 1 + n_grids)
            )
            grid_coords = np.floor(
                projected[:, 1:] / self._mesh(spread) + rng.random(n_grids)
            )
            hashes = grid_coords.astype(np.int64) @ rng.integers(2**63, size=n_grids)
            # Leave two bits of headroom so that subtracting sort keys cannot overflow.
            cells = hashes >> (_POSITION_BITS + 2)
            steps = np.floor(projected[:, 0] * _WINDOW_STEPS / self.half_window)
            steps = np.clip(steps, -midpoint // 2, midpoint // 2).astype(np.int64)
            sort_keys[:, table_idx] = (cells << _POSITION_BITS) + midpoint + steps
        return sort_keys

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the random projections used to count collisions, one row per projection."""
        shape = self.n_projections, unit_vectors.shape[1]
        return (
            np.random.default_rng([self.seed, 0]).standard_normal(shape)
            @ unit_vectors.T
        )

    def _mesh(self, spread: float) -> float:
        return _GRID_CELL_STDDEVS * max(spread, self.radius)


class ProjectionWindows:
    """Index of each vector's rank on every projection and the rank range its window covers."""

    def __init__(self, projections: np.ndarray, half_window: float) -> None:
        orders = np.argsort(projections, axis=1)
        rank_dtype = np.min_scalar_type(projections.shape[1])
        pairs = list(zip(np.take_along_axis(projections, orders, axis=1), projections))
        starts = [
            np.searchsorted(ordered, centres - half_window, "left")
            for ordered, centres in pairs
        ]
        stops = [
            np.searchsorted(ordered, centres + half_window, "right")
            for ordered, centres in pairs
        ]
        self.ranks, self.first, self.past = (
            np.ascontiguousarray(np.transpose(ranks), rank_dtype)
            for ranks in (np.argsort(orders, axis=1), starts, stops)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count, per pair, the projections on which the candidate is in the query's window."""
        ranks = self.ranks.take(candidates, axis=0)
        starts, stops = (
            bounds.take(queries, axis=0) for bounds in (self.first, self.past)
        )
        return np.count_nonzero((starts <= ranks) & (ranks < stops), axis=1)


def iter_window_pairs(sort_keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort one hash table's keys and yield each index pair within a window once, in batches."""
    order = np.argsort(sort_keys)
    ranks = np.arange(len(sort_keys))
    sorted_keys = sort_keys[order]
    n_following = (
        np.searchsorted(sorted_keys, sorted_keys + _WINDOW_STEPS, "right") - ranks - 1
    )
    for batch in slice_by_size(n_following, _PAIR_BATCH_SIZE):
        queries = np.repeat(ranks[batch], n_following[batch])
        yield order[queries], order[queries + 1 + segment_indices(n_following[batch])]


def find_near_duplicate_vectors(
    vectors: DataFrame, plan: LshPlan = LshPlan()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label and dimension are linked if their cosine similarity, computed in double
    precision, is at least ``plan.min_cosine``. ``n_links`` counts the directly linked rows,
    including exact duplicates. ``component_id`` is the lowest id in the connected component, and
    rows with that id are ``kept``. A row has no links and is kept if its id or label is null, or if
    its vector is null, zero or not finite. Other columns are ignored, and empty input produces an
    empty result.
    """
    label = F.col("label")
    embedding = F.col("embedding")
    is_eligible = (
        F.col("vec_id").isNotNull() & label.isNotNull() & is_valid_vector(embedding)
    )
    digest = F.array(*(F.xxhash64(F.lit(salt), label, embedding) for salt in range(2)))
    keyed_df = vectors.select(
        "vec_id", label, embedding, F.when(is_eligible, digest).alias("key")
    )
    distinct_df = (
        keyed_df.filter(F.col("key").isNotNull())
        .groupBy("key", label, embedding)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select(
            F.struct("id", "key").alias("node"),
            F.struct(label, F.size(embedding).alias("length")).alias("peers"),
            embedding,
            "copies",
        )
    )
    projected_df = materialize(_with_projections(materialize(distinct_df), plan))

    node_type = projected_df.schema["node"].dataType
    tiles = group_without_coalescing(
        _assign_tiles(projected_df, 2 * plan.cell_size), *_BUCKET_KEYS, "low", "high"
    )
    edges_df = tiles.applyInArrow(
        lambda tile: _link_tile(tile, plan),
        StructType()
        .add("node", node_type)
        .add("other", node_type)
        .add("n_links", LongType()),
    )
    edges_df = materialize(edges_df)
    duplicates_df = projected_df.filter(F.col("copies") > 1)
    link_stats_df = (
        component_ids(edges_df.select("node", "other"))
        .withColumn("n_links", F.lit(0))
        .union(edges_df.select("node.key", "node.id", "n_links"))
        .union(duplicates_df.select("node.key", "node.id", F.col("copies") - 1))
        .groupBy("key")
        .agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("lowest"))
    )
    component_id = F.coalesce("lowest", "vec_id")
    return measured_lookup(
        keyed_df.select("vec_id", "key"), link_stats_df, ["key"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _compute_group_stats(distinct_df: DataFrame) -> DataFrame:
    """Return ``peers, n_vectors, spread``, deriving spread from the mean unit vector's norm."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).cast(
        "double"
    )
    divisors = F.array_repeat(max_abs, F.size("embedding"))
    scaled_df = distinct_df.withColumn(
        "parts", F.zip_with("embedding", divisors, lambda x, y: x / y)
    )
    weight = 1 / F.sqrt(sum_of_squares(F.col("parts")))
    count_aggs = {"n_vectors": F.count("*")}
    mean_cosine = sum_of_squares(F.col("parts")) / F.pow("n_vectors", 2)
    spread = F.round(F.sqrt(F.greatest(2 - 2 * mean_cosine, F.lit(0.0))), 2)
    sums_df = sum_series(scaled_df, ["peers"], "parts", weight, count_aggs)
    return sums_df.select("peers", "n_vectors", spread.alias("spread"))


def _with_projections(distinct_df: DataFrame, plan: LshPlan) -> DataFrame:
    """Add each vector's sort keys (``places``) and its group's ``n_buckets`` per hash table."""

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = list_lengths(batch["embedding"])
            row_params = np.column_stack([batch["n_vectors"], batch["spread"], dims])
            for params in np.unique(row_params, axis=0):
                group = batch.filter((row_params == params).all(axis=1))
                sort_keys = plan.places(
                    to_unit_vectors(group["embedding"]), int(params[0]), params[1]
                )
                offsets = np.arange(len(group) + 1) * sort_keys.shape[1]
                yield group.append_column(
                    "places", build_list_array(sort_keys.ravel(), offsets)
                )

    with_stats_df = measured_lookup(
        distinct_df, _compute_group_stats(distinct_df), ["peers"]
    )
    schema = StructType([*with_stats_df.schema]).add("places", ArrayType(LongType()))
    n_buckets = F.ceil(F.col("n_vectors") / plan.cell_size).alias("n_buckets")
    return with_stats_df.mapInArrow(add_sort_keys, schema).select(
        *distinct_df.columns, "places", n_buckets
    )


def _assign_tiles(projected_df: DataFrame, shard_size: int) -> DataFrame:
    """Bucket vectors per hash table, sharding large buckets into ``(low, high)`` tile pairs."""
    bucket = F.pmod(F.hash(F.shiftright("place", _POSITION_BITS)), "n_buckets")
    members_df = projected_df.select("*", F.posexplode("places").alias("line", "place"))
    members_df = members_df.withColumn("bucket", bucket).drop("place", "n_buckets")
    shard_counts_df = members_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    n_shards = F.coalesce("n_shards", F.lit(1))
    return (
        measured_lookup(
            members_df, shard_counts_df.filter(F.col("n_shards") > 1), _BUCKET_KEYS
        )
        .withColumn("places", F.slice("places", 1, F.col("line") + 1))
        .withColumn("shard", F.pmod(F.xxhash64("node"), n_shards))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        .withColumns(
            {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
        )
        .drop("n_shards", "partner")
    )


def _link_tile(tile: pa.Table, plan: LshPlan) -> pa.Table:
    """Return each linked vector's link count and the lowest node of its component in the tile."""
    matrix = to_scaled_matrix(tile["embedding"])
    edges = []
    norms = row_norms(matrix)
    for pairs in _iter_candidate_pairs(tile, matrix / norms[:, None], plan):
        cosines = (matrix[pairs[0]] * matrix[pairs[1]]).sum(axis=1) / norms[pairs].prod(
            axis=0
        )
        edges.append(pairs[:, cosines >= plan.min_cosine])
    left, right = np.hstack(edges)

    nodes = whole(tile["node"])
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    linked_idx = np.flatnonzero(n_links)
    roots = nodes.take(local_connected_components(nodes, left, right)[linked_idx])
    return pa.table(
        {"node": nodes.take(linked_idx), "other": roots, "n_links": n_links[linked_idx]}
    )


def _iter_candidate_pairs(
    tile: pa.Table, unit_vectors: np.ndarray, plan: LshPlan
) -> Iterator[np.ndarray]:
    """Yield the tile's row pairs that reach ``min_collisions`` and match in no earlier table."""
    *earlier_keys, current_keys = (
        flatten_values(tile["places"]).to_numpy().reshape(len(tile), -1).T
    )
    shards = tile["shard"].to_numpy()
    is_cross_shard = tile["low"][0] != tile["high"][0]
    windows = ProjectionWindows(plan.project(unit_vectors), plan.half_window)
    min_collisions = plan.min_collisions
    for pairs in map(np.stack, iter_window_pairs(current_keys)):
        if is_cross_shard:
            pairs = pairs[:, shards[pairs[0]] != shards[pairs[1]]]
        for sort_keys in earlier_keys:
            pairs = pairs[
                :, np.abs(sort_keys[pairs[0]] - sort_keys[pairs[1]]) > _WINDOW_STEPS
            ]
        yield pairs[:, windows.collisions(*pairs) >= min_collisions]
