"""Build a trie of conversation prefixes and measure the text saved by prefix sharing in training.

Each turn is identified by 128 bits of the SHA-256 of its role and text, so no text is shuffled. A
conversation is represented as a path of turns. Paths are sorted and split into range shards of
bounded size, so conversations with a common prefix, including duplicates, spread over as many
shards as needed. Each shard dictionary-encodes its turns and builds a ternary search tree of the
ids.

Only nodes on a shard's first and last path can also appear in other shards. These boundary nodes
are merged afterwards; all other nodes are finalized within their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ingotrisk.llm.arrays import (
    flatten_bytes,
    flatten_values,
    list_lengths,
    slice_by_size,
)
from ingotrisk.llm.frames import get_shuffle_partitions
from ingotrisk.llm.ternary_tree import ROOT, TernaryTree
from ingotrisk.operators.relational import lookup
from ingotrisk.session import materialize_as_parquet

_DIGEST_BYTES = 16
_IDS_PER_PIECE = 256
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_SUM_COLUMNS,
    "ends_sha256",
    "n_bytes",
)

# A node's partial aggregates within one shard. ``prefix``, the digest of the node's path, is set
# only for boundary nodes, and ``parent_prefix`` only for their children.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "prefix": pa.binary(),
        "parent_prefix": pa.binary(),
        **dict.fromkeys(
            ["depth", "n_bytes", "parent_conv_id", "conv_id", *_SUM_COLUMNS], pa.int64()
        ),
        "ends": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A sharded trie of conversation prefixes.

    ``parts`` holds each shard's partial nodes, ``boundary`` the subset on shard boundaries, and
    ``merged`` the boundary nodes aggregated across shards.

    A node is a distinct prefix of turns, with the empty prefix as the root. Its members are the
    conversations with that prefix. It is identified by its minimum member id and its depth.
    """

    parts: DataFrame
    boundary: DataFrame
    merged: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        *,
        shard_turns: int = 2**16,
    ) -> PrefixTrie:
        """Build the trie from ``(conv_id, turn, role, text)`` rows; other columns are ignored.

        Turns are ordered by turn number, nulls first, with ties broken deterministically by
        content. Duplicate rows count as separate turns. A null role or text is treated as empty,
        and rows with a null ``conv_id`` are dropped. ``conv_ids`` may list additional conversations
        that have no turns. With no conversations, the trie has no nodes, not even a root. Texts may
        be of any length; each conversation is stored as one row of 20 bytes per turn.
        """
        paths = _build_paths(turns, conv_ids)
        partitioned = paths.repartitionByRange(
            get_shuffle_partitions(paths), "path", "conv_id"
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = (
                batch[rows]
                for batch in batches
                for rows in slice_by_size(list_lengths(batch["sizes"]) + 1, shard_turns)
            )
            for shard_id, shard in enumerate(
                shards, TaskContext.get().partitionId() << 32
            ):
                yield _build_partial_nodes(shard, shard_id)

        parts = partitioned.sortWithinPartitions("path", "conv_id")
        parts = materialize_as_parquet(
            parts.mapInArrow(build_shards, from_arrow_schema(_PARTIAL_NODE_SCHEMA))
        )
        boundary = materialize_as_parquet(parts.where(F.col("prefix").isNotNull()))
        return cls(
            parts, boundary, materialize_as_parquet(_merge(boundary.drop("ends")))
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, with ``conv_id, depth`` and ``parent_conv_id`` (null for the root).

        ``n_convs`` counts the node's members, ``n_children`` its children, and ``n_leaves`` the
        leaves in its subtree. ``n_bytes`` is the text size of its last turn, and ``saved_tokens``
        sums ``n_bytes * (n_convs - 1)`` over its subtree. ``ends_sha256`` is the digest of the
        ascending, comma-separated ids of the conversations that end at the node.
        """
        local_nodes = self.parts.where(F.col("prefix").isNull())
        local_nodes = local_nodes.withColumn(
            "ends_sha256", F.sha2(_to_comma_separated(F.col("ends")), 256)
        )
        boundary_nodes = self.merged.join(
            _compute_end_digests(self.boundary), "prefix", "left"
        )
        boundary_nodes = boundary_nodes.fillna({"ends_sha256": sha256().hexdigest()})
        nodes = local_nodes.unionByName(boundary_nodes, allowMissingColumns=True)

        # A node with very many children spans many shards, so adding shard to the join key avoids skew.
        parents = self._in_every_shard().toDF(
            "shard", "parent_prefix", "parent_conv_id"
        )
        unresolved = nodes.where(F.col("parent_prefix").isNotNull()).drop(
            "parent_conv_id"
        )
        resolved = lookup(unresolved, parents, ["shard", "parent_prefix"])
        return (
            nodes.where(F.col("parent_prefix").isNull())
            .select(*_NODE_COLUMNS)
            .union(resolved[[*_NODE_COLUMNS]])
        )

    def endings(self) -> DataFrame:
        """Return ``conv_id, node_conv_id, depth``, mapping each conversation to its terminal node.

        Duplicates share a terminal node. A conversation that ends at a non-leaf node is a prefix of
        another conversation.
        """
        terminal_nodes = self.parts.where(F.size("ends") > 0).select(
            "shard", "prefix", *_NODE_COLUMNS[:2], "ends"
        )
        merged = self._in_every_shard().withColumnRenamed("conv_id", "merged_id")
        return lookup(terminal_nodes, merged, ["shard", "prefix"]).select(
            F.explode("ends").alias("conv_id"),
            F.coalesce("merged_id", "conv_id").alias("node_conv_id"),
            "depth",
        )

    def _in_every_shard(self) -> DataFrame:
        """Return ``shard, prefix, conv_id``: each boundary node's global minimum member id, per shard."""
        shard_prefixes = self.boundary.select("shard", "prefix")
        return lookup(
            shard_prefixes, self.merged.select("prefix", "conv_id"), ["prefix"]
        )


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return ``conv_id, path, sizes``: the concatenated turn digests and the text sizes in bytes."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST_BYTES)
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    hex_digests = F.transform("steps", lambda x: F.hex(x["digest"]))
    return (
        steps.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.concat_ws("", hex_digests)).alias("path"),
            F.col("steps.size").alias("sizes"),
        )
    )


def _build_partial_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build the nodes for one shard of consecutive paths, with shard-local aggregates."""
    data, offsets = flatten_bytes(shard["path"])
    digests, first_indices, turn_ids = np.unique(
        data.view(f"V{_DIGEST_BYTES}"), return_index=True, return_inverse=True
    )
    sizes = flatten_values(shard["sizes"]).to_numpy()[first_indices].tolist()
    turn_ids = turn_ids.tolist()
    bounds = (offsets // _DIGEST_BYTES).tolist()
    conv_ids_by_path: dict[tuple[int, ...], list[int]] = {}
    for conv_id, start, end in zip(shard["conv_id"].to_pylist(), bounds, bounds[1:]):
        conv_ids_by_path.setdefault(tuple(turn_ids[start:end]), []).append(conv_id)

    tree = TernaryTree(list(conv_ids_by_path))
    members = list(conv_ids_by_path.values())
    totals = tree.totals(members, sizes)
    ends = dict(zip(tree.end_nodes, members))
    prefixes = {}
    for end_node in (tree.end_nodes[0], tree.end_nodes[-1]):
        hasher = sha256()
        for node in tree.path_to(end_node):
            hasher.update(b"" if node == ROOT else digests[tree.turn[node]].tobytes())
            prefixes[node] = hasher.digest()[:_DIGEST_BYTES]

    nodes = range(len(totals))
    parents = tree.parent[1:]
    columns = [
        [shard_id] * len(nodes),
        [prefixes.get(node) for node in nodes],
        [None, *map(prefixes.get, parents)],
        tree.depth,
        [0, *(sizes[turn] for turn in tree.turn[1:])],
        [None, *(totals[parent].first_member for parent in parents)],
        *map(list, zip(*totals)),
        [ends.get(node, ()) for node in nodes],
    ]
    return pa.record_batch(columns, schema=_PARTIAL_NODE_SCHEMA)


def _merge(boundary: DataFrame) -> DataFrame:
    """Merge partial boundary nodes into one row each, assigned to the node's first ``shard``.

    The nodes that a shard shares with earlier shards form a prefix of its first path. Each was
    double-counted as a child, had one member too many excluded from ``saved_tokens``, and may have
    been counted as a leaf in the previous shard. Correction rows offset these errors so that the
    partial aggregates can be summed.
    """
    shard = F.col("shard")
    first_shards = boundary.groupBy("prefix").agg(
        F.min(shard).alias("first_shard"),
        F.min(F.when(F.col("n_children") > 0, shard)).alias("first_with_children"),
    )
    was_leaf = F.coalesce(shard <= F.col("first_with_children"), F.lit(True))
    subtree_window = Window.partitionBy(shard).orderBy(F.desc("depth"))
    corrections = (
        lookup(boundary, first_shards, ["prefix"])
        .where(shard > F.col("first_shard"))
        .select(
            "prefix",
            F.when(F.row_number().over(subtree_window) > 1, -1).alias("n_children"),
            (-F.count_if(was_leaf).over(subtree_window)).alias("n_leaves"),
            F.sum("n_bytes").over(subtree_window).alias("saved_tokens"),
        )
    )
    min_columns = ["shard", "parent_prefix", "conv_id", "depth", "n_bytes"]
    return (
        boundary.unionByName(corrections, allowMissingColumns=True)
        .groupBy("prefix")
        .agg(
            *[F.min(c).alias(c) for c in min_columns],
            *[F.sum(c).alias(c) for c in _SUM_COLUMNS],
        )
    )


def _compute_end_digests(boundary: DataFrame) -> DataFrame:
    """Return ``prefix, ends_sha256`` for each boundary node at which a conversation ends.

    SHA-256 cannot be computed in parallel, so the ids are sorted and serialized per shard, then
    streamed in small chunks through one incremental hash per node.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for prefix, chunks in groupby(rows, lambda row: row[0]):
            hasher = sha256()
            for i, (_, ids) in enumerate(chunks):
                hasher.update(b"," + ids if i else ids)
            yield pa.record_batch(
                {"prefix": [prefix], "ends_sha256": [hasher.hexdigest()]}
            )

    starts = F.sequence(F.lit(1), F.size("ends"), F.lit(_IDS_PER_PIECE))
    chunks = F.transform(
        starts,
        lambda start: _to_comma_separated(F.slice("ends", start, _IDS_PER_PIECE)),
    )
    return (
        boundary.where(F.size("ends") > 0)
        .select("prefix", "shard", F.posexplode(chunks).alias("place", "ids"))
        .repartition("prefix")
        .sortWithinPartitions("prefix", "shard", "place")
        .select("prefix", F.col("ids").cast("binary"))
        .mapInArrow(hash_chunks, "prefix binary, ends_sha256 string")
    )


def _to_comma_separated(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")
