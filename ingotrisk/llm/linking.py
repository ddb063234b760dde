"""Cluster near duplicates into connected components, using edges between distinct row contents.

A node is a struct of ``id``, the lowest id among rows with identical content, and ``key``, which
identifies that content. All exact duplicates therefore collapse into a single node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.operators.graphs import connected_components


def local_connected_components(
    nodes: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each node in a task, the index of the lowest-id node in its component.

    Emitting only these node-to-root edges preserves the components with at most one edge per node.
    """
    order = np.argsort(nodes.field("id").to_numpy(), kind="stable")
    rank = np.argsort(order)
    parent = np.arange(len(nodes))
    left, right = rank[left], rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return order[parent[rank]]


def component_ids(edges_df: DataFrame) -> DataFrame:
    """Return ``(key, component_id)`` for every node that is not the lowest in its component."""
    return connected_components(edges_df).select(
        F.col("node.key").alias("key"), F.col("lowest.id").alias("component_id")
    )
