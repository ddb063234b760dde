"""Connected components of an edge table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.operators.relational import (
    SALT_COLUMN,
    replicate_per_salt,
    find_hot_keys,
    lookup,
    salt_count,
)
from ingotrisk.session import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge table to the minimum node of its component.

    Returns ``(node, lowest)`` rows, omitting the minimum nodes themselves.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). A long chain converges in a logarithmic number of iterations,
    the edge count never grows, and high-degree nodes are salted in proportion to their degree.
    """
    edges = materialize_as_parquet(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("lower", "node")).toDF(
            "node", "neighbour"
        )
        # No node has more rows in small-star than in large-star, so both use the same salt counts.
        n_salts = hub_salt_count(symmetric_edges)
        large_star = with_min_neighbour(symmetric_edges, n_salts).filter(
            F.col("neighbour") > F.col("node")
        )
        large_star_edges = large_star.select("neighbour", "lowest").toDF(
            "node", "neighbour"
        )
        edges_with_min = with_min_neighbour(large_star_edges, n_salts)
        small_star = edges_with_min.select(
            F.explode(F.array("node", "neighbour")), "lowest"
        )
        edges = materialize_as_parquet(_canonicalize_edges(small_star))
    return edges.toDF("node", "lowest")


def hub_salt_count(edges: DataFrame) -> Column:
    """Return the number of salt buckets for each node of a ``(node, neighbour)`` table."""
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salt_count(
        find_hot_keys(edges, F.xxhash64("node"), n_partitions), F.xxhash64("node")
    )


def with_min_neighbour(edges: DataFrame, n_salts: Column) -> DataFrame:
    """Add ``lowest``, the minimum of a node and all its neighbours, to ``(node, neighbour)`` rows."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("lowest")
    )
    salted = edges.withColumn(SALT_COLUMN, F.pmod(F.hash("neighbour"), n_salts))
    return lookup(
        salted, replicate_per_salt(min_neighbours, n_salts), ["node", SALT_COLUMN]
    ).drop(SALT_COLUMN)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher node to the lower, drop self-loops and deduplicate."""
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "lower"
    )
    return edges.select(*endpoints).filter(F.col("node") != F.col("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select("node", F.lit(True)).union(
        edges.select("lower", F.lit(False))
    )
    return (
        endpoints.toDF("node", "is_leaf")
        .groupBy("node")
        .agg((F.bool_or("is_leaf") & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
