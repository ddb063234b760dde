"""Co-partition holdings with their instruments' series when the series are too large to broadcast.

A series row is about 100 times wider than a holding row, so the number of series shuffled dominates
the cost. Holdings are partitioned into blocks, one per task, using whichever strategy shuffles less:

* By metal. Each series is shuffled once, and each portfolio shuffles one partial sum per metal.
* By owner, such as the book. Portfolios are not split, so no partial sums are shuffled. Owners with
  the same main metal share a block, so replication is mostly limited to their other metals' series.

Both strategies shuffle at most one series per holding. The choice affects only performance.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.relational import (
    BLOCK_COLUMN,
    MAX_ROWS_IN_TASK,
    SALT_COLUMN,
    block_count,
    find_hot_keys,
    join_in_blocks,
    lookup,
    salt_count,
)
from ingotrisk.session import materialize

# A task holds one running sum per portfolio in its block, so block size must stay bounded.
_MAX_ROWS_PER_BLOCK = 10 * MAX_ROWS_IN_TASK


class BlockAssignment(NamedTuple):
    """Holdings tagged with a block ID.

    ``are_whole`` is true if no portfolio is split across blocks. ``only_block`` evaluates to the
    block ID for metals that are known to be confined to a single block.
    """

    holdings: DataFrame
    n_blocks: int
    are_whole: bool
    only_block: Column | None = None

    def join(self, df: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join holdings to their series. Grouping the result within blocks needs no shuffle."""
        return join_in_blocks(
            df, self.n_blocks, (series, keys), only_block=self.only_block
        )


def assign_blocks(
    holdings: DataFrame,
    keys: Sequence[str],
    *,
    keep_whole: bool = False,
    large: DataFrame | None = None,
) -> BlockAssignment:
    """Partition materialized holdings into blocks. Each portfolio must fit in a single task.

    The owner is the key column with the highest cardinality. ``large`` contains the holdings of
    oversized portfolios. They are added to the same blocks, and so share their series, unless the
    chosen strategy keeps each portfolio in one block.
    """
    portfolio_hash = F.xxhash64(*keys)
    key_hashes = (
        F.xxhash64(*INSTRUMENT_KEYS),
        F.xxhash64(*keys, "metal"),
        *map(F.xxhash64, keys),
    )
    counts = holdings.agg(
        F.count("*"), *map(F.approx_count_distinct, key_hashes)
    ).collect()[0]
    n_rows, n_instruments, n_partial_sums, *cardinalities = counts
    n_blocks = _bounded_block_count(holdings, n_rows)

    def with_block_id(df: DataFrame, partition_hash: Column) -> DataFrame:
        return df.withColumn(
            BLOCK_COLUMN, F.pmod(partition_hash, F.lit(n_blocks)).cast("int")
        )

    if n_blocks == 1:
        return BlockAssignment(with_block_id(holdings, portfolio_hash), n_blocks, True)
    n_salts = _metal_salt_count(holdings, n_blocks)
    salted = holdings.withColumn(SALT_COLUMN, portfolio_hash)
    if "metal" in keys:
        return _assign_salted_metal_blocks(salted, n_blocks, n_salts)._replace(
            are_whole=True
        )

    with_owner = holdings.withColumn(
        "_owner", F.xxhash64(keys[cardinalities.index(max(cardinalities))])
    )
    owner_stats = materialize(_summarize_owners(with_owner, is_everywhere=n_salts > 1))
    n_series_copies = n_instruments + owner_stats.agg(F.sum("n_abroad")).collect()[0][0]
    if not keep_whole and n_instruments + n_partial_sums < min(
        n_series_copies, n_blocks * n_instruments
    ):
        if large is not None:
            salted = salted.unionByName(
                large.withColumn(SALT_COLUMN, F.xxhash64(*INSTRUMENT_KEYS))
            )
            n_blocks = _bounded_block_count(salted, n_rows + large.count())
            n_salts = _metal_salt_count(salted, n_blocks)
        return _assign_salted_metal_blocks(salted, n_blocks, n_salts)
    with_owner_hash = lookup(
        with_owner, _assign_owner_blocks(owner_stats, n_rows // n_blocks), ["_owner"]
    )
    by_owner = with_block_id(with_owner_hash, F.coalesce("_home", portfolio_hash)).drop(
        "_owner", "_home"
    )
    return BlockAssignment(materialize(by_owner), n_blocks, True)


def assign_blocks_by_metal(df: DataFrame, keys: Sequence[str]) -> BlockAssignment:
    """Partition materialized, unnetted rows, such as trades, into blocks by metal.

    To limit skew, hot metals are salted by portfolio, and hot portfolios are salted by row.
    """
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_hash = F.hash(*df.columns)
    for columns in (keys or ["metal"], ["metal"]):
        key_hash = F.hash(*columns).cast("long")
        salted_hash = key_hash + F.pmod(
            salted_hash, salt_count(find_hot_keys(df, key_hash, n_blocks), key_hash)
        )
    block_id = F.pmod(salted_hash, F.lit(n_blocks)).cast("int")
    return BlockAssignment(df.withColumn(BLOCK_COLUMN, block_id), n_blocks, False)


def _bounded_block_count(holdings: DataFrame, n_rows: int) -> int:
    return max(
        block_count(holdings.sparkSession, n_rows),
        math.ceil(n_rows / _MAX_ROWS_PER_BLOCK),
    )


def _metal_salt_count(holdings: DataFrame, n_blocks: int) -> Column:
    metal_hash = F.xxhash64("metal")
    return salt_count(find_hot_keys(holdings, metal_hash, n_blocks), metal_hash)


def _assign_salted_metal_blocks(
    salted: DataFrame, n_blocks: int, n_salts: Column
) -> BlockAssignment:
    """Assign blocks by metal, spreading hot metals across blocks by :data:`SALT_COLUMN`."""

    def block_id(salt: Column) -> Column:
        salted_hash = F.xxhash64(F.xxhash64("metal"), salt.cast("long"))
        return F.pmod(salted_hash, F.lit(n_blocks)).cast("int")

    assigned = salted.withColumn(
        BLOCK_COLUMN, block_id(F.pmod(SALT_COLUMN, n_salts))
    ).drop(SALT_COLUMN)
    return BlockAssignment(
        assigned, n_blocks, False, F.when(n_salts == 1, block_id(F.lit(0)))
    )


def _summarize_owners(holdings: DataFrame, is_everywhere: Column) -> DataFrame:
    """Return each owner's row count, ``main`` metal and number of instruments in other metals.

    Instrument counts exclude hot metals (``is_everywhere``), which already span many blocks.
    """
    instrument_hash = F.when(~is_everywhere, F.hash(*INSTRUMENT_KEYS))
    return (
        holdings.groupBy("_owner", F.hash("metal").alias("main"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(instrument_hash).alias("n_held"),
        )
        .groupBy("_owner")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.struct("n_held", "main"))["main"].alias("main"),
            (F.sum("n_held") - F.max("n_held")).alias("n_abroad"),
        )
    )


def _assign_owner_blocks(owner_stats: DataFrame, block_size: int) -> DataFrame:
    """Return a partition hash (``_home``) for each owner that fits in one block.

    Owners that share a hot main metal are spread over several buckets.
    """
    small_owners = owner_stats.filter(F.col("n_rows") <= block_size)
    bucket_counts = small_owners.groupBy("main").agg(
        F.ceil(F.sum("n_rows") / block_size).alias("n_homes")
    )
    partition_hash = F.xxhash64("main", F.pmod("_owner", "n_homes"))
    return lookup(small_owners, bucket_counts, ["main"]).select(
        "_owner", partition_hash.alias("_home")
    )
