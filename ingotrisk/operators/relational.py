"""Filters and joins that scale on skewed data, where one key has a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingotrisk.session import materialize

# Maximum number of series per group in a single task: about 10 MB at one year of dates each.
MAX_ROWS_IN_TASK = 5000

TILE_COLUMNS = ("left_shard", "right_shard")
SALT_COLUMN = "_salt"
BLOCK_COLUMN = "_block"

# Salts are hash-partitioned across tasks, so each covers only a fraction of a task's target load.
_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 100

# Each extra block replicates entries and partial sums, which is not worthwhile for fewer rows.
_MIN_ROWS_PER_BLOCK = 2500

_MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 100


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """Equivalent of ``df.where(condition).select(*columns)`` for expensive column expressions.

    Spark collapses an ordinary filter, projection and aggregate by inlining expressions, and then
    re-parses a string value for every reference to it. A generator that yields zero or one row
    acts as an optimization barrier between the upstream and downstream steps.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``entries`` to ``rows`` on ``keys`` using null-safe equality.

    Null-safe keys also force a separate shuffle on each side. Adaptive query execution (AQE) needs
    that to split a hot key across tasks; it cannot when a side reuses an aggregate's partitioning.
    Spark still broadcasts ``entries`` whenever it finds them small enough.
    """
    key_aliases = {key: f"_entry_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(entries.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` as a broadcast join, for entries that pass :func:`fits_broadcast`."""
    return lookup(rows, F.broadcast(entries), keys, how)


def salted_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` as a shuffle join, salting each hot key in proportion to its row count.

    AQE detects skew by size in bytes, so it misses near-duplicate rows, which compress to almost
    nothing. The keys of ``rows`` are therefore counted first. A hot key's entries are replicated
    across several salts, and each row is salted by its partition ID and any ``*_id`` columns.
    Entries for all other keys are not replicated.
    """
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*[F.col(key).try_cast(schema[key].dataType) for key in keys])
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = salt_count(find_hot_keys(rows, key_hash, n_tasks), key_hash)
    replicated = replicate_per_salt(entries, n_salts).hint("merge")
    return lookup(add_salt(rows, n_salts), replicated, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def salt_count(hot_keys: Mapping[int, Sequence[int]], key_hash: Column) -> Column:
    """Return the number of salts for a row's key, given the result of :func:`find_hot_keys`."""
    return F.coalesce(
        *[F.when(key_hash.isin(*hashes), n) for n, hashes in hot_keys.items()], F.lit(1)
    )


def add_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Assign each row one of its key's salts."""
    id_cols = [name for name in rows.columns if name.endswith("_id")]
    return rows.withColumn(
        SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *id_cols), n_salts)
    )


def replicate_per_salt(entries: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each entry once for every salt of its key."""
    return entries.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1)))


def find_hot_keys(
    rows: DataFrame, key_hash: Column, n_tasks: int
) -> dict[int, list[int]]:
    """Return the hashes of keys that need multiple salts, by salt count rounded up to a power of 2.

    There are fewer hot keys than salts in total, so the result does not grow with the row count.
    """
    counts = rows.groupBy(key_hash.alias("key_hash")).count()
    rows_per_salt = counts.agg(F.sum("count")).scalar() / (_SALTS_PER_TASK * n_tasks)
    salts_needed = F.ceil(
        F.col("count") / F.greatest(rows_per_salt, F.lit(_MIN_ROWS_PER_SALT))
    ).alias("needed")
    hashes_by_salt_count = defaultdict(list)
    for hash_value, n_salts in (
        counts.select("key_hash", salts_needed).where("needed > 1").collect()
    ):
        hashes_by_salt_count[1 << (n_salts - 1).bit_length()].append(hash_value)
    return hashes_by_salt_count


def measured_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` for a very large table, such as positions, against a much smaller one.

    The entries are materialized and measured first. A broadcast join is used if they are small
    enough, and a salted join otherwise.
    """
    entries = materialize(entries)
    join_fn = broadcast_lookup if fits_broadcast(entries) else salted_lookup
    return join_fn(rows, entries, keys, how)


def blocked_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Run :func:`lookup` with one wide entry per key, for rows later aggregated by ``groups``.

    Partitioning by join key scatters each group, so nearly every row ends up shuffling a wide
    partial sum. Instead, the groups-by-keys matrix is partitioned into one block per task. An entry
    is sent once to each block that needs it, and a group shuffles one partial sum per block it
    spans. The grid shape minimizes the total of the two. ``rows`` is read several times, so it
    should be materialized.
    """
    group_hash = F.xxhash64(*groups)
    key_hash = F.xxhash64(*keys)
    count_exprs = F.count("*"), *map(F.approx_count_distinct, (group_hash, key_hash))
    n_rows, n_groups, n_keys = rows.agg(*count_exprs).collect()[0]
    n_tasks = block_count(rows.sparkSession, n_rows)
    grid_cols = min(
        max(round(math.sqrt(n_tasks * n_keys / max(n_groups, 1))), 1), n_tasks
    )
    grid_rows = n_tasks // grid_cols
    block_id = (
        F.pmod(group_hash, F.lit(grid_rows)) * grid_cols
        + F.pmod(key_hash, F.lit(grid_cols))
    ).cast("int")
    return join_in_blocks(
        rows.withColumn(BLOCK_COLUMN, block_id), grid_rows * grid_cols, (entries, keys)
    ).drop(BLOCK_COLUMN)


def block_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of blocks: one per shuffle partition, or fewer for small inputs."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(n_partitions, n_rows // _MIN_ROWS_PER_BLOCK), 1)


def join_in_blocks(
    rows: DataFrame,
    n_blocks: int,
    *tables: tuple[DataFrame, Sequence[str]],
    only_block: Column | None = None,
) -> DataFrame:
    """Run :func:`lookup` against each table on its keys, with one task per :data:`BLOCK_COLUMN`.

    Each table has one entry per key, which is sent once to each block that needs it. The result
    stays partitioned by block. ``only_block`` optionally maps a key to the single block containing
    all its rows, or to null. Entries for mapped keys are routed directly, which saves a shuffle.
    """
    all_keys = dict.fromkeys(key for _, keys in tables for key in keys)
    combined = rows.select(
        BLOCK_COLUMN,
        *all_keys,
        F.struct(*rows.drop(BLOCK_COLUMN).columns).alias("_row"),
    )
    lookup_cols = {}
    for entries, keys in tables:
        name = f"_found_{len(lookup_cols)}"
        packed = entries.select(
            *keys, F.struct(*entries.drop(*keys).columns).alias(name)
        )
        key_blocks = rows.groupBy(*keys).agg(
            F.collect_set(BLOCK_COLUMN).alias(BLOCK_COLUMN)
        )
        if only_block is not None:
            single_block_entries = packed.where(only_block.isNotNull()).withColumn(
                BLOCK_COLUMN, only_block
            )
            combined = combined.unionByName(
                single_block_entries, allowMissingColumns=True
            )
            key_blocks, packed = (
                side.where(only_block.isNull()) for side in (key_blocks, packed)
            )
        replicated = lookup(key_blocks, packed, keys, "inner").withColumn(
            BLOCK_COLUMN, F.explode(BLOCK_COLUMN)
        )
        combined = combined.unionByName(replicated, allowMissingColumns=True)
        # A join would shuffle on the keys again, whereas a window reuses the block partitioning.
        lookup_cols[name] = F.first(name, ignorenulls=True).over(
            Window.partitionBy(BLOCK_COLUMN, *keys)
        )
    return (
        combined.repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumns(lookup_cols)
        .where(F.col("_row").isNotNull())
        .select(BLOCK_COLUMN, "_row.*", *[f"{name}.*" for name in lookup_cols])
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the measured size of ``df`` allows one."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= _MAX_BROADCAST_BYTES


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    top_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("best")
    )
    return top_rows.select(*keys, "best.*").select(*df.columns)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` rows and larger groups (None if none exist).

    Each small group can be processed in a single task; large groups must be distributed across
    tasks. ``df`` is read several times, so it should be materialized.
    """
    large_keys = (
        df.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)
    )
    if large_keys.isEmpty():
        return df, None
    large_keys = materialize(large_keys)
    join_fn = broadcast_lookup if fits_broadcast(large_keys) else lookup
    return join_fn(df, large_keys, keys, "left_anti"), join_fn(
        df, large_keys, keys, "left_semi"
    )


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_col: str, size: int
) -> tuple[DataFrame, DataFrame]:
    """Partition each key's pairwise comparison into tiles of about ``size`` by ``size`` rows.

    Adds :data:`TILE_COLUMNS` to both sides, so that each pair of left and right rows with the same
    key appears in exactly one tile. A small group is a single tile and is not replicated.
    """

    def count_shards(side: DataFrame, shard_col: str) -> DataFrame:
        return side.groupBy(*keys).agg(
            F.ceil(F.count("*") / size).alias(f"n_{shard_col}")
        )

    shard_counts = lookup(
        count_shards(left, TILE_COLUMNS[0]),
        count_shards(right, TILE_COLUMNS[1]),
        keys,
        "inner",
    )
    # Tiles are small in bytes but compute-heavy, so their partitions must not be coalesced.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_shards(
        side: DataFrame, shard_col: str, other_shard_col: str
    ) -> DataFrame:
        sharded = lookup(side, shard_counts, keys, "inner").select(
            *side.columns,
            F.pmod(F.xxhash64(id_col), F.col(f"n_{shard_col}")).alias(shard_col),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"n_{other_shard_col}") - 1)
            ).alias(other_shard_col),
        )
        return sharded.repartition(n_partitions, *keys, *TILE_COLUMNS)

    return assign_shards(left, *TILE_COLUMNS), assign_shards(
        right, *reversed(TILE_COLUMNS)
    )


def build_matrix_cells(
    df: DataFrame, keys: Sequence[str], id_col: str, size: int = 256
) -> DataFrame:
    """Self-join within each key to get one row per cell of its square matrix, for matrix outputs.

    Columns from the two sides are suffixed ``_a`` and ``_b``. Large matrices are built in tiles.
    """
    value_cols = [name for name in df.columns if name not in keys]
    left, right = assign_tiles(df, df, keys, id_col, size)
    left = left.withColumnsRenamed({name: f"{name}_a" for name in value_cols})
    right = right.withColumnsRenamed({name: f"{name}_b" for name in value_cols})
    return left.join(right, [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def compare_in_tiles(
    sides: tuple[DataFrame, DataFrame],
    keys: Sequence[str],
    compare_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to each tile from :func:`assign_tiles` that has rows on both sides."""

    def compare_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if left.empty or right.empty else compare_fn(left, right)

    # Re-aliasing the columns lets Spark disambiguate two sides that share the same lineage.
    left, right = (
        side.toDF(*side.columns).groupBy(*keys, *TILE_COLUMNS) for side in sides
    )
    return left.cogroup(right).applyInPandas(compare_tile, schema)


def minute_bucket(timestamp: Column) -> Column:
    """Return a timestamp's minutes since the epoch, used to split a hot key's events by time."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def asof_join(
    events: DataFrame,
    ticks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Join each event to its key's latest tick at or before it, as the struct column ``tick``.

    Timestamp ties are broken by the greatest values of the remaining tick columns, in order. A tick
    older than ``max_age_seconds`` gives null. To avoid a range join, both sides are unioned and
    sorted by time within each minute, and a summary of at most one row per minute forward-fills
    the latest tick across minutes.
    """
    payload_cols = [name for name in ticks.columns if name not in (*keys, time_col)]
    combined = (
        ticks.select(*keys, time_col, F.struct(time_col, *payload_cols).alias("tick"))
        .unionByName(
            events.select(*keys, time_col, F.struct(*events.columns).alias("event")),
            allowMissingColumns=True,
        )
        .withColumn("minute", minute_bucket(F.col(time_col)))
    )
    bucket_keys = [*keys, "minute"]
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_ticks = (
        combined.groupBy(*bucket_keys)
        .agg(F.max("tick").alias("tick"))
        .select(*bucket_keys, F.max("tick").over(prior_window).alias("carried"))
    )
    matched = combined.withColumn(
        "tick", F.max("tick").over(Window.partitionBy(*bucket_keys).orderBy(time_col))
    ).where(F.col("event").isNotNull())
    tick = F.coalesce("tick", "carried")
    age_micros = F.unix_micros(F.col(time_col)) - F.unix_micros(tick[time_col])
    return lookup(matched, prior_ticks, bucket_keys).select(
        "event.*", F.when(age_micros <= max_age_seconds * 1_000_000, tick).alias("tick")
    )
