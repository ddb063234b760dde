"""A hash index implemented through the sort order of rows in Parquet files.

Each row stores a 32-bit hash of its index columns. Files hold disjoint, sorted hash ranges in small
pages. File and page statistics then let the reader skip to about one page per hash, so lookup cost
scales with the number of keys rather than the size of the table.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_HASH_COLUMN = "_slot"
ROWS_PER_PAGE = 256
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    # A dictionary must be read in full, and for key hashes it would be as large as the column.
    f"parquet.enable.dictionary#{KEY_HASH_COLUMN}": False,
}

# Maximum number of hashes inlined in a query plan. Larger lookups fall back to a full table scan.
MAX_KEY_HASHES = 50_000
# Spark pushes down individual IN values only up to this threshold, and a min/max range above it.
# An IN list becomes a predicate tree as deep as the list is long, so long lists are split up.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_HASHES_PER_IN_LIST = 200
_MIN_PAGE_BYTES = 8 * ROWS_PER_PAGE


def sort_by_key_hash(
    df: DataFrame, columns: Sequence[str], tiebreakers: Sequence[str] | None
) -> DataFrame:
    """Add the key hash column and sort by it within each partition.

    With ``tiebreakers``, also range-partition by hash, which requires a shuffle. Those columns
    spread the rows of a skewed hash across several partitions.
    """
    hashed_df = df.withColumn(KEY_HASH_COLUMN, _key_hash(columns))
    if tiebreakers is not None:
        hashed_df = hashed_df.repartitionByRange(KEY_HASH_COLUMN, *tiebreakers)
    return hashed_df.sortWithinPartitions(KEY_HASH_COLUMN)


def collect_probe_hashes(
    probes: DataFrame, columns: Sequence[str], table_bytes: int
) -> list[int] | None:
    """Return the sorted, distinct probe hashes, or None if too many for effective page skipping."""
    pushdown_threshold = int(probes.sparkSession.conf.get(_IN_FILTER_THRESHOLD_KEY))
    limit = min(max(table_bytes // _MIN_PAGE_BYTES, pushdown_threshold), MAX_KEY_HASHES)
    hash_df = (
        probes.select(_key_hash(columns).alias(KEY_HASH_COLUMN))
        .distinct()
        .limit(limit + 1)
    )
    key_hashes = hash_df.agg(F.collect_list(KEY_HASH_COLUMN)).first()[0]
    return sorted(key_hashes) if len(key_hashes) <= limit else None


def key_hash_filter(key_hashes: Sequence[int]) -> Column:
    """Build a predicate matching the sorted ``key_hashes`` that can be pushed down to Parquet."""
    predicates = [
        f"{KEY_HASH_COLUMN} >= {batch[0]}L AND {KEY_HASH_COLUMN} <= {batch[-1]}L "
        f"AND {KEY_HASH_COLUMN} IN ({', '.join(f'{key_hash}L' for key_hash in batch)})"
        for batch in batched(key_hashes, _HASHES_PER_IN_LIST)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def get_pushdown_session(
    spark: SparkSession, key_hashes: Sequence[int]
) -> SparkSession:
    """Return a session that pushes down every individual value in :func:`key_hash_filter`."""
    if len(key_hashes) <= int(spark.conf.get(_IN_FILTER_THRESHOLD_KEY)):
        return spark
    session = spark.newSession()
    session.conf.set(_IN_FILTER_THRESHOLD_KEY, _HASHES_PER_IN_LIST)
    return session


def _key_hash(columns: Sequence[str]) -> Column:
    # Cast keys to string so the hash does not depend on a probe's integer type. Cast the hash to
    # long to get a set lookup; for an int, Spark would generate a branch for every IN value.
    return F.hash(*[F.col(name).cast("string") for name in columns]).cast("long")
