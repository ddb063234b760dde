"""Co-bucketed tables that can be joined without a shuffle.

Plain bucketing puts all rows for a key in one bucket, and adaptive execution cannot split skewed
partitions without a shuffle. The bucket key therefore includes a salt. On write, a hot key's rows
are spread over as many salts as needed, and its lookup entries are replicated for each salt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.operators.relational import (
    SALT_COLUMN,
    replicate_per_salt,
    find_hot_keys,
    add_salt,
    salt_count,
)
from ingotrisk.sources.catalog import sql_string_literal


@dataclass(frozen=True)
class BucketLayout:
    """Salted bucket layout shared by a large fact table and its lookup tables.

    ``hot`` maps each salt count to the hashes of the hot keys that need it. There are fewer than
    ``4 * n_buckets`` hot keys. The key columns must have the same types in all tables.
    """

    keys: Sequence[str]
    n_buckets: int
    hot: Mapping[int, Sequence[int]]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], n_buckets: int) -> BucketLayout:
        """Build a layout that distributes ``df`` evenly across the buckets."""
        return cls(keys, n_buckets, find_hot_keys(df, F.xxhash64(*keys), n_buckets))

    @property
    def columns(self) -> list[str]:
        """The bucket columns. Grouping by them also avoids a shuffle."""
        return [*self.keys, SALT_COLUMN]

    def write_rows(self, df: DataFrame, path: str) -> None:
        """Salt the fact rows and write them to a new directory, without replication."""
        self._write(add_salt(df, self._n_salts()), path)

    def write_entries(self, lookup_df: DataFrame, path: str) -> None:
        """Replicate lookup entries for each salt of their key and write them to a new directory."""
        self._write(replicate_per_salt(lookup_df, self._n_salts()), path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` as a bucketed table with this layout, including the salt column."""
        schema = spark.read.parquet(f"{path}/schema").schema
        location = f"{path}/buckets"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.n_buckets} BUCKETS "
                f"LOCATION {sql_string_literal(location)}"
            )
            return spark.table(table_name)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Left-join ``lookup_df`` to bucketed rows on the layout's keys and ``extra_keys``.

        Null keys never match. ``df`` is not shuffled, and neither is a bucketed ``lookup_df``. An
        unbucketed one is replicated per salt and repartitioned to match the buckets.
        """
        if SALT_COLUMN not in lookup_df.columns:
            lookup_df = replicate_per_salt(lookup_df, self._n_salts()).repartition(
                self.n_buckets, *self.columns
            )
        aliases = {name: f"_entry_{name}" for name in [*self.columns, *extra_keys]}
        conditions = [F.col(name) == F.col(aliases[name]) for name in self.columns]
        # Use BETWEEN, since equality would add the column to the join key and shuffle both sides.
        conditions += [
            F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
            for name in extra_keys
        ]
        return df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
            *aliases.values()
        )

    def _n_salts(self) -> Column:
        return salt_count(self.hot, F.xxhash64(*self.keys))

    def _write(self, salted_df: DataFrame, path: str) -> None:
        writer = salted_df.repartition(self.n_buckets, *self.columns).write
        writer = writer.bucketBy(self.n_buckets, *self.columns).sortBy(*self.columns)
        with _temp_table_name(salted_df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{path}/buckets")
        # Empty buckets produce no files, so an empty table would otherwise lose its schema.
        salted_df.limit(0).write.parquet(f"{path}/schema")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. These are external, so the files are retained.
    """
    table_name = f"ingotrisk_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
