"""Versioned tables stored as sequentially numbered folders.

Overwriting a folder in place is unsafe: an interrupted write loses the old rows without committing
the new ones, and a job cannot overwrite its own input. Each write therefore goes to a new folder,
which is committed once Spark writes its ``_SUCCESS`` marker. Nothing is ever modified, renamed or
deleted, so the file system need not support atomic renames. A table allows one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ingotrisk.operators.relational import (
    broadcast_lookup,
    fits_broadcast,
    lookup,
    measured_lookup,
)
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.session import rebind_to_session
from ingotrisk.sources.slots import (
    KEY_HASH_COLUMN,
    WRITE_OPTIONS,
    sort_by_key_hash,
    key_hash_filter,
    get_pushdown_session,
    collect_probe_hashes,
)

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
# A compacted folder supersedes all earlier deltas since the last full snapshot.
_COMPACTED_KINDS = {_APPEND: "appends", _UPSERT: "upserts"}


@dataclass
class VersionedTable:
    """A merge-on-read table under ``path``: the latest full snapshot plus subsequent deltas.

    Write cost scales with the changed rows, not the table size. Once ``max_changes`` deltas have
    accumulated they are compacted into one. The snapshot is rewritten only when the deltas have
    reached half its size.

    Rows are sorted within each file so that :meth:`matching` can skip most of the table, either by
    ``sort_by`` or by a hash of the ``index_by`` columns, which must be part of the key.
    Keys need not be unique; set ``has_hot_keys`` if they may be heavily skewed.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    _: KW_ONLY
    has_hot_keys: bool = False
    sort_by: str | None = None
    index_by: Sequence[str] = ()
    partition_by: str | None = None
    schema: StructType | None = None
    file_format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)
    max_changes: int = 16

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next(map(_parse_sequence_number, self._completed()), 0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current version. The result is unaffected by later writes."""
        return self._merge(self.current_folders())

    def matching(self, probes: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the current rows with ``probes`` using the join keys ``on``.

        The probes are sized first, so they should be materialized. Small probes are broadcast to
        avoid shuffling the table. If they include the ``index_by`` columns and are fewer than the
        table's pages, about one page is read per probe. If they include the ``sort_by`` column,
        only their range of it is read, so it must match whenever the join keys do.
        """
        probe_keys = probes.select(*on)
        if fits_broadcast(probe_keys):
            df = self._narrowed(probes, on, sifted=False)
            return broadcast_lookup(df, probe_keys.distinct(), on, "left_semi")
        return lookup(
            self.candidates(probes, on), probe_keys.distinct(), on, "left_semi"
        )

    def candidates(self, probes: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows of :meth:`matching`, plus all rows for a few false-positive join keys.

        Regardless of the number of probes, only rows that may have been updated are shuffled.
        """
        return self._narrowed(probes, on, sifted=True)

    def open_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key."""
        self._change(df, _UPSERT)

    def insert_new(self, df: DataFrame, predicate: Column | None = None) -> None:
        """Idempotently insert the rows of ``df`` whose keys are not yet in the table.

        If ``predicate`` is given, only existing rows that satisfy it are checked for matching keys.
        """
        if self.exists():
            existing = (
                self.matching(df, self.key)
                if predicate is None
                else self.read().filter(predicate)
            )
            df = lookup(
                df, existing.select(*self.key).distinct(), self.key, "left_anti"
            )
        self._change(df, _APPEND)

    def current_folders(self) -> list[str]:
        """Return the current version's folders, oldest first. Any others may be deleted."""
        folders, is_compacted = [], False
        for folder in self._completed():
            if _parse_change_kind(folder) == _FULL:
                return [folder, *folders]
            if not is_compacted:
                folders = [folder, *folders]
                is_compacted = _parse_change_kind(folder) in _COMPACTED_KINDS.values()
        return folders

    def _narrowed(
        self, probes: DataFrame, on: Sequence[str], *, sifted: bool
    ) -> DataFrame:
        folders, key_hashes = self.current_folders(), None
        if self.index_by and set(self.index_by) <= set(on):
            key_hashes = collect_probe_hashes(
                probes, self.index_by, sum(map(self._size, folders))
            )
        if sifted and key_hashes is None:
            df = BloomFilter.of(probes, on).sift(self._merge(folders, sifted=True))
        else:
            df = self._merge(folders, key_hashes)
        if self.sort_by in probes.columns:
            sort_col = F.col(self.sort_by)
            low, high = (
                probes.agg(agg_func(sort_col)).scalar() for agg_func in (F.min, F.max)
            )
            df = df.filter((sort_col >= low) & (sort_col <= high))
        return df

    def _change(self, df: DataFrame, kind: str) -> None:
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key to take changes")
        n_folders = len(self.current_folders())
        self._write(df, kind if n_folders else _FULL)
        if n_folders >= self.max_changes:
            base, *deltas = self.current_folders()
            if 2 * sum(map(self._size, deltas)) >= self._size(base):
                self.replace(self.read())
            else:
                compacted_kind = _COMPACTED_KINDS[
                    _UPSERT if _has_upserts(deltas) else _APPEND
                ]
                self._write(self._merge(deltas).hint("rebalance"), compacted_kind)

    def _write(self, df: DataFrame, kind: str) -> None:
        folder = f"{self.path}/{self.version() + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        output_df = df
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.index_by:
            # A single delta will soon be compacted, so it is not worth a shuffle.
            output_df = sort_by_key_hash(
                df, self.index_by, None if kind in _COMPACTED_KINDS else self.key
            )
            options |= WRITE_OPTIONS
        elif self.sort_by:
            output_df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        writer = output_df.write.options(**options)
        writer.save(
            folder, self.file_format, partitionBy=self.partition_by, **self.options
        )
        self.schema = output_df.schema

    def _merge(
        self,
        folders: Sequence[str],
        key_hashes: Sequence[int] | None = None,
        *,
        sifted: bool = False,
    ) -> DataFrame:
        """Merge folders, taking each key's rows from the latest folder that contains it.

        If ``sifted``, eagerly build a Bloom filter of changed keys so other rows bypass the join.
        """
        if not folders:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base, *deltas = self._load_slots(folders, key_hashes)
        if not _has_upserts(folders[1:]):
            return reduce(DataFrame.unionByName, deltas, base)
        if not self.key:
            raise ValueError(
                f"the table at {self.path} has changed rows; give its key to read it"
            )
        numbered_deltas = [
            delta.withColumn("_change", F.lit(i)) for i, delta in enumerate(deltas)
        ]
        changes = reduce(DataFrame.unionByName, numbered_deltas)
        latest_per_key = changes.groupBy(*self.key).agg(
            F.max("_change").alias("_change")
        )
        if len(deltas) > 1:
            changes = lookup(
                changes, latest_per_key, latest_per_key.columns, "left_semi"
            )
        join = measured_lookup if self.has_hot_keys else lookup
        current_df = changes.drop("_change")
        if sifted:
            base, unchanged_df = BloomFilter.of(latest_per_key, self.key).split(base)
            current_df = unchanged_df.unionByName(current_df)
        return join(base, latest_per_key, self.key, "left_anti").unionByName(current_df)

    def _load_slots(
        self, folders: Sequence[str], key_hashes: Sequence[int] | None
    ) -> list[DataFrame]:
        """Load one DataFrame per folder, filtered to ``key_hashes`` if given."""
        if key_hashes is None:
            return [
                self._load(self.spark, folder).drop(KEY_HASH_COLUMN)
                for folder in folders
            ]
        session = get_pushdown_session(self.spark, key_hashes)
        predicate = key_hash_filter(key_hashes)
        scans = (
            self._load(session, folder).filter(predicate).drop(KEY_HASH_COLUMN)
            for folder in folders
        )
        return [rebind_to_session(self.spark, scan) for scan in scans]

    def _load(self, session: SparkSession, folder: str) -> DataFrame:
        reader = session.read.format(self.file_format).options(**self.options)
        df = reader.load(folder, schema=self.schema)
        self.schema = self.schema or df.schema
        hash_type = (
            self.schema[KEY_HASH_COLUMN].dataType
            if KEY_HASH_COLUMN in self.schema.names
            else None
        )
        if (hash_type or self.index_by) and hash_type != LongType():
            raise ValueError(
                f"the table at {self.path} has an outdated index; build it anew"
            )
        return df.select(*[f"`{name}`" for name in self.schema.names])

    def _completed(self) -> Iterator[str]:
        """Yield committed folders, newest first, checking their ``_SUCCESS`` markers lazily."""
        fs, pattern = get_file_system(self.spark, f"{self.path}/[0-9]*-*-*")
        for status in reversed(fs.globStatus(pattern) or []):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                yield status.getPath().toString()

    def _size(self, folder: str) -> int:
        fs, path = get_file_system(self.spark, folder)
        return fs.getContentSummary(path).getLength()


def get_file_system(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _has_upserts(folders: Sequence[str]) -> bool:
    return any(
        _parse_change_kind(folder) in (_UPSERT, _COMPACTED_KINDS[_UPSERT])
        for folder in folders
    )


def _parse_sequence_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].split("-")[0])


def _parse_change_kind(folder: str) -> str:
    return folder.rpartition("/")[2].split("-")[1]
