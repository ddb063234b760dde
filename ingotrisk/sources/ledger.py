"""Keep a derived table in sync with its source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingotrisk.session import create_local_df
from ingotrisk.sources.inputs import read_table, table_path
from ingotrisk.sources.tables import VersionedTable

UpdateCallback = Callable[[DataFrame], None]

_ENTRY_SCHEMA = "checksum bigint, newest bigint, taken bigint"


class IngestionLedger:
    """Track an input table's file listing checksum and latest modification time.

    The ``taken`` column is the high-water mark of fully ingested files. Only paths, sizes and
    modification times are compared, so no source file is opened when nothing has changed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = VersionedTable(
            spark, path, schema=StructType.fromDDL(_ENTRY_SCHEMA)
        )

    def catch_up(
        self,
        data_dir: str,
        name: str,
        on_reload: UpdateCallback,
        on_append: UpdateCallback | None = None,
    ) -> bool:
        """Ingest changes to an input table and return whether there were any.

        If files were only added, ``on_append`` receives their rows, if given. Otherwise
        ``on_reload`` receives all rows. An interrupted run is replayed to the same callback, so
        ``on_append`` must be idempotent.
        """
        checksum, prev_mtime, watermark = (
            self.table.read().first() if self.table.exists() else [None] * 3
        )
        mtime = F.unix_micros("modificationTime")
        file_hash = F.xxhash64("path", "length", "time")
        location = table_path(data_dir, name)
        listing = self.spark.read.load(location, "binaryFile", recursiveFileLookup=True)
        known_files_checksum, current_checksum, latest_mtime = (
            listing.select("path", "length", mtime.alias("time"))
            .agg(
                F.bit_xor(F.when(F.col("time") <= prev_mtime, file_hash)),
                F.bit_xor(file_hash),
                F.zeroifnull(F.max("time")),
            )
            .first()
        )
        is_append_only = (
            None not in (checksum, watermark) and known_files_checksum == checksum
        )
        if is_append_only and current_checksum == checksum and watermark == prev_mtime:
            return False

        is_incremental = is_append_only and on_append is not None
        if checksum is not None:
            self._note(
                current_checksum, latest_mtime, watermark if is_incremental else None
            )
        # Files that arrived after the listing are deferred to the next call.
        modified_at = F.col("_metadata.file_modification_time")
        raw_df = read_table(self.spark, data_dir, name)
        snapshot_df = raw_df.filter(
            modified_at <= F.timestamp_micros(F.lit(latest_mtime))
        )
        if is_incremental:
            on_append(
                snapshot_df.filter(modified_at > F.timestamp_micros(F.lit(watermark)))
            )
        else:
            on_reload(snapshot_df)
        self._note(current_checksum, latest_mtime, latest_mtime)
        return True

    def _note(
        self, checksum: int | None, latest_mtime: int, watermark: int | None
    ) -> None:
        self.table.replace(
            create_local_df(
                self.spark, _ENTRY_SCHEMA, [(checksum, latest_mtime, watermark)]
            )
        )
