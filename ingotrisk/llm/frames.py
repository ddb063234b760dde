"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingotrisk.llm.arrays import list_lengths, slice_by_size

# Amount of data a task processes per batch, in bytes of text or list elements.
TARGET_BATCH_SIZE = 4 * 2**20

_MAX_COPIES_PER_TASK = 4096


def bounded_sample(
    frame: DataFrame, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample the ``max_rows`` rows whose unique key hashes lowest, regardless of partitioning."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
    # Pre-filter so that only plausible candidates are shuffled to the task that applies the limit.
    fraction = (2 * max_rows + 100) / max(frame.count(), 1)
    return (
        frame.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(max_rows)
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(frame: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, for small but compute-heavy groups."""
    repartitioned_df = frame.repartition(get_shuffle_partitions(frame), *keys)
    # Alias columns to their own names so that Spark can disambiguate two uses of the same table.
    return repartitioned_df.toDF(*frame.columns).groupBy(*keys)


def repeat_rows(frame: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, then drop that column."""
    return replicate_rows(frame, times).drop(times)


def replicate_rows(frame: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in ``times``, replacing the count with a 0-based copy index.

    Rows with very large counts are expanded across multiple tasks.
    """
    n_copies = F.col(times)
    chunk_start = F.col("_made")
    chunks_df = (
        frame.filter(n_copies > _MAX_COPIES_PER_TASK)
        .withColumn(
            "_made",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_MAX_COPIES_PER_TASK))),
        )
        .repartition(get_shuffle_partitions(frame), n_copies, chunk_start)
        .union(
            frame.filter(n_copies.between(1, _MAX_COPIES_PER_TASK)).withColumn(
                "_made", F.lit(0)
            )
        )
    )
    copy_indices = F.sequence(
        chunk_start, F.least(n_copies, chunk_start + _MAX_COPIES_PER_TASK) - 1
    )
    return chunks_df.withColumn(times, F.explode(copy_indices)).drop("_made")


def cache_per_worker(
    spark: SparkSession, payload: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Return a getter for tasks that computes ``build(payload)`` once per Python worker.

    The payload is broadcast, so its size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["payload"])
        return cache["built"]

    return get_or_build


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to about :data:`TARGET_BATCH_SIZE` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        sizes = list_lengths(values) if is_list else pc.binary_length(values).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, TARGET_BATCH_SIZE)
        )


def map_documents(
    docs: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``func`` to ``column`` in batches, returning ``doc_id`` and the output fields."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(fields_ddl)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column):
            yield pa.record_batch([batch["doc_id"], *func(batch[column])], schema.names)

    return docs.select("doc_id", column).mapInArrow(map_batches, schema)
