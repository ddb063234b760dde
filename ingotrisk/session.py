"""Spark session setup, the shared checkpoint directory and DataFrame materialization helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings affect performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep partitions small: holdings are compact in a shuffle, but each joins to a year of prices.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # One batch of a feed job compiles more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpoints are written and read with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # These are batch jobs, so favor throughput over short GC pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("ingotrisk")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    Local sessions fall back to a temporary directory. On a cluster it must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ingotrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ingotrisk-{uuid.uuid4().hex}"


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark``. Its scans keep the original session's settings."""
    if frame.sparkSession is spark:
        return frame
    return spark.createDataFrame([], frame.schema).limit(0).union(frame)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its
    inputs. In a loop, the number of digits in that estimate grows exponentially until planning
    stalls, so iterative state must be materialized with this function.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_dir(frame.sparkSession)
    frame.write.parquet(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    actions = [lambda frame=frame: materialize(frame) for frame in frames]
    return run_concurrently(frames[0].sparkSession, *actions)


def reusable(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its plan no longer scans input files."""
    return materialize(frame) if frame.inputFiles() else frame


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that stragglers do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a block that runs several actions on it, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
