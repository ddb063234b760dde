"""Helpers for reading Spark SQL metrics from a DataFrame's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_unoptimised_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcasts and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def largest_task_share(df: DataFrame) -> float:
    counts = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def get_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Return ``metric`` for each plan node whose name starts with ``operator``.

    ``df`` must come from an unoptimised session and must already have been collected.
    """
    matching_nodes = (
        node for node in _iter_operators(df) if node.nodeName().startswith(operator)
    )
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def get_output_row_counts(df: DataFrame, operator: str) -> list[int]:
    return get_operator_metrics(df, operator, "numOutputRows")


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    return get_operator_metrics(df, "Exchange", "shuffleRecordsWritten")


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    exchanges = (node for node in _iter_operators(df) if node.nodeName() == "Exchange")
    return [set(node.schema().fieldNames()) for node in exchanges]


def count_wide_shuffled_rows(df: DataFrame) -> int:
    """Count rows in shuffles whose schema holds a numeric series, as an array or partial sums."""
    total = 0
    for node in _iter_operators(df):
        if node.nodeName() == "Exchange":
            schema_string = node.schema().catalogString()
            if "array<double>" in schema_string or schema_string.count("double") > 16:
                total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def _iter_operators(df: DataFrame) -> Iterator:
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        yield node
