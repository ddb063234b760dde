"""Land source records as raw tables, and split landed rows into accepted and quarantined."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingotrisk.operators import validation
from ingotrisk.operators.cleaning import (
    POSITION_TYPES,
    QUOTE_TYPES,
    audit_row_counts,
    prepare_positions,
    prepare_quotes,
)
from ingotrisk.operators.relational import select_where
from ingotrisk.session import create_local_df, run_concurrently
from ingotrisk.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Load metric key: (metric name, column name). The column name is None for record-level metrics.
Measure = tuple[str, str | None]
REJECTED = ("rejected", None)
LANDED = ("landed", None)
USABLE = ("usable", None)


class _CleaningSpec(NamedTuple):
    prepare: Callable[[DataFrame], DataFrame]
    types: Mapping[str, str]
    is_usable: str


_CLEANING_SPECS = {
    "raw_positions": _CleaningSpec(prepare_positions, POSITION_TYPES, "usable"),
    "raw_prices": _CleaningSpec(prepare_quotes, QUOTE_TYPES, "valid"),
}


class RawTable:
    """Records from the latest load, written in one pass to accepted and rejected partitions."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str) -> None:
        self.name = name
        self.table = VersionedTable(spark, f"{base_dir}/{name}", partition_by="outcome")

    def land(self, records: DataFrame, *, profile: bool = False) -> dict[Measure, int]:
        """Overwrite the table with ``records`` and return the rejected and landed counts.

        With ``profile``, records are also cleaned in the same pass to count usable rows and each
        column's ``missing`` and ``unreadable`` values. The raw records are still written unchanged.

        Metrics are observed by the write tasks, so they need no extra job or scan. Each task
        reports once, even if it is retried.
        """
        if "rejected_record" not in records.columns:
            records = records.withColumn("rejected_record", F.lit(None).cast("string"))
        is_accepted = F.col("rejected_record").isNull()
        df = records.withColumn(
            "outcome", F.when(is_accepted, "accepted").otherwise("rejected")
        )
        conditions = {REJECTED: ~is_accepted, LANDED: is_accepted}
        if profile:
            prepare, column_types, usable_column = _CLEANING_SPECS[self.name]
            df = prepare(df.withColumn("_raw", F.struct("*")))
            conditions[USABLE] = is_accepted & F.col(usable_column)
            for name in column_types:
                is_missing = F.col("_raw")[name].isNull()
                conditions["missing", name] = is_accepted & is_missing
                conditions["unreadable", name] = (
                    is_accepted & ~is_missing & F.col(name).isNull()
                )
        counts = [F.count_if(cond) for cond in conditions.values()]
        observation = Observation()
        df = df.observe(
            observation, *[count.alias(f"n_{i}") for i, count in enumerate(counts)]
        )
        self.table.replace(df.select("_raw.*") if profile else df)
        metrics = observation.get
        return {measure: metrics[f"n_{i}"] for i, measure in enumerate(conditions)}

    def read(self) -> DataFrame:
        """Return the accepted records, i.e. those that match their file's header."""
        return (
            self.table.read()
            .filter("outcome = 'accepted'")
            .drop("outcome", "rejected_record")
        )

    def rejected(self) -> DataFrame:
        """Return the ``file_id`` and raw text of records that do not match their file's header."""
        records = self.table.read().filter("outcome = 'rejected'")
        return records.select("file_id", F.col("rejected_record").alias("record"))


class LandingZone:
    """The raw position and price tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.positions = RawTable(spark, base_dir, "raw_positions")
        self.prices = RawTable(spark, base_dir, "raw_prices")
        self.row_counts = VersionedTable(spark, f"{base_dir}/row_counts")
        self.load_profile = VersionedTable(spark, f"{base_dir}/load_profile")

    def land(
        self,
        position_records: DataFrame,
        price_records: DataFrame,
        *,
        profile: bool = False,
    ) -> dict[str, dict[Measure, int]]:
        """Overwrite both raw tables and return the :meth:`RawTable.land` metrics by table name."""
        metrics = run_concurrently(
            self.spark,
            lambda: self.positions.land(position_records, profile=profile),
            lambda: self.prices.land(price_records, profile=profile),
        )
        return dict(zip((self.positions.name, self.prices.name), metrics))

    def land_and_profile(
        self, position_records: DataFrame, price_records: DataFrame
    ) -> DataFrame:
        """Land with profiling, then write and return ``load_profile`` with one row per metric."""
        load_metrics = self.land(position_records, price_records, profile=True)
        rows = [
            (name, *measure, n)
            for name, metrics in load_metrics.items()
            for measure, n in metrics.items()
        ]
        schema = "table_name string, measure string, column_name string, n bigint"
        self.load_profile.replace(create_local_df(self.spark, schema, rows))
        return self.load_profile.read()

    def audit(self) -> DataFrame:
        """Count the rejected, landed, cleaned and usable rows in each stored raw table."""
        counts = audit_row_counts(self.positions.read(), self.prices.read())
        n_rejected_positions, n_rejected_prices = (
            _count(raw.rejected()) for raw in (self.positions, self.prices)
        )
        is_positions = F.col("table_name") == self.positions.name
        n_rejected = F.when(is_positions, n_rejected_positions).otherwise(
            n_rejected_prices
        )
        return counts.select(
            "table_name", n_rejected.alias("n_rejected"), *counts.columns[1:]
        )

    def report_row_counts(
        self,
        load_metrics: Mapping[str, Mapping[Measure, int]],
        n_cleaned: Mapping[str, int],
    ) -> None:
        """Write and log each table's precomputed rejected, landed and cleaned row counts."""
        rows = [
            (name, metrics[REJECTED], metrics[LANDED], n_cleaned[name])
            for name, metrics in load_metrics.items()
        ]
        schema = (
            "table_name string, n_rejected bigint, n_landed bigint, n_cleaned bigint"
        )
        self.row_counts.replace(create_local_df(self.spark, schema, rows))
        for row in rows:
            log.info("%s: %d records rejected, %d landed, %d cleaned", *row)


def observe_row_count(
    df: DataFrame, expected: int
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gives its row count after an action.

    Upstream of a shuffle, a retried stage is double-counted and an empty stage may not report. The
    function therefore falls back to a separate count job if the metric differs from ``expected``.
    """
    observation = Observation()

    def get_count() -> int:
        # Reading the observation raises if adaptive query execution has pruned its stage.
        with suppress(Py4JJavaError):
            if observation.get["n"] == expected:
                return expected
        return df.count()

    return df.observe(observation, F.count("*").alias("n")), get_count


def count_records_by_file(landed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count the landed and rejected records for each file that has at least one record."""
    is_accepted = F.col("fits")
    records = landed_df.select("file_id", F.lit(True)).union(
        rejected_df.select("file_id", F.lit(False))
    )
    counts = F.count_if(is_accepted).alias("n_landed"), F.count_if(~is_accepted).alias(
        "n_rejected"
    )
    return records.toDF("file_id", "fits").groupBy("file_id").agg(*counts)


def validate_positions(
    raw_df: DataFrame, quotes: DataFrame, output_dir: str
) -> DataFrame:
    """Write the accepted and quarantined positions, and return one row per validation issue."""
    accepted, quarantined = _write_accepted_and_rejected(
        validation.screen_positions(raw_df), f"{output_dir}/positions"
    )
    rejected = prepare_positions(quarantined)
    warnings = validation.find_position_warnings(
        accepted.unionByName(rejected.drop("reasons")), quotes
    )
    return _union_validation_issues(rejected, warnings).select(
        "position_id", "problem", "severity", "source_book"
    )


def validate_quotes(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the accepted and quarantined quotes, and return one row per validation issue."""
    accepted, quarantined = _write_accepted_and_rejected(
        validation.screen_quotes(raw_df), f"{output_dir}/quotes"
    )
    return _union_validation_issues(
        quarantined, validation.find_quote_warnings(accepted)
    )


def _count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _write_accepted_and_rejected(
    validated_df: DataFrame, path_prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows in cleaned form, and rejected rows in raw form with their reasons."""
    accepted_table = VersionedTable(
        validated_df.sparkSession, f"{path_prefix}_accepted"
    )
    quarantine_table = VersionedTable(
        validated_df.sparkSession, f"{path_prefix}_quarantine"
    )
    is_rejected = F.size("reasons") > 0
    cleaned_columns = validated_df.drop("raw", "reasons").columns
    run_concurrently(
        validated_df.sparkSession,
        lambda: quarantine_table.replace(
            select_where(validated_df, is_rejected, "raw.*", "reasons")
        ),
        lambda: accepted_table.replace(
            select_where(validated_df, ~is_rejected, *cleaned_columns)
        ),
    )
    return accepted_table.read(), quarantine_table.read()


def _union_validation_issues(rejected: DataFrame, warnings: DataFrame) -> DataFrame:
    errors = rejected.withColumn("problem", F.explode("reasons")).select(
        *warnings.columns
    )
    return errors.withColumn("severity", F.lit("reject")).unionByName(
        warnings.withColumn("severity", F.lit("warn"))
    )
