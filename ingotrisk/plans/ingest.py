"""Queries that read source files, load them into raw tables, and clean the raw data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, instrument_label
from ingotrisk.functions.parsing import DAY_FIRST_FORMAT
from ingotrisk.jobs.database import RiskDatabase
from ingotrisk.jobs.landing import LandingZone, count_records_by_file
from ingotrisk.operators import cleaning, prices
from ingotrisk.operators.cleaning import POSITION_TYPES, QUOTE_TYPES, TEXT
from ingotrisk.session import new_scratch_dir
from ingotrisk.sources import csv_files, deliveries
from ingotrisk.sources.deliveries import POSITION_HEADERS, PRICE_HEADERS
from ingotrisk.sources.inputs import (
    read_holdings,
    read_position_records,
    read_positions,
    read_price_records,
    read_quotes,
    read_table,
    spread,
)

log = logging.getLogger(__name__)


def ingest_position_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and return the position CSV records, aligned by header and tagged by source book."""
    landing = LandingZone(spark, output_dir or new_scratch_dir(spark))
    landing.positions.land(read_position_records(spark, data_dir))
    return landing.positions.read().select(
        "file_id", "source_book", *POSITION_HEADERS.values()
    )


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and return the price CSV records as raw strings."""
    landing = LandingZone(spark, output_dir or new_scratch_dir(spark))
    landing.prices.land(read_price_records(spark, data_dir))
    return landing.prices.read().select("file_id", *PRICE_HEADERS.values())


def reload_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite both raw tables from the source files and return row counts for each stage."""
    audit_df = _ingest_raw_tables(spark, data_dir, output_dir).audit()
    n_position_files, n_price_files = (
        read_table(spark, data_dir, name).agg(F.count("*")).scalar()
        for name in ("position_files", "price_files")
    )
    is_positions = F.col("table_name") == "raw_positions"
    n_files = F.when(is_positions, n_position_files).otherwise(n_price_files)
    return audit_df.select(
        "table_name", n_files.alias("n_files"), *audit_df.columns[1:]
    )


def land_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and publish both raw tables, and return landed and rejected record counts per file."""
    database = RiskDatabase(spark, output_dir or new_scratch_dir(spark))
    database.land(
        read_position_records(spark, data_dir), read_price_records(spark, data_dir)
    )
    return csv_files.union_books(
        count_records_by_file(
            database.table(name), database.table(f"{name}_rejected")
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("raw_positions", "raw_prices")
    )


def load_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land both raw tables, counting usable rows and null and unparseable values during the load."""
    return LandingZone(spark, output_dir or new_scratch_dir(spark)).land_and_profile(
        read_position_records(spark, data_dir), read_price_records(spark, data_dir)
    )


def scan_positions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted position CSV records as strings, without landing them."""
    records_df = deliveries.accepted(read_position_records(spark, data_dir))
    return records_df.select("file_id", *POSITION_HEADERS.values())


def scan_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted price CSV records as strings, without landing them."""
    records_df = deliveries.accepted(read_price_records(spark, data_dir))
    return records_df.select("file_id", *PRICE_HEADERS.values())


def tag_source_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted position records by source book and business line."""
    records_df = deliveries.accepted(read_position_records(spark, data_dir))
    cleaned_df = cleaning.clean_table(
        records_df, {"source_book": TEXT, "business_line": TEXT}
    )
    return cleaned_df.groupBy("source_book", "business_line").agg(
        F.count("*").alias("n_records")
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each position file's header fields to raw table columns, or null if unmapped."""
    files_df = read_table(spark, data_dir, "position_files")
    return deliveries.describe_headers(files_df, POSITION_HEADERS)


def union_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing raw positions with the incoming records by column name."""
    incoming_df = deliveries.accepted(read_position_records(spark, data_dir))
    combined_df = csv_files.union_books(
        [read_table(spark, data_dir, "raw_positions"), incoming_df]
    )
    return combined_df.select("position_id", *POSITION_TYPES, "file_id")


def scan_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan both raw tables in full and count the null and unparseable values per column."""
    types_by_table = {"raw_positions": POSITION_TYPES, "raw_prices": QUOTE_TYPES}
    return csv_files.union_books(
        cleaning.profile_columns(
            spread(read_table(spark, data_dir, name)), types
        ).select(F.lit(name).alias("table_name"), "*")
        for name, types in types_by_table.items()
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed, cleaned and usable row counts of both existing raw tables."""
    positions_df, quotes_df = (
        read_table(spark, data_dir, n) for n in ("raw_positions", "raw_prices")
    )
    return cleaning.audit_row_counts(spread(positions_df), spread(quotes_df))


def prepare_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all positions with typed columns, signed volume in tonnes and contract month."""
    return _add_row_counts(read_positions(spark, data_dir), "positions")


def prepare_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes with typed columns, price per tonne and instrument label."""
    return _add_row_counts(read_quotes(spark, data_dir), "quotes")


def prepare_risk_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw tables and summarize the positions and valid quotes per instrument."""
    holdings_df = read_holdings(spark, data_dir)
    valid_quotes_df = prices.select_valid_quotes(read_quotes(spark, data_dir))
    return (
        holdings_df.unionByName(valid_quotes_df, allowMissingColumns=True)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            F.coalesce(F.sum("n_positions"), F.lit(0)).alias("n_positions"),
            F.sum("net_volume").alias("net_volume"),
            F.count("price_date").alias("n_quotes"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the position update feed to the position schema, leaving message columns unchanged."""
    return cleaning.clean_table(
        read_table(spark, data_dir, "position_updates"), POSITION_TYPES
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions' text columns, trimmed and with blank values replaced by null."""
    text_columns = [
        name for name, column_type in POSITION_TYPES.items() if column_type == TEXT
    ]
    return read_positions(spark, data_dir).select("position_id", *text_columns)


def clean_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's volume as a number, or null if it cannot be parsed."""
    return read_positions(spark, data_dir).select("position_id", "volume")


def clean_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's price date and maturity, both as dates and as day-first strings."""
    date_columns = ["price_date", "maturity"]
    formatted = [
        F.date_format(name, DAY_FIRST_FORMAT).alias(f"{name}_text")
        for name in date_columns
    ]
    return read_quotes(spark, data_dir).select("quote_id", *date_columns, *formatted)


def volume_to_tonnes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's volume in its original unit and in metric tonnes."""
    return read_positions(spark, data_dir).select(
        "position_id", "volume", "unit", "mt_volume"
    )


def signed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's side and its volume in tonnes, negated unless the side is long."""
    return read_positions(spark, data_dir).select(
        "position_id", "long_short", "net_volume"
    )


def quote_per_tonne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's price in its original unit and per metric tonne."""
    return read_quotes(spark, data_dir).select(
        "quote_id", "quote_value", "unit", "mt_quote"
    )


def maturity_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's maturity date and contract month."""
    return read_positions(spark, data_dir).select(
        "position_id", "maturity", "maturity_month"
    )


def instrument_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's instrument label, or null if any instrument key is missing."""
    label = instrument_label().alias("instrument")
    return read_positions(spark, data_dir).select("position_id", label)


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes used by risk jobs: those with a non-null instrument, date and value."""
    return prices.select_valid_quotes(
        read_quotes(spark, data_dir), "quote_id", "mt_quote"
    )


def export_prices_day_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned quotes as CSV with day-first dates, and read the export back."""
    path = f"{output_dir or new_scratch_dir(spark)}/quotes_day_first"
    return csv_files.export_quotes(read_quotes(spark, data_dir), path)


def _ingest_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LandingZone:
    landing = LandingZone(spark, output_dir or new_scratch_dir(spark))
    landing.land(
        read_position_records(spark, data_dir), read_price_records(spark, data_dir)
    )
    return landing


def _add_row_counts(cleaned_df: DataFrame, dataset_name: str) -> DataFrame:
    log.info("%d %s after cleaning", cleaned_df.count(), dataset_name)
    return cleaned_df
