"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from ingotrisk.jobs import landing
from ingotrisk.operators import coverage, outliers
from ingotrisk.operators.cleaning import prepare_quotes
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS
from ingotrisk.session import new_scratch_dir
from ingotrisk.sources import deliveries
from ingotrisk.sources.inputs import (
    read_holdings,
    read_level_holdings,
    read_price_records,
    read_prices,
    read_quotes,
    read_table,
    read_lookback_history,
    spread,
)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote z-scores per instrument and flag those beyond four standard deviations."""
    columns = ["quote_id", "instrument", "price_date", "quote_value"]
    return outliers.flag_outliers(read_quotes(spark, data_dir).select(*columns))


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of price outliers that each VaR run reports."""
    return outliers.count_outliers(read_quotes(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers for several thresholds, price columns and groupings to tune the check."""
    return outliers.count_outliers_by_settings(read_quotes(spark, data_dir))


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers iteratively so that extreme errors do not mask smaller ones."""
    return outliers.remove_outliers_iteratively(read_quotes(spark, data_dir))


def robust_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps using each instrument's median return and median absolute deviation."""
    return outliers.find_return_outliers(read_prices(spark, data_dir))


def position_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid positions and return all rejection reasons and warnings."""
    raw_positions = spread(read_table(spark, data_dir, "raw_positions"))
    target_dir = output_dir or new_scratch_dir(spark)
    return landing.validate_positions(
        raw_positions, read_quotes(spark, data_dir), target_dir
    )


def quote_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed quotes and return all rejection reasons and warnings."""
    raw_quotes = spread(read_table(spark, data_dir, "raw_prices"))
    return landing.validate_quotes(raw_quotes, output_dir or new_scratch_dir(spark))


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days historical VaR skips for each portfolio, with counts of unpriced holdings."""
    holdings = read_level_holdings(spark, data_dir)
    return coverage.find_missing_price_days(
        holdings, read_lookback_history(spark, data_dir), PORTFOLIO_KEYS
    )


def price_coverage_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose missing prices reduce a book's observation count, to prioritize fixes."""
    books = read_holdings(spark, data_dir, BOOK_KEYS)
    return coverage.find_coverage_blockers(
        books, read_lookback_history(spark, data_dir), BOOK_KEYS
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an instrument had no price while its exchange was trading."""
    return coverage.find_price_gaps(read_prices(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices unchanged for five or more consecutive price dates, as they understate risk."""
    return coverage.find_stale_runs(read_prices(spark, data_dir))


def reconcile_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between a new price extract and the landed history."""
    delivered_quotes = prepare_quotes(
        deliveries.accepted(read_price_records(spark, data_dir))
    )
    return coverage.reconcile_prices(delivered_quotes, read_quotes(spark, data_dir))
