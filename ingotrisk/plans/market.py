"""Market data queries that depend only on prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.jobs.matrix import BLOCK_WIDTH, MatrixExport
from ingotrisk.operators import coverage, curves, panel, screening
from ingotrisk.operators.prices import get_latest_prices
from ingotrisk.plans.common import load_quote_store
from ingotrisk.session import new_scratch_dir
from ingotrisk.settings import LOOKBACK_DAYS
from ingotrisk.sources.closes import PriceCloses
from ingotrisk.sources.inputs import (
    LandedQuotes,
    read_calendar,
    read_prices,
    read_quotes,
    read_lookback_history,
)
from ingotrisk.sources.tables import VersionedTable

_QUOTE = ("quote_id", "instrument", "price_date", "mt_quote")


def daily_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mean per-tonne price for each instrument and date."""
    path = f"{output_dir or new_scratch_dir(spark)}/daily_price_summary"
    table = VersionedTable(spark, path, sort_by="price_date")
    table.replace(read_prices(spark, data_dir))
    return table.read()


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest price and its age relative to the latest quote date overall."""
    age_days = F.datediff(read_calendar(spark, data_dir).end, "quoted_on")
    return get_latest_prices(read_quotes(spark, data_dir)).withColumn(
        "age_days", age_days
    )


def latest_quotes_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 6, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each instrument's latest price as of a date, using stored closes and one partition."""
    store = load_quote_store(spark, data_dir, output_dir)
    age_days = F.datediff(store.calendar(as_of).end, "quoted_on")
    return PriceCloses(store).sync().latest(as_of).withColumn("age_days", age_days)


def quotes_on_date(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the quotes for one date (the latest by default), reading only its partition."""
    return load_quote_store(spark, data_dir, output_dir).on(day).select(*_QUOTE)


def lookback_global(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the quotes in the lookback ending at the latest quote date, with partition pruning."""
    return (
        load_quote_store(spark, data_dir, output_dir)
        .lookback(lookback_days)
        .select(*_QUOTE)
    )


def history_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and coverage of every historical quote date, to help spot outlier dates."""
    return coverage.compute_calendar_coverage(read_quotes(spark, data_dir))


def pricing_calendar(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the quotes, instruments and exchanges for each quote date in the lookback window."""
    landed_quotes = LandedQuotes.read(spark, data_dir)
    return coverage.compute_calendar_coverage(
        landed_quotes.on(landed_quotes.calendar.lookback(lookback_days))
    )


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metal's lookback prices as a date-by-instrument matrix, one row per date."""
    return panel.price_matrix(read_lookback_history(spark, data_dir))


def price_matrix_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Export the lookback prices pivoted to one column per instrument, in fixed-width blocks."""
    export = MatrixExport(spark, output_dir or new_scratch_dir(spark))
    return export.write(read_lookback_history(spark, data_dir), width)


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread and implied carry between adjacent contract months."""
    return curves.compute_calendar_spreads(read_prices(spark, data_dir))


def cross_exchange_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-exchange basis over the lookback, the residual risk of arbitrage trades."""
    return curves.compute_cross_exchange_basis(read_lookback_history(spark, data_dir))


def front_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous, roll-adjusted price index for each metal and exchange."""
    return curves.build_front_month_series(read_prices(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's rolling volatility over windows of 20 and 60 daily returns."""
    return curves.compute_rolling_volatility(read_prices(spark, data_dir))


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles of returns per exchange and quarter, for sizing stress shocks."""
    return screening.estimate_return_quantiles(read_prices(spark, data_dir))
