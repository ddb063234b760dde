"""Queries that run a streaming job over all available input and return its published output.

When rerun with the same ``output_dir``, each job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.plans.common import DAILY_RUN_SETTINGS
from ingotrisk.session import new_scratch_dir
from ingotrisk.sources.inputs import (
    read_calendar,
    read_feed,
    read_holdings,
    read_lots,
    read_prices,
    read_quotes,
    read_table,
    spread,
)
from ingotrisk.streaming.books import (
    BookHoldings,
    LiveVar,
    PricingReadiness,
    TradeMarks,
)
from ingotrisk.streaming.prices import (
    LatestQuotes,
    OutlierAlerts,
    PriceBars,
    PriceFiles,
)


def stream_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily prices incrementally as price files arrive."""
    job = PriceFiles(spark, output_dir or new_scratch_dir(spark))
    return job.catch_up(read_feed(spark, data_dir, "price_files"))


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest price for each instrument from the quote feed."""
    job = LatestQuotes(spark, output_dir or new_scratch_dir(spark))
    return job.catch_up(read_feed(spark, data_dir, "price_updates"))


def stream_price_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate quotes into hourly OHLC bars, excluding messages more than two hours late."""
    job = PriceBars(spark, output_dir or new_scratch_dir(spark))
    return job.catch_up(read_feed(spark, data_dir, "price_updates"))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on incoming quotes more than four standard deviations from their historical mean."""
    job = OutlierAlerts(
        spark, output_dir or new_scratch_dir(spark), read_quotes(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, data_dir, "price_updates"))


def stream_book_holdings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each book's holdings as positions are opened, amended and cancelled."""
    snapshot = spread(read_table(spark, data_dir, "raw_positions"))
    job = BookHoldings(spark, output_dir or new_scratch_dir(spark), snapshot)
    return job.catch_up(read_feed(spark, data_dir, "position_updates"))


def stream_pricing_complete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each book becomes fully priced for a new date, so that its VaR can be run."""
    book_holdings = read_holdings(spark, data_dir, BOOK_KEYS)
    calendar = read_calendar(spark, data_dir)
    job = PricingReadiness(
        spark, output_dir or new_scratch_dir(spark), book_holdings, calendar
    )
    return job.catch_up(read_feed(spark, data_dir, "price_updates"))


def stream_trade_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each new trade to market using the latest quote sent within the preceding four hours."""
    job = TradeMarks(spark, output_dir or new_scratch_dir(spark))
    feeds = (
        read_feed(spark, data_dir, name)
        for name in ("position_updates", "price_updates")
    )
    return job.catch_up(job.interleave(*feeds))


def stream_var_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and publish the daily historical VaR as prices and corrections arrive."""
    lots = read_lots(spark, data_dir, DAILY_RUN_SETTINGS.levels)
    prices = read_prices(spark, data_dir)
    job = LiveVar(
        spark, output_dir or new_scratch_dir(spark), lots, prices, DAILY_RUN_SETTINGS
    )
    return job.catch_up(read_feed(spark, data_dir, "price_updates"))
