"""Helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from ingotrisk.operators.analysis import checked_var
from ingotrisk.operators.panel import (
    join_holding_prices,
    trim_to_portfolio_lookback,
    build_return_panel,
)
from ingotrisk.session import reusable, new_scratch_dir
from ingotrisk.settings import DAILY_LEVELS, VarSettings
from ingotrisk.sources.inputs import read_holdings, read_lots, read_prices, read_quotes
from ingotrisk.sources.quote_store import QuoteStore

DAILY_RUN_SETTINGS = VarSettings(levels=DAILY_LEVELS)
METAL = ("metal",)


def compute_landed_var(
    spark: SparkSession, data_dir: str, settings: VarSettings
) -> DataFrame:
    """The VaR of the landed tables by level. A warning gives the number of price outliers."""
    lots = read_lots(spark, data_dir, settings.levels)
    return checked_var(lots, read_quotes(spark, data_dir), settings).results


def load_firm_prices(holdings: DataFrame, data_dir: str) -> DataFrame:
    """Join the firm's holdings to all their prices, filtering out other quotes before a shuffle."""
    holdings = reusable(holdings)
    return join_holding_prices(
        holdings, read_prices(holdings.sparkSession, data_dir, holdings)
    )


def load_metal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the firm's holdings with their prices, limited to each metal's lookback window."""
    return trim_to_portfolio_lookback(
        load_firm_prices(read_holdings(spark, data_dir), data_dir), METAL
    )


def load_metal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the return panel of the firm's holdings, treating each metal as a portfolio."""
    holdings = reusable(read_holdings(spark, data_dir))
    return build_return_panel(holdings, read_prices(spark, data_dir, holdings), METAL)


def load_quote_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> QuoteStore:
    """Store the landed quotes by date. With an ``output_dir``, later runs reuse the cleaned data."""
    return QuoteStore(spark, output_dir or new_scratch_dir(spark)).sync(data_dir)
