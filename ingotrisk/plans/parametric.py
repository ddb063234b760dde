"""Queries for variance-covariance VaR and its underlying per-metal panels and matrices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.operators import analysis, marking, panel, parametric
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS
from ingotrisk.operators.prices import PRICE_KEY
from ingotrisk.plans.common import (
    METAL,
    load_firm_prices,
    compute_landed_var,
    load_metal_panel,
    load_metal_prices,
    load_quote_store,
)
from ingotrisk.session import materialize, run_concurrently
from ingotrisk.settings import (
    CONFIDENCE,
    DAILY_LEVELS,
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    PARAMETRIC,
    SUMMARY_LEVELS,
    TOTAL,
    VarSettings,
)
from ingotrisk.sources.closes import PriceCloses
from ingotrisk.sources.inputs import (
    read_holdings,
    read_level_holdings,
    read_quotes,
    load_holdings_with_history,
)


def parametric_var_by_level(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = DAILY_LEVELS,
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute variance-covariance VaR for the firm, each business line and each metal."""
    settings = VarSettings(
        method=PARAMETRIC,
        levels=levels,
        confidence=confidence,
        lookback_days=lookback_days,
        horizon_days=horizon_days,
    )
    return compute_landed_var(spark, data_dir, settings)


def parametric_var_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 6, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute parametric VaR by level as of a past date, reading only the lookback partitions."""
    holdings_df, closes = run_concurrently(
        spark,
        lambda: materialize(read_level_holdings(spark, data_dir)),
        lambda: PriceCloses(load_quote_store(spark, data_dir, output_dir)).sync(),
    )
    history = closes.held_history(holdings_df, PORTFOLIO_KEYS, LOOKBACK_DAYS, as_of)
    return analysis.portfolio_var(
        holdings_df, history, PORTFOLIO_KEYS, VarSettings(method=PARAMETRIC)
    )


def parametric_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day variance-covariance VaR for all positions as a single portfolio."""
    return parametric.parametric_var(_volatility_by_level(spark, data_dir, [TOTAL]), [])


def portfolio_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's gross and net market value and daily volatility of weighted returns."""
    return _volatility_by_book(spark, data_dir).select(
        *BOOK_KEYS, "portfolio_value", "net_value", "volatility", "n_obs", "status"
    )


def var_confidence_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parametric VaR at 95% and 99% confidence over one, five and ten days."""
    return parametric.build_confidence_ladder(
        _volatility_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def var_horizon_scaling(
    spark: SparkSession, data_dir: str, horizon_days: int = 10
) -> DataFrame:
    """Scale each book's parametric VaR to a longer horizon using the square-root-of-time rule."""
    volatility_df = _volatility_by_book(spark, data_dir)
    return parametric.parametric_var(
        volatility_df, BOOK_KEYS, horizon_days=horizon_days
    )


def component_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the firm's and each business line's parametric VaR to instruments."""
    holdings_df = read_level_holdings(spark, data_dir, SUMMARY_LEVELS)
    returns_df = parametric.with_holding_returns(
        *load_holdings_with_history(holdings_df, data_dir), PORTFOLIO_KEYS
    )
    return parametric.component_var(returns_df, PORTFOLIO_KEYS)


def held_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices of the instruments that the firm holds."""
    return panel.explode_prices(
        load_firm_prices(read_holdings(spark, data_dir), data_dir), METAL
    )


def lookback_per_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held instruments' prices in the lookback ending at each metal's latest price date."""
    return panel.explode_prices(load_metal_prices(spark, data_dir), METAL)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill held instruments' prices across all of their metal's lookback dates."""
    return _forward_filled_prices(spark, data_dir).select(*PRICE_KEY, "price", "filled")


def common_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled prices from the first date all of a metal's holdings have a price."""
    return panel.trim_to_common_history(_forward_filled_prices(spark, data_dir)).select(
        *PRICE_KEY, "price"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null simple daily returns from each metal's panel."""
    returns_df = load_metal_panel(spark, data_dir).select(*PRICE_KEY, "daily_return")
    return returns_df.filter(F.col("daily_return").isNotNull())


def filled_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled prices and returns used for each metal's covariance matrix."""
    return load_metal_panel(spark, data_dir).select(
        *PRICE_KEY, "price", "filled", "daily_return"
    )


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return covariance matrix of each metal's held instruments, one row per cell."""
    return panel.compute_return_covariance(load_metal_prices(spark, data_dir), METAL)


def align_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each metal portfolio's weights with the instruments in its covariance matrix."""
    holdings_df = materialize(read_holdings(spark, data_dir))
    exposures_df = marking.with_exposures(holdings_df, read_quotes(spark, data_dir))
    lookback_df = panel.trim_to_portfolio_lookback(
        load_firm_prices(holdings_df, data_dir), METAL
    )
    return marking.align_weights(
        marking.compute_asset_weights(exposures_df, METAL), lookback_df, METAL
    )


def hedge_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held contract's hedge ratio against its metal's benchmark, in tonnes per tonne."""
    return panel.compute_hedge_ratios(load_metal_panel(spark, data_dir), METAL)


def _forward_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.forward_fill(load_metal_prices(spark, data_dir), METAL)


def _volatility_by_level(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = DAILY_LEVELS
) -> DataFrame:
    holdings_df = read_level_holdings(spark, data_dir, levels)
    returns_df = parametric.with_holding_returns(
        *load_holdings_with_history(holdings_df, data_dir), PORTFOLIO_KEYS
    )
    return parametric.portfolio_volatility(returns_df, PORTFOLIO_KEYS)


def _volatility_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings_df = read_holdings(spark, data_dir, BOOK_KEYS)
    returns_df = parametric.with_holding_returns(
        *load_holdings_with_history(holdings_df, data_dir), BOOK_KEYS
    )
    return parametric.portfolio_volatility(returns_df, BOOK_KEYS)
