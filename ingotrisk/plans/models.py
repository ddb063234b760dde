"""Queries for model fitting and trade optimization."""

from pyspark.sql import DataFrame, SparkSession

from ingotrisk.models import (
    factors,
    garch,
    hedging,
    imputation,
    parity,
    peer_groups,
    quote_quality,
    similarity,
    simulation,
    unwind,
)
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS
from ingotrisk.operators.liquidity import compute_market_depth
from ingotrisk.plans.common import METAL, load_metal_prices
from ingotrisk.settings import SUMMARY_LEVELS
from ingotrisk.sources.inputs import (
    read_calendar,
    read_history,
    read_holdings,
    read_level_holdings,
    read_prices,
    read_quotes,
    read_table,
    read_lookback_history,
)


def proxy_instrument_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's three closest proxies in other metals by return similarity."""
    return similarity.find_proxies(
        similarity.build_return_vectors(read_lookback_history(spark, data_dir))
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated metals into connected components to reveal concentration risk."""
    return similarity.find_correlation_clusters(
        similarity.build_metal_vectors(read_lookback_history(spark, data_dir))
    )


def greedy_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five holdings per book to close for the largest historical VaR cut."""
    holdings_df = read_holdings(spark, data_dir, BOOK_KEYS)
    return unwind.greedy_unwind(
        holdings_df, read_lookback_history(spark, data_dir), BOOK_KEYS
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that equalize the risk contributions of each book's metals."""
    holdings_df = read_holdings(spark, data_dir, BOOK_KEYS)
    return parity.risk_parity(
        holdings_df, read_lookback_history(spark, data_dir), BOOK_KEYS
    )


def minimum_risk_hedge(
    spark: SparkSession, data_dir: str, rules: hedging.HedgeRules = hedging.HedgeRules()
) -> DataFrame:
    """Find hedges in liquid contracts that reduce each business line's VaR until convergence."""
    keys = ["business_line"]
    depth_df = compute_market_depth(read_table(spark, data_dir, "market_activity"))
    holdings_df = read_holdings(spark, data_dir, keys)
    return hedging.compute_minimum_risk_hedge(
        holdings_df, read_lookback_history(spark, data_dir), depth_df, keys, rules
    )


def curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three curve factors (e.g. level and slope) of each metal's held contracts."""
    return factors.curve_factors(load_metal_prices(spark, data_dir), METAL)


def market_factor_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each book's parametric VaR into five-factor systematic risk and residual risk."""
    holdings_df = read_holdings(spark, data_dir, BOOK_KEYS)
    return factors.factor_var(holdings_df, read_history(spark, data_dir), BOOK_KEYS)


def monte_carlo_var(
    spark: SparkSession,
    data_dir: str,
    settings: simulation.SimulationConfig = simulation.SimulationConfig(),
) -> DataFrame:
    """Compute ten-day Monte Carlo VaR for the firm, each business line and each book."""
    holdings_df = read_level_holdings(spark, data_dir, [*SUMMARY_LEVELS, *BOOK_KEYS])
    return simulation.compute_monte_carlo_var(
        holdings_df, read_history(spark, data_dir), PORTFOLIO_KEYS, settings
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model and forecast next-day volatility for each instrument."""
    return garch.fit_garch(read_prices(spark, data_dir))


def bad_quote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent quote is mistyped, training on analyst reviews."""
    quotes_df = read_quotes(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "quote_reviews")
    return quote_quality.score_recent_quotes(
        quotes_df, reviews_df, read_calendar(spark, data_dir)
    )


def book_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the books into four peer groups by trading style."""
    styles_df = peer_groups.compute_trading_styles(
        read_holdings(spark, data_dir, BOOK_KEYS), BOOK_KEYS
    )
    return peer_groups.assign_peer_groups(styles_df)


def missing_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute held contracts' recent prices from related contracts, alongside the actual prices."""
    return imputation.impute_prices(
        read_holdings(spark, data_dir), read_history(spark, data_dir)
    )
