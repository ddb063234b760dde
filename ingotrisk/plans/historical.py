"""Historical simulation queries, which revalue current holdings at past prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators import attribution, backtest, historical, outliers, valuation
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS
from ingotrisk.operators.long_history import revalue_full_history
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.plans.common import compute_landed_var, load_quote_store
from ingotrisk.session import materialize, run_concurrently, materialize_as_parquet
from ingotrisk.settings import (
    CONFIDENCE,
    DAILY_LEVELS,
    LOOKBACK_DAYS,
    SUMMARY_LEVELS,
    TOTAL,
    VarSettings,
)
from ingotrisk.sources.inputs import (
    LandedQuotes,
    read_history,
    read_holdings,
    read_level_holdings,
    read_quotes,
    read_table,
    read_lookback_history,
)


def historical_var_by_level(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = DAILY_LEVELS,
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute one-day historical VaR for the firm, each business line and each metal."""
    settings = VarSettings(
        levels=levels, confidence=confidence, lookback_days=lookback_days
    )
    return compute_landed_var(spark, data_dir, settings)


def var_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 6, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute historical VaR by level as of a past date, reading only the lookback partitions."""
    holdings, quote_store = run_concurrently(
        spark,
        lambda: materialize(read_level_holdings(spark, data_dir)),
        lambda: load_quote_store(spark, data_dir, output_dir),
    )
    history = quote_store.window(
        LOOKBACK_DAYS, as_of, BloomFilter.of(holdings, INSTRUMENT_KEYS)
    )
    return historical.historical_var(
        valuation.revalue(holdings, history, PORTFOLIO_KEYS), PORTFOLIO_KEYS
    )


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day historical VaR for all positions as a single portfolio."""
    return historical.historical_var(_revalue_by_level(spark, data_dir, [TOTAL]), [])


def historical_var_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical VaR from percentage returns, scaled to each portfolio's latest value."""
    return historical.compute_relative_var(
        _revalue_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def approx_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical VaR for each (book, strategy) pair, for screening.

    The result is exact, because a year of P&L takes less space than a quantile sketch would.
    """
    keys = [*BOOK_KEYS, "strategy"]
    results = historical.historical_var(_revalue_by_key(spark, data_dir, keys), keys)
    return results.select(*keys, "n_obs", "var")


def revalue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue the firm's holdings on every lookback date, with nulls where a price is missing."""
    holding_values = valuation.compute_holding_values(
        read_holdings(spark, data_dir), read_lookback_history(spark, data_dir)
    )
    return holding_values.select(
        *INSTRUMENT_KEYS,
        "price_date",
        "net_volume",
        "n_positions",
        "price",
        "holding_value"
    )


def portfolio_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's value and P&L on every lookback date on which it is fully priced."""
    return valuation.explode_valuations(
        _revalue_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's value on every fully priced date, with a zero-based sequence number."""
    return valuation.explode_valuations(
        _revalue_by_key(spark, data_dir, BOOK_KEYS), BOOK_KEYS
    ).drop("pnl")


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's P&L between consecutive fully priced dates."""
    daily_values = valuation.explode_valuations(
        _revalue_by_key(spark, data_dir, BOOK_KEYS), BOOK_KEYS
    )
    return daily_values.filter(F.col("seq") > 0).select(*BOOK_KEYS, "price_date", "pnl")


def latest_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's absolute value on its latest fully priced date."""
    return valuation.get_latest_values(
        _revalue_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def pnl_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's historical VaR at 90%, 95% and 99% confidence."""
    confidence_pct = F.explode(F.lit([90, 95, 99]))
    valuations = _revalue_by_level(spark, data_dir).withColumn(
        "confidence_pct", confidence_pct
    )
    keys = [*PORTFOLIO_KEYS, "confidence_pct"]
    return historical.historical_var(valuations, keys, F.col("confidence_pct") / 100)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily returns, with the correct sign for net short books."""
    book_returns = valuation.with_returns(_revalue_by_key(spark, data_dir, BOOK_KEYS))
    return book_returns.select(*BOOK_KEYS, F.inline_outer("returns")).dropna(
        subset="price_date"
    )


def expected_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loss on the worst 2.5% of days, for the daily levels and for every book."""
    valuations = _revalue_by_level(spark, data_dir, [*DAILY_LEVELS, *BOOK_KEYS])
    return historical.expected_shortfall(valuations, PORTFOLIO_KEYS)


def multi_day_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten-day VaR from observed ten-day P&L with the square-root-of-time estimate."""
    return historical.compute_multi_day_var(
        _revalue_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def volatility_scaled_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's VaR after rescaling its historical P&L to current volatility."""
    return historical.compute_volatility_scaled_var(
        _revalue_by_key(spark, data_dir, BOOK_KEYS), BOOK_KEYS
    )


def stressed_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each portfolio's highest VaR over any half-year window in the full history."""
    return historical.stressed_var(_revalue_all_dates(spark, data_dir), PORTFOLIO_KEYS)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each portfolio's daily P&L against the previous day's VaR."""
    return backtest.run_backtest(_revalue_all_dates(spark, data_dir), PORTFOLIO_KEYS)


def var_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each book's VaR by its backtest breach rate."""
    book_holdings = read_holdings(spark, data_dir, BOOK_KEYS)
    history = read_history(spark, data_dir)
    backtest_results = backtest.run_backtest(
        revalue_full_history(book_holdings, history, BOOK_KEYS), BOOK_KEYS
    )
    return backtest.grade_backtest(backtest_results, BOOK_KEYS)


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's historical VaR with its currently effective limit."""
    book_holdings = read_holdings(spark, data_dir, BOOK_KEYS)
    history = read_lookback_history(spark, data_dir)
    results = historical.historical_var(
        valuation.revalue(book_holdings, history, BOOK_KEYS), BOOK_KEYS
    )
    limits = read_table(spark, data_dir, "book_limits")
    return backtest.compute_limit_utilisation(results, limits, history.calendar.end)


def var_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's historical VaR with and without the quotes flagged as outliers."""
    landed_quotes = LandedQuotes.read(spark, data_dir)
    calendar = landed_quotes.calendar.lookback(LOOKBACK_DAYS)
    moments = outliers.compute_group_moments(read_quotes(spark, data_dir))
    book_holdings, prices = run_concurrently(
        spark,
        lambda: materialize(read_holdings(spark, data_dir, BOOK_KEYS)),
        lambda: materialize_as_parquet(
            outliers.compute_screened_prices(landed_quotes.on(calendar), moments)
        ),
    )

    def make_price_history(price_col: str) -> PriceHistory:
        non_null_prices = prices.withColumn("price", F.col(price_col)).filter(
            F.col("price").isNotNull()
        )
        return PriceHistory(non_null_prices, calendar)

    prefixes = {"price": "", "screened_price": "screened_"}
    valuations = valuation.revalue_per_history(
        book_holdings,
        {price_col: make_price_history(price_col) for price_col in prefixes},
        BOOK_KEYS,
    )
    pivot_exprs = [
        F.max(F.when(F.col("history") == price_col, F.col(metric))).alias(
            prefix + metric
        )
        for price_col, prefix in prefixes.items()
        for metric in ("var", "n_obs")
    ]
    return (
        historical.historical_var(valuations, [*BOOK_KEYS, "history"])
        .groupBy(*BOOK_KEYS)
        .agg(*pivot_exprs)
    )


def var_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical VaR for every combination of business line, strategy and exchange."""
    dimensions = ["business_line", "strategy", "exchange"]
    holdings = read_holdings(spark, data_dir, dimensions)
    return attribution.var_cube(
        holdings, read_lookback_history(spark, data_dir), dimensions
    )


def diversification_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each business line's VaR is below the sum of its books' standalone VaRs."""
    holdings = read_holdings(spark, data_dir, ["business_line", *BOOK_KEYS])
    return attribution.diversification_benefit(
        holdings, read_lookback_history(spark, data_dir)
    )


def incremental_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the firm's historical VaR would change if each book were closed."""
    book_holdings = read_holdings(spark, data_dir, BOOK_KEYS)
    return attribution.incremental_var(
        book_holdings, read_lookback_history(spark, data_dir), BOOK_KEYS
    )


def worst_loss_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's five worst lookback days and the instrument that lost most on each."""
    book_holdings = read_holdings(spark, data_dir, BOOK_KEYS)
    return attribution.worst_loss_days(
        book_holdings, read_lookback_history(spark, data_dir), BOOK_KEYS
    )


def shortfall_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the expected shortfall of the firm and each business line to instruments."""
    holdings = read_level_holdings(spark, data_dir, SUMMARY_LEVELS)
    return attribution.compute_shortfall_contributions(
        holdings, read_lookback_history(spark, data_dir), PORTFOLIO_KEYS
    )


def _revalue_by_level(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = DAILY_LEVELS
) -> DataFrame:
    holdings = read_level_holdings(spark, data_dir, levels)
    return valuation.revalue(
        holdings, read_lookback_history(spark, data_dir), PORTFOLIO_KEYS
    )


def _revalue_by_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    holdings = read_holdings(spark, data_dir, keys)
    return valuation.revalue(holdings, read_lookback_history(spark, data_dir), keys)


def _revalue_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings = read_level_holdings(spark, data_dir)
    return revalue_full_history(holdings, read_history(spark, data_dir), PORTFOLIO_KEYS)
