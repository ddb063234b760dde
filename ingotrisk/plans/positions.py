"""Queries for positions, holdings and their valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.jobs.marks import MarkingStore
from ingotrisk.operators import (
    expiry,
    exposure,
    holdings,
    liquidity,
    marking,
    screening,
)
from ingotrisk.operators.calendar import Calendar
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import select_where
from ingotrisk.session import materialize_all, new_scratch_dir
from ingotrisk.settings import TOTAL
from ingotrisk.sources.inputs import (
    LandedQuotes,
    read_calendar,
    read_history,
    read_holdings,
    read_level_holdings,
    read_lots,
    read_positions,
    read_quotes,
    read_table,
)

_POSITION = ("position_id", *INSTRUMENT_KEYS, "net_volume")
_MARKED = (*_POSITION, "price", "price_date")


def mark_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each position at its instrument's latest price and add signed and gross values.

    If ``output_dir`` is given, positions and prices are stored there as bucketed tables, so
    subsequent marking by any method avoids a shuffle.
    """
    if output_dir:
        marked = MarkingStore(spark, output_dir).sync(data_dir).mark_latest()
    else:
        positions = read_positions(spark, data_dir).select(*_POSITION)
        marked = marking.mark_latest(positions, read_quotes(spark, data_dir))
    return marking.with_market_values(marked.select(*_MARKED))


def mark_on_date(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 9, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Mark each position at its price on ``day``, with no fallback to earlier prices."""
    if output_dir:
        marked = MarkingStore(spark, output_dir).sync(data_dir).mark_on_date(day)
    else:
        positions = read_positions(spark, data_dir).select(*_POSITION)
        quotes = LandedQuotes.read(spark, data_dir).on(Calendar((day,)))
        marked = marking.mark_on_date(positions, quotes, day)
    return marking.with_market_values(marked.select(*_MARKED)).drop("gross_value")


def mark_latest_exact_maturity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each position to the latest quotes for its exact maturity, without unit conversion."""
    if output_dir:
        marked = MarkingStore(spark, output_dir).sync(data_dir).mark_exact_maturity()
    else:
        positions = read_positions(spark, data_dir)
        quotes = read_quotes(spark, data_dir)
        marked = marking.mark_exact_maturity(positions, quotes)
    contract_keys = ["metal", "maturity", "exchange"]
    return marked.select(
        "position_id",
        "quote_id",
        *contract_keys,
        "quote_value",
        "quote_unit",
        "price_date"
    )


def position_price_moves(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2026, 8, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each position's P&L from price moves since a date, using a bucketed join."""
    store = MarkingStore(spark, output_dir or new_scratch_dir(spark)).sync(data_dir)
    return store.mark_moves(since).select(
        *_POSITION, *BOOK_KEYS, "opening_price", "price", "pnl"
    )


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book and signed and gross market values of each position that can be valued."""
    marked = marking.mark_latest(
        read_positions(spark, data_dir), read_quotes(spark, data_dir)
    )
    valued = marking.with_market_values(marked).select(
        "position_id", *BOOK_KEYS, "signed_value", "gross_value"
    )
    return select_where(valued, F.col("signed_value").isNotNull(), "*")


def portfolio_slice(
    spark: SparkSession,
    data_dir: str,
    column: str = "strategy",
    value: str = "Time Spread",
) -> DataFrame:
    """Return the positions whose cleaned ``column`` equals ``value``."""
    filtered_positions = holdings.filter_positions(
        read_positions(spark, data_dir), column, value
    )
    return filtered_positions.select(*_POSITION, *BOOK_KEYS)


def book_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's positions netted per instrument."""
    return read_holdings(spark, data_dir, BOOK_KEYS)


def held_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List instruments held firm-wide, by business line and by metal, even if they net to zero."""
    return read_level_holdings(spark, data_dir).select(
        *PORTFOLIO_KEYS, *INSTRUMENT_KEYS, "n_positions"
    )


def level_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instruments and positions for each portfolio in the daily reporting levels."""
    return (
        read_level_holdings(spark, data_dir)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.count("*").alias("n_instruments"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's signed dollar exposure per instrument, netting longs and shorts."""
    return _exposures_by_level(spark, data_dir).select(
        *PORTFOLIO_KEYS, *INSTRUMENT_KEYS, "net_volume", "exposure"
    )


def gross_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's market value before netting."""
    return marking.compute_gross_values(
        _exposures_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def asset_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's exposure per instrument and its weight in the gross exposure."""
    return marking.compute_asset_weights(
        _exposures_by_level(spark, data_dir), PORTFOLIO_KEYS
    )


def stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's P&L under each price shock scenario."""
    shocks = read_table(spark, data_dir, "price_shocks")
    return exposure.compute_stress_pnl(
        _exposures_by_book(spark, data_dir), shocks, BOOK_KEYS
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each book's exposure concentration across instruments."""
    return exposure.concentration(_exposures_by_book(spark, data_dir), BOOK_KEYS)


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate long and short tonnes by business line, metal and maturity bucket."""
    keys = ["business_line", "metal"]
    as_of_date = read_calendar(spark, data_dir).end
    return exposure.build_maturity_ladder(
        read_lots(spark, data_dir, keys), as_of_date, keys
    )


def spread_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book's tonnes per metal into arbitrage, calendar spread and directional parts."""
    return exposure.decompose_spreads(
        read_holdings(spark, data_dir, BOOK_KEYS), BOOK_KEYS
    )


def month_end_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each book's current holdings at each historical month end."""
    books = read_holdings(spark, data_dir, BOOK_KEYS)
    return exposure.month_end_marks(books, read_history(spark, data_dir), BOOK_KEYS)


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of books, instruments and holdings for each level member."""
    levels = [TOTAL, "business_line", "strategy", "exchange"]
    return screening.estimate_distinct_counts(
        read_lots(spark, data_dir, [*BOOK_KEYS, *levels]), levels
    )


def approx_crowded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that account for at least 0.5% of the firm's positions."""
    return screening.find_crowded_instruments(read_holdings(spark, data_dir))


def liquidation_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days to liquidate the firm's holding in each contract from its traded volume."""
    depth = liquidity.compute_market_depth(
        read_table(spark, data_dir, "market_activity")
    )
    return liquidity.compute_liquidation_horizon(read_holdings(spark, data_dir), depth)


def roll_expiring_holdings(
    spark: SparkSession, data_dir: str, months_ahead: int = 1
) -> DataFrame:
    """Compute the cost and historical VaR impact of rolling each book's expiring futures."""
    history = read_history(spark, data_dir)
    books, entries = materialize_all(
        read_holdings(spark, data_dir, BOOK_KEYS), history.entries()
    )
    history = PriceHistory.from_entries(entries, history.calendar)
    return expiry.compute_roll_effects(
        expiry.plan_rolls(books, history, months_ahead), history, BOOK_KEYS
    )


def roll_orders(spark: SparkSession, data_dir: str, months_ahead: int = 1) -> DataFrame:
    """List expiring holdings per book with target month and roll cost, or flag them ``stuck``."""
    books = read_holdings(spark, data_dir, BOOK_KEYS)
    history = read_history(spark, data_dir)
    expiring = expiry.plan_rolls(books, history, months_ahead).filter(
        F.col("outcome").isNotNull()
    )
    return expiring.select(
        *BOOK_KEYS,
        *INSTRUMENT_KEYS,
        "outcome",
        "target_month",
        "net_volume",
        "roll_cost"
    )


def _exposures_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return marking.with_exposures(
        read_level_holdings(spark, data_dir), read_quotes(spark, data_dir)
    )


def _exposures_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return marking.with_exposures(
        read_holdings(spark, data_dir, BOOK_KEYS), read_quotes(spark, data_dir)
    )
