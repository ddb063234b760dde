"""Mark positions and holdings to market. A position with a null join key matches no price."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    with_instrument_keys,
    has_instrument,
)
from ingotrisk.operators.calendar import date_literal
from ingotrisk.operators.prices import get_latest_prices
from ingotrisk.operators.relational import lookup, measured_lookup, select_where
from ingotrisk.session import materialize

_CONTRACT_KEYS = ("metal", "maturity", "exchange")


def with_market_values(marked_positions: DataFrame) -> DataFrame:
    """Add each row's ``signed_value`` and ``gross_value``, both null without a price."""
    return marked_positions.withColumns(
        {
            "signed_value": F.col("net_volume") * F.col("price"),
            "gross_value": F.abs("net_volume") * F.col("price"),
        }
    )


def mark_latest(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each position to its instrument's latest ``price``, regardless of staleness.

    ``price_date`` is the date of the instrument's latest quote, even if that quote's value is null.
    """
    latest_prices = get_latest_prices(quotes).select(
        *INSTRUMENT_KEYS, "price", F.col("last_date").alias("price_date")
    )
    return measured_lookup(positions, latest_prices, INSTRUMENT_KEYS)


def mark_on_date(positions: DataFrame, quotes: DataFrame, mark_date: date) -> DataFrame:
    """Join each position to its instrument's ``price`` on exactly ``mark_date``.

    ``price_date`` is non-null if the instrument had any quote on that date, even one with no value.
    """
    quote_filter = (F.col("price_date") == date_literal(mark_date)) & has_instrument()
    prices = (
        select_where(quotes, quote_filter, *INSTRUMENT_KEYS, "price_date", "mt_quote")
        .groupBy(*INSTRUMENT_KEYS)
        .agg(F.avg("mt_quote").alias("price"), F.max("price_date").alias("price_date"))
    )
    return measured_lookup(positions, prices, INSTRUMENT_KEYS)


def mark_exact_maturity(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each position to the latest quotes for its exact maturity date, without unit conversion.

    Quotes tied on the latest date each produce a row; an unmatched position keeps one row.
    """
    return measured_lookup(
        positions, get_latest_quotes(quotes).drop("maturity_month"), _CONTRACT_KEYS
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return all quotes on the latest date per metal, maturity and exchange, including null values."""
    has_keys = has_instrument() & F.col("price_date").isNotNull()
    join_keys = [*_CONTRACT_KEYS, "price_date"]
    detail_columns = (
        "maturity_month",
        "quote_id",
        "quote_value",
        F.col("unit").alias("quote_unit"),
    )
    dated_quotes = select_where(quotes, has_keys, *join_keys, *detail_columns)
    latest_dates = (
        select_where(quotes, has_keys, *join_keys)
        .groupBy(*_CONTRACT_KEYS)
        .agg(F.max("price_date").alias("price_date"))
    )
    return measured_lookup(dated_quotes, latest_dates, join_keys, "left_semi")


def with_exposures(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each holding's latest ``price`` and signed ``exposure``, which is 0 without a price."""
    exposure = F.coalesce(F.col("net_volume") * F.col("price"), F.lit(0.0))
    latest_prices = get_latest_prices(quotes).select(*INSTRUMENT_KEYS, "price")
    return lookup(holdings, latest_prices, INSTRUMENT_KEYS).withColumn(
        "exposure", exposure
    )


def compute_gross_values(exposures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each portfolio's gross market value and gross exposure, before netting."""
    value = F.coalesce(F.col("gross_volume") * F.col("price"), F.lit(0.0))
    return exposures.groupBy(*keys).agg(
        F.sum(value).alias("gross_value"), F.sum(F.abs(value)).alias("gross_exposure")
    )


def compute_asset_weights(exposures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Divide each exposure by its portfolio's gross exposure, returning null if that is zero."""
    exposures = materialize(exposures)
    weight = F.try_divide("exposure", "gross_exposure")
    return lookup(exposures, compute_gross_values(exposures, keys), keys).select(
        *with_instrument_keys(keys), "exposure", weight.alias("weight")
    )


def align_weights(
    weights: DataFrame, panel: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Align weights to a panel's instruments, filling missing weights with 0 and dropping extras."""
    holding_keys = with_instrument_keys(keys)
    return lookup(panel.select(*holding_keys).distinct(), weights, holding_keys).select(
        *holding_keys, F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
