"""Revalue portfolios over a full price history of any length.

A lookback window has few enough dates to embed in the query plan as a literal. The full history
may not: every mistyped date extends the calendar and would lengthen every instrument's series. Long
histories are therefore partitioned by year. The calendar becomes a table with one row per year, no
series exceeds 366 dates, and an instrument has series only for the years in which it is priced.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.functions.series import differences
from ingotrisk.operators.calendar import (
    Calendar,
    align_to_calendar,
    collect_dated_entries,
    lookback_end_years,
)
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import broadcast_lookup, lookup, measured_lookup
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    trim_to_lookback,
    filter_to_priced_dates,
    revalue,
)
from ingotrisk.session import materialize, reusable

_YEAR_COLUMN = "price_year"


def revalue_full_history(
    holdings: DataFrame, history: PriceHistory, keys: Sequence[str]
) -> DataFrame:
    """Revalue holdings over the full price history.

    Uses :func:`~ingotrisk.operators.valuation.revalue`, or :func:`revalue_by_year` if the calendar
    is a table.
    """
    if isinstance(history.calendar, Calendar):
        return revalue(holdings, history.priced(), keys)
    return revalue_by_year(holdings, history.prices, keys)


def revalue_by_year(
    holdings: DataFrame, prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Revalue portfolios at daily prices without collecting any dates to the driver.

    A portfolio's row contains only the dates on which all its instruments are priced. Empty
    holdings produce no rows, even when ``keys`` is empty.
    """
    holdings = reusable(holdings)
    prices = reusable(prices).withColumn(_YEAR_COLUMN, F.year("price_date"))
    sorted_dates = F.sort_array(F.collect_set("price_date")).alias("days")
    dates_by_year = materialize(prices.groupBy(_YEAR_COLUMN).agg(sorted_dates))
    history = PriceHistory(prices, Calendar(())).with_series(
        _build_yearly_series(prices, dates_by_year)
    )
    yearly_holdings = measured_lookup(
        holdings, history.series().drop("prices"), INSTRUMENT_KEYS, "inner"
    )
    yearly_values = compute_calendar_values(
        materialize(yearly_holdings), history, [*keys, _YEAR_COLUMN]
    )

    counts = F.sum("n_positions").alias("n_positions"), F.count("*").alias(
        "n_instruments"
    )
    portfolios = holdings.groupBy(*keys).agg(*counts).filter(F.col("n_instruments") > 0)
    # Joining on the instrument count keeps only years with prices for all of a portfolio's instruments.
    join_keys = [*keys, "n_instruments"]
    complete_years = _join_year_dates(
        lookup(yearly_values, portfolios, join_keys, "left_semi"), dates_by_year
    )
    year_chunk = F.struct(
        _YEAR_COLUMN,
        filter_to_priced_dates(F.col("days"), F.col("values")).alias("dates"),
        F.array_remove("values", math.nan).alias("values"),
    )
    year_chunks = complete_years.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(year_chunk)).alias("pieces")
    )
    flattened_columns = {
        name: F.coalesce(F.flatten(F.col("pieces")[name]), F.array())
        for name in ("dates", "values")
    }
    return (
        lookup(portfolios, year_chunks, join_keys)
        .withColumns(flattened_columns)
        .withColumn("pnl", differences(F.col("values")))
        .drop("pieces")
    )


def slice_valuations_as_of(
    valuations: DataFrame,
    as_of_dates: DataFrame,
    keys: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Slice materialized valuations to the lookback window of each date in ``as_of_dates``.

    Each ``price_date`` in ``as_of_dates`` is returned as ``as_of_date``. To avoid scanning the full
    history per date, values are first bucketed by the years whose lookback windows can include
    them. The cost therefore scales with history length plus date count rather than their product.
    A portfolio with no values in a window gets empty arrays.
    """
    price_date = F.col("price_date")
    by_year = as_of_dates.groupBy(F.year(price_date).alias(_YEAR_COLUMN))
    dates_by_year = materialize(by_year.agg(F.collect_set(price_date).alias("days")))
    last_year = dates_by_year.agg(F.zeroifnull(F.max(_YEAR_COLUMN))).first()[0]
    daily_values = valuations.select(
        *keys, F.inline(F.arrays_zip("dates", "values")).alias("price_date", "value")
    ).withColumn(
        _YEAR_COLUMN,
        F.explode(lookback_end_years(price_date, lookback_days, last_year)),
    )
    values_by_year = (
        broadcast_lookup(daily_values, dates_by_year, [_YEAR_COLUMN], "left_semi")
        .groupBy(*keys, _YEAR_COLUMN)
        .agg(F.sort_array(collect_dated_entries(F.col("value"))).alias("reached"))
    )
    portfolios = valuations.select(
        *keys, dates_by_year.agg(F.collect_list(_YEAR_COLUMN)).scalar().alias("years")
    )
    portfolio_years = portfolios.select(*keys, F.explode("years").alias(_YEAR_COLUMN))
    as_of_valuations = _join_year_dates(
        lookup(portfolio_years, values_by_year, [*keys, _YEAR_COLUMN]), dates_by_year
    ).select(
        *keys,
        F.coalesce("reached.day", F.array()).alias("dates"),
        F.coalesce("reached.value", F.array()).alias("values"),
        F.explode("days").alias("as_of_date"),
    )
    return trim_to_lookback(as_of_valuations, F.col("as_of_date"), lookback_days)


def _build_yearly_series(prices: DataFrame, dates_by_year: DataFrame) -> DataFrame:
    """Build a ``prices`` array per instrument and priced year, aligned to that year's dates."""
    group_keys = [*INSTRUMENT_KEYS, _YEAR_COLUMN]
    dated_prices = collect_dated_entries(F.col("price")).alias("quoted")
    yearly_prices = _join_year_dates(
        prices.repartition(*group_keys).groupBy(*group_keys).agg(dated_prices),
        dates_by_year,
    )
    return yearly_prices.select(
        *group_keys,
        align_to_calendar(F.col("quoted"), F.col("days"), math.nan).alias("prices"),
    )


def _join_year_dates(df: DataFrame, dates_by_year: DataFrame) -> DataFrame:
    # Safe to broadcast: at most 9,999 years of 366 dates, or 15 MB.
    return broadcast_lookup(df, dates_by_year, [_YEAR_COLUMN], "inner")
