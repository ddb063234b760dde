"""Aggregate cleaned quotes to one price per instrument and date.

The number of duplicate quotes is unbounded, so they are always aggregated first. An instrument then
has at most one row per date, which keeps per-instrument windows and arrays safe at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, has_instrument
from ingotrisk.operators.calendar import (
    AnyCalendar,
    Calendar,
    align_to_calendar,
    build_calendar,
    collect_dated_entries,
)
from ingotrisk.operators.relational import fits_broadcast, select_where
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.operators.subtotals import compute_partial_sums
from ingotrisk.session import materialize

PRICE_KEY = (*INSTRUMENT_KEYS, "price_date")

# Maximum number of instruments whose arrays a task explodes at a time.
_EXPLODE_BATCH_SIZE = 500


@dataclass(frozen=True)
class PriceHistory:
    """Daily prices, their calendar, and any materialized representations of them.

    Series are aligned to a literal calendar, which :meth:`lookback` and :meth:`priced` guarantee.
    ``quotes``, when available, holds the valid quotes that were averaged into the daily prices.
    """

    prices: DataFrame
    calendar: AnyCalendar
    stored_entries: DataFrame | None = None
    stored_series: DataFrame | None = None
    series_fit_broadcast: bool = False
    quotes: DataFrame | None = None

    @classmethod
    def from_quotes(
        cls,
        quotes: DataFrame,
        calendar: AnyCalendar | None = None,
        *,
        on_duplicate: str = "mean",
        wanted: BloomFilter | None = None,
    ) -> PriceHistory:
        """Build a history from cleaned quotes. Any dated quote, valid or not, extends the calendar.

        Pass ``calendar`` if it is already known, to avoid an extra scan of the quotes.
        """
        prices = daily_prices(quotes, on_duplicate=on_duplicate, wanted=wanted)
        history = cls(
            prices.select(*PRICE_KEY, "price"), calendar or build_calendar(quotes)
        )
        if on_duplicate == "error":
            return history
        valid_quotes = select_valid_quotes(quotes, "mt_quote")
        return replace(
            history, quotes=wanted.sift(valid_quotes) if wanted else valid_quotes
        )

    @classmethod
    def from_prices(cls, prices: DataFrame) -> PriceHistory:
        """Build a history from a table that already has one price per instrument and date."""
        return cls(prices.select(*PRICE_KEY, "price"), build_calendar(prices))

    @classmethod
    def from_entries(cls, entries: DataFrame, calendar: AnyCalendar) -> PriceHistory:
        """Build a history from a materialized :meth:`entries` table."""
        prices = entries.select(
            *INSTRUMENT_KEYS, F.inline("quoted").alias("price_date", "price")
        )
        return cls(prices, calendar, entries.select(*INSTRUMENT_KEYS, "quoted"))

    def lookback(self, days: int) -> PriceHistory:
        """Restrict the history to the latest date and the ``days`` calendar days before it."""
        return self._cut_to(self.calendar.lookback(days))

    def until(self, as_of: date) -> PriceHistory:
        """Return the history as of a past date."""
        return self._cut_to(self.calendar.until(as_of))

    def priced(self) -> PriceHistory:
        """Restrict the calendar to dates with a price, so unpriced dates do not pad the series."""
        entries = materialize(self.entries())
        return self.from_entries(
            entries, Calendar.of(entries.select(F.inline("quoted")), "day")
        )

    def entries(self) -> DataFrame:
        """Return one row per instrument, with a date-sorted ``quoted`` array of ``(day, value)``.

        Both VaR methods consume this representation without an additional shuffle.
        """
        if self.stored_entries is not None:
            return self.stored_entries
        if self.quotes is not None:
            return _aggregate_price_entries(self.quotes)
        sorted_entries = F.sort_array(collect_dated_entries(F.col("price")))
        return group_by_instrument(self.prices).agg(sorted_entries.alias("quoted"))

    def series(self) -> DataFrame:
        """Return one row per instrument, with calendar-aligned ``prices`` (NaN where missing)."""
        if self.stored_series is not None:
            return self.stored_series
        prices = align_to_calendar(F.col("quoted"), self.calendar.array, math.nan)
        return self.entries().select(*INSTRUMENT_KEYS, prices.alias("prices"))

    def with_series(self, series: DataFrame) -> PriceHistory:
        """Attach materialized :meth:`series`, which may have extra keys, and check if they fit a broadcast."""
        series = materialize(series)
        return replace(
            self, stored_series=series, series_fit_broadcast=fits_broadcast(series)
        )

    def _cut_to(self, calendar: AnyCalendar) -> PriceHistory:
        if self.stored_entries is None:
            is_in_range = calendar.spans(F.col("price_date"))
            quotes = None if self.quotes is None else self.quotes.filter(is_in_range)
            return PriceHistory(
                self.prices.filter(is_in_range), calendar, quotes=quotes
            )
        entries_in_range = F.filter(
            "quoted", lambda entry: calendar.spans(entry["day"])
        )
        return self.from_entries(
            self.stored_entries.withColumn("quoted", entries_in_range), calendar
        )


def group_by_instrument(prices: DataFrame) -> GroupedData:
    """Repartition and group by instrument, as collecting arrays gains nothing from partial aggregation."""
    return prices.repartition(*INSTRUMENT_KEYS).groupBy(*INSTRUMENT_KEYS)


def instrument_date_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date."""
    return Window.partitionBy(*INSTRUMENT_KEYS).orderBy("price_date")


def instrument_unbounded_window() -> WindowSpec:
    """Return an unbounded window that shares its shuffle and sort with :func:`instrument_date_window`."""
    return instrument_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def select_valid_quotes(quotes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the instrument keys, date and given columns from the valid quotes."""
    return select_where(quotes, F.col("valid"), *PRICE_KEY, *columns)


def daily_prices(
    quotes: DataFrame, *, on_duplicate: str = "mean", wanted: BloomFilter | None = None
) -> DataFrame:
    """Aggregate valid per-tonne quotes to a mean, min, max and counts per instrument and date.

    With ``on_duplicate="error"``, multiple quotes for an instrument and date fail the job.
    ``wanted`` is an optional Bloom filter of instruments that drops nearly all other instruments'
    quotes before the shuffle.
    """
    if on_duplicate not in ("mean", "error"):
        raise ValueError(f"on_duplicate must be mean or error, not {on_duplicate!r}")
    price = F.avg("mt_quote")
    if on_duplicate == "error":
        error_message = F.concat_ws(" ", F.lit("several quotes for"), *PRICE_KEY)
        price = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(price)
    # An instrument's maturities share a month, so a day-of-month bitmask gives the distinct count.
    maturity_bitmask = F.expr("bit_or(shiftleft(1L, dayofmonth(maturity)))")
    valid_quotes = select_valid_quotes(quotes, "maturity", "mt_quote")
    return (
        (wanted.sift(valid_quotes) if wanted else valid_quotes)
        .groupBy(*PRICE_KEY)
        .agg(
            price.alias("price"),
            F.min("mt_quote").alias("low"),
            F.max("mt_quote").alias("high"),
            F.count("*").alias("n_quotes"),
            F.bit_count(maturity_bitmask).cast("long").alias("n_maturities"),
        )
    )


def aggregate_quotes_by_day(quotes: DataFrame) -> DataFrame:
    """Average quotes to a ``price`` per instrument and date, which is null if no quote has a value."""
    has_price_key = has_instrument() & F.col("price_date").isNotNull()
    keyed_quotes = select_where(quotes, has_price_key, *PRICE_KEY, "mt_quote")
    return keyed_quotes.groupBy(*PRICE_KEY).agg(F.avg("mt_quote").alias("price"))


def get_latest_prices(quotes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return each instrument's latest daily ``price`` and its date, ``quoted_on``.

    ``last_date`` is the latest date of any of its quotes, with or without a value. ``extra_keys``
    are optional grouping keys derived from the date, such as its month.
    """
    priced_date = F.when(F.col("price").isNotNull(), F.col("price_date"))
    return (
        aggregate_quotes_by_day(quotes)
        .groupBy(*INSTRUMENT_KEYS, *extra_keys)
        .agg(
            F.max("price_date").alias("last_date"),
            F.max(priced_date).alias("quoted_on"),
            F.max_by("price", priced_date).alias("price"),
        )
    )


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Keep only positive daily prices, for which returns are well defined."""
    return prices.filter(F.col("price") > 0).select(*PRICE_KEY, "price")


def compute_price_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` between consecutive positive prices, regardless of the date gap."""
    price_ratio = F.col("price") / F.lag("price").over(instrument_date_window())
    returns = filter_positive_prices(prices).withColumn("daily_return", price_ratio - 1)
    return returns.filter(F.col("daily_return").isNotNull())


def compute_clipped_returns(prices: DataFrame, limit: float = 0.1) -> DataFrame:
    """Clip :func:`compute_price_returns` to ``[-limit, limit]`` so typos cannot dominate a model."""
    clipped_return = F.greatest(F.lit(-limit), F.least(F.lit(limit), "daily_return"))
    return compute_price_returns(prices).withColumn("daily_return", clipped_return)


def has_eligible_returns(min_returns: int = 100) -> Column:
    """Return an aggregate predicate: an instrument has enough returns to model, not all zero."""
    return (F.count("*") >= min_returns) & (F.max(F.abs("daily_return")) > 1e-9)


def _aggregate_price_entries(quotes: DataFrame) -> DataFrame:
    """Build :meth:`PriceHistory.entries` directly from valid quotes with a single shuffle.

    An instrument key is several times wider than a date and a price, so each task's daily partial
    sums are shuffled as arrays under one key. This avoids shuffling, hashing or sorting a table of
    daily rows.
    """
    fields = ["price_date", "mt_quote", "n_quotes"]

    def compute_daily_means(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat_columns = {name: batch[name].flatten() for name in fields}
        row_indices = np.repeat(
            np.arange(len(batch)), batch["price_date"].value_lengths()
        )
        daily_totals = (
            pa.table({"row": row_indices, **flat_columns})
            .group_by(["row", "price_date"], use_threads=False)
            .aggregate([("mt_quote", "sum"), ("n_quotes", "sum")])
            .sort_by([("row", "ascending"), ("price_date", "ascending")])
        )
        means = pc.divide(daily_totals["mt_quote_sum"], daily_totals["n_quotes_sum"])
        entries = pa.table(
            {"day": daily_totals["price_date"], "value": means}
        ).to_struct_array()
        offsets = np.searchsorted(
            daily_totals["row"].to_numpy(), np.arange(len(batch) + 1)
        )
        entry_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), entries.combine_chunks()
        )
        return batch.select(INSTRUMENT_KEYS).append_column("quoted", entry_lists)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _EXPLODE_BATCH_SIZE):
                yield compute_daily_means(batch.slice(start, _EXPLODE_BATCH_SIZE))

    partial_sums = compute_partial_sums(
        quotes, "mt_quote", "n_quotes", packed_by=INSTRUMENT_KEYS
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in quotes.select(*INSTRUMENT_KEYS).dtypes
    )
    return (
        group_by_instrument(partial_sums)
        .agg(F.collect_list(F.struct(*fields)).alias("packs"))
        .select(
            *INSTRUMENT_KEYS,
            *[F.flatten(F.col("packs")[name]).alias(name) for name in fields],
        )
        .mapInArrow(
            process_batches,
            f"{key_schema}, quoted array<struct<day: date, value: double>>",
        )
    )
