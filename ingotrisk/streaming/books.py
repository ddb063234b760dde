"""Streaming jobs for books: live holdings, pricing readiness, trade marks and a live VaR table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    with_instrument_keys,
    instrument_label,
)
from ingotrisk.functions.series import differences
from ingotrisk.jobs.stores import PositionStore, PriceStore
from ingotrisk.operators import changes
from ingotrisk.operators.calendar import (
    AnyCalendar,
    Calendar,
    build_calendar,
    collect_dated_entries,
)
from ingotrisk.operators.cleaning import prepare_positions, prepare_quotes
from ingotrisk.operators.historical import historical_var
from ingotrisk.operators.holdings import BOOK_KEYS, PORTFOLIO_KEYS, level_holdings
from ingotrisk.operators.prices import PRICE_KEY, PriceHistory, select_valid_quotes
from ingotrisk.operators.relational import (
    asof_join,
    lookup,
    measured_lookup,
    select_where,
)
from ingotrisk.operators.valuation import revalue, explode_valuations
from ingotrisk.session import materialize, run_concurrently
from ingotrisk.settings import HISTORICAL, VarSettings
from ingotrisk.sources.tables import VersionedTable
from ingotrisk.streaming.base import SECONDS_PER_HOUR, FeedJob, is_intraday

_HOLDING_KEYS = with_instrument_keys(BOOK_KEYS)


class BookHoldings(FeedJob):
    """Incrementally update each book's holdings from the position feed.

    The ``parts`` table stores tonnes per holding and position, with null for positions removed from
    a holding. Holdings affected by a batch are re-aggregated from these rows. Avoiding subtraction
    means that even a very large volume leaves no floating-point error after it is removed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, raw_positions: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.positions = PositionStore(spark, folder)
        contribution_keys = [*_HOLDING_KEYS, "position_id"]
        self.parts = VersionedTable(
            spark, f"{folder}/holding_parts", contribution_keys, index_by=_HOLDING_KEYS
        )
        self.holdings = VersionedTable(spark, f"{folder}/book_holdings", _HOLDING_KEYS)
        run_concurrently(
            spark,
            lambda: self.positions.open_with(raw_positions),
            lambda: self.parts.open_with(_position_contributions(raw_positions)),
        )
        self.holdings.open_with(_aggregate_holdings(self.parts.read()))

    def apply(self, batch: DataFrame) -> None:
        self.positions.merge(batch, before_write=self._move_holdings)

    def result(self) -> DataFrame:
        return self.holdings.read().filter(F.col("n_positions") > 0)

    def _move_holdings(self, latest_changes: DataFrame) -> None:
        added = _position_contributions(changes.open_positions(latest_changes))
        removed = _position_contributions(
            changes.open_positions(latest_changes.select("position_id", "replaces.*"))
        )
        combined = added.unionByName(
            removed.drop("net_volume"), allowMissingColumns=True
        )
        updates = combined.groupBy(*self.parts.key).agg(
            F.max("net_volume").alias("net_volume")
        )
        updates = materialize(updates)
        self.parts.upsert(updates)
        self.holdings.upsert(
            _aggregate_holdings(self.parts.candidates(updates, _HOLDING_KEYS))
        )


class PricingReadiness(FeedJob):
    """Track how many of each book's instruments have been quoted for each new price date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        book_holdings: DataFrame,
        landed_calendar: AnyCalendar,
    ) -> None:
        super().__init__(spark, folder)
        self.landed = landed_calendar
        self.held = VersionedTable(spark, f"{folder}/held_instruments")
        self.sizes = VersionedTable(spark, f"{folder}/book_sizes")
        self.arrivals = VersionedTable(
            spark, f"{folder}/arrivals", PRICE_KEY, sort_by="price_date"
        )
        self.readiness = VersionedTable(
            spark, f"{folder}/readiness", [*BOOK_KEYS, "price_date"]
        )
        self.held.open_with(book_holdings.select(*BOOK_KEYS, *INSTRUMENT_KEYS))
        self.sizes.open_with(
            self.held.read().groupBy(*BOOK_KEYS).agg(F.count("*").alias("n_held"))
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        quotes = select_valid_quotes(prepare_quotes(feed), "received_at")
        return quotes.filter(F.col("price_date") > self.landed.end)

    def apply(self, batch: DataFrame) -> None:
        first_received_at = F.min("received_at").alias("received_at")
        new_arrivals = materialize(batch.groupBy(*PRICE_KEY).agg(first_received_at))
        existing_arrivals = (
            self.arrivals.matching(new_arrivals, PRICE_KEY)
            if self.arrivals.exists()
            else new_arrivals
        )
        self.arrivals.upsert(
            new_arrivals.unionByName(existing_arrivals)
            .groupBy(*PRICE_KEY)
            .agg(first_received_at)
        )
        priced_counts = (
            lookup(
                self.held.read(),
                self.arrivals.matching(new_arrivals, ["price_date"]),
                INSTRUMENT_KEYS,
                "inner",
            )
            .groupBy(*self.readiness.key)
            .agg(F.count("*").alias("n_priced"), F.max("received_at").alias("last_at"))
        )
        complete_at = F.when(F.col("n_priced") == F.col("n_held"), F.col("last_at"))
        self.readiness.upsert(
            lookup(priced_counts, self.sizes.read(), BOOK_KEYS).select(
                *self.readiness.key,
                "n_held",
                "n_priced",
                complete_at.alias("complete_at"),
            )
        )

    def result(self) -> DataFrame:
        return self.readiness.read()


class TradeMarks(FeedJob):
    """Mark each new trade to its instrument's latest quote within ``max_age_seconds`` before it.

    A single query reads both feeds (see :meth:`interleave`). A late-arriving quote triggers
    re-marking of the stored trades it could match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_age_seconds: int = 4 * SECONDS_PER_HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self.max_age_seconds = max_age_seconds
        self.quotes = VersionedTable(
            spark, f"{folder}/mark_quotes", ["update_id"], sort_by="sent_at"
        )
        self.marks = VersionedTable(
            spark, f"{folder}/trade_marks", ["update_id"], sort_by="sent_at"
        )

    @staticmethod
    def interleave(position_feed: DataFrame, price_feed: DataFrame) -> DataFrame:
        """Union valid new trades and intraday quotes into one feed; quotes have a null ``position_id``."""
        common_columns = [
            "update_id",
            "sent_at",
            instrument_label().alias("instrument"),
        ]
        trades = changes.new_trades(
            position_feed, *common_columns, "position_id", "net_volume"
        )
        quotes = select_where(
            prepare_quotes(price_feed),
            is_intraday(),
            *common_columns,
            F.col("mt_quote").alias("price"),
        )
        return trades.unionByName(quotes, allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        messages = materialize(batch.distinct())
        is_trade = F.col("position_id").isNotNull()
        sent_at = F.col("sent_at")
        max_age = F.lit(timedelta(seconds=self.max_age_seconds))
        trade_columns = [
            "update_id",
            "position_id",
            "sent_at",
            "instrument",
            "net_volume",
        ]

        quotes = messages.filter(~is_trade).select(
            "instrument", "sent_at", "update_id", "price"
        )
        self.quotes.insert_new(quotes)
        trades = messages.filter(is_trade).select(*trade_columns)
        if self.marks.exists():
            validity_ranges = _time_ranges_by_instrument(
                quotes, sent_at, sent_at + max_age
            )
            affected_trades = _filter_to_time_ranges(
                self.marks.read(), validity_ranges
            ).select(*trade_columns)
            trades = materialize(trades.unionByName(affected_trades).distinct())
        ticks = _filter_to_time_ranges(
            self.quotes.read(),
            _time_ranges_by_instrument(trades, sent_at - max_age, sent_at),
        )
        marked_trades = asof_join(
            trades, ticks, ["instrument"], "sent_at", self.max_age_seconds
        )
        self.marks.upsert(
            marked_trades.select(
                *trade_columns,
                F.col("tick.update_id").alias("quote_update_id"),
                "tick.price",
                (F.col("net_volume") * F.col("tick.price")).alias("trade_value"),
            )
        )

    def result(self) -> DataFrame:
        return self.marks.read()


class LiveVar(FeedJob):
    """Merge the quote feed into daily prices and republish historical VaR after each batch.

    Portfolio values are persisted per date, so a batch revalues only the affected dates. Unless it
    adds a new date, portfolios holding none of its instruments are neither revalued nor read:
    holders are indexed by instrument, and holdings and values by portfolio.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        positions: DataFrame,
        initial_prices: DataFrame,
        settings: VarSettings = VarSettings(),
    ) -> None:
        super().__init__(spark, folder)
        if settings.method != HISTORICAL or settings.as_of:
            raise ValueError("live VaR is historical, and as of the newest price")
        self.settings = settings
        self.prices = PriceStore(spark, folder)
        holding_keys = with_instrument_keys(PORTFOLIO_KEYS)
        self.holdings = VersionedTable(
            spark, f"{folder}/level_holdings", holding_keys, index_by=PORTFOLIO_KEYS
        )
        self.holders = VersionedTable(
            spark, f"{folder}/holders", holding_keys, index_by=INSTRUMENT_KEYS
        )
        self.values = VersionedTable(
            spark,
            f"{folder}/portfolio_values",
            [*PORTFOLIO_KEYS, "price_date"],
            index_by=PORTFOLIO_KEYS,
        )
        self.published = VersionedTable(spark, f"{folder}/live_var", PORTFOLIO_KEYS)

        def initialize_holdings() -> None:
            if not self.holdings.exists():
                self.holdings.replace(
                    materialize(level_holdings(positions, settings.levels))
                )
            self.holders.open_with(self.holdings.read().select(*holding_keys))

        run_concurrently(
            spark, lambda: self.prices.open_with(initial_prices), initialize_holdings
        )

    def apply(self, batch: DataFrame) -> None:
        updated_prices = self.prices.merge(batch)
        holdings = self.holdings.read()
        if self.published.exists():
            published_calendar = Calendar.of(self.published.read(), "as_of_date")
            batch_calendar = build_calendar(updated_prices).lookback(
                self.settings.lookback_days
            )
            valuation_calendar = Calendar(
                tuple(sorted({*batch_calendar.dates, *published_calendar.dates}))
            )
        else:
            published_calendar = None
            valuation_calendar = build_calendar(self.prices.read())
        valuation_calendar = valuation_calendar.lookback(self.settings.lookback_days)
        is_same_window = (
            published_calendar is not None
            and published_calendar.newest == valuation_calendar.newest
        )
        if is_same_window:
            affected_portfolios = (
                self.holders.matching(updated_prices, INSTRUMENT_KEYS)
                .select(*PORTFOLIO_KEYS)
                .distinct()
            )
            holdings = self.holdings.matching(
                materialize(affected_portfolios), PORTFOLIO_KEYS
            )
        prices = self.prices.read().filter(valuation_calendar.holds("price_date"))
        valuations = materialize(
            revalue(holdings, PriceHistory(prices, valuation_calendar), PORTFOLIO_KEYS)
        )
        self.values.upsert(
            explode_valuations(valuations, PORTFOLIO_KEYS).drop("seq", "pnl")
        )

        in_lookback = F.col("price_date") >= F.date_sub(
            valuation_calendar.end, self.settings.lookback_days
        )
        values_by_date = F.sort_array(collect_dated_entries(F.col("portfolio_value")))[
            "value"
        ].alias("values")
        portfolios = valuations.select(*PORTFOLIO_KEYS)
        values = (
            self.values.matching(portfolios, PORTFOLIO_KEYS)
            if is_same_window
            else self.values.read()
        )
        series = values.filter(in_lookback).groupBy(*PORTFOLIO_KEYS).agg(values_by_date)
        pnl = F.coalesce(differences(F.col("values")), F.array())
        portfolio_series = lookup(portfolios, series, PORTFOLIO_KEYS)
        portfolio_series = portfolio_series.withColumns(
            {"pnl": pnl, "as_of_date": valuation_calendar.end}
        )
        keys = [*PORTFOLIO_KEYS, "as_of_date"]
        publish = self.published.upsert if is_same_window else self.published.replace
        publish(historical_var(portfolio_series, keys, self.settings.confidence))

    def result(self) -> DataFrame:
        return self.published.read()


def _position_contributions(raw_positions: DataFrame) -> DataFrame:
    positions = prepare_positions(raw_positions)
    return select_where(
        positions, F.col("usable"), *_HOLDING_KEYS, "position_id", "net_volume"
    )


def _aggregate_holdings(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_HOLDING_KEYS).agg(
        F.sum("net_volume").alias("net_volume"),
        F.sum(F.abs("net_volume")).alias("gross_volume"),
        F.count("net_volume").alias("n_positions"),
    )


def _time_ranges_by_instrument(
    messages: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the earliest ``start`` and latest ``end`` across each instrument's messages."""
    return messages.groupBy("instrument").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )


def _filter_to_time_ranges(messages: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Filter messages to their instrument's time range, using the earliest start to prune the scan."""
    sent_at = F.col("sent_at")
    recent_messages = messages.filter(
        sent_at >= time_ranges.agg(F.min("start")).scalar()
    )
    return (
        measured_lookup(recent_messages, time_ranges, ["instrument"], "inner")
        .filter((sent_at >= F.col("start")) & (sent_at <= F.col("end")))
        .drop("start", "end")
    )
