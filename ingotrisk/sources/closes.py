"""Look up the latest prices as of any date without scanning the full history.

An instrument's latest price can be arbitrarily old, so a date filter cannot prune partitions. This
affects marks and parametric VaR, whose windows end at each portfolio's latest price date. Each
instrument's closing price per partition is therefore stored alongside the quotes. These closes
cover all partitions before the as-of date, so only that date's own quote partition is scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.calendar import date_literal
from ingotrisk.operators.prices import (
    PRICE_KEY,
    PriceHistory,
    daily_prices,
    get_latest_prices,
)
from ingotrisk.operators.relational import lookup
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.session import materialize
from ingotrisk.settings import LOOKBACK_DAYS
from ingotrisk.sources.quote_store import QuoteStore
from ingotrisk.sources.tables import VersionedTable


class PriceCloses:
    """Each instrument's last price in each partition of a quote store."""

    def __init__(self, store: QuoteStore) -> None:
        self.store = store
        path = f"{store.table.path}_closes"
        key = [*INSTRUMENT_KEYS, store.partition]
        self.table = VersionedTable(store.spark, path, key, sort_by=store.partition)

    def sync(self) -> PriceCloses:
        """Refresh the closes incrementally, reading only partitions changed since the last sync.

        Each close records the version of its source quotes, so a sync needs only one write.
        """
        store, synced_version = self.store, 0
        if self.table.exists():
            synced_version = (
                self.table.read().agg(F.zeroifnull(F.max("version"))).first()[0]
            )
        changed_periods = store.changed_since(synced_version)
        version = F.lit(store.table.version())
        closes = self._of(store.in_periods(changed_periods)).withColumn(
            "version", version
        )
        # A full reload writes every current partition and may have dropped old ones.
        if changed_periods == store.changed_since(0):
            self.table.replace(closes)
        elif changed_periods.dates:
            self.table.upsert(closes)
        return self

    def latest(
        self, as_of: date | None = None, bloom_filter: BloomFilter | None = None
    ) -> DataFrame:
        """Return the same result as :func:`get_latest_prices` on the quotes up to ``as_of``.

        Without ``as_of``, no quotes are read. If given, ``bloom_filter`` restricts the result to
        its instruments, apart from a few false positives.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            return bloom_filter.sift(df) if bloom_filter else df

        closes = prefilter(self.table.read().drop("version"))
        if as_of:
            cutoff = date_literal(as_of)
            period = F.col(self.store.partition)
            as_of_period = self.store.period_of(cutoff)
            period_quotes = self.store.table.read().filter(
                (period == as_of_period) & (F.col("price_date") <= cutoff)
            )
            closes = closes.filter(period < as_of_period).unionByName(
                self._of(prefilter(period_quotes))
            )
        return closes.groupBy(*INSTRUMENT_KEYS).agg(
            F.max("last_date").alias("last_date"),
            F.max("quoted_on").alias("quoted_on"),
            F.max_by("price", "quoted_on").alias("price"),
        )

    def held_history(
        self,
        holdings: DataFrame,
        keys: Sequence[str],
        lookback_days: int = LOOKBACK_DAYS,
        as_of: date | None = None,
    ) -> PriceHistory:
        """Return the prices up to ``as_of`` needed for parametric VaR of materialized holdings.

        This covers each portfolio's lookback window and each held instrument's latest price.
        Partitions that overlap no window are pruned, including those between two windows.
        """
        store = self.store
        calendar = self.store.calendar(as_of)
        bloom_filter = BloomFilter.of(holdings, INSTRUMENT_KEYS)
        latest = self.latest(as_of, bloom_filter).withColumnRenamed(
            "quoted_on", "price_date"
        )
        latest = materialize(
            latest.filter(F.col("price").isNotNull()).select(*PRICE_KEY, "price")
        )
        priced = lookup(holdings, latest, INSTRUMENT_KEYS, "inner")
        end_dates = (
            priced.groupBy(*keys)
            .agg(F.max("price_date").alias("end"))
            .select("end")
            .distinct()
        )
        windows = calendar.with_window(end_dates, "end", lookback_days)
        periods = store.periods_of(
            windows.select(F.explode("window_days").alias("price_date"))
        )

        price_date = F.col("price_date")
        window_prices = daily_prices(
            store.in_periods(periods).filter(calendar.spans(price_date)),
            wanted=bloom_filter,
        )
        stale_prices = latest.withColumn("period", store.period_of(price_date)).filter(
            ~periods.holds("period")
        )
        return PriceHistory(
            window_prices[latest.columns].union(stale_prices[latest.columns]), calendar
        )

    def _of(self, quotes: DataFrame) -> DataFrame:
        period = self.store.period_of(F.col("price_date")).alias(self.store.partition)
        return get_latest_prices(quotes, period)
