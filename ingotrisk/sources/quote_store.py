"""Date-partitioned storage for cleaned quotes.

Raw dates are strings, so any date filter has to scan and parse the full history. This store cleans
quotes once. Lookback and cross-section queries then resolve their dates from the stored calendar
and read only the overlapping partitions. Incremental loads prune partitions in the same way.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingotrisk.operators.calendar import (
    Calendar,
    CalendarTable,
    date_literal,
    subtract_days,
    add_day_numbers,
)
from ingotrisk.operators.cleaning import prepare_quotes
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.session import materialize
from ingotrisk.settings import LOOKBACK_DAYS
from ingotrisk.sources.inputs import spread
from ingotrisk.sources.ledger import IngestionLedger
from ingotrisk.sources.tables import VersionedTable

PERIODS = ("day", "week", "month", "year")

_KEY_COLUMNS = ("quote_id",)
_QUOTE_SCHEMA = (
    "quote_id bigint, price_date date, maturity date, quote_value double, metal string, "
    "exchange string, unit string, maturity_month string, instrument string, mt_quote double, "
    "valid boolean"
)
# Partition dates are clamped to this range so that mistyped years do not create extra partitions.
_FIRST_DATE = date(1970, 1, 1)
_LAST_DATE = date(2100, 1, 1)


class QuoteStore:
    """Quotes stored under ``folder`` and partitioned by ``period``, with a day-numbered calendar.

    Choose a period that yields partitions of a few hundred megabytes or more. Rows are sorted by
    date within each. Quotes with null dates have their own partition, which date filters skip.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month") -> None:
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {period!r}"
            )
        self.spark = spark
        self.period = period
        self.partition = f"price_{period}"
        path = f"{folder}/quotes_by_{period}"
        # An explicit schema avoids opening files for schema inference.
        schema = StructType.fromDDL(f"{_QUOTE_SCHEMA}, {self.partition} date")
        self.table = VersionedTable(
            spark,
            path,
            _KEY_COLUMNS,
            partition_by=self.partition,
            sort_by="price_date",
            schema=schema,
        )
        self.days = VersionedTable(spark, f"{path}_calendar")
        self.ledger = IngestionLedger(spark, f"{path}_ledger")

    def sync(self, data_dir: str) -> QuoteStore:
        """Ingest new raw quote files, or do a full reload if an ingested file has changed."""
        self.ledger.catch_up(
            data_dir,
            "raw_prices",
            lambda raw_df: self.load(prepare_quotes(spread(raw_df))),
            lambda raw_df: self.add(prepare_quotes(spread(raw_df))),
        )
        return self

    def load(self, quotes: DataFrame) -> None:
        """Overwrite the store with cleaned quotes. Large partitions are written in parallel."""
        self.table.replace(self._placed(quotes))
        self._number_days(self._stamped(self.table.read()))

    def add(self, quotes: DataFrame) -> None:
        """Append cleaned quotes for new or past dates, reading only the affected partitions.

        IDs already in the target partitions are skipped, so an interrupted call is safe to retry.
        """
        batch = materialize(self._placed(quotes))
        partition_col = F.col(self.partition)
        periods, has_null_dates = batch.agg(
            F.collect_set(partition_col), F.bool_or(partition_col.isNull())
        ).first()
        predicate = Calendar(tuple(sorted(periods))).holds(self.partition)
        self.table.insert_new(
            batch, predicate | partition_col.isNull() if has_null_dates else predicate
        )
        dates = self._stamped(batch)
        if self.days.exists():
            dates = dates.union(self.days.read().select(*dates.columns))
        self._number_days(dates)

    def calendar(self, as_of: date | None = None) -> CalendarTable:
        """Return the dates up to ``as_of`` that have at least one quote, valid or not."""
        calendar = CalendarTable(self.days.read().drop("version"))
        return calendar.until(as_of) if as_of else calendar

    def read(self) -> DataFrame:
        """Read all quotes, including those with null dates."""
        return self.table.read().drop(self.partition)

    def changed_since(self, version: int) -> Calendar:
        """Return the start dates of partitions written after the given quote table version."""
        return self.periods_of(self.days.read().filter(F.col("version") > version))

    def periods_of(self, df: DataFrame, column: str = "price_date") -> Calendar:
        """Return the partitions for a date column (under 50,000 even with daily partitioning)."""
        return Calendar.of(
            df.select(self.period_of(F.col(column)).alias(column)), column
        )

    def in_periods(self, periods: Calendar) -> DataFrame:
        """Read quotes from the given partitions, which need not be contiguous."""
        return (
            self.table.read().filter(periods.holds(self.partition)).drop(self.partition)
        )

    def between(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read quotes in an inclusive date range; the result is empty if either bound is None."""
        start = date_literal(start_date)
        end = date_literal(end_date)
        partition_filter = F.col(self.partition).between(
            self.period_of(start), self.period_of(end)
        )
        df = self.table.read().filter(
            partition_filter & F.col("price_date").between(start, end)
        )
        return df.drop(self.partition)

    def on(self, day: date | None = None) -> DataFrame:
        """Read quotes for a single date, defaulting to the latest."""
        day = day or self.calendar().newest
        return self.between(day, day)

    def lookback(
        self, days: int = LOOKBACK_DAYS, as_of: date | None = None
    ) -> DataFrame:
        """Read quotes for the latest date up to ``as_of`` and the preceding ``days`` days."""
        latest_date = self.calendar(as_of).newest
        return self.between(
            latest_date and subtract_days(latest_date, days), latest_date
        )

    def window(
        self,
        days: int = LOOKBACK_DAYS,
        as_of: date | None = None,
        bloom_filter: BloomFilter | None = None,
    ) -> PriceHistory:
        """Return daily prices for a :meth:`lookback` window, which is all historical VaR needs.

        Given a ``bloom_filter`` of instruments, nearly all other instruments are excluded.
        """
        calendar = self.calendar(as_of).lookback(days)
        quotes = self.between(min(calendar.dates, default=None), calendar.newest)
        return PriceHistory.from_quotes(quotes, calendar, wanted=bloom_filter)

    def period_of(self, day: Column) -> Column:
        """Return the partition value for a date."""
        min_date = date_literal(_FIRST_DATE)
        max_date = date_literal(_LAST_DATE)
        clamped = (
            F.when(day < min_date, min_date)
            .when(day > max_date, max_date)
            .otherwise(day)
        )
        return clamped if self.period == "day" else F.trunc(clamped, self.period)

    def _placed(self, quotes: DataFrame) -> DataFrame:
        df = quotes.withColumn(self.partition, self.period_of(F.col("price_date")))
        return df.select(*self.table.schema.names).hint("rebalance", self.partition)

    def _stamped(self, quotes: DataFrame) -> DataFrame:
        """Return the non-null dates of newly written quotes with the current table ``version``."""
        version = F.lit(self.table.version()).alias("version")
        return quotes.filter(F.col("price_date").isNotNull()).select(
            "price_date", version
        )

    def _number_days(self, versioned_dates: DataFrame) -> None:
        dates = versioned_dates.groupBy("price_date").agg(
            F.max("version").alias("version")
        )
        self.days.replace(add_day_numbers(dates))
