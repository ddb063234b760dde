"""Read the input tables, each a ``<name>.parquet`` file or directory in one data directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.calendar import (
    MAX_LITERAL_DATES,
    AnyCalendar,
    Calendar,
    build_calendar,
)
from ingotrisk.operators.cleaning import (
    ACTIVITY_TYPES,
    POSITION_TYPES,
    QUOTE_TYPES,
    clean_table,
    prepare_lots,
    prepare_positions,
    prepare_quotes,
)
from ingotrisk.operators.holdings import level_holdings, net_holdings
from ingotrisk.operators.prices import PriceHistory, daily_prices
from ingotrisk.operators.relational import select_where
from ingotrisk.operators.sieve import BloomFilter
from ingotrisk.session import materialize, run_concurrently
from ingotrisk.settings import DAILY_LEVELS, LOOKBACK_DAYS
from ingotrisk.sources.deliveries import POSITION_HEADERS, PRICE_HEADERS, read_records

log = logging.getLogger(__name__)

_POSITION_COLUMNS_DDL = ", ".join(f"{name} string" for name in POSITION_TYPES)
_QUOTE_COLUMNS_DDL = ", ".join(f"{name} string" for name in QUOTE_TYPES)
_ACTIVITY_COLUMNS_DDL = ", ".join(f"{name} string" for name in ACTIVITY_TYPES)

SCHEMAS = {
    "raw_positions": f"position_id bigint, {_POSITION_COLUMNS_DDL}",
    "raw_prices": f"quote_id bigint, {_QUOTE_COLUMNS_DDL}",
    "position_files": "file_id bigint, source_book string, received_at timestamp, content string",
    "price_files": "file_id bigint, received_at timestamp, content string",
    "price_updates": f"update_id bigint, sent_at timestamp, received_at timestamp, {_QUOTE_COLUMNS_DDL}",
    "position_updates": (
        "update_id bigint, position_id bigint, change_type string, sent_at timestamp, "
        f"received_at timestamp, {_POSITION_COLUMNS_DDL}"
    ),
    "market_activity": f"activity_id bigint, {_ACTIVITY_COLUMNS_DDL}",
    "quote_reviews": "review_id bigint, quote_id bigint, is_bad boolean",
    "book_limits": "limit_id bigint, source_book string, valid_from date, var_limit double",
    "var_requests": (
        "request_id bigint, historical boolean, levels array<string>, confidence double, "
        "lookback_days int, holding_period int"
    ),
    "price_shocks": (
        "shock_id bigint, scenario string, metal string, exchange string, first_month date, "
        "last_month date, shock double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that ingests new files as they arrive."""
    # A streaming source path must be a directory or a glob; this glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def read_position_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered position files into records."""
    return read_records(read_table(spark, data_dir, "position_files"), POSITION_HEADERS)


def read_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered price files into records."""
    return read_records(read_table(spark, data_dir, "price_files"), PRICE_HEADERS)


def spread(df: DataFrame) -> DataFrame:
    """Repartition by the leading ID column if there are too few partitions to use the cores.

    Cleaning a row costs several times as much as shuffling it. Large tables are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw positions."""
    return prepare_positions(spread(read_table(spark, data_dir, "raw_positions")))


def read_lots(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the raw positions at the granularity needed to net by ``columns``."""
    return prepare_lots(read_table(spark, data_dir, "raw_positions"), columns)


def read_holdings(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read positions and net them by ``keys`` and instrument."""
    return net_holdings(read_lots(spark, data_dir, keys), keys)


def read_level_holdings(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = DAILY_LEVELS
) -> DataFrame:
    """Read positions and net them by level, member and instrument."""
    return level_holdings(read_lots(spark, data_dir, levels), levels)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw quotes."""
    return prepare_quotes(spread(read_table(spark, data_dir, "raw_prices")))


def read_prices(
    spark: SparkSession, data_dir: str, holdings: DataFrame | None = None
) -> DataFrame:
    """Read quotes and compute daily prices.

    Given materialized ``holdings``, a Bloom filter drops nearly all instruments that are not held.
    """
    bloom_filter = (
        None if holdings is None else BloomFilter.of(holdings, INSTRUMENT_KEYS)
    )
    return daily_prices(read_quotes(spark, data_dir), wanted=bloom_filter)


@dataclass(frozen=True)
class LandedQuotes:
    """Raw quotes and their calendar, supporting date-range reads with predicate pushdown.

    Raw dates are strings, so range filters cannot prune them. Each date has few distinct string
    forms, however, and an IN list of them is pushed down to Parquet to skip unmatched row groups.
    """

    raw: DataFrame
    calendar: AnyCalendar
    spellings: Mapping[str, date] | None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, max_date_strings: int = 20_000
    ) -> LandedQuotes:
        """Parse each distinct date string once, discarding the mapping if it exceeds the limit."""
        raw_df = read_table(spark, data_dir, "raw_prices")
        date_col = F.col("price_date")
        date_strings = select_where(
            raw_df.select(date_col).distinct(),
            F.lit(True),
            date_col.alias("text"),
            date_col,
        )
        parsed_df = select_where(
            clean_table(date_strings, QUOTE_TYPES), date_col.isNotNull(), "*"
        )
        date_map = dict(parsed_df.take(max_date_strings + 1))
        if len(date_map) > max_date_strings:
            log.warning(
                "Dates have over %d spellings, so no scan can skip any",
                max_date_strings,
            )
            return cls(raw_df, build_calendar(parsed_df), None)
        dates = tuple(sorted(set(date_map.values())))
        can_inline = len(dates) <= MAX_LITERAL_DATES
        return cls(
            raw_df,
            Calendar(dates) if can_inline else build_calendar(parsed_df),
            date_map,
        )

    def on(self, calendar: Calendar) -> DataFrame:
        """Return cleaned quotes between the calendar's first and last dates, inclusive."""
        if not self.spellings or not calendar.dates:
            return select_where(
                prepare_quotes(self.raw), calendar.spans(F.col("price_date")), "*"
            )
        start, end = calendar.dates[0], calendar.dates[-1]
        # Parseable date strings contain no quotes or backslashes, so they are safe as SQL literals.
        literals = [
            f"'{text}'" for text, day in self.spellings.items() if start <= day <= end
        ]
        filtered_df = self.raw.filter(
            f"price_date IN ({', '.join(literals) or 'NULL'})"
        )
        return prepare_quotes(spread(filtered_df))


def read_calendar(spark: SparkSession, data_dir: str) -> AnyCalendar:
    """Return the calendar of dates in the raw quotes."""
    return LandedQuotes.read(spark, data_dir).calendar


def read_history(spark: SparkSession, data_dir: str) -> PriceHistory:
    """Build the daily price history and its calendar from the raw quotes."""
    return PriceHistory.from_quotes(
        read_quotes(spark, data_dir), read_calendar(spark, data_dir)
    )


def load_holdings_with_history(
    holdings: DataFrame, data_dir: str
) -> tuple[DataFrame, PriceHistory]:
    """Return materialized holdings and a price history Bloom-filtered to their instruments."""
    spark = holdings.sparkSession

    def materialize_and_build_filter() -> tuple[DataFrame, BloomFilter]:
        materialized = materialize(holdings)
        return materialized, BloomFilter.of(materialized, INSTRUMENT_KEYS)

    steps = materialize_and_build_filter, lambda: read_calendar(spark, data_dir)
    (materialized, bloom_filter), calendar = run_concurrently(spark, *steps)
    return materialized, PriceHistory.from_quotes(
        read_quotes(spark, data_dir), calendar, wanted=bloom_filter
    )


def read_lookback_history(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> PriceHistory:
    """Read the price history for the lookback window ending on the latest quote date."""
    landed_quotes = LandedQuotes.read(spark, data_dir)
    window = landed_quotes.calendar.lookback(days)
    return PriceHistory.from_quotes(landed_quotes.on(window), window)
