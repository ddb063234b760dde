"""Data quality checks for price history: completeness, staleness and portfolio impact of gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    with_instrument_keys,
    instrument_label,
)
from ingotrisk.operators.calendar import AnyCalendar, add_day_numbers
from ingotrisk.operators.prices import (
    PRICE_KEY,
    PriceHistory,
    group_by_instrument,
    instrument_date_window,
    select_valid_quotes,
)
from ingotrisk.operators.relational import lookup, measured_lookup, select_where
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import materialize


def compute_calendar_coverage(quotes: DataFrame) -> DataFrame:
    """Return each quote date's index, days since the previous date, and coverage counts."""
    day = F.col("price_date")
    is_valid = F.col("valid")
    dated_quotes = select_where(
        quotes,
        day.isNotNull(),
        day,
        F.when(is_valid, F.col("exchange")).alias("exchange"),
        F.when(is_valid, F.col("instrument")).alias("instrument"),
    )
    return add_day_numbers(
        dated_quotes.groupBy(day, "exchange")
        .agg(
            F.count("*").alias("n_quotes"),
            F.count_distinct("instrument").alias("n_instruments"),
        )
        .groupBy(day)
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.sum("n_instruments").alias("n_instruments"),
            F.count("exchange").alias("n_exchanges"),
        )
    )


def find_missing_price_days(
    holdings: DataFrame, history: PriceHistory, keys: Sequence[str]
) -> DataFrame:
    """Count each portfolio's unpriced positions and instruments on dates with missing prices."""
    return (
        _with_missing_dates(holdings, history)
        .select(*keys, "n_positions", F.explode("missing").alias("price_date"))
        .groupBy(*keys, "price_date")
        .agg(
            F.sum("n_positions").alias("n_missing"), F.count("*").alias("n_instruments")
        )
    )


def list_panel_repairs(
    returns: DataFrame, calendar: AnyCalendar, keys: Sequence[str], lookback_days: int
) -> DataFrame:
    """List the exclusions and forward fills needed to make each portfolio's panel gap-free.

    ``returns`` is the output of ``parametric.with_holding_returns``. The ``event`` is one of:

    * ``left_out``: an ``instrument``, held in ``n`` positions, has no price in the window.
    * ``dropped_day``: a ``price_date`` precedes the first price of ``n`` remaining instruments.
    * ``filled_day``: ``n`` prices are forward-filled on a later ``price_date``.
    """
    first_priced = F.col("first_priced")
    day_index = F.col("place") + 1
    holdings = materialize(
        returns.select(*with_instrument_keys(keys), "n_positions", first_priced)
    )
    excluded_events = holdings.filter(first_priced.isNull()).select(
        *keys,
        F.lit("left_out").alias("event"),
        instrument_label().alias("instrument"),
        F.col("n_positions").alias("n"),
    )
    start_counts = (
        holdings.filter(first_priced.isNotNull())
        .groupBy(*keys, first_priced)
        .count()
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(first_priced, "count")).alias("starts"))
    )

    def add_if_not_started(acc: Column, start: Column) -> Column:
        return F.when(
            start["first_priced"] > day_index, acc + start["count"]
        ).otherwise(acc)

    priced_flags = F.transform(
        "returns", lambda value: value.isNotNull().cast("double")
    )
    totals = {"n_held": F.count(first_priced), "window_end": F.max("window_end")}
    priced_counts = sum_series(
        returns.withColumn("n_priced", priced_flags), keys, "n_priced", totals=totals
    )
    priced_counts = calendar.with_window(priced_counts, "window_end", lookback_days)
    n_not_started = F.col("n_waiting")
    n_unquoted = F.col("n_held") - F.col("n_quoted").cast("long")
    day_events = (
        lookup(priced_counts, start_counts, keys, "inner")
        .select("*", F.posexplode("n_priced").alias("place", "n_quoted"))
        .filter((F.col("n_quoted") > 0) & (n_unquoted > 0))
        .withColumn(
            "n_waiting",
            F.aggregate("starts", F.lit(0).cast("long"), add_if_not_started),
        )
        .select(
            *keys,
            F.when(n_not_started > 0, "dropped_day")
            .otherwise("filled_day")
            .alias("event"),
            F.element_at("window_days", day_index).alias("price_date"),
            F.when(n_not_started > 0, n_not_started).otherwise(n_unquoted).alias("n"),
        )
    )
    return excluded_events.unionByName(day_events, allowMissingColumns=True)


def find_coverage_blockers(
    holdings: DataFrame, history: PriceHistory, keys: Sequence[str]
) -> DataFrame:
    """Return the holdings with missing price dates.

    ``n_sole`` counts the dates that the portfolio would recover by backfilling that holding alone.
    """
    blockers = materialize(
        _with_missing_dates(holdings, history).filter(F.size("missing") > 0)
    )
    single_cause_dates = (
        blockers.select(*keys, F.explode("missing").alias("day"))
        .groupBy(*keys, "day")
        .count()
        .groupBy(*keys)
        .agg(
            F.collect_list(F.when(F.col("count") == 1, F.col("day"))).alias(
                "single_cause"
            )
        )
    )
    return lookup(blockers, single_cause_dates, keys).select(
        *with_instrument_keys(keys),
        F.size("missing").cast("long").alias("n_missing"),
        F.size(F.array_intersect("missing", "single_cause"))
        .cast("long")
        .alias("n_sole"),
        F.array_min("missing").alias("first_missing"),
        F.array_max("missing").alias("last_missing"),
    )


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps between an instrument's consecutive prices during which its exchange traded."""
    exchange_window = Window.partitionBy("exchange").orderBy("price_date")
    trading_days = (
        prices.select("exchange", "price_date")
        .distinct()
        .withColumns(
            {
                "session_no": F.row_number().over(exchange_window),
                "session_before": F.lag("price_date").over(exchange_window),
                "session_after": F.lead("price_date").over(exchange_window),
            }
        )
    )
    instrument_window = instrument_date_window()
    n_missing_days = (
        F.col("session_no") - F.lag("session_no").over(instrument_window) - 1
    )
    return (
        lookup(prices, trading_days, ["exchange", "price_date"])
        .select(
            *INSTRUMENT_KEYS,
            F.lag("session_after").over(instrument_window).alias("gap_start"),
            F.col("session_before").alias("gap_end"),
            n_missing_days.cast("long").alias("n_days"),
            F.lag("price").over(instrument_window).alias("price_before"),
            F.col("price").alias("price_after"),
        )
        .filter(F.col("n_days") > 0)
    )


def find_stale_runs(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` priced dates with an unchanged daily high.

    The high is compared because duplicate quotes do not affect it.
    """
    instrument_window = instrument_date_window()
    flags = {
        "moved": ~F.col("high").eqNullSafe(F.lag("high").over(instrument_window)),
        "is_last": F.lead("price_date").over(instrument_window).isNull(),
    }
    return (
        prices.withColumns(flags)
        .withColumn(
            "run_start",
            F.max(F.when(F.col("moved"), F.col("price_date"))).over(instrument_window),
        )
        .groupBy(*INSTRUMENT_KEYS, "run_start")
        .agg(
            F.max("price_date").alias("run_end"),
            F.count("*").alias("n_days"),
            F.max("high").alias("price"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def reconcile_prices(
    delivered: DataFrame, landed: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return the daily price mismatches between two sets of cleaned quotes.

    Only the delivered instruments are compared, each over its delivered date range.
    """
    delivered = materialize(
        select_valid_quotes(delivered, "mt_quote")
        .groupBy(*PRICE_KEY)
        .agg(F.avg("mt_quote").alias("file_price"))
    )
    date_ranges = delivered.groupBy(*INSTRUMENT_KEYS).agg(
        F.min("price_date").alias("first"), F.max("price_date").alias("last")
    )
    landed_in_range = measured_lookup(
        select_valid_quotes(landed, "mt_quote"), date_ranges, INSTRUMENT_KEYS, "inner"
    ).filter(F.col("price_date").between(F.col("first"), F.col("last")))
    mismatch_type = (
        F.when(F.col("landed_price").isNull(), "only_in_files")
        .when(F.col("file_price").isNull(), "only_landed")
        .when(F.abs(F.col("file_price") - F.col("landed_price")) > tolerance, "changed")
    )
    return (
        delivered.unionByName(landed_in_range, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(
            F.max("file_price").alias("file_price"),
            F.avg("mt_quote").alias("landed_price"),
        )
        .select(
            *PRICE_KEY, mismatch_type.alias("difference"), "file_price", "landed_price"
        )
        .filter(F.col("difference").isNotNull())
    )


def _with_missing_dates(holdings: DataFrame, history: PriceHistory) -> DataFrame:
    all_dates = history.calendar.array
    missing_dates = F.array_except(all_dates, F.collect_list("price_date"))
    gaps = group_by_instrument(history.prices).agg(missing_dates.alias("missing"))
    return lookup(holdings, gaps, INSTRUMENT_KEYS).withColumn(
        "missing", F.coalesce("missing", all_dates)
    )
