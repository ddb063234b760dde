"""Revalue current holdings at historical prices.

Each holding is joined once to its instrument's full price series, and the series are summed per
portfolio. A missing price is NaN, which propagates through the sum and so marks exactly the dates
that a portfolio has to skip.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.functions.series import differences, drop_first, drop_last
from ingotrisk.operators.blocks import assign_blocks
from ingotrisk.operators.calendar import Calendar, lookback_slice_bounds
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import (
    BLOCK_COLUMN,
    MAX_ROWS_IN_TASK,
    blocked_lookup,
    broadcast_lookup,
    lookup,
    split_by_group_size,
)
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import reusable, run_concurrently

# Offsetting holdings leave floating-point residue, which must not become a return's denominator.
_ZERO_VALUE_TOLERANCE = 0.001


def materialize_inputs(
    holdings: DataFrame, history: PriceHistory
) -> tuple[DataFrame, PriceHistory]:
    """Materialize the holdings and the price series, for a job that reads them several times."""
    if history.stored_series is not None:
        return reusable(holdings), history
    steps = lambda: reusable(holdings), lambda: history.with_series(history.series())
    return tuple(run_concurrently(holdings.sparkSession, *steps))


def with_price_series(
    holdings: DataFrame,
    history: PriceHistory,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add each holding's calendar-aligned ``prices`` array, all NaN if it is never quoted.

    The series are broadcast if :func:`materialize_inputs` found them small enough, and are joined
    with ``join_fn`` otherwise.
    """
    series = history.series()
    join_fn = broadcast_lookup if history.series_fit_broadcast else join_fn
    priced = join_fn(holdings, series, series.drop("prices").columns)
    return priced.withColumn("prices", F.coalesce("prices", _all_nan_series(history)))


def compute_calendar_values(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    skip_key: str | None = None,
) -> DataFrame:
    """Return each portfolio's calendar-aligned ``values`` and its position and instrument counts.

    The value is NaN on dates where any holding is unpriced. Unlike VaR, these rows are additive.
    ``skip_key`` optionally names a key column with the number of oldest dates a portfolio skips.

    If the series can be broadcast, the narrow holdings are repartitioned by portfolio first and no
    series is shuffled. Otherwise the join runs in the blocks from :func:`assign_blocks`. In both
    cases, a very large portfolio stays distributed and shuffles one partial sum per task.
    """

    def aggregate_values(
        df: DataFrame, group_keys: Sequence[str], join_fn: Callable = lookup
    ) -> DataFrame:
        priced = with_price_series(df, history, join_fn).withColumnRenamed(
            "prices", "values"
        )
        if skip_key:
            priced = priced.withColumn(
                "values", drop_first(F.col("values"), F.col(skip_key))
            )
        counts = {"n_positions": F.sum("n_positions"), "n_instruments": F.count("*")}
        return sum_series(priced, group_keys, "values", F.col("net_volume"), counts)

    holdings, history = materialize_inputs(holdings, history)
    if not keys:
        return aggregate_values(holdings, keys)
    small_groups, large_groups = split_by_group_size(holdings, keys, MAX_ROWS_IN_TASK)
    if history.series_fit_broadcast:
        values = aggregate_values(small_groups.repartition(*keys), keys)
    else:
        blocks = assign_blocks(small_groups, keys, large=large_groups)
        values = aggregate_values(
            blocks.holdings, [BLOCK_COLUMN, *keys], blocks.join
        ).drop(BLOCK_COLUMN)
        if not blocks.are_whole:
            partial_sums = values.repartition(blocks.n_blocks, *keys)
            counts = {name: F.sum(name) for name in ("n_positions", "n_instruments")}
            return sum_series(partial_sums, keys, "values", totals=counts)
    if large_groups is None:
        return values
    return values.unionByName(
        aggregate_values(large_groups, keys, partial(blocked_lookup, groups=keys))
    )


def roll_up(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`compute_calendar_values` into higher-level portfolios."""
    return sum_series(
        values, keys, "values", totals={"n_positions": F.sum("n_positions")}
    )


def filter_to_priced_dates(series: Column, values: Column) -> Column:
    """Filter a calendar-aligned series to the dates on which ``values`` is not NaN."""
    return F.filter(series, lambda _, i: ~F.isnan(values[i]))


def drop_unpriced_dates(values: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert the output of :func:`compute_calendar_values` to valuations; see :func:`revalue`."""
    return _build_valuations(values.withColumn("dates", calendar.array))


def revalue(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    skip_key: str | None = None,
) -> DataFrame:
    """Return each portfolio's valuation: its fully priced ``dates``, ``values`` and ``pnl``.

    P&L is the change between consecutive priced dates, so it spans skipped dates unscaled and is
    one element shorter than the other two arrays. A portfolio with no fully priced date has empty
    arrays. See :func:`compute_calendar_values` for ``skip_key``.
    """
    values = compute_calendar_values(holdings, history, keys, skip_key)
    if not skip_key:
        return drop_unpriced_dates(values, history.calendar)
    dates = drop_first(history.calendar.array, F.col(skip_key))
    return _build_valuations(values.withColumn("dates", dates))


def revalue_per_history(
    holdings: DataFrame, histories: Mapping[str, PriceHistory], keys: Sequence[str]
) -> DataFrame:
    """Run :func:`revalue` for several price histories, identified by the ``history`` column.

    Each instrument's series are concatenated, so the holdings are joined only once and shuffle
    compression removes the redundancy between histories.
    """
    series_dfs = [
        history.series().withColumnRenamed("prices", name)
        for name, history in histories.items()
    ]
    filled_prices = [
        F.coalesce(name, _all_nan_series(history))
        for name, history in histories.items()
    ]
    series = reduce(
        lambda left, right: left.join(right, list(INSTRUMENT_KEYS), "full"), series_dfs
    )
    series = series.select(*INSTRUMENT_KEYS, F.concat(*filled_prices).alias("prices"))
    all_dates, history_structs = (), []
    for name, history in histories.items():
        values = F.slice("values", len(all_dates) + 1, history.calendar.n_dates).alias(
            "values"
        )
        dates = history.calendar.array.alias("dates")
        history_structs.append(F.struct(F.lit(name).alias("history"), values, dates))
        all_dates += history.calendar.dates
    combined_history = PriceHistory(
        next(iter(histories.values())).prices, Calendar(all_dates)
    ).with_series(series)
    all_values = compute_calendar_values(holdings, combined_history, keys)
    return _build_valuations(
        all_values.select(
            *all_values.drop("values").columns, F.inline(F.array(*history_structs))
        )
    )


def trim_to_lookback(
    valuations: DataFrame, end_date: Column, lookback_days: Column | int
) -> DataFrame:
    """Trim each valuation to its own window: ``end_date`` and the ``lookback_days`` before it."""
    n_before_window, n_in_window = lookback_slice_bounds(
        F.col("dates"), end_date, lookback_days
    )
    trimmed_cols = {
        name: F.slice(name, n_before_window + 1, n_in_window)
        for name in ("dates", "values")
    }
    return valuations.withColumns(trimmed_cols).withColumn(
        "pnl", differences(F.col("values"))
    )


def explode_valuations(valuations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per portfolio and priced date, numbered by ``seq``, with its value and P&L."""
    exploded = valuations.select(
        *keys,
        "values",
        F.posexplode(F.arrays_zip("dates", "values")).alias("seq", "day"),
    )
    return exploded.select(
        *keys,
        F.col("day.dates").alias("price_date"),
        "seq",
        F.col("day.values").alias("portfolio_value"),
        (F.col("day.values") - F.get("values", F.col("seq") - 1)).alias("pnl"),
    )


def get_latest_values(valuations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each portfolio's latest priced date and absolute value, or nulls if it has none."""
    return valuations.select(
        *keys,
        F.array_max("dates").alias("price_date"),
        F.abs(F.try_element_at("values", F.lit(-1))).alias("latest_value"),
    )


def with_returns(valuations: DataFrame) -> DataFrame:
    """Add ``returns``: ``(price_date, portfolio_value, portfolio_return)`` for each priced date.

    The change is divided by the absolute previous value, so a gain is positive for a net short
    portfolio too. The return from zero to zero is 0; from zero to any other value it is undefined
    and omitted.
    """

    def relative_change(value: Column, previous: Column) -> Column:
        change = F.try_divide(value - previous, F.abs(previous))
        return F.when(value == previous, 0.0).otherwise(change)

    cleaned_values = F.transform(
        "values", lambda v: F.when(F.abs(v) > _ZERO_VALUE_TOLERANCE, v).otherwise(0.0)
    )
    current_values = drop_first(F.col("values"))
    previous_values = drop_last(F.col("values"))
    daily_returns = F.arrays_zip(
        drop_first(F.col("dates")).alias("price_date"),
        current_values.alias("portfolio_value"),
        F.zip_with(current_values, previous_values, relative_change).alias(
            "portfolio_return"
        ),
    )
    valid_returns = F.filter(
        daily_returns, lambda day: day["portfolio_return"].isNotNull()
    )
    return valuations.withColumn("values", cleaned_values).withColumn(
        "returns", valid_returns
    )


def compute_holding_values(holdings: DataFrame, history: PriceHistory) -> DataFrame:
    """Return one row per holding and calendar date, with that date's price and value, or nulls."""
    daily_prices = F.arrays_zip(
        history.calendar.array.alias("price_date"), F.col("prices").alias("price")
    )
    return (
        with_price_series(holdings, history)
        .select(*holdings.columns, F.inline(daily_prices))
        .withColumn("price", F.nanvl("price", F.lit(None)))
        .withColumn("holding_value", F.col("net_volume") * F.col("price"))
    )


def _all_nan_series(history: PriceHistory) -> Column:
    return F.array_repeat(F.lit(math.nan), len(history.calendar.dates))


def _build_valuations(values: DataFrame) -> DataFrame:
    return (
        values.withColumn(
            "dates", filter_to_priced_dates(F.col("dates"), F.col("values"))
        )
        .withColumn("values", F.array_remove("values", math.nan))
        .withColumn("pnl", differences(F.col("values")))
    )
