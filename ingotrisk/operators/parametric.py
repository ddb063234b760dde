"""Variance-covariance VaR for any number of portfolios, without building a covariance matrix.

Each portfolio has its own panel: its instruments' prices within the lookback from its latest price,
forward-filled over the union of their dates, starting once every instrument has been priced.
Two properties avoid materializing that panel for each portfolio:

* Covariance is bilinear, so ``w'Cw`` is the variance of one series, the weighted sum of returns.
* On a panel date, an instrument's return is either its return since its own previous price, or 0
  because the price was forward-filled. Its returns are therefore the same in every portfolio, and
  only the selected dates differ.

See ``panel`` to build the explicit panel and covariance matrix for inspection.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import INSTRUMENT_KEYS, with_instrument_keys
from ingotrisk.operators.blocks import assign_blocks
from ingotrisk.operators.calendar import align_to_calendar, lookback_slice_bounds
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import (
    BLOCK_COLUMN,
    MAX_ROWS_IN_TASK,
    blocked_lookup,
    broadcast_lookup,
    fits_broadcast,
    lookup,
    select_where,
    split_by_group_size,
)
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import materialize, reusable, run_concurrently
from ingotrisk.settings import CONFIDENCE, HORIZON_DAYS, LOOKBACK_DAYS


def normal_quantile(confidence: float) -> float:
    """Return the one-sided standard normal z-score for a confidence level."""
    return NormalDist().inv_cdf(confidence)


def with_holding_returns(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    lookback_days: int = LOOKBACK_DAYS,
    lookback_key: str | None = None,
) -> DataFrame:
    """Add each holding's latest ``price`` and its ``returns`` within its portfolio's window.

    The window starts at calendar offset ``n_older``. A return is null on a date without a price,
    and NaN on division by zero. ``first_priced`` is the one-based index of the holding's first
    price in the window; it is null if there is none, which excludes the holding from VaR.
    ``lookback_key`` optionally names a key column that holds a shorter per-portfolio lookback.
    If portfolios span several blocks, :data:`BLOCK_COLUMN` is kept for per-block pre-aggregation.
    """
    holdings, instrument_returns = run_concurrently(
        holdings.sparkSession,
        lambda: reusable(holdings),
        lambda: materialize(_compute_instrument_returns(history, lookback_days)),
    )
    can_broadcast = fits_broadcast(instrument_returns)
    join_fn = broadcast_lookup if can_broadcast else lookup
    window_ends = (
        join_fn(
            holdings,
            instrument_returns.select(*INSTRUMENT_KEYS, "quoted_on"),
            INSTRUMENT_KEYS,
        )
        .groupBy(*keys)
        .agg(F.max("quoted_on").alias("window_end"))
    )
    windows = history.calendar.with_window(window_ends, "window_end", lookback_days)
    if lookback_key:
        n_trimmed, _ = lookback_slice_bounds(
            F.col("window_days"), F.col("window_end"), F.col(lookback_key)
        )
        windows = windows.withColumn("n_older", F.col("n_older") + n_trimmed)
    windowed_holdings = lookup(holdings, windows.drop("window_days"), keys)
    if can_broadcast:
        # Shuffle by portfolio while rows are still narrow, so tasks can sum the series locally.
        joined = broadcast_lookup(
            windowed_holdings.hint("rebalance", *keys),
            instrument_returns,
            INSTRUMENT_KEYS,
        )
    else:
        joined = _join_series_in_blocks(
            materialize(windowed_holdings), instrument_returns, keys
        )

    def slice_to_window(column_name: str) -> Column:
        return series.drop_first(
            F.col(column_name), F.col("n_older") - F.col("n_left_out")
        )

    first_priced = F.nullif(
        F.array_position(slice_to_window("is_priced"), True).cast("int"), F.lit(0)
    )
    window_columns = {
        "returns": slice_to_window("returns"),
        "first_priced": first_priced,
    }
    return joined.withColumns(window_columns).drop("is_priced", "n_left_out")


def portfolio_volatility(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`with_holding_returns` to portfolio values, daily volatility and status.

    ``portfolio_value`` is absolute tonnes times price and ``gross`` is the absolute exposure, both
    before netting; they differ only if a price is negative. ``moves`` is the dollar P&L series whose
    standard deviation measures the risk. It starts at calendar offset ``n_before`` and is null on
    dates outside the panel.

    The status is the first match of ``zero_gross``, ``undefined_return``, ``no_data`` (all three
    have null volatility), ``partial`` (an instrument was excluded) and ``ok``.
    """
    price = F.col("price")
    is_included = F.col("first_priced").isNotNull()
    exposure = F.col("net_volume") * price
    has_stale_zero_price = (
        is_included & (price == 0) & (F.col("quoted_on") < F.col("window_end"))
    )
    # Each aggregate function is also used to merge its own per-block partial results.
    agg_specs = {
        "n_positions": (F.sum, F.col("n_positions")),
        "n_instruments": (lambda count: F.zeroifnull(F.sum(count)), F.lit(1)),
        "portfolio_value": (_sum_or_zero, F.col("gross_volume") * price),
        "gross": (_sum_or_zero, F.col("gross_volume") * F.abs(price)),
        "net_value": (_sum_or_zero, exposure),
        "n_older": (F.max, F.col("n_older")),
        "panel_start": (
            lambda index: F.zeroifnull(F.max(index)),
            F.col("first_priced"),
        ),
        "is_whole": (F.bool_and, is_included),
        "carries_zero": (F.bool_or, has_stale_zero_price),
    }
    agg_exprs = {name: agg_fn(amount) for name, (agg_fn, amount) in agg_specs.items()}
    if BLOCK_COLUMN in returns.columns:
        partial_sums = sum_series(
            returns, [BLOCK_COLUMN, *keys], "returns", exposure, agg_exprs
        )
        agg_exprs = {
            name: agg_fn(F.col(name)) for name, (agg_fn, _) in agg_specs.items()
        }
        portfolio_sums = sum_series(
            partial_sums.repartition(*keys), keys, "returns", totals=agg_exprs
        )
    else:
        portfolio_sums = sum_series(returns, keys, "returns", exposure, agg_exprs)
    observed_pnl = F.col("observed")
    n_obs = F.size("observed")
    is_undefined = F.array_contains(observed_pnl, math.nan) | (
        F.col("carries_zero") & (n_obs > 0)
    )
    status = (
        F.when(F.col("gross") == 0, "zero_gross")
        .when(is_undefined, "undefined_return")
        .when(n_obs < 2, "no_data")
        .when(~F.col("is_whole"), "partial")
        .otherwise("ok")
    )
    volatility = series.sample_stddev(observed_pnl) / F.col("gross")
    return (
        portfolio_sums.withColumn(
            "moves", series.drop_first(F.col("returns"), F.col("panel_start"))
        )
        .withColumn("observed", F.array_compact("moves"))
        .withColumns(
            {
                "n_before": F.col("n_older") + F.col("panel_start"),
                "n_obs": n_obs.cast("long"),
                "status": status,
            }
        )
        .withColumn(
            "volatility", F.when(F.col("status").isin("ok", "partial"), volatility)
        )
        .drop(
            "returns", "observed", "n_older", "panel_start", "is_whole", "carries_zero"
        )
    )


def unrounded_var(z_score: Column | float) -> Column:
    """Return the one-day VaR for a row of :func:`portfolio_volatility`."""
    return F.col("portfolio_value") * F.col("volatility") * z_score


def scaled_var(
    z_score: Column | float, horizon_days: Column | int = HORIZON_DAYS
) -> Column:
    """Round one-day VaR to cents, then scale by the square root of time without re-rounding."""
    return F.round(unrounded_var(z_score), 2) * F.sqrt(F.lit(horizon_days))


def parametric_var(
    volatilities: DataFrame,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each portfolio's zero-mean normal VaR, observation count and status."""
    var = scaled_var(normal_quantile(confidence), horizon_days)
    return volatilities.select(*keys, var.alias("var"), "n_obs", "status")


def build_confidence_ladder(
    volatilities: DataFrame,
    keys: Sequence[str],
    confidence_pcts: Sequence[float] = (95, 99),
    horizons: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute each portfolio's VaR for every confidence level (in percent) and horizon."""
    parameter_grid = [
        F.struct(
            F.lit(confidence_pct).alias("confidence_pct"),
            F.lit(days).alias("horizon_days"),
            F.lit(normal_quantile(confidence_pct / 100)).alias("z_score"),
        )
        for confidence_pct in confidence_pcts
        for days in horizons
    ]
    return volatilities.select("*", F.inline(F.array(*parameter_grid))).select(
        *keys,
        "confidence_pct",
        "horizon_days",
        "z_score",
        scaled_var(F.col("z_score"), F.col("horizon_days")).alias("var"),
        "status",
    )


def component_var(
    returns: DataFrame, keys: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Allocate each non-zero VaR across its included holdings from :func:`with_holding_returns`.

    A holding's share is the covariance of its dollar P&L with the portfolio's, divided by the
    portfolio's variance. The shares sum to 1, and a hedge has a negative share.
    """
    z_score = normal_quantile(confidence)
    portfolios = select_where(
        portfolio_volatility(returns, keys),
        scaled_var(z_score) != 0,
        *keys,
        "gross",
        "n_before",
        "moves",
        series.mean(F.array_compact("moves")).alias("mean_move"),
        unrounded_var(z_score).alias("var"),
    )
    portfolios = portfolios.withColumn(
        "moves", F.transform("moves", lambda pnl: pnl - F.col("mean_move"))
    ).withColumn("spread", series.dot_product(F.col("moves"), F.col("moves")))
    exposure = F.col("net_volume") * F.col("price")
    panel_returns = series.drop_first(
        F.col("returns"), F.col("n_before") - F.col("n_older")
    )
    return (
        lookup(
            returns.filter(F.col("first_priced").isNotNull()), portfolios, keys, "inner"
        )
        .withColumn(
            "var_share",
            exposure
            * series.dot_product(panel_returns, F.col("moves"))
            / F.col("spread"),
        )
        .select(
            *with_instrument_keys(keys),
            (exposure / F.col("gross")).alias("weight"),
            "var_share",
            (F.col("var_share") * F.col("var")).alias("component_var"),
        )
    )


def _join_series_in_blocks(
    holdings: DataFrame, instrument_returns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join series too large to broadcast, splitting only very large portfolios across tasks."""
    small_portfolios, large_portfolios = split_by_group_size(
        holdings, keys, MAX_ROWS_IN_TASK
    )
    blocks = assign_blocks(small_portfolios, keys, large=large_portfolios)
    joined = blocks.join(blocks.holdings, instrument_returns, INSTRUMENT_KEYS)
    if not blocks.are_whole:
        return joined
    if large_portfolios is None:
        return joined.drop(BLOCK_COLUMN)
    return joined.drop(BLOCK_COLUMN).unionByName(
        blocked_lookup(large_portfolios, instrument_returns, INSTRUMENT_KEYS, keys)
    )


def _compute_instrument_returns(history: PriceHistory, lookback_days: int) -> DataFrame:
    """Compute each instrument's latest price and its returns over the lookback ending on that date.

    No portfolio window containing the instrument can start earlier, so the first ``n_left_out``
    calendar dates are not stored, however long the history is. The instrument's first-ever price
    has a return of 0.
    """

    def to_return_entry(entry: Column, index: Column) -> Column:
        previous_price = F.get("quoted", index - 1)["value"]
        daily_return = (
            F.when(previous_price.isNull(), 0.0)
            .when(previous_price == 0, math.nan)
            .otherwise(entry["value"] / previous_price - 1)
        )
        is_in_lookback = F.datediff("quoted_on", entry["day"]) <= lookback_days
        return F.when(
            is_in_lookback,
            F.struct(entry["day"].alias("day"), daily_return.alias("value")),
        )

    latest_entry = F.try_element_at("quoted", F.lit(-1))
    latest_columns = latest_entry["day"].alias("quoted_on"), latest_entry[
        "value"
    ].alias("price")
    priced_instruments = select_where(
        history.entries(),
        latest_entry.isNotNull(),
        *INSTRUMENT_KEYS,
        "quoted",
        *latest_columns,
    )
    return (
        history.calendar.with_window(priced_instruments, "quoted_on", lookback_days)
        .withColumnRenamed("n_older", "n_left_out")
        .withColumn(
            "entries", F.filter(F.transform("quoted", to_return_entry), F.isnotnull)
        )
        .withColumn(
            "returns", align_to_calendar(F.col("entries"), F.col("window_days"))
        )
        .withColumn(
            "is_priced", F.transform("returns", lambda value: value.isNotNull())
        )
        .drop("quoted", "entries", "window_days")
    )


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))
