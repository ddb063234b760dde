"""Historical VaR attribution. Values are additive across portfolios, but VaR is not."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import with_instrument_keys, instrument_label
from ingotrisk.functions.units import CENT
from ingotrisk.operators.blocks import assign_blocks_by_metal
from ingotrisk.operators.historical import historical_var, tail_length
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import (
    join_in_blocks,
    lookup,
    measured_lookup,
    select_where,
)
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    materialize_inputs,
    revalue,
    revalue_per_history,
    roll_up,
    drop_unpriced_dates,
    with_price_series,
)
from ingotrisk.session import materialize, reusable
from ingotrisk.settings import CONFIDENCE, TOTAL


def var_cube(
    holdings: DataFrame,
    history: PriceHistory,
    dimensions: Sequence[str],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute VaR for every grouping set of ``dimensions``, the key columns of the holdings.

    Prices are joined only at the finest grain; coarser groups sum the resulting value series.
    """
    grouping_sets = [
        F.struct(
            F.lit("+".join(subset) or TOTAL).alias("grouped_by"),
            *[
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in dimensions
            ],
        )
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    keys = ["grouped_by", *dimensions]
    base_values = compute_calendar_values(holdings, history, dimensions)
    values = roll_up(
        base_values.select(F.inline(F.array(*grouping_sets)), "n_positions", "values"),
        keys,
    )
    valuations = drop_unpriced_dates(values, history.calendar)
    return historical_var(valuations, [*keys, "n_positions"], confidence)


def diversification_benefit(
    holdings: DataFrame, history: PriceHistory, confidence: float = CONFIDENCE
) -> DataFrame:
    """Compare each business line's VaR with the sum of its books' standalone VaRs.

    ``holdings`` must be keyed by both business line and book.
    """
    is_line = F.col("is_line")
    keys = ["business_line", "is_line", "source_book"]
    holdings, history = materialize_inputs(holdings, history)
    # Net by business line first, so each price series is joined once per line, not once per book.
    sum_exprs = [F.sum(name).alias(name) for name in ("net_volume", "n_positions")]
    line_holdings = materialize(
        holdings.groupBy(*with_instrument_keys(["business_line"])).agg(*sum_exprs)
    )
    book_holdings = holdings.select(
        *line_holdings.columns, "source_book", F.lit(False).alias("is_line")
    )
    line_holdings = line_holdings.withColumn("is_line", F.lit(True))
    portfolios = book_holdings.unionByName(line_holdings, allowMissingColumns=True)
    return (
        historical_var(revalue(portfolios, history, keys), keys, confidence)
        .groupBy("business_line")
        .agg(
            F.count_if(~is_line).alias("n_books"),
            F.count_if(~is_line & F.col("var").isNull()).alias("n_without_var"),
            F.max(F.when(is_line, F.col("var"))).alias("line_var"),
            F.sum(F.when(~is_line, F.col("var"))).alias("standalone_var"),
        )
        .withColumn("benefit", F.col("standalone_var") - F.col("line_var"))
    )


def incremental_var(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute total VaR with and without each portfolio, over the dates the total is priced on."""
    portfolio_values = materialize(compute_calendar_values(holdings, history, keys))
    total_values = roll_up(portfolio_values, []).select("values").scalar()
    remaining_values = F.zip_with("whole", "values", lambda total, value: total - value)
    return (
        portfolio_values.withColumn("whole", total_values)
        .withColumn("rest", F.array_remove(remaining_values, math.nan))
        .withColumn("whole", F.array_remove("whole", math.nan))
        .withColumns(
            {
                f"{name}_pnl": series.differences(F.col(name))
                for name in ("whole", "rest")
            }
        )
        .select(
            *keys,
            series.value_at_risk(F.col("whole_pnl"), confidence).alias("total_var"),
            series.value_at_risk(F.col("rest_pnl"), confidence).alias("var_without"),
        )
        .withColumn("incremental_var", F.col("total_var") - F.col("var_without"))
    )


def worst_loss_days(
    holdings: DataFrame, history: PriceHistory, keys: Sequence[str], n_days: int = 5
) -> DataFrame:
    """Return each portfolio's worst P&L days and the holding with the largest loss on each.

    Amounts are compared in whole cents; ties are broken by earliest date and smallest label.
    """
    holdings, history = materialize_inputs(holdings, history)
    # Rounding is slow, so first filter to the days that could rank among the worst once rounded.
    cutoff = F.array_max(F.slice(F.sort_array("pnl"), 1, n_days)) + 2 * CENT
    candidate_days = F.filter("days", lambda day: day["pnl"] <= F.col("cutoff"))
    ranked_days = F.sort_array(
        F.transform(
            candidate_days,
            lambda day: F.struct(F.round(day["pnl"], 2), day.alias("day")),
        )
    )
    worst_days = select_where(
        revalue(holdings, history, keys),
        F.size("pnl") > 0,
        *keys,
        _dated_pnl_array().alias("days"),
        cutoff.alias("cutoff"),
    ).select(*keys, F.slice(ranked_days["day"], 1, n_days).alias("days"))
    loss_sort_key = F.struct(
        F.round("own_pnl", 2), instrument_label().alias("label"), "own_pnl"
    )
    return (
        _compute_holding_pnl(holdings, history, worst_days, keys)
        .groupBy(*keys, "place", "day")
        .agg(F.min(loss_sort_key).alias("loser"))
        .select(
            *keys,
            (F.col("place") + 1).alias("loss_rank"),
            "day.*",
            F.col("loser.label").alias("driver"),
            F.col("loser.own_pnl").alias("driver_pnl"),
        )
    )


def compute_shortfall_contributions(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    confidence: float = 0.975,
) -> DataFrame:
    """Allocate expected shortfall to holdings as their mean loss on the portfolio's tail days.

    Contributions sum to the expected shortfall and are negative for hedges. P&L ties at the tail
    boundary are broken by earliest date.
    """
    holdings, history = materialize_inputs(holdings, history)
    days_by_pnl = F.sort_array(F.arrays_zip("pnl", _dated_pnl_array().alias("day")))[
        "day"
    ]
    tail_days = F.slice(days_by_pnl, 1, tail_length(confidence).cast("int"))
    portfolio_tails = revalue(holdings, history, keys).select(
        *keys, tail_days.alias("days")
    )
    return (
        _compute_holding_pnl(holdings, history, portfolio_tails, keys)
        .groupBy(*with_instrument_keys(keys))
        .agg((0.0 - F.avg("own_pnl")).alias("contribution"))
    )


def compute_trade_impact(
    trades: DataFrame,
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add the portfolio's VaR before and after each trade, and the difference.

    Each trade has the key columns, an instrument and a ``net_volume``, and is evaluated
    independently of the others. Both VaRs use the same ``n_obs`` P&L observations, from dates on
    which both the portfolio and the trade are priced, so the difference reflects the trade rather
    than a change in the sample.
    """
    holdings, history = materialize_inputs(holdings, history)
    trades = reusable(trades)
    portfolios = compute_calendar_values(holdings, history, keys).select(
        *keys, "values"
    )
    base_values = F.coalesce(
        "values", F.array_repeat(F.lit(0.0), len(history.calendar.dates))
    )

    def apply_trade(volume: Column) -> Column:
        values = F.zip_with(
            base_values, "prices", lambda value, price: value + volume * price
        )
        return F.array_remove(values, math.nan)

    volume_by_state = {"before": F.lit(0.0), "after": F.col("net_volume")}
    # Trades are skewed towards a few books and instruments, so neither join can be partitioned by its key alone.
    if history.series_fit_broadcast:
        priced = with_price_series(measured_lookup(trades, portfolios, keys), history)
    else:
        priced = _join_prices_and_portfolios(trades, history, portfolios, keys)
    return (
        priced.withColumns(
            {state: apply_trade(volume) for state, volume in volume_by_state.items()}
        )
        .withColumns(
            {
                f"pnl_{state}": series.differences(F.col(state))
                for state in volume_by_state
            }
        )
        .select(
            *trades.columns,
            F.size("pnl_after").cast("long").alias("n_obs"),
            series.value_at_risk(F.col("pnl_before"), confidence).alias("var_before"),
            series.value_at_risk(F.col("pnl_after"), confidence).alias("var_after"),
        )
        .withColumn("var_impact", F.col("var_after") - F.col("var_before"))
    )


def explain_var_change(
    old_holdings: DataFrame,
    new_holdings: DataFrame,
    old_history: PriceHistory,
    new_history: PriceHistory,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Decompose each portfolio's VaR change into a position effect and a market effect.

    Position changes are applied first, then price changes. A portfolio missing from the old or
    new holdings has a VaR of 0 in that state.
    """

    def get_var(holdings_state: str, history_state: str) -> Column:
        is_state = (F.col("state") == holdings_state) & (
            F.col("history") == history_state
        )
        return F.when(
            F.bool_or(is_state), F.max(F.when(is_state, F.col("var")))
        ).otherwise(0.0)

    tagged_old = old_holdings.withColumn("state", F.lit("old"))
    all_holdings = materialize(
        tagged_old.unionByName(new_holdings.withColumn("state", F.lit("new")))
    )
    valuations = revalue_per_history(
        all_holdings, {"old": old_history, "new": new_history}, [*keys, "state"]
    )
    return (
        historical_var(valuations, [*keys, "state", "history"], confidence)
        .groupBy(*keys)
        .agg(
            get_var("old", "old").alias("var_before"),
            get_var("new", "old").alias("var_traded"),
            get_var("new", "new").alias("var_after"),
        )
        .withColumns(
            {
                "position_effect": F.col("var_traded") - F.col("var_before"),
                "market_effect": F.col("var_after") - F.col("var_traded"),
            }
        )
    )


def _join_prices_and_portfolios(
    df: DataFrame, history: PriceHistory, portfolios: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``prices`` and portfolio columns in blocks, to avoid shuffling a copy for every row."""

    def block_join(
        left: DataFrame, prices: DataFrame, instrument_keys: Sequence[str]
    ) -> DataFrame:
        blocks = assign_blocks_by_metal(left, keys)
        tables = [(portfolios, keys), (prices, instrument_keys)]
        return join_in_blocks(blocks.holdings, blocks.n_blocks, *tables)

    return with_price_series(df, history, block_join)


def _dated_pnl_array() -> Column:
    """Return a valuation's P&L as an array of ``(price_date, previous_date, pnl)`` structs."""
    return F.arrays_zip(
        series.drop_first(F.col("dates")).alias("price_date"),
        series.drop_last(F.col("dates")).alias("previous_date"),
        "pnl",
    )


def _compute_holding_pnl(
    holdings: DataFrame,
    history: PriceHistory,
    selected_days: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute each holding's ``own_pnl``, with one row per ``day`` in its portfolio's ``days``."""

    def get_price(date_column: str) -> Column:
        date_index = F.array_position(history.calendar.array, F.col(date_column)).cast(
            "int"
        )
        return F.element_at("prices", date_index)

    if history.series_fit_broadcast:
        priced = with_price_series(lookup(holdings, selected_days, keys), history)
    else:
        priced = _join_prices_and_portfolios(holdings, history, selected_days, keys)
    price_change = get_price("day.price_date") - get_price("day.previous_date")
    holding_days = priced.select("*", F.posexplode("days").alias("place", "day"))
    return holding_days.withColumn("own_pnl", F.col("net_volume") * price_change)
