"""Greedy selection of the holdings to close to reduce a portfolio's historical VaR fastest."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import instrument_label
from ingotrisk.functions.rolling import tail_losses
from ingotrisk.functions.units import CENT
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import MAX_ROWS_IN_TASK, lookup, split_by_group_size
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    materialize_inputs,
    filter_to_priced_dates,
    with_price_series,
)
from ingotrisk.session import materialize_as_parquet
from ingotrisk.settings import CONFIDENCE

_STEP_COLUMNS = ["instrument", "var_before", "var_after"]


def greedy_unwind(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    n_steps: int = 5,
    confidence: float = CONFIDENCE,
    max_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Return the instrument to close and the VaR before and after, per portfolio and ``step_no``.

    Each step closes the holding whose removal minimizes VaR over the portfolio's original dates.
    Ties within a cent are broken by the smallest label. The search stops early when no step
    reduces VaR by more than a cent. Portfolios with more than ``max_in_task`` holdings are
    distributed across tasks and take one pass per step.
    """
    holdings, history = materialize_inputs(holdings, history)
    small_portfolios, large_portfolios = split_by_group_size(
        holdings, keys, max_in_task
    )
    steps = _unwind_in_task(small_portfolios, history, keys, n_steps, confidence)
    if large_portfolios is None:
        return steps
    return steps.unionByName(
        _unwind_distributed(large_portfolios, history, keys, n_steps, confidence)
    )


def _unwind_in_task(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    n_steps: int,
    confidence: float,
) -> DataFrame:
    @F.pandas_udf("closed array<int>, path array<double>")
    def unwind_udf(volumes_batch: pd.Series, prices_batch: pd.Series) -> pd.DataFrame:
        plans = [
            _close_greedily(volumes, np.stack(prices), n_steps, confidence)
            for volumes, prices in zip(volumes_batch, prices_batch)
        ]
        return pd.DataFrame(plans, columns=["closed", "path"])

    holding = F.struct(instrument_label().alias("label"), "net_volume", "prices")
    step = F.col("step")
    return (
        with_price_series(holdings, history)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(holding)).alias("held"))
        .select(
            *keys,
            "held.label",
            unwind_udf("held.net_volume", "held.prices").alias("plan"),
        )
        .select("*", F.posexplode("plan.closed").alias("step", "place"))
        .select(
            *keys,
            (step + 1).alias("step_no"),
            F.get("label", F.col("place")).alias("instrument"),
            F.get("plan.path", step).alias("var_before"),
            F.get("plan.path", step + 1).alias("var_after"),
        )
    )


def _close_greedily(
    volumes: np.ndarray, prices: np.ndarray, n_steps: int, confidence: float
) -> tuple[list[int], list[float]]:
    """Return the row indices to close, in order, and the VaR initially and after each step."""
    pnl = volumes[:, None] * np.diff(prices[:, ~np.isnan(prices).any(axis=0)])
    if pnl.size == 0:
        return [], []
    closed_rows = []
    var_path = [float(tail_losses(pnl.sum(axis=0), confidence))]
    for _ in range(min(n_steps, len(pnl))):
        candidate_vars = tail_losses(pnl.sum(axis=0) - pnl, confidence)
        candidate_vars[closed_rows] = np.inf
        if candidate_vars.min() >= var_path[-1] - CENT:
            break
        closed_rows.append(
            int(np.argmax(candidate_vars <= candidate_vars.min() + CENT))
        )
        var_path.append(candidate_vars[closed_rows[-1]])
        pnl[closed_rows[-1]] = 0.0
    return closed_rows, var_path


def _unwind_distributed(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    n_steps: int,
    confidence: float,
) -> DataFrame:
    values = F.col("values")
    portfolio_values = compute_calendar_values(holdings, history, keys).select(
        *keys, values
    )
    price_changes = series.differences(filter_to_priced_dates(F.col("prices"), values))
    open_holdings = with_price_series(
        lookup(holdings, portfolio_values, keys), history
    ).select(
        *keys,
        instrument_label().alias("instrument"),
        F.transform(price_changes, lambda change: change * F.col("net_volume")).alias(
            "own"
        ),
        series.differences(filter_to_priced_dates(values, values)).alias("pnl"),
    )
    remaining_pnl = F.zip_with(
        "pnl", "own", lambda total_pnl, holding_pnl: total_pnl - holding_pnl
    )
    steps = []
    for step_no in range(1, n_steps + 1):
        candidates = materialize_as_parquet(
            open_holdings.withColumn("without", remaining_pnl)
            .withColumns(
                {
                    "var_before": series.value_at_risk(F.col("pnl"), confidence),
                    "var_after": series.value_at_risk(F.col("without"), confidence),
                }
            )
            .drop("without")
        )
        min_vars = candidates.groupBy(*keys).agg(F.min("var_after").alias("lowest"))
        reduces_var = F.col("lowest") < F.col("var_before") - CENT
        selected = materialize_as_parquet(
            lookup(candidates, min_vars, keys)
            .where(reduces_var & (F.col("var_after") <= F.col("lowest") + CENT))
            .groupBy(*keys)
            .agg(
                F.min(F.struct(*_STEP_COLUMNS, remaining_pnl.alias("pnl"))).alias(
                    "step"
                )
            )
        )
        steps.append(
            selected.select(*keys, F.lit(step_no).alias("step_no"), "step.*").drop(
                "pnl"
            )
        )
        if selected.isEmpty():
            break
        open_holdings = (
            lookup(candidates, selected, keys, "inner")
            .where(F.col("instrument") != F.col("step.instrument"))
            .select(*keys, "instrument", "own", "step.pnl")
        )
    return reduce(DataFrame.unionByName, steps)
