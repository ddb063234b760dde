"""GARCH(1,1) with variance targeting, fitted independently for each instrument."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.calendar import collect_dated_entries
from ingotrisk.operators.prices import has_eligible_returns, compute_clipped_returns

_MAX_PERSISTENCE = 0.999
_GRID_STEP = 0.05
_REFINEMENTS = 4
_INSTRUMENT_BATCH_SIZE = 64
_FIT_COLUMNS = ["long_variance", "alpha", "beta", "log_likelihood", "next_volatility"]


def fit_garch(prices: DataFrame) -> DataFrame:
    """Estimate ``alpha`` and ``beta`` by maximum likelihood and forecast next-day volatility.

    Only instruments with enough returns are fitted. The variance starts at, and reverts to, the
    mean squared return. A grid search over the whole feasible region avoids poor local optima, and
    the best point is then refined on successively finer grids.
    """

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _INSTRUMENT_BATCH_SIZE):
                chunk = batch.iloc[start : start + _INSTRUMENT_BATCH_SIZE]
                fits = dict(zip(_FIT_COLUMNS, _fit_batch(chunk["returns"])))
                yield chunk.drop(columns="returns").assign(**fits)

    histories = (
        compute_clipped_returns(prices)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            F.count("*").alias("n_obs"),
            F.sort_array(collect_dated_entries(F.col("daily_return")))["value"].alias(
                "returns"
            ),
            has_eligible_returns().alias("is_lively"),
        )
        .where("is_lively")
        .drop("is_lively")
    )
    fields = [f"{name} string" for name in INSTRUMENT_KEYS] + ["n_obs bigint"]
    schema = ", ".join(fields + [f"{name} double" for name in _FIT_COLUMNS])
    return histories.mapInPandas(fit_batches, schema)


def _fit_batch(histories: pd.Series) -> tuple[np.ndarray, ...]:
    """Run a vectorised fit over a batch of instruments and return one array per fit column."""
    lengths = np.array([len(returns) for returns in histories])
    squared_returns = np.zeros((len(lengths), lengths.max()))
    for row, returns in enumerate(histories):
        squared_returns[row, : len(returns)] = returns**2
    long_run_variance = np.array([np.mean(returns**2) for returns in histories])

    n_steps = round(1 / _GRID_STEP)
    grid = _GRID_STEP * np.array(
        [(a, b) for a in range(n_steps) for b in range(n_steps - a)]
    )
    local_grid = np.array([(a, b) for a in range(-2, 3) for b in range(-2, 3)])
    rows = np.arange(len(lengths))
    best_params = np.zeros((len(lengths), 2))
    for offsets in [
        grid,
        *(local_grid * _GRID_STEP / 2**n for n in range(1, _REFINEMENTS + 1)),
    ]:
        candidates = np.maximum(best_params[:, None] + offsets, 0.0)
        # With alpha = 0 the variance is constant and beta is unidentified, so use (0, 0).
        is_feasible = (candidates.sum(axis=2) < _MAX_PERSISTENCE) & (
            candidates[..., 0] > 1e-9
        )
        candidates = np.where(is_feasible[..., None], candidates, 0.0)
        log_likelihood, forecast = _run_garch_filter(
            squared_returns, lengths, long_run_variance, candidates
        )
        best_index = log_likelihood.argmax(axis=1)
        best_params = candidates[rows, best_index]
    return (
        long_run_variance,
        *best_params.T,
        log_likelihood[rows, best_index],
        np.sqrt(forecast[rows, best_index]),
    )


def _run_garch_filter(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    long_run_variance: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and variance forecast per instrument and ``(alpha, beta)`` pair."""
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = long_run_variance[:, None] * (1 - alpha - beta)
    variance = np.broadcast_to(long_run_variance[:, None], alpha.shape)
    loss = np.zeros(alpha.shape)
    for day, squared_return in enumerate(squared_returns.T[..., None]):
        is_observed = (day < lengths)[:, None]
        loss += is_observed * (np.log(2 * np.pi * variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alpha * squared_return + beta * variance, variance
        )
    return -0.5 * loss, variance
