"""Risk parity: rescale a portfolio's metals so that each contributes equally to its variance.

Let the rows of ``Z`` be the metals' centred, L2-normalized P&L series, and ``rho`` the correlation
shrinkage factor. The weights ``y``, scaled by each metal's standard deviation, must satisfy
``y * (rho * Z u + (1 - rho) * y) = 1`` with ``u = Z'y``. Given the portfolio series ``u``, each
weight is the root of an independent quadratic. Newton's method therefore runs on ``u``, which has
one entry per date regardless of the number of metals, and needs only sums over the metals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.units import CENT
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import (
    MAX_ROWS_IN_TASK,
    lookup,
    select_where,
    split_by_group_size,
)
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    filter_to_priced_dates,
    roll_up,
)
from ingotrisk.operators.vectors import compute_gram_matrices, sum_series
from ingotrisk.session import materialize, materialize_as_parquet

_MAX_STEPS = 200

Values = TypeVar("Values", np.ndarray, Column)


class _NewtonSearch(NamedTuple):
    """Damped Newton solver state: the best point so far, its residual norm and the next step."""

    point: np.ndarray
    error: float
    step: np.ndarray

    def advance(self, weighted_sum: np.ndarray, gram: np.ndarray) -> _NewtonSearch:
        """Accept the step if it lowers the residual norm, otherwise halve it.

        ``weighted_sum`` and ``gram`` must be evaluated at ``point + step``.
        """
        trial = self.point + self.step
        residual = trial - weighted_sum
        error = np.linalg.norm(residual)
        if error >= self.error:
            return self._replace(step=self.step / 2)
        jacobian = np.eye(len(trial)) + gram.reshape(len(trial), len(trial))
        return _NewtonSearch(trial, error, -np.linalg.solve(jacobian, residual))

    def is_done(self) -> bool:
        return bool(
            np.linalg.norm(self.step) <= 1e-12 * (1 + np.linalg.norm(self.point))
        )


def risk_parity(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    shrinkage: float = 0.9,
    max_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Return the ``scale_factor`` (mean 1) and resulting ``risk_share`` per portfolio and metal.

    Covariances between metals are multiplied by ``shrinkage``, which makes the solution unique.
    Metals with a P&L standard deviation below one cent are excluded. Portfolios with more than
    ``max_in_task`` metals are distributed across tasks, with one pass per Newton step.
    """
    if not 0 <= shrinkage < 1:
        raise ValueError("shrinkage must be at least 0 and below 1")
    metals = materialize(compute_calendar_values(holdings, history, [*keys, "metal"]))
    small_portfolios, large_portfolios = split_by_group_size(metals, keys, max_in_task)
    factors = _solve_in_task(small_portfolios, keys, shrinkage)
    if large_portfolios is None:
        return factors
    return factors.unionByName(_solve_distributed(large_portfolios, keys, shrinkage))


def _weight(cov: Values, shrinkage: float) -> Values:
    """Return the positive root ``y`` of ``y * (cov + (1 - rho) * y) = 1``.

    ``cov`` is the metal's shrunk covariance with the portfolio, ``rho * Z u``. The quadratic
    formula is rearranged to avoid catastrophic cancellation for either sign of ``cov``.
    """
    abs_cov = (cov * cov) ** 0.5
    sqrt_discriminant = (cov * cov + 4 * (1 - shrinkage)) ** 0.5
    return 2 / (sqrt_discriminant + abs_cov) + (abs_cov - cov) / (2 * (1 - shrinkage))


def _compute_weight_sensitivity(weight: Values, shrinkage: float) -> Values:
    """Return the negative derivative of a weight with respect to its metal's entry of ``Z u``."""
    return shrinkage * weight * weight / (1 + (1 - shrinkage) * weight * weight)


def _solve_in_task(
    metals: DataFrame, keys: Sequence[str], shrinkage: float
) -> DataFrame:
    @F.pandas_udf(
        "place array<bigint>, scale_factor array<double>, risk_share array<double>"
    )
    def solve(portfolios: pd.Series) -> pd.DataFrame:
        solutions = [
            _solve_risk_parity(np.stack(values), shrinkage) for values in portfolios
        ]
        return pd.DataFrame(solutions, columns=["place", "scale_factor", "risk_share"])

    return (
        metals.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("metal", "values"))).alias("held"))
        .select(*keys, "held.metal", solve("held.values").alias("solved"))
        .select(*keys, "metal", "solved.*")
        .select(
            *keys,
            "metal",
            F.inline(F.arrays_zip("place", "scale_factor", "risk_share")),
        )
        .withColumn("metal", F.get("metal", F.col("place").cast("int")))
        .drop("place")
    )


def _solve_risk_parity(
    values: np.ndarray, shrinkage: float
) -> tuple[Sequence, Sequence, Sequence]:
    """Return the row indices, scale factors and risk shares of one portfolio's eligible metals."""
    pnl = np.diff(values[:, ~np.isnan(values).any(axis=0)])
    if pnl.shape[1] < 2:
        return [], [], []
    pnl -= pnl.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(pnl, axis=1)
    eligible_idx = np.flatnonzero(norms >= CENT * np.sqrt(pnl.shape[1] - 1))
    if len(eligible_idx) < 2:
        return eligible_idx, np.ones(len(eligible_idx)), np.ones(len(eligible_idx))
    # Only inner products matter, so use QR to reduce the dimension to at most the number of metals.
    vectors = np.linalg.qr(
        (pnl[eligible_idx] / norms[eligible_idx, None]).T, mode="r"
    ).T
    state = _NewtonSearch(
        np.zeros(vectors.shape[1]), np.inf, np.zeros(vectors.shape[1])
    )
    for _ in range(_MAX_STEPS):
        weights = _weight(shrinkage * vectors @ (state.point + state.step), shrinkage)
        state = state.advance(
            weights @ vectors,
            vectors.T * _compute_weight_sensitivity(weights, shrinkage) @ vectors,
        )
        if state.is_done():
            risk = weights * (
                shrinkage * vectors @ (weights @ vectors) + (1 - shrinkage) * weights
            )
            factors = weights / norms[eligible_idx]
            return eligible_idx, factors / factors.mean(), risk / risk.sum()
    raise ArithmeticError("risk parity did not converge")


def _solve_distributed(
    metals: DataFrame, keys: Sequence[str], shrinkage: float
) -> DataFrame:
    # Each task emits a dates-by-dates Gram matrix per iteration, so use few, large partitions.
    n_partitions = math.ceil(metals.count() / MAX_ROWS_IN_TASK)
    vectors = materialize(
        _normalize_metal_pnl(metals, keys).repartitionByRange(
            n_partitions, *keys, "metal"
        )
    )

    def compute_weights(states: DataFrame) -> DataFrame:
        trial = F.zip_with("search.point", "search.step", lambda a, b: a + b)
        cov = shrinkage * series.dot_product(F.col("row"), F.col("trial"))
        with_trial = lookup(
            vectors, states.select(*keys, trial.alias("trial")), keys, "inner"
        )
        with_cov = with_trial.withColumn("pull", cov).drop("trial")
        return with_cov.withColumn("weight", _weight(F.col("pull"), shrinkage))

    weight = F.col("weight")
    zeros = F.array_repeat(F.lit(0.0), F.max(F.size("row")))
    initial_state = [
        zeros.alias("point"),
        F.lit(np.inf).alias("error"),
        zeros.alias("step"),
    ]
    states = vectors.groupBy(*keys).agg(F.struct(*initial_state).alias("search"))
    for _ in range(_MAX_STEPS):
        weighted = compute_weights(states)
        sums = sum_series(weighted, keys, "row", weight)
        grams = compute_gram_matrices(
            weighted, keys, "row", _compute_weight_sensitivity(weight, shrinkage)
        )
        step_inputs = lookup(lookup(states, sums, keys), grams, keys)
        states = materialize_as_parquet(
            step_inputs.select(*keys, _newton_step_expr().alias("search"))
        )
        if states.where(~F.col("search.is_done")).isEmpty():
            return _compute_factors_and_shares(
                materialize(compute_weights(states)), keys, shrinkage
            )
    raise ArithmeticError("risk parity did not converge")


def _normalize_metal_pnl(metals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each eligible metal's P&L ``deviation`` and centred, L2-normalized P&L ``row``."""
    totals = roll_up(metals, keys).select(*keys, F.col("values").alias("total"))
    pnl = (
        lookup(metals, totals, keys)
        .withColumn("values", filter_to_priced_dates(F.col("values"), F.col("total")))
        .withColumn("pnl", series.differences(F.col("values")))
        .withColumn("pnl", series.demean(F.col("pnl")))
        .withColumn("deviation", series.sample_stddev(F.col("pnl")))
    )
    normalized_pnl = series.l2_normalize(F.col("pnl")).alias("row")
    return select_where(
        pnl, F.col("deviation") >= CENT, *keys, "metal", "deviation", normalized_pnl
    )


def _newton_step_expr() -> Column:
    @F.pandas_udf(
        "point array<double>, error double, step array<double>, is_done boolean"
    )
    def advance(
        states: pd.DataFrame, sums: pd.Series, grams: pd.Series
    ) -> pd.DataFrame:
        current = map(_NewtonSearch, states["point"], states["error"], states["step"])
        updated = list(map(_NewtonSearch.advance, current, sums, grams))
        return pd.DataFrame(updated).assign(
            is_done=[state.is_done() for state in updated]
        )

    return advance("search", "row", "gram")


def _compute_factors_and_shares(
    weighted: DataFrame, keys: Sequence[str], shrinkage: float
) -> DataFrame:
    weight = F.col("weight")
    portfolios = sum_series(weighted, keys, "row", weight).withColumnRenamed(
        "row", "portfolio"
    )
    cov = shrinkage * series.dot_product(F.col("row"), F.col("portfolio"))
    contributions = lookup(weighted, portfolios, keys).select(
        *keys,
        "metal",
        (weight / F.col("deviation")).alias("factor"),
        (weight * (cov + (1 - shrinkage) * weight)).alias("risk"),
    )
    contributions = materialize(contributions)
    totals = contributions.groupBy(*keys).agg(
        F.avg("factor").alias("mean"), F.sum("risk").alias("all")
    )
    return lookup(contributions, totals, keys).select(
        *keys,
        "metal",
        (F.col("factor") / F.col("mean")).alias("scale_factor"),
        (F.col("risk") / F.col("all")).alias("risk_share"),
    )
