"""Principal component analysis of returns, along each metal's curve and across the whole market.

The number of instruments is unbounded, but the number of dates is not. For large instrument sets,
components are therefore computed from the date-by-date Gram matrix, which has the same non-zero
eigenvalues as the covariance matrix.
"""

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.models.similarity import build_return_vectors
from ingotrisk.operators import parametric
from ingotrisk.operators.panel import compute_centred_returns
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import MAX_ROWS_IN_TASK, lookup, split_by_group_size
from ingotrisk.operators.vectors import compute_gram_matrices
from ingotrisk.session import materialize, run_concurrently
from ingotrisk.settings import CONFIDENCE, LOOKBACK_DAYS

_MIN_TRACE = 1e-15


def curve_factors(
    holdings: DataFrame,
    keys: Sequence[str],
    n_factors: int = 3,
    max_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Compute the leading eigenvalues and eigenvectors of each portfolio's return covariance.

    Portfolios with undefined covariance or zero variance are dropped. A portfolio with more than
    ``max_in_task`` instruments is first projected, across tasks, to ``n_factors`` values per
    instrument, so the row that is finally decomposed is no larger than the result itself.
    """

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            svds = [
                np.linalg.svd(np.stack(rows), full_matrices=False)
                for rows in batch["rows"]
            ]
            yield batch.drop(columns="rows").assign(
                squares=[values[:n_factors] ** 2 for _, values, _ in svds],
                loadings=[
                    list(_normalize_signs(vectors.T[:n_factors]))
                    for vectors, _, _ in svds
                ],
            )

    returns = compute_centred_returns(holdings, keys)
    returns = materialize(
        returns.withColumn("squares", series.sum_of_squares(F.col("returns")))
    )
    small_groups, large_groups = split_by_group_size(returns, keys, max_in_task)
    if large_groups is not None:
        small_groups = small_groups.unionByName(
            _project_on_leading_factors(large_groups, keys, n_factors)
        )
    # Zero-pad so the SVD also returns zero-eigenvalue eigenvectors when there are very few dates.
    padded = F.concat("returns", F.array_repeat(F.lit(0.0), n_factors)).alias("returns")
    matrices = (
        small_groups.groupBy(*keys, "n_obs")
        .agg(
            F.sort_array(F.collect_list(F.struct("instrument", padded))).alias(
                "members"
            ),
            F.when(F.count("squares") == F.count("*"), F.sum("squares")).alias(
                "all_squares"
            ),
        )
        .where(F.col("all_squares") >= _MIN_TRACE * (F.col("n_obs") - 1))
        .select(
            *keys,
            "n_obs",
            "all_squares",
            F.col("members.instrument").alias("instruments"),
            F.col("members.returns").alias("rows"),
        )
    )
    schema = matrices.drop("rows").schema.toDDL()
    return (
        matrices.mapInPandas(
            decompose, f"{schema}, squares array<double>, loadings array<array<double>>"
        )
        .select("*", F.posexplode("squares").alias("place", "square"))
        .select(
            *keys,
            (F.col("place") + 1).alias("factor_no"),
            (F.col("square") / (F.col("n_obs") - 1)).alias("factor_variance"),
            (F.col("square") / F.col("all_squares")).alias("explained"),
            "instruments",
            F.get("loadings", F.col("place")).alias("loadings"),
        )
    )


def market_factors(history: PriceHistory, n_factors: int = 5) -> np.ndarray:
    """Return the market's leading factors: one unit-norm row per factor, one column per date.

    Each instrument's clipped returns are scaled to the same norm, so all are weighted equally.
    """
    vectors = build_return_vectors(history)
    gram = compute_gram_matrices(vectors, [], "vector").collect()[0]["gram"]
    if not gram:
        return np.zeros((0, len(history.calendar.dates)))
    eigenvalues, factors = _leading_eigenvectors(np.array(gram), n_factors)
    return factors[eigenvalues > 1e-9]


def factor_var(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    n_factors: int = 5,
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Decompose each portfolio's parametric VaR into common (market factor) and specific risk.

    The portfolio's dollar P&L is regressed on the factors, using its return dates within the
    market lookback window. ``common_share`` is the fraction of variance explained, so the squares
    of ``common_var`` and ``specific_var`` sum to the square of ``parametric_var``. An erroneous
    price is included in that VaR and appears as specific risk. ``factor_exposures`` are in dollars
    per typical daily factor move. The decomposition is null if the portfolio has no VaR or too few
    observations to identify the factor exposures.
    """
    factors, returns = run_concurrently(
        holdings.sparkSession,
        lambda: market_factors(history.lookback(lookback_days), n_factors),
        lambda: parametric.with_holding_returns(holdings, history, keys, lookback_days),
    )
    lookback_offset = history.calendar.n_dates - factors.shape[1]
    factor_returns = factors.T * np.sqrt(factors.shape[1])

    @F.pandas_udf("common_share double, factor_exposures array<double>")
    def regress(pnl: pd.Series) -> pd.DataFrame:
        return _regress_on_factors(np.stack(pnl), factor_returns)

    def get_pnl_at(_: Column, date_index: Column) -> Column:
        pnl = F.get("moves", date_index + lookback_offset - F.col("n_before"))
        return F.when(F.col("volatility").isNotNull(), pnl)

    var = F.col("parametric_var")
    common_share = F.col("fit.common_share")
    aligned_pnl = F.transform(
        history.calendar.lookback(lookback_days).array, get_pnl_at
    )
    return (
        parametric.portfolio_volatility(returns, keys)
        .withColumns(
            {
                "parametric_var": parametric.scaled_var(
                    parametric.normal_quantile(confidence)
                ),
                "fit": regress(aligned_pnl),
            }
        )
        .select(
            *keys,
            var,
            (var * F.sqrt(common_share)).alias("common_var"),
            (var * F.sqrt(1 - common_share)).alias("specific_var"),
            "fit.*",
            "n_obs",
            "status",
        )
    )


def _regress_on_factors(pnl: np.ndarray, factors: np.ndarray) -> pd.DataFrame:
    """Fit OLS with an intercept to each row, ignoring NaNs, and return R squared and slopes."""
    observed, pnl = ~np.isnan(pnl), np.nan_to_num(pnl)
    n_obs = np.maximum(observed.sum(axis=1, keepdims=True), 1)
    centred = observed * (pnl - pnl.sum(axis=1, keepdims=True) / n_obs)
    factor_sums = observed @ factors
    xtx = np.tensordot(observed, factors[:, :, None] * factors[:, None], 1)
    xtx -= factor_sums[:, :, None] * (factor_sums / n_obs)[:, None]
    xty = centred @ factors
    slopes = (np.linalg.pinv(xtx, rtol=1e-12) @ xty[:, :, None])[:, :, 0]
    total_sum_squares = np.maximum((centred**2).sum(axis=1), np.finfo(float).tiny)
    r_squared = np.clip((slopes * xty).sum(axis=1) / total_sum_squares, 0, 1)
    fits = pd.DataFrame({"common_share": r_squared, "factor_exposures": list(slopes)})
    fits[n_obs[:, 0] <= factors.shape[1] + 1] = None
    return fits


def _project_on_leading_factors(
    returns: DataFrame, keys: Sequence[str], n_factors: int
) -> DataFrame:
    """Replace each return series with its projection onto its portfolio's leading factors."""

    @F.pandas_udf("array<array<double>>")
    def compute_principal_axes(grams: pd.Series) -> pd.Series:
        return pd.Series(
            [list(_leading_eigenvectors(gram, n_factors)[1]) for gram in grams]
        )

    has_returns = F.col("returns").isNotNull()
    grams = compute_gram_matrices(returns.where(has_returns), keys, "returns")
    axes = grams.select(*keys, compute_principal_axes("gram").alias("axes"))
    coordinates = F.transform(
        "axes", lambda axis: series.dot_product(F.col("returns"), axis)
    )
    projected = lookup(returns, axes, keys).withColumn(
        "returns", F.when(has_returns, coordinates)
    )
    return projected.drop("axes")


def _leading_eigenvectors(
    gram: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    dim = isqrt(len(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dim, dim))
    return eigenvalues[::-1][:n_components], _normalize_signs(
        eigenvectors.T[::-1][:n_components]
    )


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Resolve each row's sign ambiguity by making its largest-magnitude entry positive."""
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return vectors * np.where(largest < 0, -1.0, 1.0)
