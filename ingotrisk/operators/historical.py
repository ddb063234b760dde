"""Historical-simulation risk measures, computed from the output of ``valuation.revalue``."""

from collections.abc import Sequence
from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.rolling import rolling_quantile
from ingotrisk.functions.units import CENT
from ingotrisk.operators.valuation import with_returns
from ingotrisk.settings import CONFIDENCE


def historical_var(
    valuations: DataFrame, keys: Sequence[str], confidence: Column | float = CONFIDENCE
) -> DataFrame:
    """Compute unrounded one-day VaR, with the observation count and an ``ok``/``no_data`` status."""
    return valuations.select(
        *keys,
        series.value_at_risk(F.col("pnl"), confidence).alias("var"),
        _count("pnl").alias("n_obs"),
        F.when(_count("pnl") > 0, "ok").otherwise("no_data").alias("status"),
    )


def compute_relative_var(
    valuations: DataFrame, keys: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute VaR from the return quantile and the absolute portfolio value at the last return."""
    returns = with_returns(valuations).select(
        *keys, "returns.portfolio_return", "returns.portfolio_value"
    )
    return returns.select(
        *keys,
        _count("portfolio_return").alias("n_obs"),
        series.quantile(F.col("portfolio_return"), 1 - confidence).alias(
            "return_quantile"
        ),
        F.abs(F.try_element_at("portfolio_value", F.lit(-1))).alias("latest_value"),
    ).withColumn("var", 0.0 - F.col("return_quantile") * F.col("latest_value"))


def tail_length(confidence: float) -> Column:
    """Return the number of P&L observations in the ``1 - confidence`` tail, rounded up."""
    # In floating point 1 - 0.975 exceeds 1/40, which would round an integer tail length up by one.
    tail_fraction = 1 - Fraction(str(confidence))
    return F.ceil(_count("pnl") * tail_fraction.numerator / tail_fraction.denominator)


def expected_shortfall(
    valuations: DataFrame, keys: Sequence[str], confidence: float = 0.975
) -> DataFrame:
    """Compute the mean loss over the worst ``1 - confidence`` of days, and the maximum loss."""
    n_tail = tail_length(confidence)
    return valuations.select(
        *keys,
        _count("pnl").alias("n_obs"),
        n_tail.alias("n_tail"),
        (0.0 - series.mean(F.slice(F.sort_array("pnl"), 1, n_tail.cast("int")))).alias(
            "shortfall"
        ),
        (0.0 - F.array_min("pnl")).alias("worst_loss"),
    )


def compute_multi_day_var(
    valuations: DataFrame,
    keys: Sequence[str],
    horizon_days: int = 10,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute VaR from overlapping P&L over ``horizon_days`` valuation dates.

    For comparison, ``scaled_var`` is one-day VaR scaled by the square-root-of-time rule.
    """
    return valuations.withColumn(
        "moves", series.differences(F.col("values"), horizon_days)
    ).select(
        *keys,
        _count("moves").alias("n_obs"),
        series.value_at_risk(F.col("moves"), confidence).alias(f"var_{horizon_days}d"),
        (series.value_at_risk(F.col("pnl"), confidence) * sqrt(horizon_days)).alias(
            "scaled_var"
        ),
    )


def compute_volatility_scaled_var(
    valuations: DataFrame,
    keys: Sequence[str],
    decay: float = 0.94,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute VaR after rescaling each P&L by the ratio of current volatility to that on its date.

    Variance is an exponentially weighted moving average (EWMA) seeded with the mean squared P&L.
    """
    pnl = F.col("pnl")
    initial_variance = F.try_divide(series.sum_of_squares(pnl), F.size(pnl))
    weighted_squares = F.transform(pnl, lambda value: (1 - decay) * value * value)
    variances = series.decayed_sums(
        F.concat(F.array(initial_variance), weighted_squares), decay
    )
    current_variance = F.element_at("variances", -1)
    scaled_pnl = F.zip_with(
        pnl,
        series.drop_last(F.col("variances")),
        lambda value, variance: F.when(
            variance > 0, value * F.sqrt(current_variance / variance)
        ).otherwise(0.0),
    )
    return (
        valuations.withColumn("variances", variances)
        .withColumn("scaled", scaled_pnl)
        .select(
            *keys,
            _count("pnl").alias("n_obs"),
            F.sqrt(current_variance).alias("current_volatility"),
            series.value_at_risk(F.col("scaled"), confidence).alias("var"),
        )
    )


def stressed_var(
    valuations: DataFrame,
    keys: Sequence[str],
    period: int = 120,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute the maximum VaR over rolling windows of ``period`` P&L observations.

    The reported dates are those of the earliest window whose VaR is within a cent of the maximum.
    """
    indices = F.transform("pnl", lambda _, index: index)
    windows = rolling_quantile(
        F.col("pnl"),
        indices,
        series.drop_first(indices, period - 1),
        span=period,
        probability=1 - confidence,
        min_count=period,
    )
    is_near_worst = F.transform(
        "quantiles", lambda value: value <= F.col("worst") + CENT
    )
    start_index = F.when(
        F.col("worst").isNotNull(), F.array_position(is_near_worst, True)
    ).cast("int")
    # Each P&L is labelled with its end date, so the nth window starts at zero-based date index n.
    return (
        valuations.select(*keys, "dates", windows["quantiles"].alias("quantiles"))
        .withColumn("worst", F.array_min("quantiles"))
        .withColumn("first", start_index)
        .select(
            *keys,
            _count("quantiles").alias("n_periods"),
            (0.0 - F.col("worst")).alias("stressed_var"),
            F.get("dates", F.col("first")).alias("period_start"),
            F.get("dates", F.col("first") + period - 1).alias("period_end"),
        )
    )


def _count(array_column: str) -> Column:
    return F.size(array_column).cast("long")
