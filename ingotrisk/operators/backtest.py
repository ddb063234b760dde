"""Backtest historical VaR against subsequent losses, and check it against VaR limits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.parsing import clean_text
from ingotrisk.functions.rolling import rolling_quantile
from ingotrisk.functions.units import CENT
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.relational import get_top_row_per_key, lookup
from ingotrisk.settings import CONFIDENCE, LOOKBACK_DAYS

# Cumulative probability thresholds for the amber and red zones of the Basel traffic-light test.
_AMBER_THRESHOLD = 0.95
_RED_THRESHOLD = 0.9999


def run_backtest(
    valuations: DataFrame,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
    min_obs: int = 100,
) -> DataFrame:
    """Compare each day's P&L with the rolling VaR of the preceding ``lookback_days`` days.

    Days with fewer than ``min_obs`` observations in the window are skipped. A breach is a loss
    that exceeds VaR by more than a cent.
    """
    epoch_days = F.transform("price_date", F.unix_date)
    rolling_stats = rolling_quantile(
        F.col("pnl"),
        epoch_days,
        F.transform(epoch_days, lambda day: day - 1),
        span=lookback_days,
        probability=1 - confidence,
        min_count=min_obs,
    )
    return (
        valuations.select(
            *keys, series.drop_first(F.col("dates")).alias("price_date"), "pnl"
        )
        .withColumn("past", rolling_stats)
        .select(*keys, "price_date", "pnl", "past.*")
        .select(
            *keys, F.inline(F.arrays_zip("price_date", "counts", "quantiles", "pnl"))
        )
        .filter(F.col("counts") >= min_obs)
        .select(
            *keys,
            "price_date",
            F.col("counts").alias("n_obs"),
            (0.0 - F.col("quantiles")).alias("var"),
            "pnl",
            (F.col("quantiles") - F.col("pnl") > CENT).alias("breach"),
        )
    )


def grade_backtest(
    backtest_results: DataFrame, keys: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute each portfolio's breach rate, Kupiec likelihood ratio and traffic-light zone."""
    expected_rate = 1 - confidence
    n_days = F.col("n_days")
    n_breaches = F.col("n_breaches")

    def log_ratio_term(count: Column, probability: float) -> Column:
        return F.when(count > 0, count * F.log(count / n_days / probability)).otherwise(
            0.0
        )

    cumulative_prob = _binomial_cdf(n_breaches, n_days, expected_rate)
    zone = (
        F.when((n_breaches == 0) | (cumulative_prob < _AMBER_THRESHOLD), "green")
        .when(cumulative_prob < _RED_THRESHOLD, "amber")
        .otherwise("red")
    )
    likelihood_ratio = 2 * (
        log_ratio_term(n_breaches, expected_rate)
        + log_ratio_term(n_days - n_breaches, confidence)
    )
    return (
        backtest_results.groupBy(*keys)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if("breach").alias("n_breaches"),
            F.max(F.when(F.col("breach"), F.col("price_date"))).alias("last_breach"),
        )
        .select(
            *keys,
            n_days,
            n_breaches,
            (n_breaches / n_days).alias("breach_rate"),
            likelihood_ratio.alias("likelihood_ratio"),
            zone.alias("zone"),
            "last_breach",
        )
    )


def compute_limit_utilisation(
    book_vars: DataFrame, limits: DataFrame, as_of: Column
) -> DataFrame:
    """Compare each book's ``var`` with its latest limit effective on or before ``as_of``.

    A null limit cancels any earlier limit. The status is ``no_limit``, ``no_var``, ``breach``
    (limit exceeded by more than a cent) or ``within``.
    """
    effective_limits = limits.withColumn(
        "source_book", clean_text(F.col("source_book"))
    ).filter(F.col("source_book").isNotNull() & (F.col("valid_from") <= as_of))
    var, limit = F.col("var"), F.col("var_limit")
    status = (
        F.when(limit.isNull(), "no_limit")
        .when(var.isNull(), "no_var")
        .when(var - limit > CENT, "breach")
        .otherwise("within")
    )
    return lookup(
        book_vars,
        get_top_row_per_key(effective_limits, BOOK_KEYS, ["valid_from", "limit_id"]),
        BOOK_KEYS,
    ).select(
        *BOOK_KEYS,
        var,
        "limit_id",
        limit,
        F.when(limit > 0, var / limit).alias("utilisation"),
        status.alias("status"),
    )


def _binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return ``P(X <= successes)``, computing each term in log space to avoid underflow."""
    odds = probability / (1 - probability)

    def build_state(log_term: Column, previous_total: Column | float) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            (previous_total + F.exp(log_term)).alias("total"),
        )

    def add_next_term(acc: Column, k: Column) -> Column:
        return build_state(
            acc["log_term"] + F.log((trials - k + 1) / k * odds), acc["total"]
        )

    initial_state = build_state(trials * math.log1p(-probability), 0.0)
    success_counts = series.drop_first(F.sequence(F.lit(0), successes))
    return F.aggregate(success_counts, initial_state, add_next_term)["total"]
