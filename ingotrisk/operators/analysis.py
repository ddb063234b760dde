"""Entry points for historical and parametric VaR, for a single run or a table of requests."""

import logging
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.normal import normal_quantiles
from ingotrisk.functions.units import format_dollars
from ingotrisk.operators import parametric
from ingotrisk.operators.calendar import build_calendar, lookback_slice_bounds
from ingotrisk.operators.cleaning import POSITION_TYPES, TEXT
from ingotrisk.operators.historical import historical_var
from ingotrisk.operators.holdings import PORTFOLIO_KEYS, level_holdings
from ingotrisk.operators.outliers import count_unresolved_outliers, summarize_quotes
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import (
    broadcast_lookup,
    fits_broadcast,
    salted_lookup,
)
from ingotrisk.operators.valuation import trim_to_lookback, revalue
from ingotrisk.session import materialize, materialize_all, run_concurrently
from ingotrisk.settings import HISTORICAL, PARAMETRIC, TOTAL, VarSettings

log = logging.getLogger(__name__)

REQUEST_LEVELS = (
    TOTAL,
    *(name for name, dtype in POSITION_TYPES.items() if dtype == TEXT),
    "maturity_month",
)


class VarInputs(NamedTuple):
    """Materialized holdings and price history for a run, with quote and outlier counts."""

    holdings: DataFrame
    history: PriceHistory
    n_quotes: int
    n_outliers: int


class VarRun(NamedTuple):
    """Results of a VaR run, with its inputs and its quote and outlier counts."""

    results: DataFrame
    holdings: DataFrame
    history: PriceHistory
    n_quotes: int
    n_outliers: int


class ValidatedRequests(NamedTuple):
    """Valid runs (one per request and level), errors, and the required levels and lookbacks."""

    runs: DataFrame
    problems: DataFrame
    levels: list[str]
    longest_lookbacks: dict[str, int]


def value_at_risk(
    positions: DataFrame, history: PriceHistory, settings: VarSettings = VarSettings()
) -> DataFrame:
    """Return ``level``, ``member``, ``var``, ``n_obs`` and ``status`` per requested portfolio.

    If a portfolio's VaR cannot be computed, ``var`` is null and ``status`` gives the reason.
    """
    return portfolio_var(
        level_holdings(positions, settings.levels), history, PORTFOLIO_KEYS, settings
    )


def checked_var(
    positions: DataFrame, quotes: DataFrame, settings: VarSettings = VarSettings()
) -> VarRun:
    """Compute :func:`value_at_risk` from cleaned quotes, along with quote and outlier counts."""
    inputs = prepare_var_inputs(positions, quotes, settings.levels)
    return VarRun(
        portfolio_var(inputs.holdings, inputs.history, PORTFOLIO_KEYS, settings),
        *inputs,
    )


def prepare_var_inputs(
    positions: DataFrame, quotes: DataFrame, levels: Sequence[str]
) -> VarInputs:
    """Net cleaned positions by level, and aggregate cleaned quotes into prices and counts.

    The calendar, prices and counts all come from a single pass over the quotes. Outliers trigger
    a warning but are not removed from the VaR input.
    """
    holdings, summary = run_concurrently(
        quotes.sparkSession,
        lambda: materialize(level_holdings(positions, levels)),
        lambda: materialize(summarize_quotes(quotes)),
    )
    count_exprs = [
        F.sum(column) for column in ("n_quotes", "n_outliers", F.size("open_dates"))
    ]
    calendar, (n_quotes, n_outliers, n_unresolved) = run_concurrently(
        quotes.sparkSession,
        lambda: build_calendar(summary.select(F.explode("dates").alias("price_date"))),
        lambda: summary.agg(*map(F.zeroifnull, count_exprs)).first(),
    )
    n_outliers += count_unresolved_outliers(summary, quotes) if n_unresolved else 0
    log_level = logging.WARNING if n_outliers else logging.INFO
    log.log(
        log_level, "%d of %d cleaned quotes are price outliers", n_outliers, n_quotes
    )
    return VarInputs(
        holdings, PriceHistory.from_entries(summary, calendar), n_quotes, n_outliers
    )


def portfolio_var(
    holdings: DataFrame,
    history: PriceHistory,
    keys: tuple[str, ...],
    settings: VarSettings = VarSettings(),
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Compute VaR by ``keys``. ``also`` can add ``n_positions`` or ``n_instruments`` columns."""
    if settings.as_of:
        history = history.until(settings.as_of)
    if settings.method == HISTORICAL:
        valuations = revalue(holdings, history.lookback(settings.lookback_days), keys)
        return historical_var(valuations, keys + also, settings.confidence)
    returns = parametric.with_holding_returns(
        holdings, history, keys, settings.lookback_days
    )
    return parametric.parametric_var(
        parametric.portfolio_volatility(returns, keys),
        keys + also,
        settings.confidence,
        settings.horizon_days,
    )


def validate_requests(requests: DataFrame) -> ValidatedRequests:
    """Apply defaults to a request table and split it into valid runs and validation errors."""
    defaults = VarSettings()
    with_defaults = requests.select(
        "request_id",
        F.when(~F.col("historical"), PARAMETRIC).otherwise(HISTORICAL).alias("method"),
        F.coalesce("confidence", F.lit(defaults.confidence)).alias("confidence"),
        F.coalesce("lookback_days", F.lit(defaults.lookback_days)).alias(
            "lookback_days"
        ),
        F.coalesce("holding_period", F.lit(defaults.horizon_days)).alias(
            "horizon_days"
        ),
        F.array_distinct(F.coalesce("levels", F.lit(list(defaults.levels)))).alias(
            "levels"
        ),
    )
    confidence = F.col("confidence")
    level = F.coalesce("level", F.lit("null"))
    problem = (
        F.when(
            ~((confidence > 0) & (confidence < 1)),
            "rejected: confidence is not within (0, 1)",
        )
        .when(F.col("lookback_days") < 0, "rejected: lookback_days is below 0")
        .when(F.col("horizon_days") < 1, "rejected: holding_period is below 1")
        .when(F.size("levels") == 0, "asks for no level")
        .when(
            ~level.isin(*REQUEST_LEVELS),
            F.concat(F.lit("skips the unknown level "), level),
        )
    )
    validated = with_defaults.withColumn("level", F.explode_outer("levels")).withColumn(
        "problem", problem
    )
    validated = materialize(validated)
    problems = validated.select("request_id", "problem").dropna().distinct()
    runs = validated.filter(F.col("problem").isNull()).drop("levels", "problem")
    methods = [HISTORICAL, PARAMETRIC]
    max_lookback_exprs = [
        F.max(F.when(F.col("method") == method, F.col("lookback_days")))
        for method in methods
    ]
    levels, *lookbacks = runs.agg(
        F.sort_array(F.collect_set("level")), *max_lookback_exprs
    ).collect()[0]
    lookbacks = {method: days or 0 for method, days in zip(methods, lookbacks)}
    return ValidatedRequests(runs, problems, levels, lookbacks)


def run_requests(
    positions: DataFrame, history: PriceHistory, requests: ValidatedRequests
) -> DataFrame:
    """Compute the VaR of every portfolio in every request.

    Positions and quotes are read once regardless of the number of requests. Requests that differ
    only in confidence or horizon share all computation except the final step.
    """
    holdings = level_holdings(positions, requests.levels)
    holdings, entries = materialize_all(holdings, history.entries())
    history = PriceHistory.from_entries(entries, history.calendar)
    keys = ["request_id", *PORTFOLIO_KEYS, "method"]
    join_fn = broadcast_lookup if fits_broadcast(requests.runs) else salted_lookup

    def get_run_holdings(method_runs: DataFrame, *setting_columns: str) -> DataFrame:
        level_settings = method_runs.select("level", *setting_columns).distinct()
        return join_fn(holdings, level_settings, ["level"], "inner")

    def run_historical(runs: DataFrame) -> DataFrame:
        max_window = history.lookback(requests.longest_lookbacks[HISTORICAL])
        # Revalue each level only over the longest lookback requested for that level.
        level_lookbacks = runs.groupBy("level").agg(
            F.max("lookback_days").alias("days")
        )
        n_older, _ = lookback_slice_bounds(
            max_window.calendar.array, history.calendar.end, F.col("days")
        )
        run_holdings = get_run_holdings(
            level_lookbacks.withColumn("n_older", F.zeroifnull(n_older)), "n_older"
        )
        valuations = revalue(
            run_holdings, max_window, [*PORTFOLIO_KEYS, "n_older"], skip_key="n_older"
        )
        run_valuations = join_fn(valuations, runs, ["level"], "inner")
        trimmed = trim_to_lookback(
            run_valuations, history.calendar.end, F.col("lookback_days")
        )
        return historical_var(trimmed, keys, F.col("confidence"))

    def run_parametric(runs: DataFrame) -> DataFrame:
        group_keys = ["lookback_days", *PORTFOLIO_KEYS]
        returns = parametric.with_holding_returns(
            get_run_holdings(runs, "lookback_days"),
            history,
            group_keys,
            requests.longest_lookbacks[PARAMETRIC],
            lookback_key="lookback_days",
        )
        volatilities = parametric.portfolio_volatility(returns, group_keys)
        runs = runs.withColumn("z_score", normal_quantiles("confidence"))
        var = parametric.scaled_var(F.col("z_score"), F.col("horizon_days"))
        return join_fn(volatilities, runs, ["level", "lookback_days"], "inner").select(
            *keys, var.alias("var"), "n_obs", "status"
        )

    is_historical = F.col("method") == HISTORICAL
    historical_results, parametric_results = run_concurrently(
        holdings.sparkSession,
        lambda: run_historical(requests.runs.filter(is_historical)),
        lambda: run_parametric(requests.runs.filter(~is_historical)),
    )
    return historical_results.unionByName(parametric_results)


def add_report_labels(results: DataFrame) -> DataFrame:
    """Add the report ``section``, ``title`` and formatted amount (``var_text``) to each VaR row."""
    is_total = F.col("level") == TOTAL
    heading = F.translate("level", f"{ascii_lowercase} ", f"{ascii_uppercase}_")
    section = F.concat(F.lit("VaR_by_"), heading)
    title = F.translate(section, "_", " ")
    return results.select(
        *PORTFOLIO_KEYS,
        F.when(is_total, "Total_VaR").otherwise(section).alias("section"),
        F.when(is_total, "Total VaR (USD)").otherwise(title).alias("title"),
        "var",
        format_dollars(F.col("var")).alias("var_text"),
        "n_obs",
        "status",
    )
