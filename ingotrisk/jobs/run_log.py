"""Run VaR and record its results and diagnostics in a single event log table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.operators import parametric
from ingotrisk.operators.analysis import prepare_var_inputs, portfolio_var
from ingotrisk.operators.cleaning import prepare_lots, prepare_positions, prepare_quotes
from ingotrisk.operators.coverage import find_missing_price_days, list_panel_repairs
from ingotrisk.operators.holdings import PORTFOLIO_KEYS, find_unknown_levels
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.settings import HISTORICAL, VarSettings
from ingotrisk.sources.csv_files import union_books
from ingotrisk.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_LOG_COLUMNS = ("event", *PORTFOLIO_KEYS, "instrument", "price_date", "n", "var")
_FAILURE_STATUSES = ("no_data", "undefined_return", "zero_gross")


def write_run_log(
    raw_positions: DataFrame,
    raw_prices: DataFrame,
    output_dir: str,
    settings: VarSettings,
) -> DataFrame:
    """Run historical or parametric VaR, write the event log to ``var_run_log`` and return it.

    Every run logs ``positions_cleaned``, ``prices_cleaned`` and ``outliers`` with their counts in
    ``n``, each ``unknown_level``, and each portfolio's status with its ``var`` and observation
    count. A historical run adds each portfolio's ``skipped_day`` events with the number of unpriced
    positions; a parametric run adds the output of :func:`list_panel_repairs`. Unknown levels and
    portfolios whose VaR cannot be computed also log a warning, and do not block the others.
    """
    spark = raw_positions.sparkSession
    positions = prepare_lots(raw_positions, settings.levels)
    inputs = prepare_var_inputs(positions, prepare_quotes(raw_prices), settings.levels)
    history = inputs.history.until(settings.as_of) if settings.as_of else inputs.history
    compute_var = _run_historical if settings.method == HISTORICAL else _run_parametric
    results, diagnostics = compute_var(inputs.holdings, history, settings)

    run_events = [
        _build_event("positions_cleaned", F.count("*")),
        _build_event("prices_cleaned", inputs.n_quotes),
        _build_event("outliers", inputs.n_outliers),
        *(
            _build_event("unknown_level", level=name)
            for name in find_unknown_levels(positions, settings.levels)
        ),
    ]
    summary = prepare_positions(raw_positions).agg(F.array(*run_events).alias("events"))
    status_events = results.withColumnsRenamed({"status": "event", "n_obs": "n"})
    table = VersionedTable(spark, f"{output_dir}/var_run_log")
    table.replace(
        union_books([summary.select(F.inline("events")), diagnostics, status_events])[
            _LOG_COLUMNS
        ]
    )

    failures = (
        table.read()
        .filter(F.col("event").isin(*_FAILURE_STATUSES))
        .groupBy("level", "event")
    )
    for level, status, n_failed in failures.count().collect():
        log.warning(
            "%d portfolios of level %r have no VaR: %s", n_failed, level, status
        )
    return table.read()


def _run_historical(
    holdings: DataFrame, history: PriceHistory, settings: VarSettings
) -> tuple[DataFrame, DataFrame]:
    skipped = find_missing_price_days(
        holdings, history.lookback(settings.lookback_days), PORTFOLIO_KEYS
    )
    skipped = skipped.withColumns(
        {"event": F.lit("skipped_day"), "n": F.col("n_missing")}
    )
    return portfolio_var(holdings, history, PORTFOLIO_KEYS, settings), skipped


def _run_parametric(
    holdings: DataFrame, history: PriceHistory, settings: VarSettings
) -> tuple[DataFrame, DataFrame]:
    returns = parametric.with_holding_returns(
        holdings, history, PORTFOLIO_KEYS, settings.lookback_days
    )
    volatilities = parametric.portfolio_volatility(returns, PORTFOLIO_KEYS)
    results = parametric.parametric_var(
        volatilities, PORTFOLIO_KEYS, settings.confidence, settings.horizon_days
    )
    return results, list_panel_repairs(
        returns, history.calendar, PORTFOLIO_KEYS, settings.lookback_days
    )


def _build_event(
    name: str, n: Column | int | None = None, level: str | None = None
) -> Column:
    fields = F.struct(F.lit(name), F.lit(level), F.lit(None), F.lit(n))
    return fields.cast(
        "struct<event: string, level: string, instrument: string, n: bigint>"
    )
