"""DuckDB SQL reference implementations of the ``parametric`` queries."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    BY_LEVEL_CTES,
    BY_METAL_CTES,
    DAILY_LEVELS_SQL,
    INSTRUMENT,
    LABEL,
    VAR_METHOD_CTES,
    AS_OF_INPUT_CTES,
    Z_99,
    Z_SCORES,
    holdings,
)

PARAMETRIC_VAR_BY_LEVEL = f"""
WITH {BY_LEVEL_CTES} SELECT p.level, p.member, var, n_obs, status FROM parametric"""

PARAMETRIC_VAR_AS_OF = f"""
WITH {AS_OF_INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, {VAR_METHOD_CTES}
SELECT p.level, p.member, var, n_obs, status FROM parametric"""

PARAMETRIC_VAR = f"""
WITH {BY_LEVEL_CTES} SELECT var, n_obs, status FROM parametric WHERE p.level = 'Total'"""

PORTFOLIO_VOLATILITY = f"""
WITH {BY_BOOK_CTES} SELECT p.*, portfolio_value, net_value, volatility, n_obs, status FROM parametric"""

VAR_CONFIDENCE_LADDER = f"""
WITH {BY_LEVEL_CTES}, {Z_SCORES}
SELECT p.*, (100 * confidence)::INT AS confidence_pct, horizon_days, z AS z_score,
    round(portfolio_value * volatility * z, 2) * sqrt(horizon_days) AS var, status
FROM parametric, z_scores, (VALUES (1), (5), (10)) horizons(horizon_days)
WHERE confidence_pct IN (95, 99)"""

VAR_HORIZON_SCALING = f"""
WITH {BY_BOOK_CTES} SELECT p.*, var * sqrt(10) AS var, n_obs, status FROM parametric"""

COMPONENT_VAR = f"""
WITH {BY_LEVEL_CTES}, betas AS (
    SELECT p, {INSTRUMENT}, covar_samp(daily_return, move) / var_samp(move) AS beta
    FROM panel JOIN weighted_returns USING (p, price_date) GROUP BY ALL)
SELECT p.level, p.member, {INSTRUMENT}, weight, weight * beta AS var_share,
    var_share * portfolio_value * volatility * {Z_99} AS component_var
FROM betas JOIN weights USING (p, {INSTRUMENT}) JOIN parametric USING (p)
WHERE var <> 0 AND p.level <> 'metal'"""

HELD_QUOTES = (
    f"WITH {BY_METAL_CTES} SELECT * FROM prices SEMI JOIN holdings USING ({INSTRUMENT})"
)

LOOKBACK_PER_PORTFOLIO = (
    f"WITH {BY_METAL_CTES} SELECT {INSTRUMENT}, price_date, price FROM own_prices"
)

FORWARD_FILL = f"""
WITH {BY_METAL_CTES}
SELECT {INSTRUMENT}, price_date, price, quoted IS NULL AND price IS NOT NULL AS filled
FROM carried"""

COMMON_HISTORY = (
    f"WITH {BY_METAL_CTES} SELECT {INSTRUMENT}, price_date, price FROM panel"
)

DAILY_RETURNS = f"""
WITH {BY_METAL_CTES}
SELECT {INSTRUMENT}, price_date, daily_return FROM panel WHERE daily_return IS NOT NULL"""

FILLED_RETURN_PANEL = f"""
WITH {BY_METAL_CTES}
SELECT {INSTRUMENT}, price_date, price, quoted IS NULL AS filled, daily_return FROM panel"""

RETURN_COVARIANCE = f"""
WITH {BY_METAL_CTES}, labelled AS (SELECT metal, {LABEL} AS label, price_date, daily_return FROM panel)
SELECT metal, a.label AS instrument_a, b.label AS instrument_b,
    CASE WHEN count(a.daily_return * b.daily_return) = count(*) - 1
         THEN covar_samp(a.daily_return, b.daily_return) END AS covariance,
    count(*) - 1 AS n_obs
FROM labelled a JOIN labelled b USING (metal, price_date) GROUP BY ALL"""

ALIGN_WEIGHTS = f"""
WITH {BY_METAL_CTES}
SELECT {INSTRUMENT}, coalesce(weight, 0) AS weight
FROM weights SEMI JOIN panel USING ({INSTRUMENT})"""

HEDGE_RATIOS = f"""
WITH {BY_METAL_CTES}, moves AS (
    SELECT metal, {LABEL} AS label, n_positions, price_date, price - previous AS move
    FROM panel JOIN holdings USING (p, {INSTRUMENT})),
benchmarks AS (
    SELECT * FROM moves
    QUALIFY rank() OVER (PARTITION BY metal ORDER BY n_positions DESC, label) = 1)
SELECT metal, y.label AS instrument, x.label AS benchmark, count(x.move) AS n_obs,
    CASE WHEN n_obs >= 3 AND stddev_samp(x.move) >= 1e-6
         THEN regr_slope(y.move, x.move) END AS hedge_ratio,
    CASE WHEN hedge_ratio IS NOT NULL AND stddev_samp(y.move) >= 1e-6
         THEN pow(corr(y.move, x.move), 2) END AS r_squared
FROM moves y JOIN benchmarks x USING (metal, price_date)
WHERE y.label <> x.label GROUP BY 1, 2, 3"""
