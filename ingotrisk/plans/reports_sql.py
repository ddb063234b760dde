"""DuckDB SQL equivalents of the queries in ``reports``."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    BY_LEVEL_CTES,
    DAILY_LEVELS_SQL,
    DELIVERY_CTES,
    INPUT_CTES,
    INSTRUMENT,
    LABEL,
    VAR_METHOD_CTES,
    Z_SCORES,
    positions_by_key_sql,
    positions_by_level_sql,
    parametric_var_ctes,
    holdings,
    input_ctes,
    report,
    historical_var_ctes,
)

_DELIVERED_INPUTS = f"{DELIVERY_CTES}, {input_ctes('sent_positions', 'sent_prices')}"
_OUTLIER_COUNT_COLUMN = ", (SELECT count(*) FROM scored WHERE is_outlier) AS n_outliers"

DAILY_VAR_REPORT = f"""
WITH {_DELIVERED_INPUTS}, {holdings(DAILY_LEVELS_SQL)}, {VAR_METHOD_CTES} {report("historical", _OUTLIER_COUNT_COLUMN)}"""

PARAMETRIC_VAR_REPORT = f"""
WITH {_DELIVERED_INPUTS}, {holdings(positions_by_level_sql("Total", "business_line"))}, {VAR_METHOD_CTES}
{report("parametric", _OUTLIER_COUNT_COLUMN)}"""

REPORT_LABELS = f"WITH {BY_LEVEL_CTES} {report('historical')}"

WRITE_VAR_REPORT = REPORT_LABELS

_ALL_LEVELS = positions_by_level_sql(
    *"Total contract_type business_line strategy metal exchange currency".split(),
    *"long_short unit source_book maturity_month".split(),
)


def _requested_portfolios_sql(method: str) -> str:
    return f"""
    SELECT * REPLACE (struct_insert(p, request_id := request_id, days := days) AS p)
    FROM ({_ALL_LEVELS}) JOIN requests ON list_contains(levels, p.level) AND method = '{method}'"""


VAR_ANALYSIS = f"""
WITH {INPUT_CTES}, {Z_SCORES}, requests AS (
    SELECT request_id, if(coalesce(historical, true), 'historical', 'parametric') AS method,
        coalesce(levels, ['Total', 'business_line']) AS levels,
        coalesce(confidence, 0.99) AS certainty, coalesce(lookback_days, 365) AS days,
        coalesce(holding_period, 1) AS horizon
    FROM var_requests WHERE certainty > 0 AND certainty < 1 AND days >= 0 AND horizon >= 1),
{holdings(_requested_portfolios_sql("historical"), "simulated")}, {historical_var_ctes("simulated", "prices")},
{holdings(_requested_portfolios_sql("parametric"))}, {parametric_var_ctes(lookback="p.days")},
windows AS (
    SELECT p, coalesce(list(pnl ORDER BY pnl) FILTER ((FROM today) - previous_date <= p.days), [])
        AS pnl
    FROM portfolios LEFT JOIN valued USING (p) GROUP BY p)
SELECT request_id, p.level, p.member, method,
    -(below + (place - floor(place)) * (above - below)) AS var, len(pnl) AS n_obs,
    if(len(pnl) > 0, 'ok', 'no_data') AS status
FROM (
    SELECT *, (len(pnl) - 1) * (1 - certainty) AS place, pnl[floor(place)::INT + 1] AS below,
        pnl[ceil(place)::INT + 1] AS above
    FROM windows JOIN requests ON request_id = p.request_id)
UNION ALL
SELECT request_id, p.level, p.member, method,
    round(portfolio_value * volatility * z, 2) * sqrt(horizon), n_obs, status
FROM parametric JOIN requests ON request_id = p.request_id JOIN z_scores ON confidence = certainty
"""

VAR_BY_BOOK = f"""
WITH {BY_BOOK_CTES}
SELECT p.source_book, h.n_positions, h.var AS historical_var, h.n_obs AS historical_n_obs,
    h.status AS historical_status, v.var AS parametric_var, v.n_obs AS parametric_n_obs,
    v.status AS parametric_status
FROM historical h JOIN parametric v USING (p)"""

SINGLE_PORTFOLIO_VAR = f"""
WITH {INPUT_CTES}, {holdings(positions_by_key_sql("strategy") + " WHERE strategy = 'Time Spread'")}, {VAR_METHOD_CTES}
SELECT 'historical' AS method, var, n_obs, status, n_positions, n_instruments FROM historical
UNION ALL SELECT 'parametric', var, n_obs, status, n_positions, n_instruments FROM parametric"""

VAR_HISTORY_BACKFILL = f"""
WITH {INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, {historical_var_ctes(prices="prices")}, closes AS (
    SELECT max(price_date) AS as_of_date FROM quotes
    WHERE price_date IS NOT NULL GROUP BY last_day(price_date))
SELECT as_of_date, grid.p.level, grid.p.member, -quantile_cont(pnl, 0.01) AS var,
    count(pnl) AS n_obs, if(count(pnl) > 0, 'ok', 'no_data') AS status
FROM (FROM portfolios, closes) grid LEFT JOIN valued
    ON valued.p = grid.p AND price_date <= as_of_date AND previous_date >= as_of_date - 365
GROUP BY ALL"""

_VAR_LOG_LEVELS = """
    SELECT unnest([{level: 'Total', member: 'Total'}, ('BUSINESS LINE', business_line),
        ('METAL', metal), ('CONTRACTTYPE', contract_type), ('MaturityMonth', maturity_month),
        ('strategy', strategy)]) AS p, * FROM usable"""

VAR_RUN_LOG = f"""
WITH {INPUT_CTES}, {holdings(_VAR_LOG_LEVELS)}, {historical_var_ctes()}
SELECT 'skipped_day' AS event, p.level, p.member, price_date, sum(n_positions)::BIGINT AS n
FROM (FROM holdings, calendar) ANTI JOIN prices USING ({INSTRUMENT}, price_date) GROUP BY ALL
UNION ALL BY NAME SELECT status AS event, p.level, p.member, n_obs AS n, var FROM historical
UNION ALL BY NAME SELECT 'positions_cleaned' AS event, count(*) AS n FROM positions
UNION ALL BY NAME SELECT 'prices_cleaned' AS event, count(*) AS n FROM quotes
UNION ALL BY NAME SELECT 'outliers' AS event, count(*) AS n FROM scored WHERE is_outlier
UNION ALL BY NAME SELECT 'unknown_level' AS event, 'TRADER' AS level"""

_PARAMETRIC_LOG_LEVELS = """
    SELECT unnest([{level: 'Total', member: 'Total'}, ('BUSINESS LINE', business_line),
        ('METAL', metal), ('source_book', source_book)]) AS p, * FROM usable"""

PARAMETRIC_RUN_LOG = f"""
WITH {INPUT_CTES}, {holdings(_PARAMETRIC_LOG_LEVELS)}, {parametric_var_ctes()}
SELECT 'left_out' AS event, p.level, p.member, {LABEL} AS instrument, NULL::DATE AS price_date,
    n_positions AS n
FROM holdings ANTI JOIN own_prices USING (p, {INSTRUMENT})
UNION ALL BY NAME SELECT 'dropped_day' AS event, p.level, p.member, price_date, count(*) AS n
FROM carried WHERE price IS NULL GROUP BY ALL
UNION ALL BY NAME SELECT 'filled_day' AS event, p.level, p.member, price_date, count(*) AS n
FROM panel WHERE quoted IS NULL GROUP BY ALL
UNION ALL BY NAME SELECT status AS event, p.level, p.member, n_obs AS n, var FROM parametric
UNION ALL BY NAME SELECT 'positions_cleaned' AS event, count(*) AS n FROM positions
UNION ALL BY NAME SELECT 'prices_cleaned' AS event, count(*) AS n FROM quotes
UNION ALL BY NAME SELECT 'outliers' AS event, count(*) AS n FROM scored WHERE is_outlier
UNION ALL BY NAME SELECT 'unknown_level' AS event, 'TRADER' AS level"""


def _published_run_sql(run_no: int, ctes: str) -> str:
    return f"""(
    WITH {ctes}
    SELECT {run_no} AS run_no, * EXCLUDE (title, var_text),
        (SELECT count(*) FROM positions) AS n_positions, (SELECT count(*) FROM quotes) AS n_quotes
    FROM ({report("historical")}))"""


_SECOND_RUN_CTES = f"{_DELIVERED_INPUTS}, {holdings(positions_by_level_sql('Total', 'business_line'))}, {historical_var_ctes()}"

PUBLISH_RISK_DATABASE = f"{_published_run_sql(1, BY_LEVEL_CTES)} UNION ALL {_published_run_sql(2, _SECOND_RUN_CTES)}"
