"""What the queries of ``historical`` return, in DuckDB SQL."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    BY_LEVEL_CTES,
    DAILY_LEVELS_SQL,
    INPUT_CTES,
    INSTRUMENT,
    LABEL,
    positions_by_key_sql,
    positions_by_level_sql,
    daily_prices_sql,
    holdings,
    historical_var_ctes,
    text,
)

_RELATIVE_RETURNS_CTE = """
relative AS (
    SELECT p, price_date, snapped,
        CASE WHEN previous <> 0 THEN (snapped - previous) / abs(previous)
             WHEN previous = 0 AND snapped = 0 THEN 0 END AS change
    FROM (SELECT *, lag(snapped) OVER (PARTITION BY p ORDER BY price_date) AS previous
          FROM (SELECT *, if(abs(value) <= 0.001, 0, value) AS snapped FROM valued))
    WHERE change IS NOT NULL)"""

_BACKTEST_CTE = """
tested AS (
    SELECT p, price_date, count(pnl) OVER past AS n_obs, -quantile_cont(pnl, 0.01) OVER past AS var,
        pnl, -pnl - var > 0.01 AS breach
    FROM valued WHERE pnl IS NOT NULL
    WINDOW past AS (PARTITION BY p ORDER BY price_date
                    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY n_obs >= 100)"""

_FULL_HISTORY_CTES = historical_var_ctes(prices="prices")

HISTORICAL_VAR_BY_LEVEL = (
    f"WITH {BY_LEVEL_CTES} SELECT p.*, var, n_obs, status FROM historical"
)

HISTORICAL_VAR = f"""
WITH {BY_LEVEL_CTES} SELECT var, n_obs, status FROM historical WHERE p.level = 'Total'"""

HISTORICAL_VAR_RELATIVE = f"""
WITH {BY_LEVEL_CTES}, {_RELATIVE_RETURNS_CTE}
SELECT p.level, p.member, count(change) AS n_obs, quantile_cont(change, 0.01) AS return_quantile,
    abs(arg_max(snapped, price_date)) AS latest_value, -return_quantile * latest_value AS var
FROM portfolios LEFT JOIN relative USING (p) GROUP BY 1, 2"""

APPROX_HISTORICAL_VAR = f"""
WITH {INPUT_CTES}, {holdings(positions_by_key_sql("source_book", "strategy"))}, {historical_var_ctes()}
SELECT p.*, n_obs, var FROM historical"""

REVALUE_HISTORY = f"""
WITH {INPUT_CTES}, {holdings(positions_by_level_sql("Total"))}
SELECT {INSTRUMENT}, price_date, net_volume, n_positions, price, net_volume * price AS holding_value
FROM (FROM holdings, calendar) LEFT JOIN prices USING ({INSTRUMENT}, price_date)"""

PORTFOLIO_VALUE_SERIES = f"""
WITH {BY_LEVEL_CTES} SELECT p.*, price_date, seq, value AS portfolio_value, pnl FROM valued"""

ORDERED_SERIES = f"WITH {BY_BOOK_CTES} SELECT p.*, price_date, seq, value AS portfolio_value FROM valued"

DAILY_PNL = (
    f"WITH {BY_BOOK_CTES} SELECT p.*, price_date, pnl FROM valued WHERE pnl IS NOT NULL"
)

LATEST_PORTFOLIO_VALUE = f"""
WITH {BY_LEVEL_CTES}
SELECT p.level, p.member, max(price_date) AS price_date,
    abs(arg_max(value, price_date)) AS latest_value
FROM portfolios LEFT JOIN valued USING (p) GROUP BY ALL"""

PNL_QUANTILE = f"""
WITH {BY_LEVEL_CTES}
SELECT p.level, p.member, confidence_pct,
    -quantile_cont(pnl, [0.1, 0.05, 0.01])[place] AS var, count(pnl) AS n_obs,
    if(count(pnl) > 0, 'ok', 'no_data') AS status
FROM portfolios LEFT JOIN valued USING (p),
    (VALUES (1, 90), (2, 95), (3, 99)) rungs(place, confidence_pct)
GROUP BY 1, 2, 3, place"""

PORTFOLIO_RETURNS = f"""
WITH {BY_BOOK_CTES}, {_RELATIVE_RETURNS_CTE}
SELECT p.*, price_date, snapped AS portfolio_value, change AS portfolio_return FROM relative"""

EXPECTED_SHORTFALL = f"""
WITH {INPUT_CTES}, {holdings(positions_by_level_sql("Total", "business_line", "metal", "source_book"))},
{historical_var_ctes()}, ranked AS (
    SELECT p, pnl, row_number() OVER (PARTITION BY p ORDER BY pnl) AS place
    FROM valued WHERE pnl IS NOT NULL)
SELECT p.level, p.member, n_obs, (n_obs + 39) // 40 AS n_tail,
    -avg(pnl) FILTER (place <= (n_obs + 39) // 40) AS shortfall, -min(pnl) AS worst_loss
FROM historical LEFT JOIN ranked USING (p) GROUP BY ALL"""

MULTI_DAY_HISTORICAL_VAR = f"""
WITH {BY_LEVEL_CTES}, moves AS (
    SELECT p, value - lag(value, 10) OVER (PARTITION BY p ORDER BY price_date) AS move FROM valued)
SELECT p.level, p.member, count(move) AS n_obs, -quantile_cont(move, 0.01) AS var_10d,
    var * sqrt(10) AS scaled_var
FROM historical LEFT JOIN moves USING (p) GROUP BY ALL"""

VOLATILITY_SCALED_VAR = f"""
WITH {BY_BOOK_CTES}, after AS (
    SELECT p, seq, pnl, avg(pnl * pnl) OVER (PARTITION BY p) AS initial,
        pow(0.94, seq) * (initial + 0.06 * sum(pnl * pnl / pow(0.94, seq))
            OVER (PARTITION BY p ORDER BY seq)) AS variance
    FROM valued WHERE seq > 0),
scaled AS (
    SELECT p, arg_max(variance, seq) OVER (PARTITION BY p) AS newest,
        lag(variance, 1, initial) OVER (PARTITION BY p ORDER BY seq) AS known,
        if(initial = 0, 0, pnl * sqrt(newest / known)) AS pnl
    FROM after)
SELECT p.source_book, count(pnl) AS n_obs, sqrt(max(newest)) AS current_volatility,
    -quantile_cont(pnl, 0.01) AS var
FROM portfolios LEFT JOIN scaled USING (p) GROUP BY ALL"""

STRESSED_VAR = f"""
WITH {INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, {_FULL_HISTORY_CTES}, periods AS (
    SELECT p, min(price_date) OVER w AS first_date, price_date AS last_date,
        -quantile_cont(pnl, 0.01) OVER w AS var
    FROM valued WHERE seq > 0 WINDOW w AS (PARTITION BY p ORDER BY seq ROWS 119 PRECEDING)
    QUALIFY seq >= 120)
SELECT p.level, p.member, count(var) AS n_periods, max(var) AS stressed_var,
    min(first_date) FILTER (is_worst) AS period_start,
    min(last_date) FILTER (is_worst) AS period_end
FROM portfolios LEFT JOIN (
    SELECT *, var >= max(var) OVER (PARTITION BY p) - 0.01 AS is_worst FROM periods) USING (p)
GROUP BY ALL"""

VAR_BACKTEST = f"""
WITH {INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, {_FULL_HISTORY_CTES}, {_BACKTEST_CTE}
SELECT p.*, * EXCLUDE (p) FROM tested"""

VAR_BACKTEST_SUMMARY = f"""
WITH {INPUT_CTES}, {holdings(positions_by_key_sql("source_book"))}, {_FULL_HISTORY_CTES}, {_BACKTEST_CTE}, counted AS (
    SELECT p, count(*) AS n, count(*) FILTER (breach) AS x,
        max(price_date) FILTER (breach) AS last_breach
    FROM tested GROUP BY p),
graded AS (
    SELECT *, list_sum([
        exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)) * pow(0.01, k) * pow(0.99, n - k)
        FOR k IN range(x + 1)]) AS at_most
    FROM counted)
SELECT p.*, n AS n_days, x AS n_breaches, x / n AS breach_rate,
    2 * (if(x = 0, 0, x * ln(x / n / 0.01)) + if(x = n, 0, (n - x) * ln((1 - x / n) / 0.99)))
        AS likelihood_ratio,
    CASE WHEN x = 0 OR at_most < 0.95 THEN 'green' WHEN at_most < 0.9999 THEN 'amber'
         ELSE 'red' END AS zone,
    last_breach
FROM graded"""

LIMIT_UTILISATION = f"""
WITH {BY_BOOK_CTES}, in_force AS (
    SELECT {text("source_book")} AS book, limit_id, var_limit
    FROM book_limits WHERE valid_from <= (FROM today)
    QUALIFY row_number() OVER (PARTITION BY book ORDER BY valid_from DESC, limit_id DESC) = 1)
SELECT p.*, var, limit_id, var_limit, if(var_limit > 0, var / var_limit, NULL) AS utilisation,
    CASE WHEN var_limit IS NULL THEN 'no_limit' WHEN var IS NULL THEN 'no_var'
         WHEN var - var_limit > 0.01 THEN 'breach' ELSE 'within' END AS status
FROM historical LEFT JOIN in_force ON book = p.source_book"""

VAR_WITHOUT_OUTLIERS = f"""
WITH {BY_BOOK_CTES},
screened AS ({daily_prices_sql("(FROM scored JOIN calendar USING (price_date) WHERE NOT is_outlier)")}),
{historical_var_ctes(prices="screened", prefix="screened_")}
SELECT p.source_book, a.var, a.n_obs, b.var AS screened_var, b.n_obs AS screened_n_obs
FROM historical a JOIN screened_historical b USING (p)"""

_CUBE_CELLS_SQL = """
    SELECT {
        grouped_by: coalesce(nullif(concat_ws('+', if(a, 'business_line', NULL),
            if(b, 'strategy', NULL), if(c, 'exchange', NULL)), ''), 'Total'),
        business_line: if(a, business_line, NULL), strategy: if(b, strategy, NULL),
        exchange: if(c, exchange, NULL)} AS p, *
    FROM usable, unnest([true, false]) x(a), unnest([true, false]) y(b), unnest([true, false]) z(c)
"""

VAR_CUBE = f"""
WITH {INPUT_CTES}, {holdings(_CUBE_CELLS_SQL)}, {historical_var_ctes()}
SELECT p.*, n_positions, var, n_obs, status FROM historical"""

DIVERSIFICATION_BENEFIT = f"""
WITH {BY_LEVEL_CTES}, {holdings(positions_by_key_sql("business_line", "source_book"), "pieces")},
{historical_var_ctes("pieces", prefix="piece_")}
SELECT piece.p.business_line, count(*) AS n_books, count(*) - count(piece.var) AS n_without_var,
    line.var AS line_var, sum(piece.var) AS standalone_var, sum(piece.var) - line.var AS benefit
FROM piece_historical piece JOIN historical line
    ON line.p.level = 'business_line' AND line.p.member IS NOT DISTINCT FROM piece.p.business_line
GROUP BY 1, line.var"""

INCREMENTAL_VAR = f"""
WITH {BY_BOOK_CTES}, {holdings(positions_by_level_sql("Total"), "firm")}, {historical_var_ctes("firm", prefix="firm_")},
rest AS (
    SELECT b.p, f.pnl - (b.value - lag(b.value) OVER (PARTITION BY b.p ORDER BY price_date)) AS pnl
    FROM valued b JOIN firm_valued f USING (price_date))
SELECT p.source_book, total_var, -quantile_cont(pnl, 0.01) AS var_without,
    total_var - var_without AS incremental_var
FROM portfolios LEFT JOIN rest USING (p), (SELECT var AS total_var FROM firm_historical)
GROUP BY 1, 2"""

WORST_LOSS_DAYS = f"""
WITH {BY_BOOK_CTES}, worst AS (
    SELECT *, row_number() OVER (PARTITION BY p ORDER BY round(pnl, 2), price_date) AS loss_rank
    FROM valued WHERE seq > 0 QUALIFY loss_rank <= 5)
SELECT p.source_book, loss_rank::INT AS loss_rank, price_date, previous_date, pnl,
    {LABEL} AS driver, net_volume * (price - previous) AS driver_pnl
FROM worst JOIN holdings USING (p) JOIN prices USING ({INSTRUMENT}, price_date)
JOIN (SELECT {INSTRUMENT}, price_date AS previous_date, price AS previous FROM prices)
    USING ({INSTRUMENT}, previous_date)
QUALIFY row_number() OVER (PARTITION BY p, price_date ORDER BY round(driver_pnl, 2), driver) = 1"""

SHORTFALL_CONTRIBUTIONS = f"""
WITH {BY_LEVEL_CTES}, tail AS (
    SELECT * FROM valued WHERE seq > 0 AND p.level <> 'metal'
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY pnl, price_date)
        <= (count(*) OVER (PARTITION BY p) + 39) // 40)
SELECT p.level, p.member, {INSTRUMENT}, -avg(net_volume * (price - previous)) AS contribution
FROM tail JOIN holdings USING (p) JOIN prices USING ({INSTRUMENT}, price_date)
JOIN (SELECT {INSTRUMENT}, price_date AS previous_date, price AS previous FROM prices)
    USING ({INSTRUMENT}, previous_date)
GROUP BY ALL"""

VAR_AS_OF = f"""
WITH {INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, past_prices AS (
    SELECT prices.*
    FROM prices, (SELECT max(price_date) AS last FROM quotes WHERE price_date <= DATE '2026-06-30')
    WHERE price_date BETWEEN last - 365 AND last),
{historical_var_ctes(prices="past_prices")}
SELECT p.level, p.member, var, n_obs, status FROM historical"""
