"""DuckDB SQL equivalents of the queries in ``positions``."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    BY_LEVEL_CTES,
    INPUT_CTES,
    INSTRUMENT,
    LABEL,
    positions_by_key_sql,
    day,
    holdings,
    number,
    historical_var_ctes,
    text,
)

MARK_LATEST = f"""
WITH {INPUT_CTES}
SELECT position_id, {INSTRUMENT}, net_volume, price, price_date,
    net_volume * price AS signed_value, abs(net_volume) * price AS gross_value
FROM positions LEFT JOIN latest USING ({INSTRUMENT})
LEFT JOIN (SELECT {INSTRUMENT}, max(price_date) AS price_date FROM quotes GROUP BY ALL)
    USING ({INSTRUMENT})"""

MARK_ON_DATE = f"""
WITH {INPUT_CTES}
SELECT position_id, {INSTRUMENT}, net_volume, price, price_date, net_volume * price AS signed_value
FROM positions LEFT JOIN (
    SELECT {INSTRUMENT}, price_date, avg(mt_quote) AS price
    FROM quotes WHERE price_date = DATE '2026-09-30' GROUP BY ALL
) USING ({INSTRUMENT})"""

MARK_LATEST_EXACT_MATURITY = f"""
WITH {INPUT_CTES}
SELECT position_id, quote_id, metal, maturity, exchange, quote_value, q.unit AS quote_unit,
    price_date
FROM positions LEFT JOIN (
    SELECT * FROM quotes
    QUALIFY price_date = max(price_date) OVER (PARTITION BY metal, maturity, exchange)
) q USING (metal, maturity, exchange)"""

POSITION_VALUES = f"""
WITH {INPUT_CTES}
SELECT position_id, source_book, net_volume * price AS signed_value,
    abs(net_volume) * price AS gross_value
FROM usable JOIN latest USING ({INSTRUMENT})"""

PORTFOLIO_SLICE = f"""
WITH {INPUT_CTES}
SELECT position_id, {INSTRUMENT}, net_volume, source_book
FROM positions WHERE strategy = 'Time Spread'"""

BOOK_HOLDINGS = f"WITH {BY_BOOK_CTES} SELECT p.*, * EXCLUDE (p) FROM holdings"

HELD_INSTRUMENTS = (
    f"WITH {BY_LEVEL_CTES} SELECT p.*, {INSTRUMENT}, n_positions FROM holdings"
)

LEVEL_MEMBERS = (
    f"WITH {BY_LEVEL_CTES} SELECT p.*, n_instruments, n_positions FROM portfolios"
)

NET_EXPOSURE = (
    f"WITH {BY_LEVEL_CTES} SELECT p.*, {INSTRUMENT}, net_volume, exposure FROM weights"
)

GROSS_VALUE = f"""
WITH {BY_LEVEL_CTES}
SELECT p.level, p.member, coalesce(sum(gross_volume * price), 0) AS gross_value,
    coalesce(sum(gross_volume * abs(price)), 0) AS gross_exposure
FROM weights GROUP BY ALL"""

ASSET_WEIGHTS = (
    f"WITH {BY_LEVEL_CTES} SELECT p.*, {INSTRUMENT}, exposure, weight FROM weights"
)

STRESS_SCENARIOS = f"""
WITH {BY_BOOK_CTES}, rules AS (
    SELECT {text("scenario")} AS scenario, {text("metal")} AS its_metal,
        {text("exchange")} AS its_exchange, first_month, last_month, shock
    FROM price_shocks),
shocked AS (
    SELECT scenario, p, {INSTRUMENT}, net_volume, price, sum(shock) FILTER (
        metal = coalesce(its_metal, metal) AND exchange = coalesce(its_exchange, exchange)
        AND coalesce(date_diff('month', first_month, strptime(maturity_month, '%b-%Y')), 0) >= 0
        AND coalesce(date_diff('month', last_month, strptime(maturity_month, '%b-%Y')), 0) <= 0
    ) AS shock
    FROM weights, rules GROUP BY ALL)
SELECT scenario, p.source_book, coalesce(sum(net_volume * price * shock), 0) AS pnl,
    count(shock) AS n_hit, count(shock) FILTER (price IS NULL) AS n_unpriced
FROM shocked GROUP BY ALL"""

EXPOSURE_CONCENTRATION = f"""
WITH {BY_BOOK_CTES}, sized AS (
    SELECT p.source_book, {LABEL} AS label, abs(exposure) AS size,
        size / sum(size) OVER (PARTITION BY p) AS share
    FROM weights WHERE abs(exposure) >= 0.01)
SELECT source_book, count(*) AS n_instruments, sum(size) AS total_size,
    sum(share * share) AS concentration,
    first(label ORDER BY round(size, 2) DESC, label) AS top_instrument,
    first(share ORDER BY round(size, 2) DESC, label) AS top_share
FROM sized GROUP BY ALL"""

MATURITY_LADDER = f"""
WITH {INPUT_CTES}
SELECT business_line, metal,
    CASE WHEN months < 0 THEN 'expired' WHEN months <= 3 THEN '0-3m' WHEN months <= 6 THEN '4-6m'
         WHEN months <= 12 THEN '7-12m' ELSE '13m+' END AS bucket,
    coalesce(sum(net_volume) FILTER (net_volume > 0), 0) AS long_tonnes,
    coalesce(-sum(net_volume) FILTER (net_volume < 0), 0) AS short_tonnes,
    sum(net_volume) AS net_tonnes, count(*) AS n_positions
FROM (SELECT *, date_diff('month', end_date, maturity) AS months FROM usable, today)
WHERE months IS NOT NULL GROUP BY ALL"""

SPREAD_DECOMPOSITION = f"""
WITH {BY_BOOK_CTES}
SELECT source_book, metal, sum(gross) AS open_tonnes,
    sum(gross) - sum(abs(net)) AS cross_exchange_tonnes,
    sum(abs(net)) - abs(sum(net)) AS calendar_tonnes, sum(net) AS net_tonnes
FROM (SELECT p.source_book, metal, maturity_month, sum(abs(net_volume)) AS gross,
          sum(net_volume) AS net
      FROM holdings GROUP BY ALL)
GROUP BY ALL"""

MONTH_END_MARKS = f"""
WITH {BY_BOOK_CTES},
month_ends AS (
    SELECT DISTINCT last_day(price_date) AS month_end FROM quotes WHERE price_date IS NOT NULL),
marks AS (
    SELECT {INSTRUMENT}, month_end, arg_max(price, price_date) AS mark, max(price_date) AS marked_on
    FROM prices JOIN month_ends ON price_date BETWEEN month_end - 7 AND month_end GROUP BY ALL)
SELECT p.source_book, month_end, coalesce(sum(net_volume * mark), 0) AS net_value,
    count(mark) AS n_priced, count(*) - count(mark) AS n_unpriced, min(marked_on) AS oldest_mark
FROM (FROM holdings, month_ends) LEFT JOIN marks USING ({INSTRUMENT}, month_end) GROUP BY ALL"""

APPROX_CROWDED_INSTRUMENTS = f"""
WITH {INPUT_CTES}
SELECT {INSTRUMENT}, count(*) AS n_positions, (SELECT count(*) FROM usable) AS n_total
FROM usable GROUP BY {INSTRUMENT} HAVING 200 * count(*) >= (SELECT count(*) FROM usable)"""

LIQUIDATION_HORIZON = f"""
WITH {INPUT_CTES}, reports AS (
    SELECT activity_id, {text("metal")} AS metal, {text("exchange")} AS exchange,
        {day("maturity")} AS matures, {day("trade_date")} AS traded_on,
        strftime(matures, '%b-%Y') AS maturity_month,
        if({text("unit")} = 'LB', 4.536e-4, 1) AS tonnes,
        {number("traded_volume")} * tonnes AS traded, {number("open_interest")} * tonnes AS open
    FROM market_activity),
days AS (
    SELECT {LABEL} AS instrument, traded_on, sum(traded) AS traded,
        sum(open) FILTER (open >= 0) AS open
    FROM (FROM reports WHERE traded >= 0 AND traded_on IS NOT NULL QUALIFY activity_id
            = max(activity_id) OVER (PARTITION BY metal, matures, exchange, traded_on))
    WHERE instrument IS NOT NULL GROUP BY ALL)
SELECT instrument, daily_volume, open_interest, coalesce(held, 0) AS net_volume,
    abs(net_volume) / nullif(0.2e0 * daily_volume, 0) AS days_to_close,
    abs(net_volume) / nullif(open_interest, 0) AS interest_share
FROM (SELECT instrument, avg(traded) AS daily_volume, arg_max(open, traded_on) AS open_interest
      FROM days GROUP BY ALL)
FULL JOIN (SELECT {LABEL} AS instrument, sum(net_volume) AS held FROM usable GROUP BY ALL)
    USING (instrument)"""

POSITION_PRICE_MOVES = f"""
WITH {INPUT_CTES}
SELECT position_id, {INSTRUMENT}, net_volume, source_book, opening_price, price,
    net_volume * (price - opening_price) AS pnl
FROM positions LEFT JOIN latest USING ({INSTRUMENT}) LEFT JOIN (
    SELECT {INSTRUMENT}, arg_max(price, price_date) AS opening_price
    FROM prices WHERE price_date <= DATE '2026-08-31' GROUP BY ALL
) USING ({INSTRUMENT})"""

_MATURITY_MONTH_START = "strptime(maturity_month, '%b-%Y')"

_ROLL_CTES = f"""
{INPUT_CTES}, {holdings(positions_by_key_sql("source_book"))},
cutoff AS (SELECT date_trunc('month', end_date) + INTERVAL 1 MONTH AS last_due FROM today),
targets AS (
    SELECT metal, exchange, maturity_month AS next_month, price AS next_price
    FROM prices, today, cutoff WHERE price_date = end_date AND {_MATURITY_MONTH_START} > last_due
    QUALIFY row_number() OVER (PARTITION BY metal, exchange ORDER BY {_MATURITY_MONTH_START}) = 1),
rolls AS (
    SELECT *, CASE WHEN {_MATURITY_MONTH_START} <= last_due
                   THEN if(next_price - price IS NULL, 'stuck', 'rolled') END AS outcome,
        if(outcome = 'rolled', next_month, NULL) AS target_month,
        if(outcome = 'rolled', net_volume * (next_price - price), NULL) AS roll_cost
    FROM (FROM holdings, cutoff)
    LEFT JOIN latest USING ({INSTRUMENT}) LEFT JOIN targets USING (metal, exchange))"""

ROLL_ORDERS = f"""
WITH {_ROLL_CTES}
SELECT p.source_book, {INSTRUMENT}, outcome, target_month, net_volume, roll_cost
FROM rolls WHERE outcome IS NOT NULL"""

ROLL_EXPIRING_HOLDINGS = f"""
WITH {_ROLL_CTES}, rolled AS (
    SELECT p, metal, coalesce(target_month, maturity_month) AS maturity_month, exchange,
        sum(net_volume) AS net_volume, sum(n_positions) AS n_positions
    FROM rolls GROUP BY ALL),
{historical_var_ctes()}, {historical_var_ctes("rolled", prefix="later_")}
SELECT p.source_book, n_rolled, n_stuck, roll_cost, h.var AS var_before, l.var AS var_after
FROM (SELECT p, count(*) FILTER (outcome = 'rolled') AS n_rolled,
          count(*) FILTER (outcome = 'stuck') AS n_stuck, coalesce(sum(roll_cost), 0) AS roll_cost
      FROM rolls GROUP BY p)
JOIN historical h USING (p) JOIN later_historical l USING (p)"""
