"""DuckDB SQL reference implementations of the ``market`` queries."""

from ingotrisk.plans.common_sql import INPUT_CTES, INSTRUMENT, LABEL, AS_OF_INPUT_CTES

_MATURITY_MONTH_START = "strptime(maturity_month, '%b-%Y')::DATE"

DAILY_PRICES = f"""
WITH {INPUT_CTES}
SELECT {INSTRUMENT}, price_date, avg(mt_quote) AS price, min(mt_quote) AS low,
    max(mt_quote) AS high, count(*) AS n_quotes, count(DISTINCT maturity) AS n_maturities
FROM quotes WHERE valid GROUP BY ALL"""

_LATEST_QUOTES_SELECT = f"""
SELECT {INSTRUMENT}, last_date, quoted_on, price, ((FROM today) - quoted_on)::INT AS age_days
FROM (SELECT {INSTRUMENT}, max(price_date) AS last_date FROM quotes
      WHERE instrument IS NOT NULL AND price_date IS NOT NULL GROUP BY ALL)
LEFT JOIN latest USING ({INSTRUMENT})"""

LATEST_QUOTES = f"WITH {INPUT_CTES} {_LATEST_QUOTES_SELECT}"

LATEST_QUOTES_AS_OF = f"WITH {AS_OF_INPUT_CTES} {_LATEST_QUOTES_SELECT}"

QUOTES_ON_DATE = f"""
WITH {INPUT_CTES}
SELECT quote_id, instrument, price_date, mt_quote FROM quotes WHERE price_date = (FROM today)"""

LOOKBACK_GLOBAL = f"""
WITH {INPUT_CTES}
SELECT quote_id, instrument, price_date, mt_quote FROM quotes JOIN calendar USING (price_date)"""

_CALENDAR_COVERAGE_SELECT = """
SELECT price_date, (row_number() OVER w - 1)::INT AS day_no,
    (price_date - lag(price_date) OVER w)::INT AS gap_days, count(*) AS n_quotes,
    count(DISTINCT instrument) FILTER (valid) AS n_instruments,
    count(DISTINCT exchange) FILTER (valid) AS n_exchanges
FROM dated GROUP BY price_date WINDOW w AS (ORDER BY price_date)"""

PRICING_CALENDAR = f"""
WITH {INPUT_CTES}, dated AS (FROM quotes JOIN calendar USING (price_date)) {_CALENDAR_COVERAGE_SELECT}"""

HISTORY_CALENDAR = f"""
WITH {INPUT_CTES}, dated AS (FROM quotes WHERE price_date IS NOT NULL) {_CALENDAR_COVERAGE_SELECT}"""

PRICE_MATRIX_BLOCKS = f"""
WITH {INPUT_CTES}, cells AS (
    SELECT metal, {LABEL} AS label, price_date, price,
        dense_rank() OVER (PARTITION BY metal ORDER BY {LABEL}) - 1 AS place,
        (place // 16)::INT AS block_no
    FROM recent_prices)
SELECT metal, block_no, price_date, instruments,
    {", ".join(f"max(price) FILTER (place % 16 = {n}) AS price_{n}" for n in range(16))}
FROM cells JOIN (
    SELECT metal, block_no, list(DISTINCT label ORDER BY label) AS instruments
    FROM cells GROUP BY ALL
) USING (metal, block_no)
GROUP BY ALL"""

PRICE_MATRIX = f"""
WITH {INPUT_CTES}, cells AS (SELECT metal, {LABEL} AS label, price_date, price FROM recent_prices)
SELECT metal, price_date, list(label ORDER BY label) AS instruments,
    list(price ORDER BY label) AS prices
FROM (SELECT DISTINCT metal, label FROM cells)
JOIN (SELECT DISTINCT metal, price_date FROM cells) USING (metal)
LEFT JOIN cells USING (metal, label, price_date)
GROUP BY ALL"""

CALENDAR_SPREADS = f"""
WITH {INPUT_CTES}
SELECT metal, exchange, price_date, maturity_month AS near_month,
    lead(maturity_month) OVER w AS far_month,
    date_diff('month', {_MATURITY_MONTH_START}, lead({_MATURITY_MONTH_START}) OVER w)::INT AS months_apart,
    lead(price) OVER w - price AS spread,
    CASE WHEN price > 0 THEN spread / price * 12 / months_apart END AS annual_carry
FROM prices WINDOW w AS (PARTITION BY metal, exchange, price_date ORDER BY {_MATURITY_MONTH_START})
QUALIFY far_month IS NOT NULL"""

CROSS_EXCHANGE_BASIS = f"""
WITH {INPUT_CTES}
SELECT metal, maturity_month, a.exchange AS exchange_a, b.exchange AS exchange_b,
    count(*) AS n_days, avg(a.price - b.price) AS mean_basis,
    stddev_samp(a.price - b.price) AS basis_stddev, max(price_date) AS last_date,
    arg_max(a.price - b.price, price_date) AS last_basis
FROM recent_prices a JOIN recent_prices b USING (metal, maturity_month, price_date)
WHERE a.exchange < b.exchange GROUP BY ALL"""

FRONT_MONTH_SERIES = f"""
WITH {INPUT_CTES}, front AS (
    SELECT * FROM prices WHERE price > 0 AND {_MATURITY_MONTH_START} > price_date
    QUALIFY {_MATURITY_MONTH_START} = min({_MATURITY_MONTH_START}) OVER (PARTITION BY metal, exchange, price_date)),
chain AS (
    SELECT *, lag(price_date) OVER w AS previous_date,
        coalesce(maturity_month <> lag(maturity_month) OVER w, false) AS rolled
    FROM front WINDOW w AS (PARTITION BY metal, exchange ORDER BY price_date))
SELECT metal, exchange, price_date, maturity_month, price, rolled,
    price / previous - 1 AS daily_return,
    100 * product(coalesce(price / previous, 1))
        OVER (PARTITION BY metal, exchange ORDER BY price_date) AS price_index
FROM chain LEFT JOIN (
    SELECT {INSTRUMENT}, price_date AS previous_date, price AS previous FROM prices WHERE price > 0
) USING ({INSTRUMENT}, previous_date)"""

ROLLING_VOLATILITY = f"""
WITH {INPUT_CTES}
SELECT {INSTRUMENT}, price_date, daily_return,
    CASE WHEN row_number() OVER w >= 20 THEN stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING)
        END AS volatility_20,
    CASE WHEN row_number() OVER w >= 60 THEN stddev_samp(daily_return) OVER (w ROWS 59 PRECEDING)
        END AS volatility_60
FROM returns WINDOW w AS (PARTITION BY {INSTRUMENT} ORDER BY price_date)"""
