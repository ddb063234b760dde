"""DuckDB SQL equivalents of the queries in ``quality``."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    BY_LEVEL_CTES,
    DELIVERY_CTES,
    INPUT_CTES,
    INSTRUMENT,
    cleaned_quotes_sql,
    daily_prices_sql,
)

_UNPRICED_HOLDING_DAYS = f"(FROM (FROM holdings, calendar) ANTI JOIN prices USING ({INSTRUMENT}, price_date))"

ZSCORE_OUTLIERS = f"""
WITH {INPUT_CTES}
SELECT quote_id, instrument, price_date, quote_value, z_score, is_outlier FROM scored"""

OUTLIER_COUNT = (
    f"WITH {INPUT_CTES} SELECT count(*) AS n_outliers FROM scored WHERE is_outlier"
)

OUTLIER_COUNTS = f"""
WITH {INPUT_CTES}, settings AS (
    FROM (VALUES ('quote_value'), ('mt_quote')) a(price_column),
         (VALUES ('instrument'), ('metal')) b(grouped_by), (VALUES (3), (4), (5)) c(threshold)),
tested AS (
    SELECT *, min(x) OVER w < max(x) OVER w AND count(*) OVER w > threshold * threshold + 1
        AND abs(x - avg(x) OVER w) > threshold * stddev_pop(x) OVER w AS flagged
    FROM (SELECT settings.*, if(grouped_by = 'metal', metal, instrument) AS member,
              if(price_column = 'mt_quote', mt_quote, quote_value) AS x
          FROM quotes, settings)
    WHERE x IS NOT NULL AND member IS NOT NULL
    WINDOW w AS (PARTITION BY price_column, grouped_by, threshold, member))
SELECT price_column, grouped_by, threshold, count(x) AS n_tested,
    count(*) FILTER (flagged) AS n_outliers, count(DISTINCT member) FILTER (flagged) AS n_groups
FROM settings LEFT JOIN tested USING (price_column, grouped_by, threshold) GROUP BY ALL"""

ROBUST_RETURN_OUTLIERS = f"""
WITH {INPUT_CTES}
SELECT {INSTRUMENT}, price_date, price, daily_return,
    surprise / (1.4826 * median(abs(surprise)) OVER w) AS score
FROM (SELECT *, daily_return - median(daily_return) OVER (PARTITION BY {INSTRUMENT}) AS surprise
      FROM returns)
WINDOW w AS (PARTITION BY {INSTRUMENT})
QUALIFY count(*) OVER w >= 20 AND median(abs(surprise)) OVER w >= 1e-9 AND abs(score) > 6"""

POSITION_VALIDATION = f"""
WITH {INPUT_CTES}, checked AS (
    SELECT position_id, source_book, unnest([
        if(maturity IS NULL, 'bad_maturity', NULL), if(metal IS NULL, 'no_metal', NULL),
        if(exchange IS NULL, 'no_exchange', NULL), if(volume IS NULL, 'bad_volume', NULL),
        if(unit IN ('MT', 'LB'), NULL, 'unknown_unit'),
        if(long_short IN ('L', 'S'), NULL, 'unknown_side'),
        if(currency = 'USD', NULL, 'not_usd'), if(volume < 0, 'negative_volume', NULL),
        if(metal || maturity_month || exchange IS NOT NULL AND price IS NULL, 'never_priced', NULL)
    ]) AS problem
    FROM positions LEFT JOIN latest USING ({INSTRUMENT}))
SELECT position_id, problem,
    if(regexp_matches(problem, '^(bad|no)_'), 'reject', 'warn') AS severity, source_book
FROM checked WHERE problem IS NOT NULL"""

QUOTE_VALIDATION = f"""
WITH {INPUT_CTES}, checked AS (
    SELECT quote_id, 'reject' AS severity, unnest([
        if(price_date IS NULL, 'bad_price_date', NULL), if(maturity IS NULL, 'bad_maturity', NULL),
        if(metal IS NULL, 'no_metal', NULL), if(exchange IS NULL, 'no_exchange', NULL),
        if(quote_value IS NULL, 'bad_value', NULL)]) AS problem
    FROM quotes
    UNION ALL
    SELECT q.quote_id, 'warn', unnest([
        if(q.unit IN ('USD/MT', 'USD/LB'), NULL, 'unknown_unit'),
        if(q.quote_value <= 0, 'not_positive', NULL),
        if(o.quote_id < q.quote_id AND o.maturity = q.maturity AND o.quote_value = q.quote_value
            AND o.unit IS NOT DISTINCT FROM q.unit, 'repeated', NULL),
        if(o.quote_value <> q.quote_value OR o.unit IS DISTINCT FROM q.unit, 'conflicting', NULL)])
    FROM quotes q JOIN quotes o USING ({INSTRUMENT}, price_date) WHERE q.valid AND o.valid)
SELECT DISTINCT quote_id, problem, severity FROM checked WHERE problem IS NOT NULL"""

MISSING_PRICE_DAYS = f"""
WITH {BY_LEVEL_CTES}
SELECT p.level, p.member, price_date, sum(n_positions)::BIGINT AS n_missing,
    count(*) AS n_instruments
FROM {_UNPRICED_HOLDING_DAYS} GROUP BY ALL"""

PRICE_COVERAGE_BLOCKERS = f"""
WITH {BY_BOOK_CTES}
SELECT p.source_book, {INSTRUMENT}, count(*) AS n_missing, count(*) FILTER (n_causes = 1) AS n_sole,
    min(price_date) AS first_missing, max(price_date) AS last_missing
FROM (SELECT *, count(*) OVER (PARTITION BY p, price_date) AS n_causes FROM {_UNPRICED_HOLDING_DAYS})
GROUP BY ALL"""

PRICE_GAPS = f"""
WITH {INPUT_CTES}, steps AS (
    SELECT *, lag(price_date) OVER w AS previous_date, lag(price) OVER w AS price_before
    FROM prices WINDOW w AS (PARTITION BY {INSTRUMENT} ORDER BY price_date))
SELECT {INSTRUMENT}, min(traded_on) AS gap_start, max(traded_on) AS gap_end, count(*) AS n_days,
    price_before, price AS price_after
FROM steps JOIN (SELECT DISTINCT exchange, price_date AS traded_on FROM prices) USING (exchange)
WHERE traded_on > previous_date AND traded_on < price_date
GROUP BY {INSTRUMENT}, price_date, price_before, price"""

STALE_PRICE_RUNS = f"""
WITH {INPUT_CTES}, numbered AS (
    SELECT *, price_date = max(price_date) OVER (PARTITION BY {INSTRUMENT}) AS is_last,
        row_number() OVER (PARTITION BY {INSTRUMENT} ORDER BY price_date)
            - row_number() OVER (PARTITION BY {INSTRUMENT}, high ORDER BY price_date) AS run
    FROM (SELECT {INSTRUMENT}, price_date, max(mt_quote) AS high
          FROM quotes WHERE valid GROUP BY ALL))
SELECT {INSTRUMENT}, min(price_date) AS run_start, max(price_date) AS run_end, count(*) AS n_days,
    high AS price, bool_or(is_last) AS ongoing
FROM numbered GROUP BY {INSTRUMENT}, high, run HAVING count(*) >= 5"""

RECONCILE_PRICE_FILES = f"""
WITH {DELIVERY_CTES}, {INPUT_CTES}, sent_quotes AS ({cleaned_quotes_sql("sent_prices")}),
sent AS ({daily_prices_sql("sent_quotes")}),
spans AS (
    SELECT {INSTRUMENT}, min(price_date) AS first_date, max(price_date) AS last_date
    FROM sent GROUP BY ALL)
SELECT {INSTRUMENT}, price_date,
    CASE WHEN prices.price IS NULL THEN 'only_in_files' WHEN sent.price IS NULL THEN 'only_landed'
         WHEN abs(sent.price - prices.price) > 1e-4 THEN 'changed' END AS difference,
    sent.price AS file_price, prices.price AS landed_price
FROM sent FULL JOIN prices USING ({INSTRUMENT}, price_date) JOIN spans USING ({INSTRUMENT})
WHERE price_date BETWEEN first_date AND last_date AND difference IS NOT NULL"""
