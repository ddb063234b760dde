"""DuckDB reference queries for the output of the ``feeds`` jobs once all input is processed."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    DAILY_LEVELS_SQL,
    DELIVERY_CTES,
    FEED_CTES,
    INPUT_CTES,
    INSTRUMENT,
    LABEL,
    cleaned_quotes_sql,
    holdings,
    historical_var_ctes,
)

_INTRADAY = """
intraday AS (
    FROM quote_feed WHERE valid AND price_date = make_timestamp(epoch_us(sent_at))::DATE)"""

STREAM_PRICE_FILES = f"""
WITH {DELIVERY_CTES}
SELECT {INSTRUMENT}, price_date, avg(mt_quote) AS price, count(*) AS n_quotes,
    count(DISTINCT file_id) AS n_files, max(received_at) AS last_received
FROM ({cleaned_quotes_sql("sent_prices")}) WHERE valid GROUP BY ALL"""

STREAM_LATEST_QUOTES = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT {INSTRUMENT}, mt_quote AS price, price_date, sent_at, update_id
FROM quote_feed WHERE valid QUALIFY row_number() OVER (
    PARTITION BY {INSTRUMENT} ORDER BY price_date DESC, sent_at DESC, update_id DESC) = 1"""

STREAM_PRICE_BARS = f"""
WITH {INPUT_CTES}, {FEED_CTES}, {_INTRADAY}
SELECT {INSTRUMENT}, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS bar_start,
    first(mt_quote ORDER BY sent_at, update_id) AS open_price, max(mt_quote) AS high_price,
    min(mt_quote) AS low_price, last(mt_quote ORDER BY sent_at, update_id) AS close_price,
    count(*) AS n_quotes
FROM intraday WHERE epoch_us(received_at) - epoch_us(sent_at) <= 7200e6 GROUP BY ALL"""

STREAM_OUTLIER_ALERTS = f"""
WITH {INPUT_CTES}, {FEED_CTES}, moments AS (
    SELECT instrument, avg(quote_value) AS mean, stddev_pop(quote_value) AS deviation
    FROM quotes GROUP BY instrument HAVING min(quote_value) < max(quote_value))
SELECT update_id, instrument, sent_at, quote_value, (quote_value - mean) / deviation AS z_score
FROM quote_feed JOIN moments USING (instrument) WHERE abs(z_score) > 4"""

STREAM_BOOK_HOLDINGS = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT source_book, {INSTRUMENT}, sum(net_volume) AS net_volume,
    sum(abs(net_volume)) AS gross_volume, count(*) AS n_positions
FROM merged_positions WHERE usable GROUP BY ALL"""

STREAM_PRICING_COMPLETE = f"""
WITH {BY_BOOK_CTES}, {FEED_CTES}, arrivals AS (
    SELECT {INSTRUMENT}, price_date, min(received_at) AS priced_at
    FROM quote_feed WHERE valid AND price_date > (FROM today) GROUP BY ALL)
SELECT p.source_book, price_date, n_instruments AS n_held, count(*) AS n_priced,
    CASE WHEN count(*) = n_instruments THEN max(priced_at) END AS complete_at
FROM holdings JOIN arrivals USING ({INSTRUMENT}) JOIN portfolios USING (p) GROUP BY 1, 2, 3"""

STREAM_TRADE_MARKS = f"""
WITH {INPUT_CTES}, {FEED_CTES}, {_INTRADAY}, trades AS (
    SELECT update_id, position_id, sent_at, {LABEL} AS instrument, net_volume
    FROM position_feed WHERE change = 'new' AND usable)
SELECT t.*, q.update_id AS quote_update_id, mt_quote AS price, net_volume * mt_quote AS trade_value
FROM trades t LEFT JOIN intraday q ON q.instrument = t.instrument
    AND epoch_us(t.sent_at) - epoch_us(q.sent_at) BETWEEN 0 AND 14400e6
QUALIFY row_number() OVER (
    PARTITION BY t.update_id ORDER BY q.sent_at DESC, q.update_id DESC) = 1"""

STREAM_VAR_REFRESH = f"""
WITH {INPUT_CTES}, {FEED_CTES}, {holdings(DAILY_LEVELS_SQL)}, {historical_var_ctes(prices="merged_window")}
SELECT p.*, (SELECT max(price_date) FROM merged_prices) AS as_of_date, var, n_obs, status
FROM historical"""
