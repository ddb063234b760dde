"""DuckDB SQL equivalents of the queries in ``updates``."""

from ingotrisk.plans.common_sql import (
    BY_BOOK_CTES,
    DELIVERY_CTES,
    FEED_CTES,
    INPUT_CTES,
    INSTRUMENT,
    positions_by_key_sql,
    cleaned_positions_sql,
    holdings,
    historical_var_ctes,
    text,
)

REPLACE_BOOK_SNAPSHOTS = f"""
WITH {DELIVERY_CTES}, {INPUT_CTES},
senders AS (SELECT DISTINCT {{book: {text("source_book")}}} AS p, true AS sent FROM position_files),
before AS (SELECT {{book: source_book}} AS p, usable, net_volume FROM positions),
after AS (
    SELECT * FROM before ANTI JOIN senders USING (p)
    UNION ALL
    SELECT {{book: source_book}}, usable, net_volume FROM ({cleaned_positions_sql("sent_positions")}))
SELECT p['book'] AS source_book,
    CASE WHEN sent IS NULL THEN 'kept' WHEN n > 0 THEN 'replaced' ELSE 'added' END AS outcome,
    coalesce(n, 0) AS n_before, count(usable) AS n_after, count(*) FILTER (usable) AS n_usable,
    coalesce(sum(abs(net_volume)) FILTER (usable), 0) AS gross_volume
FROM (FROM (SELECT p, count(*) AS n FROM before GROUP BY p) FULL JOIN senders USING (p))
LEFT JOIN after USING (p) GROUP BY ALL"""

UPSERT_PRICE_UPDATES = f"WITH {INPUT_CTES}, {FEED_CTES} SELECT * FROM merged_prices"

APPLY_POSITION_UPDATES = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT position_id, source_book, business_line, strategy, {INSTRUMENT}, net_volume, usable,
    update_id
FROM merged_positions"""

POSITION_VERSIONS = f"""
WITH {INPUT_CTES}, {FEED_CTES}, timeline AS (
    SELECT *, lead(sent_at) OVER (
        PARTITION BY position_id ORDER BY sent_at NULLS FIRST, update_id) AS valid_to
    FROM (FROM positions UNION ALL BY NAME FROM position_feed))
SELECT position_id, row_number() OVER (
        PARTITION BY position_id ORDER BY sent_at NULLS FIRST, update_id)::INT AS version_no,
    update_id, sent_at AS valid_from, valid_to, source_book, {INSTRUMENT}, net_volume
FROM timeline WHERE change IS DISTINCT FROM 'cancel'"""

VAR_CHANGE_EXPLAIN = f"""
WITH {BY_BOOK_CTES}, {FEED_CTES},
{holdings(positions_by_key_sql("source_book", source="merged_positions WHERE usable"), "traded")},
{historical_var_ctes("traded", prefix="traded_")}, {historical_var_ctes("traded", "merged_window", "after_")}
SELECT coalesce(b.p, t.p)['source_book'] AS source_book, if(b.p IS NULL, 0, b.var) AS var_before,
    if(t.p IS NULL, 0, t.var) AS var_traded, if(a.p IS NULL, 0, a.var) AS var_after,
    var_traded - var_before AS position_effect, var_after - var_traded AS market_effect
FROM traded_historical t JOIN after_historical a ON a.p = t.p FULL JOIN historical b ON b.p = t.p"""

TRADE_VAR_IMPACT = f"""
WITH {BY_BOOK_CTES}, {FEED_CTES}, trades AS (
    {positions_by_key_sql("source_book", source="position_feed WHERE change = 'new' AND usable")}),
moves AS (
    SELECT update_id, coalesce(value, 0) - lag(coalesce(value, 0)) OVER w AS without,
        without + net_volume * (price - lag(price) OVER w) AS including
    FROM trades JOIN recent_prices USING ({INSTRUMENT}) LEFT JOIN valued USING (p, price_date)
    LEFT JOIN portfolios USING (p) WHERE value IS NOT NULL OR n_instruments IS NULL
    WINDOW w AS (PARTITION BY update_id ORDER BY price_date))
SELECT update_id, source_book, {INSTRUMENT}, net_volume, count(without) AS n_obs,
    -quantile_cont(without, 0.01) AS var_before, -quantile_cont(including, 0.01) AS var_after,
    var_after - var_before AS var_impact
FROM trades LEFT JOIN moves USING (update_id)
GROUP BY update_id, source_book, {INSTRUMENT}, net_volume"""


def _utc_date_sql(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def _feed_dates_sql(timestamp_col: str) -> str:
    date_expr = _utc_date_sql(timestamp_col)
    return f"SELECT {date_expr} AS day FROM position_feed UNION SELECT {date_expr} FROM quote_feed"


def _positions_as_of_sql(dates_table: str, timestamp_col: str) -> str:
    """Build SQL for the usable positions at the end of each ``day``, given the updates so far."""
    return f"""(
    FROM (FROM positions UNION ALL BY NAME FROM position_feed), {dates_table}
    WHERE update_id IS NULL OR {_utc_date_sql(timestamp_col)} <= day
    QUALIFY usable AND change IS DISTINCT FROM 'cancel' AND row_number() OVER (
        PARTITION BY day, position_id ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1)"""


PNL_EXPLAIN = f"""
WITH {INPUT_CTES}, {FEED_CTES}, days AS (
    SELECT day AS business_date, coalesce(lag(day) OVER (ORDER BY day), day - 1) AS eve
    FROM ({_feed_dates_sql("sent_at")})),
closes AS (SELECT business_date AS day FROM days UNION SELECT eve FROM days),
marks AS (
    SELECT business_date, {INSTRUMENT}, arg_max(price, price_date) AS at_close,
        arg_max(price, price_date) FILTER (price_date <= eve) AS at_open
    FROM days JOIN merged_prices ON price_date <= business_date GROUP BY ALL),
held AS (
    SELECT business_date, source_book, {INSTRUMENT},
        sum(if(day = eve, net_volume, 0)) AS opening, sum(if(day = eve, 0, net_volume)) AS closing
    FROM days JOIN {_positions_as_of_sql("closes", "sent_at")} ON day IN (eve, business_date) GROUP BY ALL)
SELECT business_date, source_book, coalesce(sum(opening * at_open), 0) AS opening_value,
    coalesce(sum(opening * (at_close - at_open)), 0) AS market_pnl,
    coalesce(sum(opening * at_close) FILTER (at_open IS NULL), 0) AS newly_priced,
    coalesce(sum((closing - opening) * at_close), 0) AS traded_value,
    coalesce(sum(closing * at_close), 0) AS closing_value
FROM held LEFT JOIN marks USING (business_date, {INSTRUMENT}) GROUP BY ALL"""


def _daily_var_sql(name: str, timestamp_col: str) -> str:
    """Build CTEs for daily VaR per book, using updates with ``timestamp_col`` up to each day."""
    return f"""
{holdings(positions_by_key_sql("day", "source_book", source=_positions_as_of_sql("days", timestamp_col)), f"{name}_held")},
{name}_prices AS (
    FROM (
        FROM days, (
            FROM prices UNION ALL BY NAME SELECT *, mt_quote AS price FROM quote_feed WHERE valid)
        WHERE update_id IS NULL OR {_utc_date_sql(timestamp_col)} <= day
        QUALIFY row_number() OVER (PARTITION BY day, {INSTRUMENT}, price_date
            ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1)
    QUALIFY price_date >= max(price_date) OVER (PARTITION BY day) - 365),
{name}_sizes AS (SELECT p, p['day'] AS day, count(*) AS n_held FROM {name}_held GROUP BY p),
{name}_values AS (
    SELECT p, price_date, sum(net_volume * price) AS value
    FROM {name}_held JOIN {name}_sizes USING (p) JOIN {name}_prices USING (day, {INSTRUMENT})
    GROUP BY p, price_date, n_held HAVING count(*) = n_held),
{name} AS (
    SELECT p, -quantile_cont(pnl, 0.01) AS var FROM {name}_sizes LEFT JOIN (
        SELECT p, value - lag(value) OVER (PARTITION BY p ORDER BY price_date) AS pnl
        FROM {name}_values) USING (p) GROUP BY p)"""


VAR_RESTATEMENTS = f"""
WITH {INPUT_CTES}, {FEED_CTES}, days AS ({_feed_dates_sql("received_at")}),
{_daily_var_sql("known", "received_at")}, {_daily_var_sql("restated", "sent_at")}
SELECT coalesce(k.p, r.p)['day'] AS as_of_date, coalesce(k.p, r.p)['source_book'] AS source_book,
    if(k.p IS NULL, 0, k.var) AS known_var, if(r.p IS NULL, 0, r.var) AS restated_var,
    restated_var - known_var AS difference
FROM known k FULL JOIN restated r ON k.p = r.p"""
