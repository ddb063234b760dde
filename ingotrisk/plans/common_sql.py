"""Shared fragments of the DuckDB reference queries in the ``*_sql`` modules.

Each reference query defines, in plain row-level SQL, the expected output of the Spark query of the
same name. They are only run by the tests, which compare the two results. To keep that check
independent, they deliberately share no constants, optimisations or array logic with the Spark code.
"""

INSTRUMENT = "metal, maturity_month, exchange"
LABEL = "metal || '_' || maturity_month || '_' || exchange"

# Standard normal quantiles by confidence level.
Z_SCORES = """
z_scores(confidence, z) AS (VALUES
    (0.9e0, 1.2815515655446008e0), (0.95e0, 1.6448536269514715e0),
    (0.975e0, 1.9599639845400536e0), (0.99e0, 2.3263478740408408e0))"""
Z_99 = "2.3263478740408408e0"


def text(column: str) -> str:
    """Return SQL that trims whitespace from a column and converts blank values to null."""
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return (
        f"nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), '')"
    )


def day(column: str) -> str:
    """Return SQL that parses a column as a month-first or ISO date, or null if invalid."""
    iso_date = (
        rf"regexp_replace({text(column)}, '^(\d\d?)/(\d\d?)/(\d{{4}})$', '\3-\1-\2')"
    )
    matches_format = (
        rf"regexp_full_match({text(column)}, '\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d')"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({iso_date} AS DATE) END"


def number(column: str) -> str:
    """Return SQL that parses a column as a finite double, or null if invalid."""
    digits = f"replace({text(column)}, ',', '')"
    matches_format = (
        rf"regexp_full_match({digits}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    value = f"try_cast({digits} AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END"


def cleaned_positions_sql(source: str) -> str:
    """Return a query that cleans a table of raw positions."""
    text_columns = (
        "contract_type business_line strategy metal exchange currency long_short unit"
    )
    text_exprs = ", ".join(
        f"{text(name)} AS {name}" for name in [*text_columns.split(), "source_book"]
    )
    return f"""
    SELECT *, strftime(maturity, '%b-%Y') AS maturity_month,
        volume * CASE WHEN unit = 'LB' THEN 4.536e-4 ELSE 1 END AS mt_volume,
        CASE WHEN long_short = 'L' THEN mt_volume ELSE -mt_volume END AS net_volume,
        metal IS NOT NULL AND maturity IS NOT NULL AND exchange IS NOT NULL
            AND volume IS NOT NULL AS usable
    FROM (SELECT * REPLACE ({text_exprs}, {day("maturity")} AS maturity, {number("volume")} AS volume)
          FROM {source})"""


def cleaned_quotes_sql(source: str) -> str:
    """Return a query that cleans a table of raw quotes."""
    text_exprs = ", ".join(
        f"{text(name)} AS {name}" for name in ("metal", "exchange", "unit")
    )
    date_exprs = ", ".join(
        f"{day(name)} AS {name}" for name in ("price_date", "maturity")
    )
    return f"""
    SELECT *, strftime(maturity, '%b-%Y') AS maturity_month, {LABEL} AS instrument,
        quote_value / CASE WHEN unit = 'USD/LB' THEN 4.536e-4 ELSE 1 END AS mt_quote,
        instrument IS NOT NULL AND price_date IS NOT NULL AND quote_value IS NOT NULL AS valid
    FROM (SELECT * REPLACE ({text_exprs}, {date_exprs}, {number("quote_value")} AS quote_value)
          FROM {source})"""


def daily_prices_sql(quotes_table: str) -> str:
    """Return a query that averages valid cleaned quotes by instrument and date."""
    return f"""
    SELECT {INSTRUMENT}, price_date, avg(mt_quote) AS price
    FROM {quotes_table} WHERE valid GROUP BY ALL"""


def input_ctes(positions: str = "raw_positions", prices: str = "raw_prices") -> str:
    """Return the base CTEs shared by most reference queries."""
    return f"""
positions AS ({cleaned_positions_sql(positions)}),
usable AS (SELECT * FROM positions WHERE usable),
quotes AS ({cleaned_quotes_sql(prices)}),
prices AS ({daily_prices_sql("quotes")}),
today AS (SELECT max(price_date) AS end_date FROM quotes),
calendar AS (SELECT DISTINCT price_date FROM quotes, today WHERE price_date >= end_date - 365),
recent_prices AS (SELECT * FROM prices JOIN calendar USING (price_date)),
latest AS (
    SELECT {INSTRUMENT}, arg_max(price, price_date) AS price, max(price_date) AS quoted_on
    FROM prices GROUP BY ALL),
returns AS (
    SELECT *, price / lag(price) OVER (PARTITION BY {INSTRUMENT} ORDER BY price_date) - 1
        AS daily_return
    FROM prices WHERE price > 0 QUALIFY daily_return IS NOT NULL),
scored AS (
    SELECT *, coalesce(abs(z_score) > 4 AND n_values > 17, false) AS is_outlier
    FROM (
        SELECT *, count(quote_value) OVER w AS n_values,
            CASE WHEN instrument IS NOT NULL AND min(quote_value) OVER w < max(quote_value) OVER w
            THEN (quote_value - avg(quote_value) OVER w) / stddev_pop(quote_value) OVER w
            END AS z_score
        FROM quotes WINDOW w AS (PARTITION BY {INSTRUMENT})))"""


def holdings(positions_sql: str, cte_name: str = "holdings") -> str:
    """Return a CTE that nets usable positions by portfolio key (struct ``p``) and instrument."""
    return f"""
{cte_name} AS (
    SELECT p, {INSTRUMENT}, sum(net_volume) AS net_volume, sum(abs(net_volume)) AS gross_volume,
        count(*) AS n_positions
    FROM ({positions_sql}) GROUP BY ALL)"""


def positions_by_level_sql(*levels: str) -> str:
    """Return a query that repeats usable positions per level, with ``p`` as (level, member)."""
    return " UNION ALL ".join(
        f"SELECT {{level: '{level}', member: {repr(level) if level == 'Total' else level}}} AS p, *"
        " FROM usable"
        for level in levels
    )


def positions_by_key_sql(*keys: str, source: str = "usable") -> str:
    """Return a query that selects usable positions, with ``p`` as a struct of the key columns."""
    return (
        f"SELECT {{{', '.join(f'{key}: {key}' for key in keys)}}} AS p, * FROM {source}"
    )


def historical_var_ctes(
    holdings_table: str = "holdings", prices: str = "recent_prices", prefix: str = ""
) -> str:
    """Return CTEs for portfolio values on fully priced dates (``valued``) and 99% VaR (``historical``)."""
    return f"""
{prefix}portfolios AS (
    SELECT p, count(*) AS n_instruments, sum(n_positions)::BIGINT AS n_positions
    FROM {holdings_table} GROUP BY p),
{prefix}valued AS (
    SELECT *, value - lag(value) OVER w AS pnl, lag(price_date) OVER w AS previous_date,
        (row_number() OVER w - 1)::INT AS seq
    FROM (
        SELECT p, price_date, sum(net_volume * price) AS value
        FROM {holdings_table} JOIN {prices} USING ({INSTRUMENT}) JOIN {prefix}portfolios USING (p)
        GROUP BY p, price_date, n_instruments HAVING count(*) = n_instruments)
    WINDOW w AS (PARTITION BY p ORDER BY price_date)),
{prefix}historical AS (
    SELECT p, n_positions, n_instruments, -quantile_cont(pnl, 0.01) AS var, count(pnl) AS n_obs,
        CASE WHEN count(pnl) > 0 THEN 'ok' ELSE 'no_data' END AS status
    FROM {prefix}portfolios LEFT JOIN {prefix}valued USING (p) GROUP BY ALL)"""


def parametric_var_ctes(holdings_table: str = "holdings", lookback: str = "365") -> str:
    """Return CTEs for forward-filled prices (``panel``) and volatility, VaR and status (``parametric``)."""
    return f"""
own_prices AS (
    SELECT * FROM {holdings_table} JOIN prices USING ({INSTRUMENT})
    QUALIFY max(price_date) OVER (PARTITION BY p) - price_date <= {lookback}),
carried AS (
    SELECT p, {INSTRUMENT}, price_date, o.price AS quoted,
        last_value(o.price IGNORE NULLS) OVER (PARTITION BY p, {INSTRUMENT} ORDER BY price_date)
            AS price
    FROM (SELECT DISTINCT p, {INSTRUMENT} FROM own_prices)
    JOIN (SELECT DISTINCT p, price_date FROM own_prices) USING (p)
    LEFT JOIN own_prices o USING (p, {INSTRUMENT}, price_date)),
panel AS (
    SELECT *, lag(price) OVER w AS previous, price / nullif(previous, 0) - 1 AS daily_return
    FROM (SELECT * FROM carried
          QUALIFY bool_and(price IS NOT NULL) OVER (PARTITION BY p, price_date))
    WINDOW w AS (PARTITION BY p, {INSTRUMENT} ORDER BY price_date)),
weights AS (
    SELECT *, coalesce(net_volume * price, 0) AS exposure,
        exposure / nullif(sum(gross_volume * abs(price)) OVER (PARTITION BY p), 0) AS weight
    FROM {holdings_table} LEFT JOIN latest USING ({INSTRUMENT})),
weighted_returns AS (
    SELECT p, price_date, sum(weight * daily_return) AS move, bool_or(previous = 0) AS undefined,
        count(*) AS n_taking_part
    FROM panel JOIN weights USING (p, {INSTRUMENT}) WHERE previous IS NOT NULL GROUP BY ALL),
parametric AS (
    SELECT p, portfolio_value, net_value, n_positions, n_instruments, coalesce(n, 0) AS n_obs,
        CASE WHEN gross = 0 THEN 'zero_gross' WHEN undefined THEN 'undefined_return'
             WHEN n_obs < 2 THEN 'no_data' WHEN n_taking_part < n_instruments THEN 'partial'
             ELSE 'ok' END AS status,
        CASE WHEN status IN ('ok', 'partial') THEN deviation END AS volatility,
        round(portfolio_value * volatility * {Z_99}, 2) AS var
    FROM (
        SELECT p, coalesce(sum(gross_volume * price), 0) AS portfolio_value,
            coalesce(sum(gross_volume * abs(price)), 0) AS gross, sum(exposure) AS net_value,
            sum(n_positions)::BIGINT AS n_positions, count(*) AS n_instruments
        FROM weights GROUP BY p)
    LEFT JOIN (
        SELECT p, count(*) AS n, stddev_samp(move) AS deviation, bool_or(undefined) AS undefined,
            max(n_taking_part) AS n_taking_part
        FROM weighted_returns GROUP BY p) USING (p))"""


def csv_record_ctes(
    files_table: str, cte_name: str, column_mapping: dict[str, str]
) -> str:
    """Return CTEs that parse a table of CSV files into ``<cte_name>_records``.

    The ``<cte_name>`` CTE excludes records that have more fields than the header.
    """
    column_exprs = ", ".join(
        f"fields[list_position(header, '{header_name}')] AS {column}"
        for header_name, column in column_mapping.items()
    )
    return rf"""
{cte_name}_lines AS (
    SELECT * EXCLUDE (line), [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT * EXCLUDE (content),
                  regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
              FROM {files_table}))),
{cte_name}_headers AS (
    SELECT file_id, [{text("f")} FOR f IN fields] AS header FROM {cte_name}_lines WHERE line_no = 1),
{cte_name}_records AS (
    SELECT * EXCLUDE (fields, header, line_no), {column_exprs}, len(fields) > len(header) AS rejected
    FROM {cte_name}_lines JOIN {cte_name}_headers USING (file_id) WHERE line_no > 1),
{cte_name} AS (SELECT * EXCLUDE (rejected) FROM {cte_name}_records WHERE NOT rejected)"""


POSITION_COLUMNS = {
    "MATURITY": "maturity",
    "CONTRACTTYPE": "contract_type",
    "BUSINESS LINE": "business_line",
    "STRATEGY": "strategy",
    "METAL": "metal",
    "EXCHANGE": "exchange",
    "CURRENCY": "currency",
    "LONGSHORT": "long_short",
    "VOLUME": "volume",
    "UNIT": "unit",
}
PRICE_COLUMNS = {
    "Price Date": "price_date",
    "Maturity": "maturity",
    "QuoteValue": "quote_value",
    "Metal": "metal",
    "Exchange": "exchange",
    "Unit": "unit",
}

INPUT_CTES = input_ctes()
AS_OF_INPUT_CTES = input_ctes(
    prices=f"(FROM raw_prices WHERE {day('price_date')} <= DATE '2026-06-15')"
)
DELIVERY_CTES = f"""{csv_record_ctes("position_files", "sent_positions", POSITION_COLUMNS)},
{csv_record_ctes("price_files", "sent_prices", PRICE_COLUMNS)}"""
VAR_METHOD_CTES = f"{historical_var_ctes()}, {parametric_var_ctes()}"

DAILY_LEVELS_SQL = positions_by_level_sql("Total", "business_line", "metal")
BY_LEVEL_CTES = f"{INPUT_CTES}, {holdings(DAILY_LEVELS_SQL)}, {VAR_METHOD_CTES}"
BY_BOOK_CTES = (
    f"{INPUT_CTES}, {holdings(positions_by_key_sql('source_book'))}, {VAR_METHOD_CTES}"
)
BY_METAL_CTES = (
    f"{INPUT_CTES}, {holdings(positions_by_key_sql('metal'))}, {VAR_METHOD_CTES}"
)

# The cleaned, deduplicated feeds, and the price and position tables after merging them in.
FEED_CTES = f"""
quote_feed AS ({cleaned_quotes_sql("(SELECT DISTINCT * FROM price_updates)")}),
position_feed AS (
    SELECT *, coalesce({text("change_type")}, '') AS change
    FROM ({cleaned_positions_sql("(SELECT DISTINCT * FROM position_updates)")})),
merged_prices AS (
    SELECT {INSTRUMENT}, price_date, coalesce(mt_quote, prices.price) AS price,
        CASE WHEN update_id IS NULL THEN 'kept' WHEN prices.price IS NULL THEN 'inserted'
             ELSE 'updated' END AS outcome, update_id
    FROM prices FULL JOIN (
        SELECT * FROM quote_feed WHERE valid QUALIFY row_number() OVER (
            PARTITION BY {INSTRUMENT}, price_date ORDER BY sent_at DESC, update_id DESC) = 1
    ) USING ({INSTRUMENT}, price_date)),
merged_window AS (FROM merged_prices QUALIFY price_date >= max(price_date) OVER () - 365),
merged_positions AS (
    SELECT * FROM positions ANTI JOIN position_feed USING (position_id)
    UNION ALL BY NAME
    SELECT * FROM position_feed QUALIFY change <> 'cancel' AND row_number() OVER (
        PARTITION BY position_id ORDER BY sent_at DESC, update_id DESC) = 1)"""


def report(results_table: str, extra_columns: str = "") -> str:
    """Return a query that formats a table of VaR by level as report rows."""
    cents = "floor(abs(var) * 100 + 0.501)"
    return f"""
SELECT p.level, p.member,
    CASE WHEN p.level = 'Total' THEN 'Total_VaR' ELSE 'VaR_by_' || upper(p.level) END AS section,
    CASE WHEN p.level = 'Total' THEN 'Total VaR (USD)'
         ELSE 'VaR by ' || replace(upper(p.level), '_', ' ') END AS title,
    var,
    if(var < 0 AND {cents} > 0, '-$', '$') || format('{{:,.2f}}', {cents} / 100)
        AS var_text,
    n_obs, status{extra_columns}
FROM {results_table}"""
