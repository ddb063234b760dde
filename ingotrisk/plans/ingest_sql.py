"""DuckDB SQL reference implementations of the ``ingest`` queries."""

from ingotrisk.plans.common_sql import (
    DELIVERY_CTES,
    INPUT_CTES,
    INSTRUMENT,
    LABEL,
    POSITION_COLUMNS,
    PRICE_COLUMNS,
    cleaned_positions_sql,
    day,
    input_ctes,
    number,
    text,
)

INGEST_POSITION_FILES = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (received_at) FROM sent_positions"
)

INGEST_PRICE_FILES = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (received_at) FROM sent_prices"
)

SCAN_POSITIONS_CSV = f"SELECT * EXCLUDE (source_book) FROM ({INGEST_POSITION_FILES})"

SCAN_PRICES_CSV = INGEST_PRICE_FILES

RELOAD_RAW_TABLES = f"""
WITH {DELIVERY_CTES}, {input_ctes("sent_positions", "sent_prices")}
SELECT 'raw_positions' AS table_name, (SELECT count(*) FROM position_files) AS n_files,
    (SELECT count(*) FROM sent_positions_records WHERE rejected) AS n_rejected,
    count(*) AS n_landed, count(*) AS n_cleaned, count(*) FILTER (usable) AS n_usable
FROM positions
UNION ALL
SELECT 'raw_prices', (SELECT count(*) FROM price_files),
    (SELECT count(*) FROM sent_prices_records WHERE rejected),
    count(*), count(*), count(*) FILTER (valid)
FROM quotes"""

LAND_RAW_TABLES = f"""
WITH {DELIVERY_CTES}
SELECT table_name, file_id, count(*) FILTER (NOT rejected) AS n_landed,
    count(*) FILTER (rejected) AS n_rejected
FROM (SELECT 'raw_positions' AS table_name, file_id, rejected FROM sent_positions_records
      UNION ALL SELECT 'raw_prices', file_id, rejected FROM sent_prices_records)
GROUP BY ALL"""

TAG_SOURCE_BOOK = f"""
WITH {DELIVERY_CTES}
SELECT {text("source_book")} AS source_book, {text("business_line")} AS business_line,
    count(*) AS n_records
FROM sent_positions GROUP BY 1, 2"""

NORMALIZE_HEADERS = f"""
WITH {DELIVERY_CTES}, fields AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS field_no, unnest(header) AS header
    FROM sent_positions_headers)
SELECT *, CASE WHEN field_no = min(field_no) OVER (PARTITION BY file_id, header)
    THEN (MAP {POSITION_COLUMNS})[header] END AS column_name
FROM fields"""

UNION_BOOKS = f"SELECT * FROM raw_positions UNION ALL BY NAME ({INGEST_POSITION_FILES})"


def _column_profile_sql(table: str, cleaned_table: str, id_column: str) -> str:
    counts_template = "(UNPIVOT (SELECT count(COLUMNS(*)) FROM {}) ON COLUMNS(*))"
    return f"""
    SELECT '{table}' AS table_name, name AS column_name, n_rows,
        n_rows - landed.value AS n_null, landed.value - kept.value AS n_unreadable
    FROM {counts_template.format(table)} landed JOIN {counts_template.format(cleaned_table)} kept USING (name),
        (SELECT count(*) AS n_rows FROM {table})
    WHERE name <> '{id_column}'"""


SCAN_RAW_TABLES = f"""
WITH {INPUT_CTES} {_column_profile_sql("raw_positions", "positions", "position_id")}
UNION ALL {_column_profile_sql("raw_prices", "quotes", "quote_id")}"""

LOAD_AUDIT = f"""
WITH {INPUT_CTES}
SELECT 'raw_positions' AS table_name, (SELECT count(*) FROM raw_positions) AS n_landed,
    count(*) AS n_cleaned, count(*) FILTER (usable) AS n_usable
FROM positions
UNION ALL
SELECT 'raw_prices', (SELECT count(*) FROM raw_prices), count(*), count(*) FILTER (valid)
FROM quotes"""

PREPARE_POSITIONS = f"WITH {INPUT_CTES} SELECT * FROM positions"

PREPARE_PRICES = f"WITH {INPUT_CTES} SELECT * FROM quotes"

PREPARE_RISK_TABLES = f"""
WITH {INPUT_CTES}
SELECT {INSTRUMENT}, coalesce(n_held, 0) AS n_positions, net_volume, coalesce(n, 0) AS n_quotes,
    first_date, last_date
FROM (SELECT {INSTRUMENT}, count(*) AS n_held, sum(net_volume) AS net_volume
      FROM usable GROUP BY ALL)
FULL JOIN (SELECT {INSTRUMENT}, count(*) AS n, min(price_date) AS first_date,
               max(price_date) AS last_date
           FROM quotes WHERE valid GROUP BY ALL) USING ({INSTRUMENT})"""

CLEAN_TABLE = f"""
SELECT * EXCLUDE (maturity_month, mt_volume, net_volume, usable)
FROM ({cleaned_positions_sql("position_updates")})"""

CLEAN_TEXT_COLUMNS = f"""
WITH {INPUT_CTES}
SELECT position_id, contract_type, business_line, strategy, metal, exchange, currency, long_short,
    unit, source_book
FROM positions"""

CLEAN_NUMERIC_COLUMNS = f"WITH {INPUT_CTES} SELECT position_id, volume FROM positions"

CLEAN_DATE_COLUMNS = f"""
WITH {INPUT_CTES}
SELECT quote_id, price_date, maturity, strftime(price_date, '%d/%m/%Y') AS price_date_text,
    strftime(maturity, '%d/%m/%Y') AS maturity_text
FROM quotes"""

VOLUME_TO_TONNES = (
    f"WITH {INPUT_CTES} SELECT position_id, volume, unit, mt_volume FROM positions"
)

SIGNED_VOLUME = (
    f"WITH {INPUT_CTES} SELECT position_id, long_short, net_volume FROM positions"
)

QUOTE_PER_TONNE = (
    f"WITH {INPUT_CTES} SELECT quote_id, quote_value, unit, mt_quote FROM quotes"
)

MATURITY_MONTH = (
    f"WITH {INPUT_CTES} SELECT position_id, maturity, maturity_month FROM positions"
)

INSTRUMENT_ID = (
    f"WITH {INPUT_CTES} SELECT position_id, {LABEL} AS instrument FROM positions"
)

VALID_QUOTES = f"""
WITH {INPUT_CTES} SELECT {INSTRUMENT}, price_date, quote_id, mt_quote FROM quotes WHERE valid"""

EXPORT_PRICES_DAY_FIRST = f"""
WITH {INPUT_CTES}
SELECT quote_id, strftime(price_date, '%d/%m/%Y') AS price_date_text,
    strftime(maturity, '%d/%m/%Y') AS maturity_text, price_date, maturity, quote_value, metal,
    exchange, unit
FROM quotes"""


def _load_counts_sql(
    table: str, source_cte: str, columns: list[str], usable_from_clause: str
) -> str:
    parsers = {
        "maturity": day,
        "price_date": day,
        "volume": number,
        "quote_value": number,
    }
    from_clauses = {
        "'rejected', NULL": f"{source_cte}_records WHERE rejected",
        "'landed', NULL": source_cte,
        "'usable', NULL": usable_from_clause,
    }
    for name in columns:
        is_unparseable = (
            f"{name} IS NOT NULL AND {parsers.get(name, text)(name)} IS NULL"
        )
        from_clauses[f"'missing', '{name}'"] = f"{source_cte} WHERE {name} IS NULL"
        from_clauses[f"'unreadable', '{name}'"] = f"{source_cte} WHERE {is_unparseable}"
    return " UNION ALL ".join(
        f"SELECT '{table}', {measure}, count(*) FROM {clause}"
        for measure, clause in from_clauses.items()
    )


_POSITION_TEXT_COLUMNS = [*POSITION_COLUMNS.values(), "source_book"]

LOAD_PROFILE = f"""
WITH {DELIVERY_CTES}, {input_ctes("sent_positions", "sent_prices")}
FROM ({_load_counts_sql("raw_positions", "sent_positions", _POSITION_TEXT_COLUMNS, "usable")} UNION ALL
      {_load_counts_sql("raw_prices", "sent_prices", [*PRICE_COLUMNS.values()], "quotes WHERE valid")}
) counts(table_name, measure, column_name, n)"""
