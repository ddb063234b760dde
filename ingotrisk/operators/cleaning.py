"""Clean raw string columns into typed positions (in signed tonnes) and quotes (per tonne)."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    format_contract_month,
    has_instrument,
    instrument_label,
)
from ingotrisk.functions.parsing import (
    DATE_FORMATS,
    WHITESPACE,
    clean_text,
    parse_date,
    parse_number,
    strip,
)
from ingotrisk.functions.units import (
    QUOTE_UNITS,
    VOLUME_UNITS,
    to_price_per_tonne,
    signed_volume,
    to_tonnes,
)
from ingotrisk.operators.relational import select_where
from ingotrisk.operators.subtotals import compute_partial_sums
from ingotrisk.sources.deliveries import POSITION_HEADERS

TEXT = "text"
NUMBER = "number"
DATE = "date"

POSITION_TYPES = {
    "maturity": DATE,
    "contract_type": TEXT,
    "business_line": TEXT,
    "strategy": TEXT,
    "metal": TEXT,
    "exchange": TEXT,
    "currency": TEXT,
    "long_short": TEXT,
    "volume": NUMBER,
    "unit": TEXT,
    "source_book": TEXT,
}
QUOTE_TYPES = {
    "price_date": DATE,
    "maturity": DATE,
    "quote_value": NUMBER,
    "metal": TEXT,
    "exchange": TEXT,
    "unit": TEXT,
}
ACTIVITY_TYPES = {
    "trade_date": DATE,
    "maturity": DATE,
    "metal": TEXT,
    "exchange": TEXT,
    "traded_volume": NUMBER,
    "open_interest": NUMBER,
    "unit": TEXT,
}

# An aggregation level can also be referenced by its column header in the position files.
LEVEL_ALIASES = {**POSITION_HEADERS, "MaturityMonth": "maturity_month"}


def normalize_headers(
    df: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim whitespace from column names, then rename them using the ``headers`` mapping."""
    names = [name.strip(WHITESPACE) for name in df.columns]
    return df.toDF(*[(headers or {}).get(name, name) for name in names])


def clean_table(
    df: DataFrame,
    column_types: Mapping[str, str],
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Trim and parse string columns as ``text``, ``number`` or ``date``, per ``column_types``.

    Mapped columns missing from ``df`` are skipped, and unmapped columns pass through. Unparseable
    values become null; with ``strict``, an unparseable number fails the job instead.
    """
    df = normalize_headers(df)
    mapped_columns = [name for name in df.columns if name in column_types]
    return df.withColumns(
        {
            name: _build_cleaning_expr(
                name, column_types[name], tuple(date_formats), strict
            )
            for name in mapped_columns
        }
    )


def prepare_positions(
    raw: DataFrame,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    units: Mapping[str, float] = VOLUME_UNITS,
) -> DataFrame:
    """Clean positions and add ``maturity_month``, ``mt_volume``, ``net_volume`` and ``usable``.

    No rows are dropped. Risk jobs filter on ``usable``, which requires an instrument and a volume.
    """
    return _with_tonne_volumes(
        clean_table(raw, POSITION_TYPES, date_formats=date_formats), units
    )


def prepare_lots(
    raw: DataFrame,
    columns: Sequence[str] = (),
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    units: Mapping[str, float] = VOLUME_UNITS,
) -> DataFrame:
    """Like :func:`prepare_positions`, but faster, for jobs that only net positions by ``columns``.

    Each task pre-aggregates rows with identical raw values in the lot's key columns, so strings are
    cleaned once per lot instead of once per row. ``n_positions`` counts the rows in each lot. There
    is no shuffle before netting. Rows without a volume are dropped.
    """
    columns = [*columns, *(LEVEL_ALIASES.get(name) for name in columns)]
    if {"volume", "mt_volume", "net_volume"} & set(columns):
        return prepare_positions(raw, date_formats=date_formats, units=units)
    raw = normalize_headers(raw)
    lot_keys = ["maturity", "metal", "exchange", "long_short", "unit", *columns]
    raw_key_cols = [F.col(f"`{name}`") for name in raw.columns if name in lot_keys]
    # Sum positive and negative volumes separately, because gross tonnes are computed before netting.
    is_negative = (F.col("volume") < 0).alias("_is_negative")
    volumes = clean_table(raw, {"volume": NUMBER}).select(
        *raw_key_cols, is_negative, "volume"
    )
    lots = compute_partial_sums(volumes, "volume", "n_positions").drop("_is_negative")
    lots = select_where(lots, F.col("volume").isNotNull(), "*")
    column_types = {
        name: kind for name, kind in POSITION_TYPES.items() if name != "volume"
    }
    return _with_tonne_volumes(
        clean_table(lots, column_types, date_formats=date_formats), units
    )


def prepare_quotes(
    raw: DataFrame,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    units: Mapping[str, float] = QUOTE_UNITS,
) -> DataFrame:
    """Clean quotes and add ``maturity_month``, ``instrument``, ``mt_quote`` and ``valid``.

    No rows are dropped. A valid quote has an instrument, a date and a value, which may be zero or
    negative.
    """
    is_complete = F.col("price_date").isNotNull() & F.col("quote_value").isNotNull()
    return (
        clean_table(raw, QUOTE_TYPES, date_formats=date_formats)
        .withColumn("maturity_month", format_contract_month(F.col("maturity")))
        .withColumns(
            {
                "instrument": instrument_label(),
                "mt_quote": to_price_per_tonne(
                    F.col("quote_value"), F.col("unit"), units
                ),
                "valid": has_instrument() & is_complete,
            }
        )
    )


def audit_row_counts(raw_positions: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Return the landed, cleaned and usable (or valid) row counts for each raw table."""

    def count_rows(
        name: str, raw: DataFrame, cleaned: DataFrame, usable_col: str
    ) -> DataFrame:
        return cleaned.agg(
            F.count("*").alias("n_cleaned"), F.count_if(usable_col).alias("n_usable")
        ).select(
            F.lit(name).alias("table_name"),
            raw.agg(F.count("*")).scalar().alias("n_landed"),
            "*",
        )

    position_counts = count_rows(
        "raw_positions", raw_positions, prepare_positions(raw_positions), "usable"
    )
    quote_counts = count_rows(
        "raw_prices", raw_prices, prepare_quotes(raw_prices), "valid"
    )
    return position_counts.unionByName(quote_counts)


def profile_columns(raw: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count the rows, raw nulls and values nulled by cleaning for each mapped column."""
    names = [name for name in column_types if name in raw.columns]
    was_null = F.array(*[F.col(name).isNull() for name in names])

    def column_stats(index: int, name: str) -> Column:
        n_null = F.count_if(F.col("_was_null")[index])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            n_null.alias("n_null"),
            (F.count("*") - n_null - F.count(name)).alias("n_unreadable"),
        )

    cleaned = clean_table(raw.withColumn("_was_null", was_null), column_types)
    profile = cleaned.agg(
        F.array(*[column_stats(*column) for column in enumerate(names)]).alias("rows")
    )
    return profile.select(F.inline("rows"))


def _with_tonne_volumes(positions: DataFrame, units: Mapping[str, float]) -> DataFrame:
    return positions.withColumns(
        {
            "maturity_month": format_contract_month(F.col("maturity")),
            "mt_volume": to_tonnes(F.col("volume"), F.col("unit"), units),
        }
    ).withColumns(
        {
            "net_volume": signed_volume(F.col("mt_volume"), F.col("long_short")),
            "usable": has_instrument() & F.col("volume").isNotNull(),
        }
    )


@cache
def _build_cleaning_expr(
    name: str, kind: str, date_formats: tuple[str, ...], strict: bool
) -> Column:
    """Build a column's cleaning expression. Cached because each takes hundreds of JVM calls."""
    raw_value = F.col(f"`{name}`")
    if kind == TEXT:
        return clean_text(raw_value)
    if kind == DATE:
        return parse_date(raw_value, date_formats)
    if kind != NUMBER:
        raise ValueError(f"column {name} has the unknown type {kind!r}")
    if not strict:
        return parse_number(raw_value)
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), raw_value))
    return F.when(
        strip(raw_value) != "", F.coalesce(parse_number(raw_value), parse_error)
    )
