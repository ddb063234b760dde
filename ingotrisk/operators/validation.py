"""Row-level validation: reject reasons for invalid rows and warnings for accepted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, has_instrument
from ingotrisk.functions.units import CURRENCY, LONG, QUOTE_UNITS, SHORT, VOLUME_UNITS
from ingotrisk.operators.cleaning import prepare_positions, prepare_quotes
from ingotrisk.operators.prices import PRICE_KEY, select_valid_quotes
from ingotrisk.operators.relational import lookup, measured_lookup
from ingotrisk.session import materialize

# Maps each reject reason to the cleaned column that triggers it when null.
_POSITION_REJECT_REASONS = {
    "bad_maturity": "maturity",
    "no_metal": "metal",
    "no_exchange": "exchange",
    "bad_volume": "volume",
}
_QUOTE_REJECT_REASONS = {
    "bad_price_date": "price_date",
    "bad_maturity": "maturity",
    "no_metal": "metal",
    "no_exchange": "exchange",
    "bad_value": "quote_value",
}

_N_SALTS = 32


def screen_positions(raw_df: DataFrame) -> DataFrame:
    """Return cleaned positions with the original ``raw`` row and any reject ``reasons``."""
    return _with_reject_reasons(
        prepare_positions(_with_raw_row(raw_df)), _POSITION_REJECT_REASONS
    )


def screen_quotes(raw_df: DataFrame) -> DataFrame:
    """Return cleaned quotes with the original ``raw`` row and any reject ``reasons``."""
    return _with_reject_reasons(
        prepare_quotes(_with_raw_row(raw_df)), _QUOTE_REJECT_REASONS
    )


def find_position_warnings(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per position and ``problem`` that the conversion rules silently ignore."""
    priced_instruments = (
        select_valid_quotes(quotes)
        .select(*INSTRUMENT_KEYS)
        .distinct()
        .withColumn("priced", F.lit(True))
    )
    checks = {
        "unknown_unit": _is_null_or_not_in("unit", *VOLUME_UNITS),
        "unknown_side": _is_null_or_not_in("long_short", LONG, SHORT),
        "not_usd": _is_null_or_not_in("currency", CURRENCY),
        "negative_volume": F.col("volume") < 0,
        "never_priced": has_instrument() & F.col("priced").isNull(),
    }
    return measured_lookup(positions, priced_instruments, INSTRUMENT_KEYS).select(
        "position_id",
        F.explode(_failed_check_names(checks)).alias("problem"),
        "source_book",
    )


def find_quote_warnings(valid_quotes: DataFrame) -> DataFrame:
    """Return one row per valid quote and ``problem``: implausible, duplicate or conflicting."""
    plausibility_checks = {
        "unknown_unit": _is_null_or_not_in("unit", *QUOTE_UNITS),
        "not_positive": F.col("quote_value") <= 0,
    }
    # Few quotes share their instrument and date with another, and only those need comparing.
    # Quotes are salted by ID so that a heavily duplicated key is spread across many tasks.
    variant_keys = [*PRICE_KEY, "quote_value", "unit"]
    duplicate_keys = [*variant_keys, "maturity"]
    salted = valid_quotes.select("quote_id", *duplicate_keys).withColumn(
        "slice", F.pmod(F.hash("quote_id"), F.lit(_N_SALTS))
    )
    multi_quote_keys = _summarize_per_salt(
        salted, PRICE_KEY, F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    candidates = materialize(
        lookup(salted, multi_quote_keys, [*PRICE_KEY, "slice"], "left_semi")
    )
    first_ids = _summarize_per_salt(
        candidates, duplicate_keys, F.min("quote_id").alias("first_id")
    )
    variant_counts = (
        candidates.select(*variant_keys).distinct().groupBy(*PRICE_KEY).count()
    )
    joined = lookup(
        candidates,
        lookup(first_ids, variant_counts, PRICE_KEY),
        [*duplicate_keys, "slice"],
    )
    consistency_checks = {
        "repeated": F.col("quote_id") > F.col("first_id"),
        "conflicting": F.col("count") > 1,
    }
    return valid_quotes.select(
        "quote_id", F.explode(_failed_check_names(plausibility_checks)).alias("problem")
    ).union(
        joined.select("quote_id", F.explode(_failed_check_names(consistency_checks)))
    )


def _summarize_per_salt(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate by key and replicate the result for each salt (``slice``) that its rows use."""
    aggregated = df.groupBy(*keys).agg(
        agg_expr, F.expr("bit_or(1L << slice)").alias("used")
    )
    used_salts = F.expr(
        f"filter(sequence(0, {_N_SALTS - 1}), place -> getbit(used, place) = 1)"
    )
    return aggregated.withColumn("slice", F.explode(used_salts)).drop("used")


def _with_raw_row(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("raw", F.struct("*"))


def _with_reject_reasons(
    cleaned_df: DataFrame, required_cols: Mapping[str, str]
) -> DataFrame:
    checks = {
        reason: F.col(column).isNull() for reason, column in required_cols.items()
    }
    return cleaned_df.withColumn("reasons", _failed_check_names(checks))


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of the checks whose failure condition is true."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in checks.items()
    ]
    return F.array_remove(F.array(*names), "")


def _is_null_or_not_in(column: str, *allowed: str) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)
