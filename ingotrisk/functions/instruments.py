"""Instrument key helpers. An instrument is identified by metal, maturity month and exchange."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTRUMENT_KEYS = ("metal", "maturity_month", "exchange")

# Contract months use English abbreviations, e.g. Dec-2026.
_MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def with_instrument_keys(keys: Sequence[str]) -> list[str]:
    """Return ``keys`` followed by any instrument key columns not already included."""
    return list(dict.fromkeys([*keys, *INSTRUMENT_KEYS]))


def has_instrument() -> Column:
    """Return whether all three instrument key columns are non-null."""
    has_metal, has_month, has_exchange = (
        F.col(name).isNotNull() for name in INSTRUMENT_KEYS
    )
    return has_metal & has_month & has_exchange


def instrument_label() -> Column:
    """A row's instrument like ``Nickel_Dec-2026_ORVX``, or null if a part is missing."""
    return F.concat("metal", F.lit("_"), "maturity_month", F.lit("_"), "exchange")


def format_contract_month(maturity: Column) -> Column:
    """Format a maturity date as a contract month, avoiding the slow date formatter."""
    month_name = F.element_at(F.split(F.lit(_MONTH_NAMES), ","), F.month(maturity))
    return F.concat(
        month_name, F.lit("-"), F.lpad(F.year(maturity).cast("string"), 4, "0")
    )


def month_number(date_col: Column) -> Column:
    """Convert a date to a sequential month index for ordering and subtracting months."""
    return F.year(date_col) * 12 + F.month(date_col)


def contract_month_number() -> Column:
    """Convert ``maturity_month`` to the month index used by :func:`month_number`."""
    month_name = F.substring("maturity_month", 1, 3)
    year = F.substring("maturity_month", 5, 4)
    return year.cast("int") * 12 + F.find_in_set(month_name, F.lit(_MONTH_NAMES))
