"""Convert volumes and quotes to metric tonnes, and format dollar amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tonnes per volume unit and per quoted unit. The pound factor is the trading desk's rounded figure,
# not the legal 0.00045359237. Unlisted units are treated as tonnes.
VOLUME_UNITS = {"LB": 0.0004536, "MT": 1.0}
QUOTE_UNITS = {"USD/LB": 0.0004536, "USD/MT": 1.0}

# Position side codes, and the currency assumed for all amounts.
LONG = "L"
SHORT = "S"
CURRENCY = "USD"

CENT = 0.01

# Amounts this close to a half cent round as a half cent, so that floating-point error from
# summation order does not change the result.
_HALF_CENT_MARGIN = 0.00001


def to_tonnes(
    volume: Column, unit: Column, units: Mapping[str, float] = VOLUME_UNITS
) -> Column:
    """Convert a volume to metric tonnes."""
    return volume * _tonnes_per_unit(unit, units)


def to_price_per_tonne(
    quote: Column, unit: Column, units: Mapping[str, float] = QUOTE_UNITS
) -> Column:
    """Convert a quote to a price per metric tonne."""
    return quote / _tonnes_per_unit(unit, units)


def signed_volume(volume: Column, side: Column) -> Column:
    """Return the volume for long positions, negated for any other side, including null."""
    return volume * F.when(side == LONG, 1.0).otherwise(-1.0)


def format_dollars(amount: Column) -> Column:
    """Format an amount like ``$1,234.50`` or ``-$0.20``, rounding half cents away from zero."""
    rounded = F.round(amount + F.signum(amount) * _HALF_CENT_MARGIN, 2)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), F.format_number(F.abs(rounded), 2)
    )


def _tonnes_per_unit(unit: Column, units: Mapping[str, float]) -> Column:
    factor_map = F.create_map(
        *[F.lit(item) for entry in units.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(factor_map, unit), F.lit(1.0))
