"""Net positions into holdings: one row per portfolio and instrument.

Portfolios are identified by key columns, so one query plan handles any number of them. Holdings
that net to zero are retained, because their instruments still determine which dates are fully priced.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, with_instrument_keys
from ingotrisk.operators.cleaning import LEVEL_ALIASES
from ingotrisk.operators.relational import select_where
from ingotrisk.settings import DAILY_LEVELS, TOTAL

log = logging.getLogger(__name__)

PORTFOLIO_KEYS = ("level", "member")
BOOK_KEYS = ("source_book",)


def select_usable_positions(
    positions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, instrument, ``net_volume`` and ``n_positions`` of usable positions or lots."""
    n_positions = (
        F.col("n_positions") if "n_positions" in positions.columns else F.lit(1)
    )
    return select_where(
        positions,
        F.col("usable"),
        *with_instrument_keys(keys),
        "net_volume",
        n_positions.alias("n_positions"),
    )


def net_holdings(positions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate net tonnes, gross tonnes and position count per key and instrument."""
    return _aggregate_holdings(select_usable_positions(positions, keys), keys)


def level_holdings(
    positions: DataFrame, levels: Sequence[str] = DAILY_LEVELS
) -> DataFrame:
    """Aggregate holdings for every member of every level, keyed by ``level`` and ``member``.

    A level is ``Total``, a position column name or its source-file alias; unknown levels are
    skipped with a warning. Null is a valid member. Positions are scanned once and partially
    aggregated for all levels before a single shuffle.
    """
    for level in find_unknown_levels(positions, levels):
        log.warning("Skipping level %r: positions have no such column", level)
    levels = _resolve_level_columns(positions, levels)
    member_columns = {
        level: f"_level_{index}" for index, level in enumerate(levels) if level != TOTAL
    }
    labelled_positions = positions.withColumns(
        {
            column: F.col(f"`{levels[level]}`").cast("string")
            for level, column in member_columns.items()
        }
    )
    members = {
        level: F.col(member_columns[level]) if level in member_columns else None
        for level in levels
    }
    usable_positions = select_usable_positions(
        labelled_positions, list(member_columns.values())
    )
    by_level = usable_positions.select(
        explode_level_members(members), *INSTRUMENT_KEYS, "net_volume", "n_positions"
    )
    return _aggregate_holdings(by_level, PORTFOLIO_KEYS)


def explode_level_members(members: dict[str, Column | None]) -> Column:
    """Build a generator expression emitting one ``(level, member)`` row per level.

    The total level has no member column and is passed as None.
    """
    portfolios = [
        F.struct(
            F.lit(level), F.lit(TOTAL if member is None else member).alias("member")
        )
        for level, member in members.items()
    ]
    return F.inline(
        F.array(*portfolios).cast("array<struct<level:string,member:string>>")
    )


def find_unknown_levels(positions: DataFrame, levels: Sequence[str]) -> list[str]:
    """Return the distinct level names that resolve to neither ``Total`` nor a position column."""
    known_levels = _resolve_level_columns(positions, levels)
    return [level for level in dict.fromkeys(levels) if level not in known_levels]


def filter_positions(positions: DataFrame, column: str, value: object) -> DataFrame:
    """Filter to positions whose cleaned ``column`` equals ``value``, using null-safe equality."""
    return positions.filter(F.col(f"`{column}`").eqNullSafe(F.lit(value)))


def _aggregate_holdings(usable_positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return usable_positions.groupBy(*with_instrument_keys(keys)).agg(
        F.sum("net_volume").alias("net_volume"),
        F.sum(F.abs("net_volume")).alias("gross_volume"),
        F.sum("n_positions").alias("n_positions"),
    )


def _resolve_level_columns(
    positions: DataFrame, levels: Sequence[str]
) -> dict[str, str]:
    valid_names = {TOTAL, *positions.columns}
    columns = {
        level: level if level in valid_names else LEVEL_ALIASES.get(level)
        for level in levels
    }
    return {level: column for level, column in columns.items() if column in valid_names}
