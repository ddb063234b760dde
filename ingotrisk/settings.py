"""VaR run settings and the desk's defaults."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

HISTORICAL = "historical"
PARAMETRIC = "parametric"

# Name of the level that aggregates all positions, and of its only member.
TOTAL = "Total"

CONFIDENCE = 0.99
LOOKBACK_DAYS = 365
HORIZON_DAYS = 1
SUMMARY_LEVELS = (TOTAL, "business_line")
DAILY_LEVELS = (TOTAL, "business_line", "metal")


@dataclass(frozen=True, kw_only=True)
class VarSettings:
    """Settings for a single VaR run.

    ``levels`` lists ``Total`` or position columns to group by, with one portfolio per value.
    Columns may also be given by their header in the position files, such as ``BUSINESS LINE``.
    ``lookback_days`` counts calendar days. Only parametric VaR is scaled to ``horizon_days``.
    Prices after ``as_of`` are ignored; it defaults to the date of the latest quote.
    """

    method: str = HISTORICAL
    levels: Sequence[str] = SUMMARY_LEVELS
    confidence: float = CONFIDENCE
    lookback_days: int = LOOKBACK_DAYS
    horizon_days: int = HORIZON_DAYS
    as_of: date | None = None

    def __post_init__(self) -> None:
        if self.method not in (HISTORICAL, PARAMETRIC):
            raise ValueError(
                f"method must be {HISTORICAL} or {PARAMETRIC}, not {self.method!r}"
            )
        if isinstance(self.levels, str):
            raise ValueError("levels must be a list of names, not one string")
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie strictly between 0 and 1")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be at least 0")
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")
