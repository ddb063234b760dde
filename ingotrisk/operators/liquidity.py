"""Liquidity measures: market depth per instrument and the liquidation horizon of holdings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    format_contract_month,
    instrument_label,
)
from ingotrisk.functions.units import to_tonnes
from ingotrisk.operators.cleaning import ACTIVITY_TYPES, clean_table
from ingotrisk.operators.relational import get_top_row_per_key, select_where

_REPORT_KEY = ("metal", "maturity", "exchange", "trade_date")
_AMOUNT_COLUMNS = ("traded_volume", "open_interest")


def compute_market_depth(raw_activity: DataFrame) -> DataFrame:
    """Compute mean ``daily_volume`` and latest ``open_interest`` per reported instrument, in tonnes.

    Negative amounts are treated as null, and reports without a volume are dropped. The rest are
    deduplicated to the latest report per contract and date, then summed across each instrument's
    maturity dates to give daily totals.
    """

    def amount_in_tonnes(name: str) -> Column:
        return F.when(F.col(name) >= 0, to_tonnes(F.col(name), F.col("unit"))).alias(
            name
        )

    cleaned = clean_table(raw_activity, ACTIVITY_TYPES)
    columns = ["activity_id", *_REPORT_KEY, *map(amount_in_tonnes, _AMOUNT_COLUMNS)]
    reports = select_where(cleaned, F.lit(True), *columns)
    reports = reports.dropna(subset=[*_REPORT_KEY, "traded_volume"])
    open_interest_date = F.when(F.col("open_interest").isNotNull(), F.col("trade_date"))
    return (
        get_top_row_per_key(reports, _REPORT_KEY, ["activity_id"])
        .withColumn("maturity_month", format_contract_month(F.col("maturity")))
        .groupBy(*INSTRUMENT_KEYS, "trade_date")
        .agg(*[F.sum(name).alias(name) for name in _AMOUNT_COLUMNS])
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            F.avg("traded_volume").alias("daily_volume"),
            F.max_by("open_interest", open_interest_date).alias("open_interest"),
        )
    )


def compute_liquidation_horizon(
    holdings: DataFrame, market_depth: DataFrame, participation_rate: float = 0.2
) -> DataFrame:
    """Compute ``days_to_close`` and ``interest_share`` for each held or reported instrument.

    ``participation_rate`` is the fraction of market volume that can be traded per day. A ratio is
    null when its denominator, market volume or open interest, is zero or missing.
    """
    joined = holdings.select(*INSTRUMENT_KEYS, "net_volume").join(
        market_depth, list(INSTRUMENT_KEYS), "full"
    )
    tonnes = F.coalesce("net_volume", F.lit(0.0))
    return joined.select(
        instrument_label().alias("instrument"),
        "daily_volume",
        "open_interest",
        tonnes.alias("net_volume"),
        F.try_divide(F.abs(tonnes), participation_rate * F.col("daily_volume")).alias(
            "days_to_close"
        ),
        F.try_divide(F.abs(tonnes), "open_interest").alias("interest_share"),
    )
