"""Fast single-pass summary statistics for very large groups, with fixed-size state per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.holdings import (
    BOOK_KEYS,
    PORTFOLIO_KEYS,
    explode_level_members,
    select_usable_positions,
)
from ingotrisk.operators.prices import compute_price_returns
from ingotrisk.session import materialize
from ingotrisk.settings import TOTAL

# A theta sketch of 2**14 entries is exact up to that count, and has a 0.8% standard error beyond.
_SKETCH_BITS = 14


def estimate_return_quantiles(
    prices: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the 1%, 50% and 99% quantiles of each exchange's returns, by quarter and overall."""
    price_date = F.col("price_date")
    quarter = F.concat_ws(
        "-Q", F.lpad(F.year(price_date), 4, "0"), F.quarter(price_date)
    )
    quantiles = F.percentile_approx(
        "daily_return", [0.01, 0.5, 0.99], round(1 / rank_error)
    )
    return (
        compute_price_returns(prices)
        .withColumn("period", F.explode(F.array(quarter, F.lit("all"))))
        .groupBy("exchange", "period")
        .agg(
            F.count("*").alias("n_returns"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])],
        )
    )


def estimate_distinct_counts(positions: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct books, instruments and holdings per member of each level.

    A theta sketch retains the smallest hashes it has seen, so estimates are unaffected by
    duplicates and row order.
    """
    keys_by_metric = {
        "n_books": BOOK_KEYS,
        "n_instruments": INSTRUMENT_KEYS,
        "n_holdings": (*BOOK_KEYS, *INSTRUMENT_KEYS),
    }
    columns = list(
        dict.fromkeys([*BOOK_KEYS, *(level for level in levels if level != TOTAL)])
    )
    members = {level: None if level == TOTAL else F.col(level) for level in levels}

    def estimate_distinct(name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(name, _SKETCH_BITS)).alias(
            name
        )

    return (
        select_usable_positions(positions, columns)
        .withColumns({name: F.xxhash64(*keys) for name, keys in keys_by_metric.items()})
        .select(explode_level_members(members), "n_positions", *keys_by_metric)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.sum("n_positions").alias("n_positions"),
            *map(estimate_distinct, keys_by_metric),
        )
    )


def find_crowded_instruments(
    holdings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the firm-wide holdings that account for at least ``min_share`` of all positions.

    Counts are exact, since partial aggregation already makes heavy hitters the cheapest to count.
    """
    counts = materialize(holdings.select(*INSTRUMENT_KEYS, "n_positions"))
    return counts.withColumn(
        "n_total", counts.agg(F.sum("n_positions")).scalar()
    ).filter(F.col("n_positions") / F.col("n_total") >= min_share)
