"""Monte Carlo VaR by full revaluation, assuming jointly normal log returns across the market.

Each scenario has one normal draw per historical date. An instrument's simulated return is the sum
of its centred historical returns, weighted by those draws. This reproduces the sample covariance
exactly without building the matrix, and lets any task simulate any instrument from the same seed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.models.similarity import get_eligible_returns
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import lookup, measured_lookup
from ingotrisk.operators.vectors import sum_series
from ingotrisk.session import materialize, materialize_all
from ingotrisk.settings import CONFIDENCE, LOOKBACK_DAYS

# Approximate number of holdings per block, and number of scenarios a task revalues per batch.
_HOLDINGS_PER_BLOCK = 2048
_SCENARIO_BATCH_SIZE = 1024


@dataclass(frozen=True, kw_only=True)
class SimulationConfig:
    """Monte Carlo parameters. The defaults give a 1% tail probability (standard error 0.06%)."""

    confidence: float = CONFIDENCE
    horizon_days: int = 10
    n_scenarios: int = 25_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1 or min(self.horizon_days, self.n_scenarios) < 1:
            raise ValueError(
                "confidence must lie within (0, 1), and horizon and scenarios above 0"
            )

    @property
    def tail_place(self) -> float:
        """Zero-based fractional index of the VaR quantile in the scenario P&L, worst first."""
        return (self.n_scenarios - 1) * (1 - self.confidence)

    def relative_moves(self, returns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of simulated relative price changes for each row of daily returns."""
        n_dates = returns.shape[1]
        rng = np.random.default_rng(self.seed)
        centred = returns - returns.mean(axis=1, keepdims=True)
        loadings = centred * math.sqrt(self.horizon_days / (n_dates - 1))
        for offset in range(0, self.n_scenarios, _SCENARIO_BATCH_SIZE):
            batch_size = min(_SCENARIO_BATCH_SIZE, self.n_scenarios - offset)
            yield np.expm1(loadings @ rng.standard_normal((batch_size, n_dates)).T)


def compute_monte_carlo_var(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    config: SimulationConfig = SimulationConfig(),
    block_holdings: int = _HOLDINGS_PER_BLOCK,
) -> DataFrame:
    """Compute each portfolio's Monte Carlo ``var``, rounded to the cent.

    Instruments with eligible returns in the lookback window are modelled at their latest price
    and counted in ``n_modelled``; the rest are counted in ``n_left_out``. The VaR is null if none
    is modelled. A portfolio too large for one block is revalued in shards whose P&L is summed.
    """
    holdings, entries = materialize_all(holdings, history.entries())
    history = PriceHistory.from_entries(entries, history.calendar)
    latest_prices = entries.select(
        *INSTRUMENT_KEYS, F.array_max("quoted")["value"].alias("price")
    )
    market = get_eligible_returns(history.lookback(LOOKBACK_DAYS)).join(
        latest_prices, list(INSTRUMENT_KEYS)
    )
    market = materialize(market)
    exposures = measured_lookup(
        holdings, market.select(*INSTRUMENT_KEYS, "price"), INSTRUMENT_KEYS
    )
    counts = materialize(
        exposures.groupBy(*keys).agg(
            F.count("price").alias("n_modelled"),
            F.count_if(F.isnull("price")).alias("n_left_out"),
        )
    )
    n_blocks = math.ceil(
        (counts.agg(F.sum("n_modelled")).first()[0] or 1) / block_holdings
    )
    n_shards = F.ceil(F.col("n_modelled") / block_holdings)
    shard_id = F.pmod(F.xxhash64(*INSTRUMENT_KEYS), F.greatest(n_shards, F.lit(1)))
    blocks = measured_lookup(exposures.dropna(subset="price"), counts, keys).select(
        F.pmod(F.xxhash64(*keys, shard_id), F.lit(n_blocks)).alias("block"),
        *dict.fromkeys([*keys, *INSTRUMENT_KEYS]),
        (n_shards == 1).alias("is_whole"),
        (F.col("net_volume") * F.col("price")).alias("exposure"),
    )
    scenario_pnl = materialize(_simulate_pnl(materialize(blocks), market, keys, config))
    summed_shards = sum_series(scenario_pnl.where(~F.col("is_whole")), keys, "pnl")
    portfolio_pnl = (
        scenario_pnl.where("is_whole").drop("is_whole").unionByName(summed_shards)
    )
    return lookup(
        counts, portfolio_pnl.withColumn("pnl", F.sort_array("pnl")), keys
    ).select(
        *keys,
        F.round(_interpolate_loss(config.tail_place), 2).alias("var"),
        "n_modelled",
        "n_left_out",
    )


def _simulate_pnl(
    blocks: DataFrame, market: DataFrame, keys: Sequence[str], config: SimulationConfig
) -> DataFrame:
    """Simulate ``pnl``, keeping all scenarios for shards and only the tail for whole portfolios."""
    tail_size = math.ceil(config.tail_place) + 1

    def revalue_block(
        holdings: pd.DataFrame, instruments: pd.DataFrame
    ) -> pd.DataFrame:
        holdings = holdings.merge(
            instruments[list(INSTRUMENT_KEYS)].reset_index(names="column")
        )
        holdings["row"] = holdings.groupby(
            list(keys), dropna=False, sort=False
        ).ngroup()
        portfolios = holdings.drop_duplicates("row").sort_values("row")[
            [*keys, "is_whole"]
        ]
        exposures = np.zeros((len(portfolios), len(instruments)))
        exposures[holdings["row"], holdings["column"]] = holdings["exposure"]

        is_whole = portfolios["is_whole"].to_numpy()
        tail_pnl = np.empty((is_whole.sum(), 0))
        shard_pnl_batches = []
        for price_changes in config.relative_moves(
            np.nan_to_num(np.stack(instruments["returns"]))
        ):
            pnl = exposures @ price_changes
            tail_pnl = np.sort(np.hstack([tail_pnl, pnl[is_whole]]))[:, :tail_size]
            shard_pnl_batches.append(pnl[~is_whole])
        ordered_portfolios = pd.concat([portfolios[is_whole], portfolios[~is_whole]])
        return ordered_portfolios.assign(pnl=[*tail_pnl, *np.hstack(shard_pnl_batches)])

    block_instruments = blocks.select("block", *INSTRUMENT_KEYS).distinct()
    block_instruments = lookup(
        block_instruments, market.select(*INSTRUMENT_KEYS, "returns"), INSTRUMENT_KEYS
    )
    # Blocks are small but compute-intensive, so their partitions must not be coalesced.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_holdings, grouped_instruments = (
        df.repartition(n_partitions, "block").toDF(*df.columns).groupBy("block")
        for df in (blocks, block_instruments)
    )
    schema = f"{blocks.select(*keys, 'is_whole').schema.toDDL()}, pnl array<double>"
    return grouped_holdings.cogroup(grouped_instruments).applyInPandas(
        revalue_block, schema
    )


def _interpolate_loss(index: float) -> Column:
    lower, upper = (
        F.get("pnl", round_fn(index)) for round_fn in (math.floor, math.ceil)
    )
    return 0.0 - (lower + index % 1 * (upper - lower))
