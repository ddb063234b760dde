"""Find hedge trades in liquid contracts that reduce a portfolio's historical VaR.

VaR has many local minima, so the search is greedy: it repeatedly applies the best candidate trade
until none reduces VaR enough. That can take hundreds of trades, too many to run a Spark job for
each. Instead, each pass evaluates all contracts in tiles, and a single task then trades the
top-ranked ones until VaR stops improving. A portfolio is complete only when a full pass finds no
qualifying trade in any contract.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import INSTRUMENT_KEYS, instrument_label
from ingotrisk.functions.rolling import tail_losses
from ingotrisk.functions.series import value_at_risk
from ingotrisk.functions.units import CENT
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import compare_in_tiles, lookup, assign_tiles
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    materialize_inputs,
    drop_unpriced_dates,
)
from ingotrisk.session import materialize_as_parquet
from ingotrisk.settings import CONFIDENCE

log = logging.getLogger(__name__)

_TRADE_SCHEMA = "instrument string, hedge_tonnes double, var_before double, var_after double, part double"


@dataclass(frozen=True, kw_only=True)
class HedgeRules:
    """Position limits and minimum improvement thresholds for the hedge search.

    A portfolio's net traded volume in a contract is capped at ``participation`` of the contract's
    daily volume. Candidate trades buy or sell that limit, halved up to ``n_halvings`` times. A
    trade must reduce VaR by more than ``min_gain`` dollars plus ``min_gain_share`` of the unhedged
    VaR. ``contracts_at_once`` is the number of contracts per task; it affects the number of passes
    but does not restrict the search space.
    """

    participation: float = 0.2
    n_halvings: int = 10
    min_gain: float = CENT / 2
    min_gain_share: float = 0.0009
    confidence: float = CONFIDENCE
    contracts_at_once: int = 128

    def __post_init__(self) -> None:
        if self.min_gain <= 0 or self.min_gain_share < 0:
            raise ValueError("min_gain must be positive and min_gain_share at least 0")


def compute_minimum_risk_hedge(
    holdings: DataFrame,
    history: PriceHistory,
    market_depth: DataFrame,
    keys: Sequence[str],
    rules: HedgeRules = HedgeRules(),
) -> DataFrame:
    """Return the contract, signed tonnes and VaR before and after, per portfolio and ``trade_no``.

    ``market_depth`` provides each instrument's ``daily_volume``. Contracts in any metal are
    eligible, whether held or not. A contract must be priced on the latest date and on all of the
    portfolio's dates, so that a trade cannot lower VaR by dropping a loss day from the history.
    Negative VaR is clamped to zero.

    ``status`` records why the search stopped: ``hedged`` if the remaining VaR is under a cent,
    ``no_further_gain``, or ``no_data`` if VaR is undefined. A portfolio without trades gets a
    single row with ``trade_no`` 0.
    """
    holdings, history = materialize_inputs(holdings, history)
    contracts = materialize_as_parquet(
        _get_liquid_contracts(history, market_depth, rules)
    )
    values = compute_calendar_values(holdings, history, keys).withColumn(
        "all_values", F.col("values")
    )
    raw_var = value_at_risk(F.col("pnl"), rules.confidence)
    active = drop_unpriced_dates(values, history.calendar).select(
        *keys,
        F.monotonically_increasing_id().alias("row_id"),
        F.col("all_values").alias("values"),
        F.when(raw_var < 0, 0.0).otherwise(raw_var).alias("unhedged"),
        F.array().cast(f"array<struct<{_TRADE_SCHEMA}>>").alias("trades"),
    )
    active = materialize_as_parquet(active)
    finished = [active.where(F.col("unhedged").isNull())]
    active = active.where(F.col("unhedged").isNotNull())
    while not (
        candidates := materialize_as_parquet(
            _select_candidate_contracts(active, contracts, rules)
        )
    ).isEmpty():
        finished.append(active.join(candidates, "row_id", "left_anti"))
        active = materialize_as_parquet(_apply_hedge_trades(active, candidates, rules))
    log.info("The search for hedges took %d passes over all contracts", len(finished))
    return _explode_trades(reduce(DataFrame.unionByName, finished, active), keys)


def _get_liquid_contracts(
    history: PriceHistory, market_depth: DataFrame, rules: HedgeRules
) -> DataFrame:
    is_liquid = (F.col("daily_volume") > 0) & ~F.isnan(
        F.try_element_at("prices", F.lit(-1))
    )
    return (
        lookup(history.series(), market_depth, INSTRUMENT_KEYS, "inner")
        .where(is_liquid)
        .select(
            instrument_label().alias("instrument"),
            "prices",
            (rules.participation * F.col("daily_volume")).alias("limit"),
        )
    )


def _select_candidate_contracts(
    portfolios: DataFrame, contracts: DataFrame, rules: HedgeRules
) -> DataFrame:
    """Return the ``contracts`` that reduce VaR most, for each portfolio that can still improve."""

    def evaluate_tile(
        portfolio_tile: pd.DataFrame, contract_tile: pd.DataFrame
    ) -> pd.DataFrame:
        results = []
        for portfolio in portfolio_tile.to_dict("records"):
            search = _HedgeSearch(portfolio, contract_tile, rules)
            best_vars = search.trials().min(axis=1)
            candidates = pd.DataFrame(
                {"instrument": search.names, "outcome": best_vars}
            )
            results.append(
                candidates[best_vars < search.bar()].assign(row_id=portfolio["row_id"])
            )
        return pd.concat(results)

    # Equal-length series share a calendar, so joining on length pairs all contracts and portfolios.
    sides = (
        portfolios.withColumn("n_dates", F.size("values")),
        contracts.withColumns(
            {"n_dates": F.size("prices"), "row_id": F.col("instrument")}
        ),
    )
    sides = assign_tiles(*sides, ["n_dates"], "row_id", rules.contracts_at_once)
    schema = "instrument string, row_id long, outcome double"
    rank = F.row_number().over(
        Window.partitionBy("row_id").orderBy("outcome", "instrument")
    )
    return (
        compare_in_tiles(sides, ["n_dates"], evaluate_tile, schema)
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.contracts_at_once)
        .join(contracts, "instrument")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*contracts.columns))).alias(
                "contracts"
            )
        )
    )


def _apply_hedge_trades(
    portfolios: DataFrame, candidates: DataFrame, rules: HedgeRules
) -> DataFrame:
    """Return the portfolios that have candidate contracts, with all qualifying trades applied."""

    def hedge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for portfolio in batch.to_dict("records"):
                search = _HedgeSearch(
                    portfolio, pd.DataFrame(list(portfolio.pop("contracts"))), rules
                )
                search.exhaust()
                yield pd.DataFrame(
                    [portfolio | {"values": search.values, "trades": search.trades}]
                )

    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = portfolios.join(candidates, "row_id").repartition(
        n_partitions, F.xxhash64("row_id")
    )
    return joined.mapInPandas(hedge_partition, portfolios.schema)


def _explode_trades(portfolios: DataFrame, keys: Sequence[str]) -> DataFrame:
    unhedged_var = F.col("unhedged")
    residual_var = F.coalesce(F.array_min("trades.var_after"), unhedged_var)
    status = F.when(residual_var.isNull(), "no_data").when(
        residual_var < CENT, "hedged"
    )
    return portfolios.select(
        *keys,
        unhedged_var,
        status.otherwise("no_further_gain").alias("status"),
        F.posexplode_outer("trades").alias("place", "trade"),
    ).select(
        *keys,
        F.zeroifnull(F.col("place") + 1).alias("trade_no"),
        "trade.instrument",
        "trade.hedge_tonnes",
        *[
            F.coalesce(f"trade.{name}", unhedged_var).alias(name)
            for name in ("var_before", "var_after")
        ],
        "status",
    )


class _HedgeSearch:
    """Greedy hedge search for one portfolio over a set of contracts.

    Trade sizes are tracked as power-of-two fractions of the limit, so they sum exactly.
    """

    def __init__(
        self, portfolio: dict, contracts: pd.DataFrame, rules: HedgeRules
    ) -> None:
        self.rules = rules
        self.unhedged = portfolio["unhedged"]
        self.values = np.array(portfolio["values"])
        self.trades = list(portfolio["trades"])
        self.kept = ~np.isnan(self.values)
        prices = np.stack(contracts["prices"])
        is_eligible = ~np.isnan(prices[:, self.kept]).any(axis=1)
        self.names = contracts["instrument"].to_numpy()[is_eligible]
        self.prices = prices[is_eligible]
        self.limits = contracts["limit"].to_numpy()[is_eligible]
        fractions = 0.5 ** np.arange(rules.n_halvings, -1, -1)
        self.parts = np.column_stack([fractions, -fractions]).ravel()
        tonnes = np.outer(self.limits, self.parts)
        self.moves = tonnes[..., None] * np.diff(self.prices[:, self.kept])[:, None]
        self.used = np.zeros(len(self.names))
        for trade in self.trades:
            self.used[self.names == trade["instrument"]] += trade["part"]

    def var(self) -> float:
        return self.trades[-1]["var_after"] if self.trades else self.unhedged

    def bar(self) -> float:
        """Return the threshold that VaR must fall below for the next trade to be accepted."""
        return (
            self.var() - self.rules.min_gain - self.rules.min_gain_share * self.unhedged
        )

    def trials(self) -> np.ndarray:
        """Return the post-trade VaR by contract and size, or infinity where it breaks the limit."""
        losses = tail_losses(
            np.diff(self.values[self.kept]) + self.moves, self.rules.confidence
        )
        is_within_limit = np.abs(self.used[:, None] + self.parts) <= 1
        return np.where(is_within_limit, np.maximum(losses, 0), np.inf)

    def exhaust(self) -> None:
        """Apply the best trade until none qualifies; ties within a contract go to the smallest."""
        while (trial_vars := self.trials()).min() < self.bar():
            contract_idx, size_idx = np.unravel_index(
                trial_vars.argmin(), trial_vars.shape
            )
            fraction = self.parts[size_idx]
            name = self.names[contract_idx]
            tonnes = fraction * self.limits[contract_idx]
            trade = {
                "instrument": name,
                "hedge_tonnes": tonnes,
                "var_before": self.var(),
            }
            self.trades.append(
                trade | {"var_after": trial_vars.min(), "part": fraction}
            )
            self.values = self.values + tonnes * self.prices[contract_idx]
            self.used[self.names == name] += fraction
