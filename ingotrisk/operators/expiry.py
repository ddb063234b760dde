"""Roll expiring futures into the next quoted contract and measure the cost and VaR impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    with_instrument_keys,
    contract_month_number,
    month_number,
)
from ingotrisk.operators.historical import historical_var
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import lookup, measured_lookup
from ingotrisk.operators.valuation import revalue
from ingotrisk.session import materialize
from ingotrisk.settings import CONFIDENCE, LOOKBACK_DAYS

ROLLED, STUCK = "rolled", "stuck"

_CURVE_KEYS = ("metal", "exchange")
_AMOUNT_COLUMNS = ("net_volume", "gross_volume", "n_positions")


def plan_rolls(
    holdings: DataFrame, history: PriceHistory, months_ahead: int = 1
) -> DataFrame:
    """Add each holding's roll ``outcome``, plus ``target_month`` and ``roll_cost`` if it rolls.

    A holding is due if it matures at most ``months_ahead`` months after the month of the latest
    quote, even if it nets to zero. Holdings that are not due have a null outcome. A due holding is
    ``rolled`` into the earliest month of the same metal and exchange that is not due and is priced
    on the latest date. It is ``stuck`` if there is no such month or it has no price of its own.

    ``roll_cost`` is net tonnes times the spread (target price minus the holding's latest price), so
    a negative cost is a gain.
    """
    latest_date = history.calendar.end
    is_due = contract_month_number() <= month_number(latest_date) + months_ahead
    latest_entry = F.try_element_at("quoted", F.lit(-1))
    latest_prices = history.entries().select(
        *INSTRUMENT_KEYS, latest_entry.alias("newest")
    )
    latest_prices = materialize(latest_prices.filter(F.col("newest").isNotNull()))
    target = F.struct(
        F.col("maturity_month").alias("month"), F.col("newest.value").alias("price")
    )
    targets = (
        latest_prices.filter(~is_due & (F.col("newest.day") == latest_date))
        .groupBy(*_CURVE_KEYS)
        .agg(F.min_by(target, contract_month_number()).alias("target"))
    )
    rolls = lookup(latest_prices.filter(is_due), targets, _CURVE_KEYS, "inner").select(
        *INSTRUMENT_KEYS,
        F.col("target.month").alias("target_month"),
        (F.col("target.price") - F.col("newest.value")).alias("spread"),
    )
    outcome = F.when(F.col("target_month").isNotNull(), ROLLED).when(is_due, STUCK)
    return measured_lookup(holdings, rolls, INSTRUMENT_KEYS).withColumns(
        {"outcome": outcome, "roll_cost": F.col("net_volume") * F.col("spread")}
    )


def apply_rolls(roll_plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the output of :func:`plan_rolls`, netting rolled holdings into their target month."""
    rolled = roll_plan.withColumn(
        "maturity_month", F.coalesce("target_month", "maturity_month")
    )
    return rolled.groupBy(*with_instrument_keys(keys)).agg(
        *[F.sum(c).alias(c) for c in _AMOUNT_COLUMNS]
    )


def compute_roll_effects(
    roll_plan: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    confidence: float = CONFIDENCE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each portfolio's roll counts, roll cost and historical VaR before and after rolling.

    ``roll_plan`` is the output of :func:`plan_rolls`. Each VaR uses only the dates on which all
    holdings in that state of the portfolio are priced. Portfolios with no rolls are valued once.
    """
    roll_plan = materialize(roll_plan)
    summary = roll_plan.groupBy(*keys).agg(
        F.count_if(F.col("outcome") == ROLLED).alias("n_rolled"),
        F.count_if(F.col("outcome") == STUCK).alias("n_stuck"),
        F.coalesce(F.sum("roll_cost"), F.lit(0.0)).alias("roll_cost"),
    )
    affected_holdings = lookup(
        roll_plan, summary.filter(F.col("n_rolled") > 0), keys, "left_semi"
    )
    post_roll = apply_rolls(affected_holdings, keys).withColumn("is_after", F.lit(True))
    combined = (
        roll_plan.withColumn("is_after", F.lit(False))
        .select(*post_roll.columns)
        .union(post_roll)
    )
    state_keys = [*keys, "is_after"]
    valuations = revalue(
        materialize(combined), history.lookback(lookback_days), state_keys
    )
    portfolio_var = historical_var(valuations, state_keys, confidence).groupBy(*keys)
    portfolio_var = portfolio_var.agg(
        F.min_by("var", "is_after").alias("var_before"),
        F.max_by("var", "is_after").alias("var_after"),
    )
    return lookup(summary, portfolio_var, keys)
