"""Exposure analytics: stress P&L, concentration, maturity ladders, spreads and month-end marks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    contract_month_number,
    instrument_label,
    month_number,
)
from ingotrisk.functions.units import CENT
from ingotrisk.operators.cleaning import TEXT, clean_table
from ingotrisk.operators.holdings import select_usable_positions
from ingotrisk.operators.prices import PriceHistory, group_by_instrument
from ingotrisk.operators.relational import lookup
from ingotrisk.session import materialize, reusable

# Maps each maturity bucket to its inclusive upper bound, in months to maturity.
_MATURITY_BUCKETS = {"expired": -1, "0-3m": 3, "4-6m": 6, "7-12m": 12}
_LAST_BUCKET = "13m+"


def compute_stress_pnl(
    marked_holdings: DataFrame, shocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute P&L per portfolio and scenario from holdings marked at their latest ``price``.

    Shocks are summed when several rules of a scenario match an instrument. A null metal, exchange
    or month in a rule is a wildcard; rules with a null shock are ignored.
    """
    marked_holdings = materialize(marked_holdings)
    rules = clean_table(shocks, {"scenario": TEXT, "metal": TEXT, "exchange": TEXT})
    instrument_shocks = _sum_instrument_shocks(
        marked_holdings.select(*INSTRUMENT_KEYS).distinct(), rules
    )
    shocked_holdings = lookup(
        marked_holdings, instrument_shocks, INSTRUMENT_KEYS, "inner"
    ).select(
        "scenario",
        *keys,
        "shock",
        (F.col("net_volume") * F.col("price")).alias("value"),
    )
    scenarios = rules.agg(F.collect_set(F.struct("scenario"))).scalar()
    portfolio_scenarios = (
        marked_holdings.select(*keys)
        .distinct()
        .withColumn("scenarios", scenarios)
        .select(*keys, F.inline("scenarios"))
    )
    return (
        shocked_holdings.unionByName(portfolio_scenarios, allowMissingColumns=True)
        .groupBy("scenario", *keys)
        .agg(
            F.coalesce(F.sum(F.col("value") * F.col("shock")), F.lit(0.0)).alias("pnl"),
            F.count("shock").alias("n_hit"),
            (F.count("shock") - F.count("value")).alias("n_unpriced"),
        )
    )


def concentration(marked_holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each portfolio's Herfindahl index and largest holding, ignoring those under a cent."""
    size = F.col("size")
    sort_key = F.struct(-F.round(size, 2), instrument_label().alias("label"), size)
    return (
        marked_holdings.withColumn("size", F.abs(F.col("net_volume") * F.col("price")))
        .filter(size >= CENT)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_instruments"),
            F.sum(size).alias("total_size"),
            F.sum(size * size).alias("squares"),
            F.min(sort_key).alias("top"),
        )
        .select(
            *keys,
            "n_instruments",
            "total_size",
            (F.col("squares") / F.col("total_size") ** 2).alias("concentration"),
            F.col("top.label").alias("top_instrument"),
            (F.col("top.size") / F.col("total_size")).alias("top_share"),
        )
    )


def build_maturity_ladder(
    positions: DataFrame, as_of_date: Column, keys: Sequence[str]
) -> DataFrame:
    """Bucket long and short tonnes by calendar months from ``as_of_date`` to maturity."""
    months_to_maturity = contract_month_number() - month_number(as_of_date)
    buckets = [
        F.when(months_to_maturity <= max_months, name)
        for name, max_months in _MATURITY_BUCKETS.items()
    ]
    tonnes = F.col("net_volume")
    return (
        select_usable_positions(positions, keys)
        .filter(as_of_date.isNotNull())
        .groupBy(*keys, F.coalesce(*buckets, F.lit(_LAST_BUCKET)).alias("bucket"))
        .agg(
            F.sum(F.greatest(tonnes, F.lit(0.0))).alias("long_tonnes"),
            F.sum(F.greatest(-tonnes, F.lit(0.0))).alias("short_tonnes"),
            F.sum(tonnes).alias("net_tonnes"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def decompose_spreads(holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each metal's open tonnes into cross-exchange, calendar and directional exposure.

    Volume that offsets across exchanges within a month is arbitrage, remaining volume that offsets
    across months is calendar spread, and the residual is directional.
    """
    tonnes = F.col("net_volume")
    open_tonnes = F.sum("open")
    abs_monthly_net = F.sum(F.abs("net"))
    net_tonnes = F.sum("net")
    return (
        holdings.groupBy(*keys, "metal", "maturity_month")
        .agg(F.sum(F.abs(tonnes)).alias("open"), F.sum(tonnes).alias("net"))
        .groupBy(*keys, "metal")
        .agg(
            open_tonnes.alias("open_tonnes"),
            (open_tonnes - abs_monthly_net).alias("cross_exchange_tonnes"),
            (abs_monthly_net - F.abs(net_tonnes)).alias("calendar_tonnes"),
            net_tonnes.alias("net_tonnes"),
        )
    )


def month_end_marks(
    holdings: DataFrame,
    history: PriceHistory,
    keys: Sequence[str],
    max_age_days: int = 7,
) -> DataFrame:
    """Value each portfolio at the end of every month that has quotes.

    A mark must come from the same month and be at most ``max_age_days`` old at month end.
    """
    holdings = reusable(holdings)
    closing_prices = (
        history.prices.withColumn("month_end", F.last_day("price_date"))
        .filter(F.datediff("month_end", "price_date") <= max_age_days)
        .groupBy(*INSTRUMENT_KEYS, "month_end")
        .agg(
            F.max("price_date").alias("day"),
            F.max_by("price", "price_date").alias("price"),
        )
    )
    mark = F.struct("month_end", "day", "price")
    marks = group_by_instrument(closing_prices).agg(F.collect_list(mark).alias("marks"))
    # Join each holding only to its own marks, so months quoted only for other instruments add no rows.
    monthly_values = (
        lookup(holdings, marks, INSTRUMENT_KEYS, "inner")
        .select(*keys, "net_volume", F.inline("marks"))
        .groupBy(*keys, "month_end")
        .agg(
            F.sum(F.col("net_volume") * F.col("price")).alias("net_value"),
            F.count("*").alias("n_priced"),
            F.min("day").alias("oldest_mark"),
        )
    )
    portfolios = (
        holdings.groupBy(*keys).agg(F.count("*").alias("n_held")).filter("n_held > 0")
    )
    portfolio_months = portfolios.withColumn(
        "month_ends", history.calendar.month_ends()
    )
    portfolio_months = portfolio_months.select(
        *keys, "n_held", F.explode("month_ends").alias("month_end")
    )
    n_priced = F.zeroifnull("n_priced")
    return lookup(portfolio_months, monthly_values, [*keys, "month_end"]).select(
        *keys,
        "month_end",
        F.zeroifnull("net_value").alias("net_value"),
        n_priced.alias("n_priced"),
        (F.col("n_held") - n_priced).alias("n_unpriced"),
        "oldest_mark",
    )


def _sum_instrument_shocks(instruments: DataFrame, rules: DataFrame) -> DataFrame:
    """Sum the ``shock`` of all matching rules per instrument and scenario.

    Each instrument is exploded into four join keys, with metal and exchange each either set or
    null (the wildcard), so that rules can be matched with an equi-join.
    """
    rule_columns = {"metal": "rule_metal", "exchange": "rule_exchange"}
    for column, rule_column in rule_columns.items():
        instruments = instruments.withColumn(
            rule_column, F.explode(F.array(F.col(column), F.lit(None)))
        )
    rules = rules.filter(F.col("shock").isNotNull()).withColumnsRenamed(rule_columns)
    month = contract_month_number()
    first_month = F.coalesce(month_number(F.col("first_month")), month)
    last_month = F.coalesce(month_number(F.col("last_month")), month)
    return (
        lookup(instruments, rules, list(rule_columns.values()), "inner")
        .filter((month >= first_month) & (month <= last_month))
        .groupBy(*INSTRUMENT_KEYS, "scenario")
        .agg(F.sum("shock").alias("shock"))
    )
