"""Market analytics derived from daily prices: spreads, basis, continuous series and volatility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    contract_month_number,
    month_number,
)
from ingotrisk.functions.rolling import rolling_stddev
from ingotrisk.operators.prices import (
    PriceHistory,
    instrument_date_window,
    filter_positive_prices,
    compute_price_returns,
)
from ingotrisk.operators.relational import build_matrix_cells, select_where
from ingotrisk.operators.valuation import drop_unpriced_dates
from ingotrisk.session import materialize

_CURVE_KEYS = ("metal", "exchange")


def compute_calendar_spreads(prices: DataFrame) -> DataFrame:
    """Compute daily spreads between adjacent priced months and the implied annualized carry."""
    curve_window = Window.partitionBy(*_CURVE_KEYS, "price_date").orderBy("month")
    annual_carry = F.col("spread") / F.col("price") * 12 / F.col("months_apart")
    return (
        prices.withColumn("month", contract_month_number())
        .select(
            *_CURVE_KEYS,
            "price_date",
            "price",
            F.col("maturity_month").alias("near_month"),
            F.lead("maturity_month").over(curve_window).alias("far_month"),
            (F.lead("month").over(curve_window) - F.col("month")).alias("months_apart"),
            (F.lead("price").over(curve_window) - F.col("price")).alias("spread"),
        )
        .filter(F.col("far_month").isNotNull())
        .withColumn("annual_carry", F.when(F.col("price") > 0, annual_carry))
        .drop("price")
    )


def compute_cross_exchange_basis(history: PriceHistory) -> DataFrame:
    """Summarize each contract month's basis between pairs of exchanges over their common dates."""
    keys = ["metal", "maturity_month"]
    exchange_pairs = (
        build_matrix_cells(materialize(history.series()), keys, "exchange")
        .filter(F.col("exchange_a") < F.col("exchange_b"))
        .withColumn("values", F.zip_with("prices_a", "prices_b", lambda a, b: a - b))
    )
    basis = F.col("values")
    return select_where(
        drop_unpriced_dates(exchange_pairs, history.calendar),
        F.size(basis) > 0,
        *keys,
        "exchange_a",
        "exchange_b",
        F.size(basis).cast("long").alias("n_days"),
        series.mean(basis).alias("mean_basis"),
        series.sample_stddev(basis).alias("basis_stddev"),
        F.array_max("dates").alias("last_date"),
        F.try_element_at(basis, F.lit(-1)).alias("last_basis"),
    )


def build_front_month_series(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Build a continuous front-month index per metal and exchange.

    The front month is the nearest contract month after the current month. Returns are always
    computed within a single contract, so a roll does not cause a jump in the index.
    """
    instrument_window = instrument_date_window()
    maturity_window = Window.partitionBy(*_CURVE_KEYS, "price_date").orderBy(
        contract_month_number()
    )
    date_window = Window.partitionBy(*_CURVE_KEYS).orderBy("price_date")
    has_previous_price = F.col("own_previous_date") == F.lag("price_date").over(
        date_window
    )
    is_roll_date = F.col("maturity_month") != F.lag("maturity_month").over(date_window)
    growth_factor = F.coalesce(F.col("daily_return") + 1, F.lit(1.0))
    return (
        filter_positive_prices(prices)
        .filter(contract_month_number() > month_number(F.col("price_date")))
        .withColumns(
            {
                "own_previous_date": F.lag("price_date").over(instrument_window),
                "own_return": F.col("price") / F.lag("price").over(instrument_window)
                - 1,
            }
        )
        .withColumn("place", F.row_number().over(maturity_window))
        .filter(F.col("place") == 1)
        .select(
            *_CURVE_KEYS,
            "price_date",
            "maturity_month",
            "price",
            F.coalesce(is_roll_date, F.lit(False)).alias("rolled"),
            F.when(has_previous_price, F.col("own_return")).alias("daily_return"),
        )
        .withColumn("price_index", base * F.product(growth_factor).over(date_window))
    )


def compute_rolling_volatility(
    prices: DataFrame, window_sizes: Sequence[int] = (20, 60)
) -> DataFrame:
    """Compute the rolling sample standard deviation of each instrument's returns.

    Returns one volatility column per window size, which is null until the window is full.
    """
    sorted_returns = F.sort_array(
        F.collect_list(F.struct("price_date", "daily_return"))
    )

    def volatility(window_size: int) -> Column:
        null_padding = F.array_repeat(
            F.lit(None), F.least(F.lit(window_size - 1), F.size("price_date"))
        )
        stddevs = rolling_stddev(F.col("daily_return"), window_size)
        return F.concat(null_padding, stddevs).alias(f"volatility_{window_size}")

    histories = (
        compute_price_returns(prices)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(sorted_returns.alias("days"))
        .select(*INSTRUMENT_KEYS, "days.price_date", "days.daily_return")
        .select("*", *map(volatility, window_sizes))
    )
    daily_records = F.arrays_zip(*histories.drop(*INSTRUMENT_KEYS).columns)
    return histories.select(*INSTRUMENT_KEYS, F.inline(daily_records))
