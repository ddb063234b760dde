"""Per-portfolio price panels, and the matrices and regressions derived from them.

VaR does not depend on this module (see ``parametric``). These tables are for inspection and
modelling, and suit portfolios that share few instruments, such as one portfolio per metal.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import (
    INSTRUMENT_KEYS,
    with_instrument_keys,
    instrument_label,
)
from ingotrisk.operators.calendar import align_to_calendar, collect_dated_entries
from ingotrisk.operators.prices import PRICE_KEY, PriceHistory
from ingotrisk.operators.relational import (
    TILE_COLUMNS,
    compare_in_tiles,
    lookup,
    select_where,
    assign_tiles,
)
from ingotrisk.session import materialize
from ingotrisk.settings import LOOKBACK_DAYS

# Price changes with a standard deviation below this, in dollars per tonne, are treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-6


def join_holding_prices(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner-join holdings to their prices, collected as a ``quoted`` array of ``(day, value)``."""
    joined = lookup(
        prices.select(*PRICE_KEY, "price"), holdings, INSTRUMENT_KEYS, "inner"
    )
    per_holding = joined.repartition(*INSTRUMENT_KEYS).groupBy(*holdings.columns)
    return per_holding.agg(collect_dated_entries(F.col("price")).alias("quoted"))


def trim_to_portfolio_lookback(
    holding_prices: DataFrame, keys: Sequence[str], days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Trim :func:`join_holding_prices` output to within ``days`` of each portfolio's latest price.

    Holdings with no remaining prices are dropped.
    """
    holding_prices = materialize(holding_prices)
    latest_dates = holding_prices.groupBy(*keys).agg(
        F.max(F.array_max("quoted.day")).alias("newest")
    )
    recent_entries = F.filter(
        "quoted", lambda entry: F.datediff("newest", entry["day"]) <= days
    )
    trimmed = lookup(holding_prices, latest_dates, keys).withColumn(
        "quoted", recent_entries
    )
    return select_where(trimmed, F.size("quoted") > 0, *holding_prices.columns)


def explode_prices(holding_prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode :func:`join_holding_prices` output to one row per holding and price date."""
    return holding_prices.select(
        *with_instrument_keys(keys), F.inline("quoted").alias("price_date", "price")
    )


def forward_fill(holding_prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per holding and portfolio calendar date, forward-filling missing prices.

    The price is null before a holding's first observation. ``common_start`` is the first date by
    which every holding in the portfolio has been priced.
    """
    dated_prices = F.arrays_zip(
        F.col("days").alias("price_date"),
        align_to_calendar(F.col("quoted"), F.col("days")).alias("price"),
    )
    filled_price = F.last("price", ignorenulls=True).over(_holding_date_window(keys))
    return (
        _with_calendar(holding_prices, keys)
        .repartition(*with_instrument_keys(keys))
        .select(
            *holding_prices.drop("quoted").columns,
            "common_start",
            F.inline(dated_prices),
        )
        .withColumns(
            {
                "price": filled_price,
                "filled": F.col("price").isNull() & filled_price.isNotNull(),
            }
        )
    )


def trim_to_common_history(filled_panel: DataFrame) -> DataFrame:
    """Drop the leading dates on which some holding in the portfolio has no price yet."""
    return filled_panel.where(F.col("price_date") >= F.col("common_start")).drop(
        "common_start"
    )


def with_daily_returns(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``price_change`` and ``daily_return``. The return is also null after a zero price."""
    previous_price = F.lag("price").over(_holding_date_window(keys))
    return panel.withColumns(
        {
            "price_change": F.col("price") - previous_price,
            "daily_return": F.try_divide("price", previous_price) - 1,
        }
    )


def build_return_panel(
    holdings: DataFrame,
    prices: DataFrame,
    keys: Sequence[str],
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build each portfolio's forward-filled prices and returns, with holdings aligned on date."""
    recent_prices = trim_to_portfolio_lookback(
        join_holding_prices(holdings, prices), keys, days
    )
    return with_daily_returns(
        trim_to_common_history(forward_fill(recent_prices, keys)), keys
    )


def compute_centred_returns(
    holding_prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_obs`` and demeaned ``returns`` per row of :func:`trim_to_portfolio_lookback`.

    The returns are those of :func:`build_return_panel`, computed without exploding the arrays.
    The array is null if there are fewer than two returns or any of them is undefined.
    """

    def repeat_until_next_price(index: Column, next_index: Column) -> Column:
        return F.array_repeat(
            F.get("prices", index), F.coalesce(next_index, F.size("days")) - index
        )

    priced_indices = F.transform(
        "prices", lambda price, index: F.when(price.isNotNull(), index)
    )
    filled_prices = F.flatten(
        F.zip_with(
            "places", series.drop_first(F.col("places")), repeat_until_next_price
        )
    )
    n_common_dates = F.size("days") - series.count_below(
        F.col("days"), F.col("common_start")
    )
    current_prices = series.drop_first(F.col("prices"))
    previous_prices = series.drop_last(F.col("prices"))
    returns = F.zip_with(
        current_prices,
        previous_prices,
        lambda price, previous: F.try_divide(price, previous) - 1,
    )
    is_defined = (F.size("returns") > 1) & F.forall(
        "returns", lambda value: value.isNotNull()
    )
    return (
        _with_calendar(holding_prices, keys)
        .withColumn("prices", align_to_calendar(F.col("quoted"), F.col("days")))
        .withColumn("places", F.array_compact(priced_indices))
        .withColumn("prices", F.slice(filled_prices, -n_common_dates, n_common_dates))
        .withColumn("returns", returns)
        .select(
            *keys,
            instrument_label().alias("instrument"),
            F.size("returns").cast("long").alias("n_obs"),
            F.when(is_defined, series.demean(F.col("returns"))).alias("returns"),
        )
    )


def compute_return_covariance(
    holding_prices: DataFrame, keys: Sequence[str], tile_size: int = 512
) -> DataFrame:
    """Compute each portfolio's return covariance matrix, with one row per instrument pair.

    Takes the output of :func:`trim_to_portfolio_lookback`. A small matrix needs a single matrix
    product. A large one is split into tiles that run in parallel; only the upper triangle is
    computed, and off-diagonal tiles also emit their transpose.
    """

    def compute_covariance_tile(
        left: pd.DataFrame, right: pd.DataFrame
    ) -> pd.DataFrame:
        n_obs = left["n_obs"].iloc[0]
        left_matrix, right_matrix = (
            np.stack(
                [
                    np.full(n_obs, np.nan) if row is None else row
                    for row in side["returns"]
                ]
            )
            for side in (left, right)
        )
        pair_columns = {
            "instrument_a": np.repeat(left["instrument"].to_numpy(), len(right)),
            "instrument_b": np.tile(right["instrument"].to_numpy(), len(left)),
            "covariance": (
                (left_matrix @ right_matrix.T).ravel() / (n_obs - 1)
                if n_obs > 1
                else np.nan
            ),
        }
        tile = pd.DataFrame(
            {key: left[key].iloc[0] for key in (*keys, "n_obs")} | pair_columns
        )
        if left[TILE_COLUMNS[0]].iloc[0] == left[TILE_COLUMNS[1]].iloc[0]:
            return tile
        swapped_labels = {
            "instrument_a": pair_columns["instrument_b"],
            "instrument_b": pair_columns["instrument_a"],
        }
        return pd.concat([tile, tile.assign(**swapped_labels)])

    returns = materialize(compute_centred_returns(holding_prices, keys))
    pair_schema = (
        "instrument_a string, instrument_b string, covariance double, n_obs bigint"
    )
    schema = f"{returns.select(*keys).schema.toDDL()}, {pair_schema}"
    tiled_sides = assign_tiles(returns, returns, keys, "instrument", tile_size)
    upper_triangle = tuple(
        side.where(F.col(TILE_COLUMNS[0]) <= F.col(TILE_COLUMNS[1]))
        for side in tiled_sides
    )
    return compare_in_tiles(upper_triangle, keys, compute_covariance_tile, schema)


def compute_hedge_ratios(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress each instrument's price changes on those of its portfolio's benchmark.

    The benchmark is the instrument with the most positions, with ties broken by the smallest label.
    The slope is the tonnes of benchmark that hedge one tonne of the instrument. It requires at
    least three price changes and a benchmark with non-zero variance.
    """
    sorted_changes = F.sort_array(collect_dated_entries(F.col("price_change")))["value"]
    changes = materialize(
        panel.groupBy(*with_instrument_keys(keys), "n_positions")
        .agg(series.drop_first(sorted_changes).alias("changes"))
        .select(
            *keys,
            "n_positions",
            instrument_label().alias("instrument"),
            series.demean(F.col("changes")).alias("changes"),
        )
        .withColumn("squares", series.sum_of_squares(F.col("changes")))
    )
    sort_key = F.struct(-F.col("n_positions"), "instrument", "squares", "changes")
    benchmarks = changes.groupBy(*keys).agg(F.min(sort_key).alias("benchmark"))
    n_obs = F.size("changes").cast("long")
    sum_yy = F.col("squares")
    sum_xx = F.col("benchmark.squares")
    sum_xy = F.col("products")
    has_slope = (n_obs >= 3) & (sum_xx >= _ZERO_VARIANCE_TOLERANCE**2 * (n_obs - 1))
    has_r_squared = has_slope & (sum_yy >= _ZERO_VARIANCE_TOLERANCE**2 * (n_obs - 1))
    return (
        lookup(changes, benchmarks, keys)
        .where(F.col("instrument") != F.col("benchmark.instrument"))
        .withColumn(
            "products", series.dot_product(F.col("changes"), F.col("benchmark.changes"))
        )
        .select(
            *keys,
            "instrument",
            F.col("benchmark.instrument").alias("benchmark"),
            n_obs.alias("n_obs"),
            F.when(has_slope, sum_xy / sum_xx).alias("hedge_ratio"),
            F.when(has_r_squared, sum_xy * sum_xy / (sum_yy * sum_xx)).alias(
                "r_squared"
            ),
        )
    )


def price_matrix(history: PriceHistory) -> DataFrame:
    """Return sorted ``instruments`` and their ``prices`` (null if missing) per metal and date."""
    dated_prices = F.arrays_zip(
        history.calendar.array.alias("price_date"), F.col("prices").alias("price")
    )
    instrument_price = F.struct(
        "instrument", F.nanvl("price", F.lit(None)).alias("price")
    )
    return (
        history.series()
        .select("metal", instrument_label().alias("instrument"), "prices")
        .select("metal", "instrument", F.inline(dated_prices))
        .groupBy("metal", "price_date")
        .agg(
            F.sort_array(F.collect_list(instrument_price)).alias("cells"),
            F.bool_or(~F.isnan("price")).alias("is_priced"),
        )
        .where("is_priced")
        .select(
            "metal",
            "price_date",
            F.col("cells.instrument").alias("instruments"),
            F.col("cells.price").alias("prices"),
        )
    )


def _with_calendar(holding_prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``days`` on which a holding's portfolio has any price, and its ``common_start``."""
    calendars = (
        holding_prices.select(*keys, F.array_min("quoted.day").alias("first"), "quoted")
        .select(*keys, "first", F.explode("quoted.day").alias("day"))
        .groupBy(*keys, "day")
        .agg(F.max("first").alias("first"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("day")).alias("days"),
            F.max("first").alias("common_start"),
        )
    )
    return lookup(holding_prices, calendars, keys)


def _holding_date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*with_instrument_keys(keys)).orderBy("price_date")
