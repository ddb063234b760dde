"""Outlier detection for price quotes.

Group moments are aggregated and joined back rather than computed over a window, so a large group
is distributed across many tasks.
"""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.functions.instruments import INSTRUMENT_KEYS, has_instrument
from ingotrisk.operators.prices import (
    PRICE_KEY,
    group_by_instrument,
    compute_price_returns,
    select_valid_quotes,
)
from ingotrisk.operators.relational import measured_lookup, select_where
from ingotrisk.session import materialize_as_parquet

Z_SCORE_THRESHOLD = 4.0
INSTRUMENT_GROUP_KEYS = ("instrument",)

# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826


def compute_group_moments(
    quotes: DataFrame,
    value_column: str = "quote_value",
    group_keys: Sequence[str] = INSTRUMENT_GROUP_KEYS,
) -> DataFrame:
    """Compute full-history ``moments`` (count, mean, standard deviation) per non-null group key."""
    return (
        _select_testable_quotes(quotes, value_column, group_keys)
        .groupBy(*group_keys)
        .agg(_moments(value_column).alias("moments"))
    )


def score_quotes(quotes: DataFrame, moments: DataFrame) -> DataFrame:
    """Add a ``z_score`` to new quotes, using historical moments from :func:`compute_group_moments`."""
    z_score = _z_score("quote_value", F.col("moments"))
    scored = measured_lookup(quotes, moments, INSTRUMENT_GROUP_KEYS).withColumn(
        "z_score", z_score
    )
    return scored.drop("moments")


def flag_outliers(
    quotes: DataFrame,
    value_column: str = "quote_value",
    group_keys: Sequence[str] = INSTRUMENT_GROUP_KEYS,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Add each quote's ``z_score`` within its group and an ``is_outlier`` flag.

    Uses the population standard deviation. The score is null for groups with zero variance.
    """
    score_columns = {
        "z_score": _z_score(value_column, F.col("moments")),
        "is_outlier": _is_outlier(value_column, F.col("moments"), threshold),
    }
    moments = compute_group_moments(quotes, value_column, group_keys)
    return (
        measured_lookup(quotes, moments, group_keys)
        .withColumns(score_columns)
        .drop("moments")
    )


def count_outliers(
    quotes: DataFrame,
    value_column: str = "quote_value",
    group_keys: Sequence[str] = INSTRUMENT_GROUP_KEYS,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return one row with ``n_outliers``, the number of quotes flagged by :func:`flag_outliers`."""
    flagged = flag_outliers(
        quotes.select(*group_keys, value_column), value_column, group_keys, threshold
    )
    return flagged.agg(F.count_if("is_outlier").alias("n_outliers"))


def summarize_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes in a single pass into the per-instrument summary needed for a VaR run.

    Quotes with incomplete instrument keys are included. Each row has ``n_quotes``, their ``dates``,
    the daily prices as ``quoted``, the ``moments`` of the unconverted values, and ``n_outliers``.
    For days with up to three values, every value can be recovered from the mean, min and max. Days
    with more values and at least one outlier are excluded from ``n_outliers`` and listed in
    ``open_dates`` instead; see :func:`count_unresolved_outliers`.
    """
    value_column, n = "quote_value", F.col("n")
    daily_stats = (
        select_where(quotes, F.lit(True), *PRICE_KEY, value_column, "mt_quote")
        .groupBy(*INSTRUMENT_KEYS, F.col("price_date").alias("day"))
        .agg(
            F.count("*").alias("n_quotes"),
            F.avg("mt_quote").alias("value"),
            F.count(value_column).alias("n"),
            F.avg(value_column).alias("mean"),
            F.var_pop(value_column).alias("variance"),
            F.min(value_column).alias("low"),
            F.max(value_column).alias("high"),
        )
    )
    instrument_stats = group_by_instrument(daily_stats).agg(
        F.collect_list(
            F.struct(*daily_stats.drop(*INSTRUMENT_KEYS, "n_quotes").columns)
        ).alias("days"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum(n).alias("n"),
        F.try_divide(F.sum(n * F.col("mean")), F.sum(n)).alias("mean"),
        (has_instrument() & (F.min("low") < F.max("high"))).alias("is_tested"),
    )
    return reduce(
        lambda df, columns: df.select(*columns),
        _build_summary_projections(),
        instrument_stats,
    )


@cache
def _build_summary_projections() -> list[list[Column | str]]:
    """Build the projections that derive an instrument's summary from its ``days`` array.

    The result is cached because the expressions are large.
    """
    n, moments = F.col("n"), F.col("moments")

    def sum_squared_deviations(day: Column) -> Column:
        return F.coalesce(
            day.n * (day.variance + (day.mean - F.col("mean")) ** 2), F.lit(0.0)
        )

    def count_daily_outliers(day: Column) -> Column:
        values = [day.low, day.high, 3 * day.mean - day.low - day.high]
        flags = [
            (day.n > i) & _is_outlier(v, moments, Z_SCORE_THRESHOLD)
            for i, v in enumerate(values)
        ]
        return sum(flag.cast("int") for flag in flags)

    def has_outlier(day: Column) -> Column:
        return _is_outlier(day.low, moments, Z_SCORE_THRESHOLD) | _is_outlier(
            day.high, moments, Z_SCORE_THRESHOLD
        )

    def is_priced(day: Column) -> Column:
        return has_instrument() & day.day.isNotNull() & day.value.isNotNull()

    stddev = F.when(
        F.col("is_tested"),
        F.sqrt(series.total(F.transform("days", sum_squared_deviations)) / n),
    )
    daily_outlier_counts = F.transform(
        F.filter("suspects", lambda day: day.n <= 3), count_daily_outliers
    )
    return [
        ["*", F.struct(n, "mean", stddev.alias("deviation")).alias("moments")],
        ["*", F.filter("days", has_outlier).alias("suspects")],
        ["*", F.filter("days", is_priced).alias("priced")],
        [
            *INSTRUMENT_KEYS,
            "n_quotes",
            F.col("days.day").alias("dates"),
            F.sort_array(F.arrays_zip("priced.day", "priced.value")).alias("quoted"),
            moments,
            series.total(daily_outlier_counts).cast("long").alias("n_outliers"),
            F.filter("suspects", lambda day: day.n > 3)["day"].alias("open_dates"),
        ],
    ]


def count_unresolved_outliers(summary: DataFrame, quotes: DataFrame) -> int:
    """Rescan the quotes to count outliers on the ``open_dates`` from :func:`summarize_quotes`."""
    unresolved_dates = summary.select(
        *INSTRUMENT_KEYS, F.explode("open_dates").alias("price_date"), "moments"
    )
    quote_values = select_where(quotes, F.lit(True), *PRICE_KEY, "quote_value")
    unresolved_quotes = measured_lookup(
        quote_values, unresolved_dates, PRICE_KEY, "inner"
    )
    return unresolved_quotes.filter(
        _is_outlier("quote_value", F.col("moments"), Z_SCORE_THRESHOLD)
    ).count()


def compute_screened_prices(quotes: DataFrame, moments: DataFrame) -> DataFrame:
    """Compute the daily ``price`` and a ``screened_price`` that excludes outliers.

    ``moments`` should cover the full history. The screened price is null if all of a day's quotes
    are outliers.
    """
    valid_quotes = select_valid_quotes(quotes, "instrument", "quote_value", "mt_quote")
    return (
        measured_lookup(valid_quotes, moments, INSTRUMENT_GROUP_KEYS)
        .withColumn(
            "is_outlier",
            _is_outlier("quote_value", F.col("moments"), Z_SCORE_THRESHOLD),
        )
        .groupBy(*PRICE_KEY)
        .agg(
            F.avg("mt_quote").alias("price"),
            F.avg(F.when(~F.col("is_outlier"), F.col("mt_quote"))).alias(
                "screened_price"
            ),
        )
    )


def count_outliers_by_settings(
    quotes: DataFrame,
    value_columns: Sequence[str] = ("quote_value", "mt_quote"),
    groupings: Sequence[str] = ("instrument", "metal"),
    thresholds: Sequence[float] = (3, 4, 5),
) -> DataFrame:
    """Count tested quotes, outliers and groups with outliers for each combination of settings.

    All combinations are evaluated together in two passes over the quotes.
    """
    keys = ["grouped_by", "member"]
    settings = list(enumerate(product(value_columns, thresholds)))
    member_by_grouping = F.create_map(
        *[part for name in groupings for part in (F.lit(name), name)]
    )
    exploded_quotes = (
        select_where(
            quotes, F.coalesce(*value_columns).isNotNull(), *groupings, *value_columns
        )
        .select(F.explode(member_by_grouping).alias(*keys), *value_columns)
        .filter(F.col("member").isNotNull())
    )
    moments = exploded_quotes.groupBy(*keys).agg(
        *[_moments(c).alias(f"moments_{c}") for c in value_columns]
    )
    tested_counts = [
        F.count(column).alias(f"tested_{column}") for column in value_columns
    ]
    outlier_counts = [
        F.count_if(_is_outlier(column, F.col(f"moments_{column}"), threshold)).alias(
            f"flagged_{i}"
        )
        for i, (column, threshold) in settings
    ]

    def sum_for_grouping(metric: Column, grouping: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("grouped_by") == grouping, metric)), F.lit(0)
        )

    rows = [
        F.struct(
            F.lit(column).alias("price_column"),
            F.lit(grouping).alias("grouped_by"),
            F.lit(threshold).alias("threshold"),
            sum_for_grouping(F.col(f"tested_{column}"), grouping).alias("n_tested"),
            sum_for_grouping(F.col(f"flagged_{i}"), grouping).alias("n_outliers"),
            sum_for_grouping((F.col(f"flagged_{i}") > 0).cast("long"), grouping).alias(
                "n_groups"
            ),
        )
        for grouping in groupings
        for i, (column, threshold) in settings
    ]
    group_counts = (
        measured_lookup(exploded_quotes, moments, keys)
        .groupBy(*keys)
        .agg(*tested_counts, *outlier_counts)
    )
    return group_counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def remove_outliers_iteratively(
    quotes: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Remove outliers until none remain, returning each with its ``round_no`` and z-score at removal.

    Instruments with no outliers have converged and are excluded from later iterations, so each
    iteration processes fewer rows than the previous one.
    """
    value_column = "quote_value"
    moments = F.col("moments")
    columns = ["quote_id", "instrument", value_column]
    min_max = [F.min(value_column).alias("low"), F.max(value_column).alias("high")]
    aggregations = [_moments(value_column).alias("moments"), *min_max]
    has_outlier = _is_outlier("low", moments, threshold) | _is_outlier(
        "high", moments, threshold
    )
    remaining = _select_testable_quotes(
        quotes, value_column, INSTRUMENT_GROUP_KEYS, "quote_id"
    )
    removed = []
    for round_no in count(1):
        unconverged_groups = (
            remaining.groupBy(*INSTRUMENT_GROUP_KEYS)
            .agg(*aggregations)
            .filter(has_outlier)
        )
        scored = materialize_as_parquet(
            measured_lookup(
                remaining, unconverged_groups, INSTRUMENT_GROUP_KEYS, "inner"
            ).select(
                *columns,
                F.lit(round_no).alias("round_no"),
                _z_score(value_column, moments).alias("z_score"),
                _is_outlier(value_column, moments, threshold).alias("is_outlier"),
            )
        )
        removed.append(scored.filter("is_outlier").drop("is_outlier"))
        if scored.isEmpty():
            return reduce(DataFrame.unionByName, removed)
        remaining = scored.filter(~F.col("is_outlier")).select(*columns)


def find_return_outliers(
    prices: DataFrame, threshold: float = 6.0, min_returns: int = 20
) -> DataFrame:
    """Find outliers in each instrument's daily returns using a robust (median/MAD) z-score.

    Unlike the check on price levels, this detects jumps that stay within the usual price range.
    """
    instrument_window = Window.partitionBy(*INSTRUMENT_KEYS)
    centered_return = F.col("daily_return") - F.median("daily_return").over(
        instrument_window
    )
    return (
        compute_price_returns(prices)
        .withColumns(
            {
                "surprise": centered_return,
                "n_returns": F.count("*").over(instrument_window),
            }
        )
        .withColumn("deviation", F.median(F.abs("surprise")).over(instrument_window))
        .filter((F.col("n_returns") >= min_returns) & (F.col("deviation") >= 1e-9))
        .withColumn(
            "score", F.try_divide("surprise", _MAD_TO_STDDEV * F.col("deviation"))
        )
        .filter(F.abs("score") > threshold)
        .select(*PRICE_KEY, "price", "daily_return", "score")
    )


def _select_testable_quotes(
    quotes: DataFrame, value_column: str, group_keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    is_testable = reduce(
        lambda a, b: a & b,
        [F.col(name).isNotNull() for name in (*group_keys, value_column)],
    )
    return select_where(quotes, is_testable, *group_keys, value_column, *extra_columns)


def _moments(value_column: str) -> Column:
    # Detect constant groups via min and max, since their computed stddev may not be exactly 0.
    stddev = F.when(
        F.min(value_column) < F.max(value_column), F.stddev_pop(value_column)
    )
    return F.struct(
        F.count(value_column).alias("n"),
        F.avg(value_column).alias("mean"),
        stddev.alias("deviation"),
    )


def _z_score(value: Column | str, moments: Column) -> Column:
    return F.try_divide(F.try_subtract(value, moments["mean"]), moments["deviation"])


def _is_outlier(value: Column | str, moments: Column, threshold: float) -> Column:
    # Z-scores of n values are bounded by sqrt(n - 1); enforce this to avoid false positives from rounding.
    has_enough_samples = moments["n"] - 1 > threshold**2
    return F.coalesce(
        has_enough_samples & (F.abs(_z_score(value, moments)) > threshold), F.lit(False)
    )
