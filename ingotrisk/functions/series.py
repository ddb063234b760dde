"""Arithmetic on time series stored as array columns, oldest value first.

A series has at most one value per date, so its length is bounded by the date range regardless of
table size. Pass plain column references: most functions use their argument several times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_first(series: Column, count: Column | int = 1) -> Column:
    """Return the series without its first ``count`` values."""
    return F.slice(series, F.lit(count) + 1, F.size(series))


def drop_last(series: Column, count: int = 1) -> Column:
    """Return the series without its last ``count`` values."""
    return F.slice(series, 1, F.greatest(F.size(series) - count, F.lit(0)))


def count_below(series: Column, value: Column) -> Column:
    """Count the values below ``value``. Uses a sort, since ``filter`` does not support codegen."""
    return (
        F.array_position(F.sort_array(F.array_append(series, value)), value).cast("int")
        - 1
    )


def differences(series: Column, lag: int = 1) -> Column:
    """Return each value minus the value ``lag`` positions before it."""
    return F.zip_with(
        drop_first(series, lag), drop_last(series, lag), lambda curr, prev: curr - prev
    )


def decayed_sums(series: Column, decay: float) -> Column:
    """Return exponentially decayed cumulative sums: ``y[i] = x[i] + decay * y[i - 1]``.

    Uses a prefix scan that doubles the lag on each pass, so a year of dates takes nine passes.
    """
    last_pass = F.floor(F.log2(F.greatest(F.size(series), F.lit(1))))

    def build_step(pass_index: Column) -> Column:
        lag = F.pow(2.0, pass_index)
        return F.struct(lag.cast("int").alias("lag"), F.pow(decay, lag).alias("weight"))

    def apply_step(sums: Column, step: Column) -> Column:
        lagged = F.concat(F.array_repeat(F.lit(0.0), step["lag"]), sums)
        lagged = F.slice(lagged, 1, F.size(sums))
        return F.zip_with(sums, lagged, lambda curr, prev: curr + step["weight"] * prev)

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), last_pass), build_step), series, apply_step
    )


def total(series: Column) -> Column:
    """Return the sum of the values, or 0 for an empty series."""
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + x)


def mean(series: Column) -> Column:
    """Return the mean of the values, or null for an empty series."""
    return F.try_divide(total(series), F.size(series))


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two aligned series, treating nulls as 0."""
    return total(F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0))))


def demean(series: Column) -> Column:
    """Subtract the series mean from each value."""
    means = F.array_repeat(mean(series), F.size(series))
    return F.zip_with(series, means, lambda x, avg: x - avg)


def l2_normalize(series: Column) -> Column:
    """Scale the series to unit L2 norm. All values become null if the norm is zero."""
    norms = F.array_repeat(F.sqrt(sum_of_squares(series)), F.size(series))
    return F.zip_with(series, norms, lambda x, norm: F.try_divide(x, norm))


def sum_of_squares(series: Column) -> Column:
    """Return the sum of the squared values."""
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + x * x)


def sample_stddev(series: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    count = F.size(series)
    return F.when(count > 1, F.sqrt(sum_of_squares(demean(series)) / (count - 1)))


def quantile(series: Column, probability: Column | float) -> Column:
    """Return the exact quantile using linear interpolation, or null for an empty series."""
    sorted_values = F.sort_array(series)
    index = (F.size(series) - 1) * F.lit(probability)
    lower = F.get(sorted_values, F.floor(index).cast("int"))
    upper = F.get(sorted_values, F.ceil(index).cast("int"))
    return lower + (index - F.floor(index)) * (upper - lower)


def value_at_risk(pnl: Column, confidence: Column | float) -> Column:
    """Return the VaR of a P&L series at the given confidence level; negative means a gain."""
    return 0.0 - quantile(pnl, 1.0 - confidence)
