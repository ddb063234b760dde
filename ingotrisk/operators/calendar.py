"""Trading calendars derived from the dates that have quotes. No holiday list is used."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingotrisk.functions.series import count_below
from ingotrisk.operators.relational import lookup, select_where
from ingotrisk.session import rebind_to_session, create_local_df, materialize

# Largest full-history calendar to inline in query plans as a literal: about ten years of weekdays.
MAX_LITERAL_DATES = 2600

_CLOSING_PERIODS = ("week", "month", "quarter", "year")


@dataclass(frozen=True)
class Calendar:
    """An in-memory calendar of distinct dates in ascending order.

    A year has at most 366 dates regardless of table size, so a lookback window's dates are collected
    once and inlined in later query plans as a literal. Series that share a calendar align by index.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "price_date") -> Calendar:
        """Build a calendar from the distinct dates in a column."""
        return cls(tuple(sorted(df.agg(F.collect_set(column)).collect()[0][0])))

    @property
    def n_dates(self) -> int:
        """The number of dates."""
        return len(self.dates)

    @property
    def newest(self) -> date | None:
        """The latest date, or None for an empty calendar."""
        return max(self.dates, default=None)

    @property
    def end(self) -> Column:
        """The latest date as a literal column."""
        return date_literal(self.newest)

    @property
    def array(self) -> Column:
        """All dates as an array column."""
        dates_csv = ",".join(day.isoformat() for day in self.dates)
        return F.array_remove(F.split(F.lit(dates_csv), ","), "").cast("array<date>")

    def lookback(self, days: int) -> Calendar:
        """Return the latest date and the dates at most ``days`` calendar days before it."""
        return Calendar(
            tuple(day for day in self.dates if (self.dates[-1] - day).days <= days)
        )

    def until(self, as_of: date) -> Calendar:
        """Return the dates up to and including ``as_of``."""
        return Calendar(tuple(day for day in self.dates if day <= as_of))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``price_date``."""
        return create_local_df(spark, "price_date date", zip(self.dates))

    def month_ends(self) -> Column:
        """Return an array column with the last calendar day of each month in the calendar."""
        month_starts = Calendar(
            tuple(sorted({day.replace(day=1) for day in self.dates}))
        )
        return F.transform(month_starts.array, F.last_day)

    def spans(self, day: Column) -> Column:
        """Check whether a date falls between the earliest and latest dates, inclusive."""
        return (day >= date_literal(min(self.dates, default=None))) & (day <= self.end)

    def holds(self, column: str) -> Column:
        """Return an ``IN`` predicate on the calendar's dates that supports Parquet pushdown."""
        date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in self.dates)
        return F.expr(f"{column} IN ({date_literals or 'NULL'})")

    def series(self, value: Column, *, absent: float | None = None) -> Column:
        """Aggregate a group's values, at most one per date, into a calendar-aligned array."""
        return align_to_calendar(collect_dated_entries(value), self.array, absent)

    def with_window(self, df: DataFrame, end_col: str, lookback_days: int) -> DataFrame:
        """Add the lookback window that ends on each row's ``end_col`` date.

        ``window_days`` holds the window's dates and ``n_older`` counts the calendar dates before
        it. The end date must be in the calendar or null.
        """
        n_older, window_size = lookback_slice_bounds(
            self.array, F.col(end_col), lookback_days
        )
        window_dates = F.slice(self.array, n_older + 1, window_size)
        return df.withColumns({"n_older": n_older, "window_days": window_dates})


@dataclass(frozen=True)
class CalendarTable:
    """A calendar of any size, backed by a DataFrame from :func:`add_day_numbers`.

    Every mistyped date adds to a full-history calendar. Storing it as a table keeps query plans
    small: only one lookback window's dates are ever collected, and per-row windows use a join.
    """

    days: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str = "price_date") -> CalendarTable:
        """Build a calendar from the distinct dates in a column."""
        return cls(materialize(add_day_numbers(_distinct_dates(df, column))))

    @cached_property
    def n_dates(self) -> int:
        """The number of dates."""
        return self.days.count()

    @cached_property
    def newest(self) -> date | None:
        """The latest date, or None for an empty calendar."""
        return self.days.agg(F.max("price_date")).first()[0]

    @property
    def end(self) -> Column:
        """The latest date as a literal column."""
        return date_literal(self.newest)

    def lookback(self, days: int) -> Calendar:
        """Return the latest date and the dates at most ``days`` calendar days before it."""
        start_date = date_literal(self.newest and subtract_days(self.newest, days))
        return Calendar.of(self.days.filter(F.col("price_date") >= start_date))

    def until(self, as_of: date) -> CalendarTable:
        """Return the dates up to and including ``as_of``."""
        return CalendarTable(
            self.days.filter(F.col("price_date") <= date_literal(as_of))
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``price_date``."""
        return rebind_to_session(spark, self.days.select("price_date"))

    def month_ends(self) -> Column:
        """Like :meth:`Calendar.month_ends`, as a scalar subquery of fewer than 120,000 months."""
        return self.days.agg(
            F.sort_array(F.collect_set(F.last_day("price_date")))
        ).scalar()

    def spans(self, day: Column) -> Column:
        """Check whether a date from this calendar's source history is on or before its end."""
        return day <= self.end

    def with_window(self, df: DataFrame, end_col: str, lookback_days: int) -> DataFrame:
        """Like :meth:`Calendar.with_window`, joining each distinct end date to its window by year."""
        start_date = F.date_sub(end_col, _clamp_lookback_days(lookback_days))
        years = F.sequence(
            F.greatest(F.year(start_date), F.lit(date.min.year)), F.year(end_col)
        )
        day = F.col("_day")
        calendar_df = self.days.select("price_date", F.year("price_date"), "day_no")
        windows = (
            df.select(end_col)
            .distinct()
            .withColumn("_year", F.explode(years))
            .join(calendar_df.toDF("_day", "_year", "day_no"), "_year")
            .filter(day.between(start_date, F.col(end_col)))
            .groupBy(end_col)
            .agg(
                F.min("day_no").alias("n_older"),
                F.sort_array(F.collect_list(day)).alias("window_days"),
            )
        )
        return lookup(df, windows, [end_col])


AnyCalendar = Calendar | CalendarTable


def build_calendar(df: DataFrame, column: str = "price_date") -> AnyCalendar:
    """Build a full-history calendar: in memory if it is small enough, otherwise as a table."""
    date_rows = _distinct_dates(df, column).take(MAX_LITERAL_DATES + 1)
    if len(date_rows) > MAX_LITERAL_DATES:
        return CalendarTable.of(df, column)
    return Calendar(tuple(sorted(row.price_date for row in date_rows)))


def add_day_numbers(dates_df: DataFrame) -> DataFrame:
    """Add a zero-based ``day_no`` and ``gap_days``, the days since the previous date.

    The input must have one row per ``price_date``. Dates are ranked within their year, so only one
    row per year (at most 9,999) is collected to the driver.
    """
    day = F.col("price_date")
    dates_df = materialize(dates_df)
    year_stats = sorted(
        dates_df.groupBy(F.year(day)).agg(F.count("*"), F.max(day)).collect()
    )
    years, counts, last_dates = zip(*year_stats) if year_stats else ((), (), ())
    offsets = zip(years, accumulate(counts, initial=0), (None, *last_dates))
    offsets = create_local_df(
        dates_df.sparkSession, "year int, n_earlier int, previous date", offsets
    )
    year_window = Window.partitionBy("year").orderBy(day)
    return dates_df.join(F.broadcast(offsets), F.year(day) == F.col("year")).select(
        day,
        (F.col("n_earlier") + F.row_number().over(year_window) - 1).alias("day_no"),
        F.datediff(day, F.coalesce(F.lag(day).over(year_window), "previous")).alias(
            "gap_days"
        ),
        *dates_df.drop("price_date").columns,
    )


def get_period_end_dates(dates_df: DataFrame, period: str = "month") -> DataFrame:
    """Return the latest ``price_date`` of each week, month, quarter or year in the input."""
    if period not in _CLOSING_PERIODS:
        raise ValueError(
            f"period must be one of {', '.join(_CLOSING_PERIODS)}, not {period!r}"
        )
    latest_date = F.max("price_date").alias("price_date")
    return (
        dates_df.groupBy(F.trunc("price_date", period))
        .agg(latest_date)
        .select("price_date")
    )


def lookback_end_years(day: Column, lookback_days: int, last_year: int) -> Column:
    """Return the years, up to ``last_year``, in which a window containing ``day`` can end."""
    max_year = F.least(
        F.year(F.date_add(day, _clamp_lookback_days(lookback_days))), F.lit(last_year)
    )
    return F.when(F.year(day) <= max_year, F.sequence(F.year(day), max_year))


def subtract_days(day: date, days: int) -> date:
    """Subtract ``days`` from a date, clamping the result at ``date.min``."""
    return day - timedelta(min(days, (day - date.min).days))


def date_literal(day: date | None) -> Column:
    """Convert a date to a literal column. None becomes null."""
    return F.lit(day and day.isoformat()).cast("date")


def lookback_slice_bounds(
    dates: Column, end_date: Column, lookback_days: Column | int
) -> tuple[Column, Column]:
    """Return the offset and length, within ``dates``, of the window ending on ``end_date``."""
    n_older = count_below(
        dates, F.date_sub(end_date, _clamp_lookback_days(lookback_days))
    )
    return n_older, count_below(dates, F.date_add(end_date, 1)) - n_older


def collect_dated_entries(value: Column) -> Column:
    """Collect ``(day, value)`` structs. Each group must have at most one row per date."""
    return F.collect_list(
        F.struct(F.col("price_date").alias("day"), value.alias("value"))
    )


def align_to_calendar(
    entries: Column, dates: Column, fill_value: float | None = None
) -> Column:
    """Return one value per date in date order, using ``fill_value`` for dates with no entry."""
    return F.sort_array(fill_gaps(entries, dates, fill_value))["value"]


def fill_gaps(
    entries: Column, dates: Column, fill_value: float | None = None
) -> Column:
    """Append an entry with ``fill_value`` for each of ``dates`` missing from ``entries``."""
    gaps = F.transform(
        F.array_except(dates, entries["day"]),
        lambda day: F.struct(day.alias("day"), F.lit(fill_value).alias("value")),
    )
    return F.concat(entries, gaps)


def _distinct_dates(df: DataFrame, column: str) -> DataFrame:
    day = F.col(column)
    return select_where(df, day.isNotNull(), day.alias("price_date")).distinct()


def _clamp_lookback_days(lookback_days: Column | int) -> Column:
    return F.least(F.lit(lookback_days), F.lit((date.max - date.min).days))
