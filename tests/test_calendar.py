"""Tests for the indexed calendar and for bounded query plan size with many outlier dates."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from ingotrisk.operators.calendar import Calendar, CalendarTable, get_period_end_dates
from ingotrisk.operators.long_history import slice_valuations_as_of
from ingotrisk.plans.catalog import QUERIES
from tests import awkward
from tests.building import make_df, rows_of
from tests.comparing import (
    assert_same_table,
    run_reference_query,
    get_reference_queries,
)
from tests.watching import watch


def test_calendar_table_matches_literal_calendar(spark):
    offsets = random.Random(1).sample(range(4000), 300)
    dates = [date.min, *sorted(date(2015, 1, 1) + timedelta(n) for n in offsets)]
    df = make_df(spark, "day date", [(day,) for day in [*dates, *dates[::3], None]])
    table, literal = CalendarTable.of(df, "day"), Calendar.of(df, "day")
    gaps = [None, *((later - earlier).days for earlier, later in pairwise(dates))]
    assert sorted(table.days.collect()) == list(zip(dates, range(len(dates)), gaps))
    month_ends = list(zip({(day.year, day.month): day for day in dates}.values()))
    for calendar in (table, literal):
        assert (
            sorted(get_period_end_dates(calendar.rows(spark)).collect()) == month_ends
        )
    for days in (0, 400, 10**9):
        assert table.lookback(days) == literal.lookback(days)
        assert rows_of(table.with_window(df, "day", days)) == rows_of(
            literal.with_window(df, "day", days)
        )
    table, literal = (cal.until(date(2020, 2, 29)) for cal in (table, literal))
    assert (table.newest, table.n_dates) == (literal.newest, literal.n_dates)
    assert CalendarTable.of(df.limit(0), "day").lookback(9) == Calendar(())


def test_period_end_is_latest_date_in_week_or_quarter(spark):
    dates = date(2025, 12, 28), date(2025, 12, 29), date(2026, 1, 4), date(2026, 3, 2)
    calendar_df = Calendar(dates).rows(spark)
    for period, indices in {"week": [0, 2, 3], "quarter": [1, 3]}.items():
        assert sorted(get_period_end_dates(calendar_df, period).collect()) == [
            (dates[i],) for i in indices
        ]
    with pytest.raises(ValueError, match="period"):
        get_period_end_dates(calendar_df, "decade")


@pytest.mark.parametrize("lookback", [0, 365, 800, 10**9])
def test_valuations_are_sliced_to_lookback_window_per_as_of_date(spark, lookback):
    dates = [date(2019, 12, 31) + timedelta(73 * n) for n in range(25)]
    dates_by_book = {"long": dates, None: dates[12:14], "unpriced": []}
    as_of_dates = [
        date(2010, 1, 1),
        dates[0],
        dates[5],
        date(2020, 12, 31),
        dates[13],
        date(2023, 1, 1),
    ]

    def make_series(days: list[date]) -> tuple[list[date], list[float]]:
        return days, [float(day.toordinal()) for day in days]

    schema = "book string, dates array<date>, values array<double>"
    valuations = make_df(
        spark,
        schema,
        [(book, *make_series(days)) for book, days in dates_by_book.items()],
    )
    as_of_df = make_df(spark, "price_date date", zip(as_of_dates * 2))
    actual = slice_valuations_as_of(valuations, as_of_df, ["book"], lookback)
    expected = [
        (
            book,
            as_of,
            *make_series([day for day in days if 0 <= (as_of - day).days <= lookback]),
        )
        for book, days in dates_by_book.items()
        for as_of in as_of_dates
    ]
    assert rows_of(actual[["book", "as_of_date", "dates", "values"]]) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "name",
    [
        "pricing_calendar",
        "history_calendar",
        "latest_quotes",
        "historical_var_by_level",
        "parametric_run_log",
        "var_by_book",
        "stressed_var",
        "var_backtest",
        "var_backtest_summary",
        "month_end_marks",
        "var_history_backfill",
    ],
)
def test_plan_size_stays_bounded_with_100k_outlier_dates(spark, tmp_path, name):
    tables = awkward.tables()
    start_date = date(1600, 1, 1)
    outliers = [
        awkward.make_quote(
            ("steady", "never quoted")[n < 9], start_date + timedelta(n), 1000 + n % 7
        )
        | {"quote_id": -1 - n}
        for n in range(100_000)
    ]
    inputs = {
        "raw_positions": tables["raw_positions"],
        "raw_prices": tables["raw_prices"] + outliers,
    }
    data_dir = awkward.write_tables(tmp_path, inputs)
    with watch(spark) as run:
        actual = QUERIES[name](spark, data_dir).toArrow()
    assert_same_table(
        actual, run_reference_query(get_reference_queries()[name], data_dir)
    )
    assert max(map(len, run.plans)) < 200_000
    run.assert_plans_scale()
