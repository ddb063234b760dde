"""Tests for VaR-related measures against values calculated by hand in the comments."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ingotrisk.functions.units import format_dollars
from ingotrisk.operators import (
    attribution,
    backtest,
    curves,
    exposure,
    historical,
    parametric,
)
from ingotrisk.operators.calendar import Calendar
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.valuation import revalue
from tests.building import (
    FIRST_DAY,
    PRICES_SCHEMA,
    make_df,
    make_price_history,
    make_holdings,
    rows_of,
)


def assert_rows(df, expected):
    assert rows_of(df) == [pytest.approx(row) for row in expected]


def test_stressed_var_selects_earliest_worst_period(spark):
    # P&L is 1, -10, 2, -3, 1. The rolling three-day 1% quantiles are -9.78, -9.86 and -2.92.
    history = make_price_history(spark, {"Tin": [100, 101, 91, 93, 90, 91]})
    valuations = revalue(make_holdings(spark, [("A", "Tin", 1)]), history, BOOK_KEYS)
    expected = ("A", 3, 9.86, FIRST_DAY + timedelta(2), FIRST_DAY + timedelta(4))
    assert_rows(historical.stressed_var(valuations, BOOK_KEYS, period=3), [expected])


def test_backtest_grades_follow_basel_traffic_light_zones(spark):
    # In 250 days at 99%, up to four breaches are green and ten or more are red.
    rows = [
        (str(n), FIRST_DAY + timedelta(d), d < n)
        for n in (0, 4, 5, 9, 10)
        for d in range(250)
    ]
    backtest_df = make_df(
        spark, "source_book string, price_date date, breach boolean", rows
    )
    grades = {
        row.n_breaches: row
        for row in backtest.grade_backtest(backtest_df, BOOK_KEYS).collect()
    }
    expected_zones = {0: "green", 4: "green", 5: "amber", 9: "amber", 10: "red"}
    assert {n: row.zone for n, row in grades.items()} == expected_zones
    assert grades[0].likelihood_ratio == pytest.approx(-500 * math.log(0.99))
    assert grades[5].likelihood_ratio == pytest.approx(1.9568, abs=1e-4)
    assert (grades[5].breach_rate, grades[5].last_breach) == (
        0.02,
        FIRST_DAY + timedelta(4),
    )


def test_hedge_has_negative_component_var(spark):
    # Both metals return 25%, then -20%. Exposures of 300 and -100 give a net P&L of 50, then -40.
    history = make_price_history(spark, {"Tin": [100, 125, 100], "Zinc": [20, 25, 20]})
    holdings = make_holdings(spark, [("A", "Tin", 3), ("A", "Zinc", -5)])
    components = parametric.component_var(
        parametric.with_holding_returns(holdings, history, BOOK_KEYS), BOOK_KEYS
    )
    var = 90 / math.sqrt(2) * 2.326348
    expected = [("Tin", 0.75, 1.5, 1.5 * var), ("Zinc", -0.25, -0.5, -0.5 * var)]
    assert_rows(
        components.select("metal", "weight", "var_share", "component_var"), expected
    )


def test_shortfall_contributions_average_tail_losses(spark):
    # P&L is -10, 4, -6, 2 for tin and 4, -2, 2, 0 for short zinc. The 50% tail is days 1 and 3.
    history = make_price_history(
        spark, {"Tin": [100, 90, 94, 88, 90], "Zinc": [20, 18, 19, 18, 18]}
    )
    holdings = make_holdings(spark, [("A", "Tin", 1), ("A", "Zinc", -2)])
    contributions = attribution.compute_shortfall_contributions(
        holdings, history, BOOK_KEYS, confidence=0.5
    )
    assert_rows(
        contributions.select("metal", "contribution"), [("Tin", 8), ("Zinc", -3)]
    )


def test_trade_impact_uses_only_dates_where_trade_is_priced(spark):
    # Tin P&L is -10, 4, -6. Dropping the day with no zinc price gives tin -6, -6 and zinc -1, -1.
    history = make_price_history(
        spark, {"Tin": [100, 90, 94, 88], "Zinc": [20, None, 19, 18]}
    )
    trades = make_holdings(
        spark, [("A", "Tin", 1), ("A", "Zinc", -2), ("New", "Tin", -1)]
    )
    impact = attribution.compute_trade_impact(
        trades, make_holdings(spark, [("A", "Tin", 1)]), history, BOOK_KEYS
    )
    assert_rows(
        impact.select(
            *BOOK_KEYS, "metal", "n_obs", "var_before", "var_after", "var_impact"
        ),
        [("A", "Tin", 3, 9.92, 19.84, 9.92), ("A", "Zinc", 2, 6, 4, -2)]
        + [("New", "Tin", 3, 0, 3.8, 3.8)],
    )


def test_limit_utilisation_uses_latest_effective_limit(spark):
    today = date(2026, 3, 1)
    earlier = date(2026, 1, 1)
    later = date(2026, 4, 1)
    limits = [
        ("A", earlier, 500.0),
        (" A", today, 80.0),
        ("A", later, 900.0),
        ("B", today, 200.0),
    ]
    limits += [("C", earlier, 50.0), ("C", today, None), ("D", earlier, 10.0)]
    limits = make_df(
        spark, "book_limits", [(n, *limit) for n, limit in enumerate(limits)]
    )
    var_df = make_df(
        spark, "source_book string, var double", zip("ABCD", [100.0] * 3 + [None])
    )
    utilisation = backtest.compute_limit_utilisation(var_df, limits, F.lit(today))
    assert_rows(
        utilisation.select(*BOOK_KEYS, "limit_id", "utilisation", "status"),
        [("A", 1, 1.25, "breach"), ("B", 3, 0.5, "within")]
        + [("C", 5, None, "no_limit"), ("D", 6, None, "no_var")],
    )


def test_front_month_returns_exclude_roll_gap(spark):
    # February gains 10%. Then March, at twice the price, is the front month and loses 5%.
    dates = [date(2026, 1, 29), date(2026, 1, 30), date(2026, 2, 2)]
    prices = {"Feb-2026": [100.0, 110.0, 500.0], "Mar-2026": [190.0, 200.0, 190.0]}
    rows = [
        ("Tin", month, "ORVX", *quote)
        for month in prices
        for quote in zip(dates, prices[month])
    ]
    series = curves.build_front_month_series(make_df(spark, PRICES_SCHEMA, rows))
    assert_rows(
        series.select("maturity_month", "rolled", "price_index"),
        [("Feb-2026", False, 100), ("Feb-2026", False, 110), ("Mar-2026", True, 104.5)],
    )


def test_overlapping_shocks_are_additive(spark):
    # Tin, worth 1,000, falls by 10% + 20%. The short zinc, worth -500, falls by 10%.
    holdings = make_holdings(
        spark, [("A", "Tin", 10), ("A", "Zinc", -5), ("A", "Lead", 1)]
    )
    marked = holdings.withColumn("price", F.when(F.col("metal") != "Lead", 100.0))
    shocks = [
        {"scenario": "Slump", "shock": -0.1},
        {
            "scenario": "Slump",
            "metal": "Tin",
            "last_month": date(2026, 12, 1),
            "shock": -0.2,
        },
        {"scenario": "Later", "first_month": date(2027, 1, 1), "shock": 0.5},
    ]
    stress_pnl = exposure.compute_stress_pnl(
        marked, make_df(spark, "price_shocks", shocks), BOOK_KEYS
    )
    assert_rows(stress_pnl, [("Later", "A", 0, 0, 0), ("Slump", "A", -250, 3, 1)])


def test_half_cents_round_away_from_zero(spark):
    expected = {
        1234.004999: "$1,234.01",
        -0.014999: "-$0.02",
        0.00498: "$0.00",
        -0.001: "$0.00",
    }
    amounts = make_df(spark, "var double", [(amount,) for amount in expected])
    assert (
        dict(amounts.withColumn("text", format_dollars(F.col("var"))).collect())
        == expected
    )


def test_priced_history_drops_dates_without_any_price(spark):
    history = make_price_history(spark, {"Tin": [100, None, 90]})
    padded_calendar = Calendar(
        tuple(FIRST_DAY + timedelta(n) for n in range(-5000, 10))
    )
    priced = PriceHistory(history.prices, padded_calendar).priced()
    assert priced.calendar == history.calendar and priced.series().first().prices == [
        100,
        90,
    ]
