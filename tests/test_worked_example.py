"""Test historical and parametric VaR on a dataset small enough to verify by hand."""

import logging
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from ingotrisk import (
    HISTORICAL,
    PARAMETRIC,
    PriceHistory,
    VarSettings,
    prepare_positions,
    prepare_quotes,
    value_at_risk,
)
from ingotrisk.operators.analysis import validate_requests
from ingotrisk.plans.historical import historical_var_by_level
from ingotrisk.settings import DAILY_LEVELS
from ingotrisk.sources.inputs import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows

POSITIONS = [
    ("Prop", "Copper", "12/30/2025", "L", "10"),
    ("Prop", "Zinc", "12/31/2025", "S", "20"),
    ("Hedge", "Copper", "12/31/2025", "S", "4"),
]
# Prices by day of January 2025. Lead has no position, but has the latest quote.
PRICES = {
    "Copper": {6: 100, 7: 102, 8: 99, 9: 101, 10: 97, 13: 103},
    "Zinc": {7: 50, 8: 51, 10: 49, 13: 52},
    "Lead": {14: 20},
}
MEMBERS = ["Total", "Hedge", "Prop", "Copper", "Zinc"]


@pytest.fixture(scope="module")
def positions(spark):
    columns = ["business_line", "metal", "maturity", "long_short", "volume"]
    rows = [dict(zip(columns, row), exchange="LME", unit="MT") for row in POSITIONS]
    return prepare_positions(make_df(spark, "raw_positions", rows))


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [
        (None, f"1/{day}/2025", "12/31/2025", str(price), metal, "LME", "USD/MT")
        for metal, prices in PRICES.items()
        for day, price in prices.items()
    ]
    return prepare_quotes(make_df(spark, "raw_prices", rows))


@pytest.fixture(scope="module")
def history(quotes):
    return PriceHistory.from_quotes(quotes)


def compute_var_by_member(positions, history, **settings):
    rows = value_at_risk(positions, history, VarSettings(**settings)).collect()
    return {row["member"]: (row["var"], row["n_obs"]) for row in rows}


@pytest.mark.parametrize(
    ("method", "lookback_days", "expected"),
    [
        (HISTORICAL, 365, [(37.72, 3), (23.36, 5), (49.00, 3), (23.76, 5), (59.20, 3)]),
        (
            PARAMETRIC,
            365,
            [(64.01, 4), (39.66, 5), (71.26, 4), (59.49, 5), (122.15, 3)],
        ),
        (HISTORICAL, 6, [(23.48, 2), (23.68, 3), (-0.20, 2), (23.28, 3), (59.00, 2)]),
        (PARAMETRIC, 6, [(64.01, 4), (45.04, 4), (71.26, 4), (67.56, 4), (122.15, 3)]),
    ],
)
def test_var_by_level(positions, history, method, lookback_days, expected):
    settings = {
        "method": method,
        "levels": DAILY_LEVELS,
        "lookback_days": lookback_days,
    }
    actual = compute_var_by_member(positions, history, **settings)
    assert actual == {
        member: pytest.approx(pair) for member, pair in zip(MEMBERS, expected)
    }


@pytest.mark.parametrize(
    ("method", "expected"), [(PARAMETRIC, 128.02), (HISTORICAL, 37.72)]
)
def test_only_parametric_var_is_scaled_to_the_horizon(
    positions, history, method, expected
):
    actual = compute_var_by_member(
        positions, history, method=method, levels=["Total"], horizon_days=4
    )
    assert actual["Total"][0] == pytest.approx(expected)


def test_as_of_date_excludes_later_prices(positions, history):
    actual = compute_var_by_member(
        positions, history, levels=["Total"], as_of=date(2025, 1, 8)
    )
    assert actual == {"Total": (38, 1)}


def test_accepts_column_as_level_and_skips_unknown_levels(positions, history, caplog):
    with caplog.at_level(logging.WARNING, "ingotrisk"):
        actual = compute_var_by_member(
            positions, history, levels=["trader", "maturity", "maturity"]
        )
    assert sorted(actual) == ["2025-12-30", "2025-12-31"]
    assert "trader" in caplog.text
    assert compute_var_by_member(positions, history, levels=["trader"]) == {}


def test_levels_accept_source_column_names(spark, awkward_dir):
    aliases = {"BUSINESS LINE": "business_line", "MaturityMonth": "maturity_month"}
    var_df = historical_var_by_level(spark, awkward_dir, [*aliases, *aliases.values()])
    for alias, column in aliases.items():
        alias_df, canonical_df = (
            var_df.filter(var_df.level == name).drop("level")
            for name in (alias, column)
        )
        assert_same_rows(alias_df, canonical_df)
        assert alias_df.count() > 1


def test_reports_all_invalid_requests(spark, awkward_dir):
    requests = validate_requests(read_table(spark, awkward_dir, "var_requests"))
    assert sorted(requests.problems.collect()) == [
        (3, "skips the unknown level null"),
        (3, "skips the unknown level volume"),
        (8, "asks for no level"),
        (9, "rejected: confidence is not within (0, 1)"),
        (10, "rejected: confidence is not within (0, 1)"),
        (11, "rejected: lookback_days is below 0"),
        (12, "rejected: holding_period is below 1"),
    ]


def test_duplicate_quotes_raise_in_error_mode(positions, quotes):
    history_with_duplicates = PriceHistory.from_quotes(
        quotes.union(quotes), on_duplicate="error"
    )
    with pytest.raises(SparkRuntimeException, match="several quotes for"):
        compute_var_by_member(positions, history_with_duplicates)


@pytest.mark.parametrize(
    "settings",
    [
        {"method": "monte carlo"},
        {"levels": "metal"},
        {"confidence": 99},
        {"confidence": float("nan")},
        {"lookback_days": -1},
        {"horizon_days": 0},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        VarSettings(**settings)
