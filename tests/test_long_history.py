"""Tests for year-by-year revaluation against plain Python and full-history revaluation."""

import random
from itertools import pairwise

import pytest

from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.long_history import revalue_by_year
from ingotrisk.operators.valuation import revalue
from tests.building import FIRST_DAY, make_price_history, make_holdings, rows_of
from tests.measuring import create_unoptimised_session

N_DAYS = 900
HOLDINGS = [
    ("Gaps", "Tin", 2),
    ("Gaps", "Zinc", -3),
    ("Late start", "Tin", 1),
    ("Late start", "Lead", 0),
    ("Never priced", "Tin", 5),
    ("Never priced", "Cobalt", 1),
    (None, "Zinc", 4),
]


def prices() -> dict[str, list[int | None]]:
    """Generate integer prices so sums are exact in any order. Lead has no prices in the first year."""
    rng = random.Random(1)

    def generate_series(start_day: int, coverage: float) -> list[int | None]:
        priced_mask = (
            day >= start_day and rng.random() < coverage for day in range(N_DAYS)
        )
        return [
            rng.randint(90, 110) if is_priced else None for is_priced in priced_mask
        ]

    return {
        "Tin": generate_series(0, 1),
        "Zinc": generate_series(0, 0.7),
        "Lead": generate_series(500, 0.9),
    }


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_book_is_valued_on_exactly_its_fully_priced_dates(spark, broadcasts):
    session = spark if broadcasts else create_unoptimised_session(spark)
    metal_prices = prices()
    result_df = revalue_by_year(
        make_holdings(session, HOLDINGS),
        make_price_history(session, metal_prices).prices,
        BOOK_KEYS,
    )
    rows_by_book = {row.source_book: row for row in result_df.collect()}
    assert set(rows_by_book) == {book for book, _, _ in HOLDINGS}
    for book, row in rows_by_book.items():
        book_holdings = [
            (metal_prices.get(metal, [None] * N_DAYS), volume)
            for name, metal, volume in HOLDINGS
            if name == book
        ]
        priced_days = [
            day
            for day in range(N_DAYS)
            if all(series[day] for series, _ in book_holdings)
        ]
        expected_values = [
            sum(volume * series[day] for series, volume in book_holdings)
            for day in priced_days
        ]
        assert [
            (price_date - FIRST_DAY).days for price_date in row.dates
        ] == priced_days
        assert row["values"] == expected_values
        assert row.pnl == [
            current - previous for previous, current in pairwise(expected_values)
        ]


@pytest.mark.parametrize("keys", [BOOK_KEYS, ()])
@pytest.mark.parametrize("is_quoted", [True, False])
def test_revalue_by_year_matches_full_history_revaluation(spark, keys, is_quoted):
    holdings_df = make_holdings(spark, HOLDINGS[:4])
    history = make_price_history(spark, prices() if is_quoted else {})
    expected_df = revalue(holdings_df, history, keys)
    result_df = revalue_by_year(holdings_df, history.prices, keys)
    assert rows_of(result_df.select(*expected_df.columns)) == rows_of(expected_df)
    assert revalue_by_year(make_holdings(spark, []), history.prices, keys).isEmpty()
