"""Tests that per-partition closing prices match a full quote scan and prune earlier partitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ingotrisk import (
    PARAMETRIC,
    PriceCloses,
    PriceHistory,
    QuoteStore,
    VarSettings,
    prepare_quotes,
)
from ingotrisk.functions.instruments import INSTRUMENT_KEYS
from ingotrisk.operators.analysis import portfolio_var
from ingotrisk.operators.calendar import date_literal
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.prices import get_latest_prices
from ingotrisk.session import materialize
from ingotrisk.sources.inputs import read_holdings, read_quotes
from tests.building import make_df, make_holdings, rows_of
from tests.comparing import assert_same_rows
from tests.test_quote_store import corrupt_files


def make_quotes(spark, rows, first_id: int = 0):
    """Build cleaned quotes from (metal, date, value) rows for the ``make_holdings`` contracts."""
    raw_rows = [
        {
            "quote_id": n,
            "metal": metal,
            "price_date": day.isoformat(),
            "quote_value": str(value),
        }
        | {"maturity": "2026-12-15", "exchange": "ORVX", "unit": "USD/MT"}
        for n, (metal, day, value) in enumerate(rows, first_id)
    ]
    return prepare_quotes(make_df(spark, "raw_prices", raw_rows))


def until(quotes, as_of: date | None):
    return quotes.filter(F.col("price_date") <= date_literal(as_of or date.max))


@pytest.mark.parametrize("period", ["week", "month", "year"])
def test_latest_prices_from_closes_match_full_scan(
    spark, awkward_dir, tmp_path, period
):
    closes = PriceCloses(
        QuoteStore(spark, str(tmp_path), period).sync(awkward_dir)
    ).sync()
    quotes = read_quotes(spark, awkward_dir)
    for as_of in (
        None,
        date(1900, 1, 1),
        date(2025, 12, 31),
        date(2026, 6, 17),
        date(2200, 1, 1),
    ):
        assert_same_rows(closes.latest(as_of), get_latest_prices(until(quotes, as_of)))


@pytest.mark.parametrize(("as_of", "days"), [(None, 365), (date(2026, 9, 9), 20)])
def test_parametric_var_by_book_matches_full_scan(
    spark, data_dir, tmp_path, as_of, days
):
    closes = PriceCloses(QuoteStore(spark, str(tmp_path)).sync(data_dir)).sync()
    holdings = materialize(read_holdings(spark, data_dir, BOOK_KEYS))
    full_history = PriceHistory.from_quotes(until(read_quotes(spark, data_dir), as_of))
    settings = VarSettings(method=PARAMETRIC, lookback_days=days)
    actual, expected = (
        portfolio_var(holdings, history, BOOK_KEYS, settings)
        for history in (
            closes.held_history(holdings, BOOK_KEYS, days, as_of),
            full_history,
        )
    )
    assert_same_rows(actual, expected)


def test_partitions_outside_all_lookback_windows_are_pruned(spark, tmp_path):
    metal_months = [
        ("Tin", 1),
        ("Lead", 2),
        *(("Zinc", month) for month in range(1, 8)),
    ]
    rows = [
        (metal, date(2026, month, 10) + timedelta(n), 100 + month + n * n)
        for metal, month in metal_months
        for n in range(5)
    ]
    store = QuoteStore(spark, str(tmp_path))
    as_of = date(2026, 6, 13)
    store.load(make_quotes(spark, rows))
    closes = PriceCloses(store).sync()
    quotes_as_of = until(make_quotes(spark, rows), as_of)
    assert (
        corrupt_files(tmp_path.glob("*/*/price_month=2026-0[13457]-01/*.parquet")) == 5
    )

    holdings = make_holdings(
        spark, [("old", "Lead", 2.0), ("new", "Zinc", 3.0), ("new", "Tin", -1.0)]
    )
    settings = VarSettings(method=PARAMETRIC, lookback_days=7)
    actual = portfolio_var(
        holdings,
        closes.held_history(holdings, BOOK_KEYS, 7, as_of),
        BOOK_KEYS,
        settings,
    )
    assert_same_rows(
        actual,
        portfolio_var(
            holdings, PriceHistory.from_quotes(quotes_as_of), BOOK_KEYS, settings
        ),
    )
    assert rows_of(actual.select(*BOOK_KEYS, "status")) == [
        ("new", "partial"),
        ("old", "ok"),
    ]

    assert corrupt_files(tmp_path.glob("*/*/price_month=2026-02-01/*.parquet")) == 1
    assert_same_rows(closes.latest(as_of), get_latest_prices(quotes_as_of))
    assert corrupt_files(tmp_path.glob("*/*/price_month=2026-06-01/*.parquet")) == 1
    assert_same_rows(
        closes.sync().latest(), get_latest_prices(make_quotes(spark, rows))
    )


def test_closes_update_after_late_arriving_quotes_and_full_reload(spark, tmp_path):
    def sync_and_get_latest() -> list[tuple]:
        return rows_of(
            PriceCloses(store).sync().latest().drop(*INSTRUMENT_KEYS[1:], "quoted_on")
        )

    may, june, july = (date(2026, month, 5) for month in (5, 6, 7))
    store = QuoteStore(spark, str(tmp_path))
    store.load(
        make_quotes(
            spark, [("Tin", may, 1), ("Zinc", june, 2), ("Zinc", july, "unreadable")]
        )
    )
    assert (
        sync_and_get_latest()
        == sync_and_get_latest()
        == [("Tin", may, 1.0), ("Zinc", july, 2.0)]
    )
    assert PriceCloses(store).table.version() == 1

    assert corrupt_files(tmp_path.glob("*/*/price_month=2026-0[57]-01/*.parquet")) == 2
    store.add(make_quotes(spark, [("Zinc", june, 4)], first_id=3))
    assert sync_and_get_latest() == [("Tin", may, 1.0), ("Zinc", july, 3.0)]

    store.load(make_quotes(spark, [("Zinc", may, 7)]))
    assert sync_and_get_latest() == [("Zinc", may, 7.0)]
    store.load(make_quotes(spark, []))
    assert sync_and_get_latest() == []
