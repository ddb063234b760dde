"""Tests for map-side partial aggregation and the resulting shuffle size, on synthetic data."""

from datetime import timedelta

import pytest

from ingotrisk.operators.cleaning import prepare_lots, prepare_quotes
from ingotrisk.operators.holdings import BOOK_KEYS, level_holdings, net_holdings
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.subtotals import compute_partial_sums
from tests.building import FIRST_DAY, make_df, rows_of
from tests.measuring import create_unoptimised_session, get_shuffle_row_counts


def make_two_partition_df(spark, table, first_rows, second_rows):
    return (
        make_df(spark, table, first_rows)
        .coalesce(1)
        .union(make_df(spark, table, second_rows).coalesce(1))
    )


def create_two_partition_session(spark):
    session = create_unoptimised_session(spark)
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    return session


@pytest.mark.parametrize(("max_bytes", "n_rows"), [(1, 6), (2**20, 3)])
def test_partial_sums_match_totals_regardless_of_flush_frequency(
    spark, max_bytes, n_rows
):
    session = create_unoptimised_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = make_df(
        session, "k string, v double", [("a", 1.5), (None, 2.0), ("b", None)] * 2
    )
    partial_sums = compute_partial_sums(
        df.coalesce(1).toDF("k.x", "v"), "v", "n", max_bytes=max_bytes
    )
    assert partial_sums.count() == n_rows
    assert rows_of(partial_sums.groupBy("`k.x`").sum()) == [
        ("a", 3.0, 2),
        ("b", None, 0),
        (None, 4.0, 2),
    ]


def test_quotes_shuffle_once_with_one_row_per_instrument_and_task(spark):
    days = [FIRST_DAY + timedelta(n) for n in range(50)]

    def make_quote_rows(metal, value, dates):
        return [
            (1, str(day), "12/16/2026", value, metal, "ORVX", "USD/MT") for day in dates
        ]

    first_rows = make_quote_rows("Tin", "10", days[::-1]) * 3 + make_quote_rows(
        "Zinc", "5", days[:1]
    )
    second_rows = make_quote_rows(" Tin", "30", days[1:]) + make_quote_rows(
        "Tin", None, days
    )
    quotes = prepare_quotes(
        make_two_partition_df(
            create_two_partition_session(spark), "raw_prices", first_rows, second_rows
        )
    )
    history = PriceHistory.from_quotes(quotes)
    entries = history.entries()
    assert {row.metal: row.quoted for row in entries.collect()} == {
        "Tin": [(days[0], 10.0), *((day, 15.0) for day in days[1:])],
        "Zinc": [(days[0], 5.0)],
    }
    assert get_shuffle_row_counts(entries) == [3]
    [lookback_row] = history.until(days[9]).lookback(1).entries().collect()
    assert lookback_row.quoted == [(days[8], 15.0), (days[9], 15.0)]


def make_raw_positions(spark):
    """Build two partitions of positions whose raw key variants normalise to one book holding."""
    common_fields = {"exchange": "ORVX", "unit": "MT", "source_book": "A"}
    rows = [
        {
            **common_fields,
            "maturity": f"12/{day}/2026",
            "metal": metal,
            "strategy": f"strategy {day % 2}",
        }
        | {"long_short": side, "volume": volume}
        for day in range(1, 11)
        for metal in ("Tin", " Tin")
        for side, volume in [
            ("L", "5"),
            ("L", "5"),
            ("L", "-1"),
            ("S", "2"),
            ("L", None),
        ]
    ]
    return make_two_partition_df(
        create_two_partition_session(spark), "raw_positions", rows, rows
    )


def test_positions_shuffle_once_with_one_row_per_holding_and_task(spark):
    holdings = net_holdings(
        prepare_lots(make_raw_positions(spark), BOOK_KEYS), BOOK_KEYS
    )
    assert rows_of(holdings) == [("A", "Tin", "Dec-2026", "ORVX", 280.0, 520.0, 160)]
    assert get_shuffle_row_counts(holdings) == [2]


def test_all_levels_are_netted_in_one_shuffle(spark):
    levels = ["Total", "strategy", *BOOK_KEYS]
    holdings = level_holdings(prepare_lots(make_raw_positions(spark), levels), levels)
    assert [(*row[:2], *row[5:]) for row in rows_of(holdings)] == [
        ("Total", "Total", 280.0, 520.0, 160),
        ("source_book", "A", 280.0, 520.0, 160),
        ("strategy", "strategy 0", 140.0, 260.0, 80),
        ("strategy", "strategy 1", 140.0, 260.0, 80),
    ]
    assert get_shuffle_row_counts(holdings) == [8]
