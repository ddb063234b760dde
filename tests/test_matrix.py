"""Tests for pivoting the price matrix into wide-format column blocks."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ingotrisk.functions.instruments import instrument_label
from ingotrisk.jobs.matrix import MatrixExport, pivot_prices
from ingotrisk.operators.prices import PriceHistory
from tests.building import FIRST_DAY, PRICES_SCHEMA, make_df, rows_of
from tests.comparing import assert_same_rows
from tests.measuring import (
    largest_task_share,
    create_unoptimised_session,
    get_output_row_counts,
)


def make_skewed_history(spark) -> PriceHistory:
    rows = [
        (
            "Tin",
            f"Dec-{2026 + i % 30}",
            f"X{i}",
            FIRST_DAY + timedelta(day),
            float(i + day),
        )
        for i in range(3001)
        for day in range(3)
        if (i + day) % 5
    ]
    return PriceHistory.from_prices(make_df(spark, PRICES_SCHEMA, rows))


def test_row_width_and_task_size_stay_bounded_for_skewed_metal(spark, tmp_path):
    history = make_skewed_history(create_unoptimised_session(spark))
    assert largest_task_share(pivot_prices(history, 8)) < 1 / 8

    export = MatrixExport(spark, str(tmp_path))
    blocks_df = export.write(history, 8)
    assert len(blocks_df.columns) == 4 + 8
    assert blocks_df.agg(F.max(F.size("instruments")), F.max("block_no")).first() == (
        8,
        375,
    )
    long_df = history.prices.select(
        instrument_label().alias("instrument"), "price_date", "price"
    )
    assert_same_rows(export.cells(), long_df)

    wide_prices = long_df.toPandas().pivot(
        index="price_date", columns="instrument", values="price"
    )
    sheet = (
        export.sheet("Tin", [12, 13]).toPandas().set_index("price_date").sort_index()
    )
    assert sheet.equals(wide_prices.iloc[:, 96:112])


def test_block_has_rows_only_for_dates_with_prices(spark):
    next_day = FIRST_DAY + timedelta(1)
    rows = [
        ("Tin", "Mar-2027", "A", FIRST_DAY, 3.0),
        ("Zinc", "Mar-2027", "A", next_day, 4.0),
    ]
    rows += [
        ("Tin", "Dec-2026", "B", FIRST_DAY, 1.0),
        ("Tin", "Dec-2026", "A", next_day, 2.0),
    ]
    history = PriceHistory.from_prices(make_df(spark, PRICES_SCHEMA, rows))
    december_labels = ["Tin_Dec-2026_A", "Tin_Dec-2026_B"]
    assert rows_of(pivot_prices(history, 2)) == [
        ("Tin", 0, FIRST_DAY, december_labels, None, 1),
        ("Tin", 0, next_day, december_labels, 2, None),
        ("Tin", 1, FIRST_DAY, ["Tin_Mar-2027_A"], 3, None),
        ("Zinc", 0, next_day, ["Zinc_Mar-2027_A"], 4, None),
    ]
    with pytest.raises(ValueError, match="at least one column"):
        pivot_prices(history, 0)


def test_pivot_avoids_per_price_hash_aggregation(spark):
    blocks_df = pivot_prices(make_skewed_history(create_unoptimised_session(spark)), 8)
    n_prices = sum(
        price is not None for row in blocks_df.collect() for price in row[4:]
    )
    assert n_prices == 7202
    assert max(get_output_row_counts(blocks_df, "HashAggregate")) < n_prices / 10
