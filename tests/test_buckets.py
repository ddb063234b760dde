"""Tests that bucketed mark-to-market joins match regular joins and avoid a shuffle."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ingotrisk import MarkingStore
from ingotrisk.operators import marking
from ingotrisk.plans import positions
from ingotrisk.sources.buckets import BucketLayout
from ingotrisk.sources.inputs import read_positions, read_quotes
from tests import awkward
from tests.awkward import END, position, make_quote
from tests.building import make_df, rows_of
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    get_reference_queries,
)
from tests.measuring import (
    largest_task_share,
    create_unoptimised_session,
    get_shuffle_row_counts,
)
from tests.stopping import Stopped, stop_at_write
from tests.watching import watch

MARK_QUERIES = [
    "mark_latest",
    "mark_on_date",
    "mark_latest_exact_maturity",
    "position_price_moves",
]


def test_mark_queries_on_stored_positions_avoid_shuffle(spark, data_dir, tmp_path):
    MarkingStore(spark, str(tmp_path), n_buckets=5).sync(data_dir)
    session = create_unoptimised_session(spark)
    for name in MARK_QUERIES:
        with watch(session) as run:
            marked = getattr(positions, name)(
                session, data_dir, output_dir=str(tmp_path)
            )
            assert_same_table(
                marked.toArrow(),
                run_reference_query(get_reference_queries()[name], data_dir),
            )
        assert "Exchange" not in run.plans[-1] and "SortMergeJoin" in run.plans[-1]
        assert len(run.scans("position_id")) == 1 and not run.scans("volume:string")


def test_store_supports_as_of_date_and_external_marks(spark, awkward_dir, tmp_path):
    positions_df = read_positions(spark, awkward_dir)
    quotes = read_quotes(spark, awkward_dir)
    store = MarkingStore(spark, str(tmp_path), n_buckets=3)
    as_of = date(2026, 3, 1)
    store.load(positions_df, quotes)
    quotes_as_of = quotes.filter(F.col("price_date") <= as_of)
    assert_same_rows(
        store.mark_latest(as_of), marking.mark_latest(positions_df, quotes_as_of)
    )
    schema = "metal string, maturity_month string, exchange string, haircut double"
    marked = store.mark_with(
        make_df(spark, schema, [("Zinc", "Dec-2026", "ORVX", 0.1)])
    )
    zinc_df = positions_df.filter(
        "metal = 'Zinc' AND maturity_month = 'Dec-2026' AND exchange = 'ORVX'"
    )
    assert marked.count() == positions_df.count()
    assert_same_rows(marked.filter("haircut = 0.1").drop("haircut"), zinc_df)


def test_salting_spreads_hot_keys_and_replicates_only_their_lookup_rows(
    spark, tmp_path
):
    session = create_unoptimised_session(spark)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    fact_df = session.range(9000).selectExpr("id AS row_id", key_expr)
    lookup_df = session.range(9000)
    lookup_df = lookup_df.selectExpr("id AS k", "id + 1 AS v")
    layout = BucketLayout.fit(fact_df, ["k"], 12)
    layout.write_rows(fact_df, f"{tmp_path}/the desk's rows")
    layout.write_entries(lookup_df, f"{tmp_path}/entries")
    stored_fact_df = layout.read(session, f"{tmp_path}/the desk's rows")
    stored_lookup_df = layout.read(session, f"{tmp_path}/entries")
    # Twelve buckets give 48 salts, so a key with a third of the rows gets 16 of them.
    for right_df, n_shuffled in ((lookup_df, [9000 + 15]), (stored_lookup_df, [])):
        joined = layout.lookup(stored_fact_df, right_df).select("k", "row_id", "v")
        assert rows_of(joined) == rows_of(fact_df.join(lookup_df, "k", "left"))
        assert (
            get_shuffle_row_counts(joined) == n_shuffled
            and largest_task_share(joined) < 1 / 6
        )


def test_new_quotes_do_not_reload_positions_even_after_interrupted_write(
    spark, tmp_path
):
    def write_input(name: str, row: dict, mtime: int) -> None:
        awkward.write_table(tmp_path / f"{name}.parquet", name, [row])
        os.utime(tmp_path / f"{name}.parquet", (mtime, mtime))

    def compute_signed_value() -> float:
        return (
            positions.mark_latest(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .signed_value
        )

    write_input("raw_positions", position("A", "steady", position_id=1), 1)
    write_input("raw_prices", make_quote("steady", END, 5, quote_id=1), 1)
    assert compute_signed_value() == 50

    write_input("raw_prices", make_quote("steady", END, 7, quote_id=1), 2)
    with stop_at_write(tmp_path / "out/marking", 2), pytest.raises(Stopped):
        compute_signed_value()
    assert MarkingStore(spark, f"{tmp_path}/out").mark_latest().first().price == 5
    with watch(spark) as run:
        assert compute_signed_value() == 70
    assert not run.scans("volume:string")

    write_input("raw_positions", position("A", "steady", "S", position_id=1), 3)
    assert compute_signed_value() == -70
