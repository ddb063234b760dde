"""Tests that live VaR scans little more than the portfolios affected by a price correction."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from ingotrisk import PriceHistory, VarSettings, prepare_positions, value_at_risk
from ingotrisk.session import materialize
from ingotrisk.sources.slots import KEY_HASH_COLUMN
from ingotrisk.streaming.books import LiveVar
from tests.awkward import FEED_START
from tests.building import FIRST_DAY, make_df, make_price_history, rows_of
from tests.comparing import assert_same_rows
from tests.measuring import create_unoptimised_session, get_output_row_counts
from tests.watching import watch

N_BOOKS, N_DAYS = 10_000, 4
CONTRACT = {"maturity": "2026-12-15", "exchange": "ORVX"}


def make_price_correction(spark, update_id: int, metal: int):
    price_date = (FIRST_DAY + timedelta(1)).isoformat()
    message = {
        "update_id": update_id,
        "sent_at": FEED_START,
        "price_date": price_date,
        "quote_value": "1",
    }
    return make_df(spark, "price_updates", [message | CONTRACT | {"metal": str(metal)}])


def test_price_correction_scans_only_parquet_pages_of_affected_portfolios(
    spark, tmp_path
):
    position_rows = [
        {"position_id": 2 * book + i, "source_book": str(book), "metal": str(book + i)}
        | {"volume": "5", "long_short": "L", **CONTRACT}
        for book in range(N_BOOKS)
        for i in range(2)
    ]
    positions_df = prepare_positions(make_df(spark, "raw_positions", position_rows))
    history = make_price_history(
        spark, {str(metal): range(50, 50 + N_DAYS) for metal in range(N_BOOKS)}
    )
    settings = VarSettings(levels=["source_book"])
    job = LiveVar(spark, str(tmp_path), positions_df, history.prices, settings)
    job.apply(make_price_correction(spark, 1, metal=3))
    with watch(spark) as run:
        job.apply(make_price_correction(spark, 2, metal=77))

    for column in ("net_volume:double", "portfolio_value:double"):
        assert run.scans(column) and all(
            KEY_HASH_COLUMN in filters for filters in run.scans(column)
        )
    republished_df = spark.read.parquet(job.published.current_folders()[-1])
    assert rows_of(republished_df.select("member")) == [("76",), ("77",)]
    merged_history = PriceHistory.from_prices(job.prices.read())
    assert_same_rows(
        job.result().drop("as_of_date"),
        value_at_risk(positions_df, merged_history, settings),
    )

    session = create_unoptimised_session(spark)
    lookup_keys_df = materialize(
        replace(job.holders, spark=session).read().filter(F.col("metal") == "77")
    )
    for table in (job.holders, job.holdings, job.values):
        matched_df = replace(table, spark=session).matching(
            lookup_keys_df, table.index_by
        )
        assert matched_df.collect()
        assert (
            sum(get_output_row_counts(matched_df, "Scan parquet"))
            < table.read().count() / 10
        )
