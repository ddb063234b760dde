"""Check that streaming results are independent of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from ingotrisk.plans import feeds, feeds_sql, positions
from ingotrisk.sources.inputs import read_feed
from ingotrisk.streaming.prices import LatestQuotes
from tests import awkward
from tests.comparing import assert_same_rows, assert_same_table, run_reference_query
from tests.stopping import stop_at_write

FEEDS = ("price_updates", "position_updates", "price_files")

# Maps each job to the write within a batch after which a failure leaves its tables most inconsistent.
JOBS = {
    "stream_price_files": 2,
    "stream_latest_quotes": 1,
    "stream_price_bars": 2,
    "stream_outlier_alerts": 1,
    "stream_book_holdings": 1,
    "stream_pricing_complete": 1,
    "stream_trade_marks": 1,
    "stream_var_refresh": 1,
}


def write_feed_batch(data_dir, batch_no):
    """Write one of two overlapping halves of each out-of-order feed."""
    for name in FEEDS:
        rows = awkward.tables()[name]
        batch_rows = rows[batch_no::2] + rows[:batch_no]
        awkward.write_table(
            data_dir / f"{name}.parquet/{batch_no}.parquet", name, batch_rows
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path, name):
    def run_job():
        return getattr(feeds, name)(spark, str(tmp_path), str(tmp_path / "out"))

    for table in ("raw_positions", "raw_prices"):
        awkward.write_table(
            tmp_path / f"{table}.parquet", table, awkward.tables()[table]
        )
    write_feed_batch(tmp_path, 0)
    run_job()
    write_feed_batch(tmp_path, 1)
    injected_failure = stop_at_write(tmp_path / "out", JOBS[name], after=True)
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    expected = run_reference_query(getattr(feeds_sql, name.upper()), awkward_dir)
    assert_same_table(run_job().toArrow(), expected)


def test_adding_then_cancelling_huge_position_causes_no_precision_loss(spark, tmp_path):
    initial_rows = awkward.tables()["raw_positions"]
    stream_dir = tmp_path / "live"
    huge_position = awkward.position("Core", "steady", volume="1e30") | {
        "position_id": 10**6
    }
    awkward.write_table(
        stream_dir / "raw_positions.parquet", "raw_positions", initial_rows
    )
    for update_id, (change_type, active_rows) in enumerate(
        [("new", [*initial_rows, huge_position]), ("cancel", initial_rows)]
    ):
        metadata = {
            "update_id": update_id,
            "change_type": change_type,
            "sent_at": awkward.FEED_START,
        }
        path = stream_dir / f"position_updates.parquet/{update_id}.parquet"
        awkward.write_table(path, "position_updates", [huge_position | metadata])
        streamed_df = feeds.stream_book_holdings(
            spark, str(stream_dir), str(tmp_path / "out")
        )
        snapshot_dir = awkward.write_tables(
            tmp_path / change_type, {"raw_positions": active_rows}
        )
        assert_same_rows(streamed_df, positions.book_holdings(spark, snapshot_dir))


def test_job_starts_on_empty_feed_and_processes_new_files(spark, tmp_path):
    (tmp_path / "price_updates.parquet").mkdir()
    job = LatestQuotes(spark, str(tmp_path / "out"))
    assert job.catch_up(read_feed(spark, str(tmp_path), "price_updates")).isEmpty()
    query = job.start(
        read_feed(spark, str(tmp_path), "price_updates"), every="200 milliseconds"
    )
    try:
        staging_path = tmp_path / "arriving.parquet"
        awkward.write_table(
            staging_path, "price_updates", awkward.tables()["price_updates"]
        )
        staging_path.rename(tmp_path / "price_updates.parquet" / staging_path.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 8
