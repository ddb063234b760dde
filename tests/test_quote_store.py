"""Tests for the date-partitioned quote store: partition pruning and syncing landed files."""

import os
from datetime import date

import pytest

from ingotrisk import QuoteStore, prepare_quotes
from ingotrisk.plans import market, market_sql
from ingotrisk.sources.inputs import read_quotes
from tests import awkward
from tests.awkward import END, make_quote
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows, assert_same_table, run_reference_query
from tests.stopping import Stopped, stop_at_write
from tests.watching import watch


def corrupt_files(paths) -> int:
    """Overwrite files with invalid Parquet so that any read fails, and return the file count."""
    return sum(path.write_bytes(b"spoilt") > 0 for path in list(paths))


def land(data_dir, batch_no: int, dates_by_id: dict[int, date]) -> None:
    """Write a raw quote file with `batch_no` as its mtime, so higher numbers appear newer."""
    path = data_dir / f"raw_prices.parquet/{batch_no % 10}.parquet"
    rows = [
        make_quote("steady", day, batch_no, quote_id=n)
        for n, day in dates_by_id.items()
    ]
    awkward.write_table(path, "raw_prices", rows)
    os.utime(path, (batch_no, batch_no))


def test_date_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    QuoteStore(spark, str(tmp_path)).sync(awkward_dir)
    files = list(tmp_path.glob("quotes_by_month/*/price_month=*/*.parquet"))
    cases = [
        (market.lookback_global, market_sql.LOOKBACK_GLOBAL, "2025-09-01", 7),
        (market.quotes_on_date, market_sql.QUOTES_ON_DATE, "2026-09-01", 19),
    ]
    for query, reference_sql, first_month, n_pruned in cases:
        months = {path: path.parent.name.removeprefix("price_month=") for path in files}
        assert (
            corrupt_files(
                path for path in files if not first_month <= months[path] < "3"
            )
            == n_pruned
        )
        with watch(spark) as run:
            actual = query(spark, awkward_dir, output_dir=str(tmp_path)).toArrow()
        assert_same_table(actual, run_reference_query(reference_sql, awkward_dir))
        assert not run.scans("price_date:string")


@pytest.mark.parametrize(
    ("period", "n_partitions"), [("day", 6), ("week", 5), ("year", 4)]
)
def test_out_of_range_dates_share_partitions_and_remain_queryable(
    spark, tmp_path, period, n_partitions
):
    days = [date(year, 1, 1) for year in (1000, 1500, 1969, 2101, 9999)]
    days += [date(2026, 9, day) for day in (25, 29, 30)]
    rows = [make_quote("steady", day, 1, quote_id=n) for n, day in enumerate(days)] + [
        {"quote_id": -1}
    ]
    store = QuoteStore(spark, str(tmp_path), period)
    store.load(prepare_quotes(make_df(spark, "raw_prices", rows)))
    assert len(list(tmp_path.glob(f"*/*/price_{period}=*"))) == n_partitions

    def collect_ids(quotes) -> list[int]:
        return sorted(row.quote_id for row in quotes.collect())

    assert collect_ids(store.read()) == list(range(-1, 8))
    assert collect_ids(store.on()) == [4] and collect_ids(store.on(days[1])) == [1]
    assert collect_ids(store.on(date(2026, 9, 28))) == []
    assert collect_ids(store.lookback(4, as_of=date(2026, 12, 1))) == [6, 7]
    assert collect_ids(store.lookback(5, as_of=date(2026, 12, 1))) == [5, 6, 7]
    assert collect_ids(store.lookback(10**9)) == list(range(8))
    assert collect_ids(store.lookback(as_of=date(900, 1, 1))) == []


def test_sync_appends_new_files_and_rebuilds_on_modified_file(spark, tmp_path):
    def sync_and_verify() -> QuoteStore:
        store = QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
        assert_same_rows(store.read(), read_quotes(spark, str(tmp_path)))
        return store

    land(tmp_path, 1, {1: date(2026, 8, 3), 2: END})
    assert sync_and_verify().table.version() == sync_and_verify().table.version() == 1

    land(tmp_path, 2, {3: date(2026, 10, 1), 4: date(2026, 8, 4)})
    store = sync_and_verify()
    assert spark.read.parquet(store.table.current_folders()[1]).count() == 2
    assert rows_of(store.calendar().days.drop("price_date")) == [
        (0, None),
        (1, 1),
        (2, 57),
        (3, 1),
    ]
    assert rows_of(store.lookback(58).select("quote_id")) == [(2,), (3,), (4,)]

    land(tmp_path, 11, {1: date(2026, 8, 5)})
    assert len(sync_and_verify().table.current_folders()) == 1


@pytest.mark.parametrize("write_no", [1, 2, 3])
def test_interrupted_sync_recovers_on_next_run(spark, tmp_path, write_no):
    land(tmp_path, 1, {1: END})
    QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    land(tmp_path, 2, {2: date(2026, 10, 1)})
    with stop_at_write(tmp_path / "out", write_no, after=True), pytest.raises(Stopped):
        QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    store = QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    assert rows_of(store.lookback().select("quote_id")) == [(1,), (2,)]


def test_sync_reads_only_affected_partitions_even_after_interruption(spark, tmp_path):
    land(tmp_path, 1, {1: date(2026, 7, 1), 2: date(2026, 8, 3), 3: END})
    QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    assert (
        corrupt_files(tmp_path.glob("out/*/*/price_month=2026-0[79]-01/*.parquet")) == 2
    )
    land(tmp_path, 2, {4: date(2026, 8, 4), 5: date(2026, 10, 1)})
    with stop_at_write(tmp_path / "out", 2, after=True), pytest.raises(Stopped):
        QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    land(tmp_path, 3, {6: date(2026, 8, 4)})
    store = QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    assert len(list(tmp_path.glob("out/quotes_by_month/*-full-*"))) == 1
    assert store.calendar().n_dates == 5
    august_quotes = store.between(date(2026, 8, 1), date(2026, 8, 31))
    assert rows_of(august_quotes.union(store.on()).select("quote_id")) == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_file_modified_after_interrupted_sync_triggers_rebuild(spark, tmp_path):
    land(tmp_path, 1, {1: END})
    QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    land(tmp_path, 2, {2: END})
    with stop_at_write(tmp_path / "out", 2, after=True), pytest.raises(Stopped):
        QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    land(tmp_path, 12, {3: END})
    store = QuoteStore(spark, f"{tmp_path}/out").sync(str(tmp_path))
    assert rows_of(store.read().select("quote_id")) == [(1,), (3,)]


def test_add_is_idempotent_for_dated_and_undated_quotes(spark, tmp_path):
    rows = [make_quote("steady", END, 1, quote_id=1), {"quote_id": 2}]
    store = QuoteStore(spark, str(tmp_path))
    for batch in (rows, rows, rows[1:], []):
        store.add(prepare_quotes(make_df(spark, "raw_prices", batch)))
    assert rows_of(store.read().select("quote_id")) == [(1,), (2,)]
    assert store.calendar().lookback(9).dates == (END,)


def test_rejects_unknown_partition_period(spark, tmp_path):
    with pytest.raises(ValueError, match="period"):
        QuoteStore(spark, str(tmp_path), "decade")
