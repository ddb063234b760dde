"""Tests for versioned tables and for batch job idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ingotrisk.jobs.landing import LandingZone
from ingotrisk.jobs.report import backfill_var_history
from ingotrisk.jobs.stores import BookStore
from ingotrisk.plans import ingest, quality, reports_sql
from ingotrisk.sources.inputs import read_history, read_level_holdings, read_table
from ingotrisk.sources.tables import VersionedTable
from tests import awkward
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows, assert_same_table, run_reference_query
from tests.stopping import Stopped, stop_at_write

KEY_VALUE_SCHEMA = "k string, v int"


def test_changes_merge_by_key_and_compact_at_threshold(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], max_changes=3)
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    )
    first_snapshot = table.read()
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 5), (None, 6)]))
    table.insert_new(make_df(spark, KEY_VALUE_SCHEMA, [("b", 7), ("c", 8)]))
    assert rows_of(table.read()) == [("a", 5), ("b", 3), ("c", 8), (None, 6)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", 9)]))
    assert len(table.current_folders()) == 1
    reopened = VersionedTable(spark, str(tmp_path), ["k"])
    assert rows_of(reopened.read()) == [("a", 5), ("b", 3), ("c", 9), (None, 6)]
    assert rows_of(first_snapshot) == [("a", 1), ("a", 2), ("b", 3), (None, 4)]


def test_small_changes_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], max_changes=3)
    table.replace(spark.range(20_000).selectExpr("string(id) AS k", "0 AS v"))
    [base_dir] = table.current_folders()
    for value, key in enumerate(["1", "2", "1", "new", "2", "3"], 1):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, value)]))
    assert table.current_folders()[0] == base_dir and len(table.current_folders()) == 3
    assert rows_of(table.read().filter("v > 0")) == [
        ("1", 3),
        ("2", 5),
        ("3", 6),
        ("new", 4),
    ]
    assert table.read().count() == 20_001
    with pytest.raises(ValueError, match="give its key"):
        VersionedTable(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        table.replace(
            spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
        )
    assert table.read().count() == 3
    table.replace(spark.range(0))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 0
    assert (tmp_path / "notes.txt").exists()


def test_reload_is_idempotent_after_interruption(spark, awkward_dir, tmp_path):
    with stop_at_write(tmp_path, 2), pytest.raises(Stopped):
        ingest.reload_raw_tables(spark, awkward_dir, str(tmp_path))
    rerun_df = ingest.reload_raw_tables(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, ingest.reload_raw_tables(spark, awkward_dir))
    assert_same_rows(
        LandingZone(spark, str(tmp_path)).audit(), rerun_df.drop("n_files")
    )


def test_quarantined_rows_preserve_raw_values(spark, awkward_dir, tmp_path):
    quality.position_validation(spark, awkward_dir, str(tmp_path))
    quarantine_df = VersionedTable(spark, f"{tmp_path}/positions_quarantine").read()
    assert rows_of(quarantine_df.select("volume", "maturity", "reasons")) == [
        ("5 lots", "12/16/2026", ["bad_volume"]),
        ("5", "12/16/2026", ["no_metal", "no_exchange"]),
        ("5", "31/12/2026", ["bad_maturity"]),
    ]
    accepted_df = VersionedTable(spark, f"{tmp_path}/positions_accepted").read()
    assert accepted_df.count() == len(awkward.tables()["raw_positions"]) - 3


def make_out_of_order_batches(spark, feed):
    """Split the feed into two overlapping batches, with the older messages arriving last."""
    rows = sorted(awkward.tables()[feed], key=lambda row: row["sent_at"], reverse=True)
    return [make_df(spark, feed, batch) for batch in (rows[:60], rows[50:])]


def test_replace_books_is_idempotent(spark, awkward_dir, tmp_path):
    store = BookStore(spark, str(tmp_path))
    files = read_table(spark, awkward_dir, "position_files")
    store.open_with(read_table(spark, awkward_dir, "raw_positions"))
    initial_rows = rows_of(store.read())
    with stop_at_write(tmp_path, 2), pytest.raises(Stopped):
        store.replace_books(files)
    assert rows_of(store.read()) == initial_rows
    store.replace_books(files)
    rows_after_replace = rows_of(store.read())
    store.replace_books(files)
    assert rows_of(store.read()) == rows_after_replace != initial_rows


def test_backfill_resumes_and_can_reprocess_single_date(spark, awkward_dir, tmp_path):
    holdings = read_level_holdings(spark, awkward_dir)
    inputs = holdings, read_history(spark, awkward_dir), str(tmp_path)
    with stop_at_write(tmp_path, 2), pytest.raises(Stopped):
        backfill_var_history(*inputs, dates_per_write=10)
    backfill_var_history(*inputs)
    backfill_var_history(*inputs)
    history = backfill_var_history(*inputs, redo=[date(2026, 8, 31)])
    expected = run_reference_query(reports_sql.VAR_HISTORY_BACKFILL, awkward_dir)
    assert_same_table(history.toArrow(), expected)
    version_dirs = VersionedTable(spark, f"{tmp_path}/var_history").current_folders()
    n_dates = [
        spark.read.parquet(path).select("as_of_date").distinct().count()
        for path in version_dirs
    ]
    assert n_dates == [10, 9, 1]
