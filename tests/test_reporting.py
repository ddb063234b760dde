"""Tests for job diagnostics: row counts, warnings, audit tables and quality metrics."""

import logging

from pyspark.sql import functions as F

from ingotrisk import checked_var, prepare_positions, prepare_quotes, read_report
from ingotrisk.jobs.landing import LandingZone, observe_row_count
from ingotrisk.jobs.report import publish_report, run_var_report
from ingotrisk.operators import outliers
from ingotrisk.plans import feeds, historical, ingest, ingest_sql, quality_sql, reports
from ingotrisk.plans.common_sql import DELIVERY_CTES, FEED_CTES, INPUT_CTES
from ingotrisk.sources.tables import VersionedTable
from tests import awkward
from tests.building import make_df, rows_of
from tests.comparing import assert_same_table, query_to_pandas, run_reference_query
from tests.watching import watch


def test_var_run_logs_outlier_warning(spark, awkward_dir):
    with watch(spark) as run:
        historical.historical_var_by_level(spark, awkward_dir)
    [record] = run.logged("price outliers")
    n_outliers = query_to_pandas(quality_sql.OUTLIER_COUNT, awkward_dir)["n_outliers"][
        0
    ]
    assert record.args == (n_outliers, len(awkward.tables()["raw_prices"]))
    assert n_outliers > 0 and record.levelno == logging.WARNING


def test_outlier_count_handles_multiple_quotes_per_day(spark):
    daily_values = [[100 + n % 3] for n in range(900)] + [
        [9000],
        [9000, 9000],
        [100, 9000],
    ]
    daily_values += [
        [100, 100, 9000],
        [100, 9000, 9000],
        [-9000, 100, 9000],
        [100, 100, 9000, 9000, 9000],
    ]
    rows = [
        (
            None,
            f"1/1/{1000 + n}" if n != 904 else None,
            "12/16/2026",
            str(value),
            metal,
            "ORVX",
        )
        for metal in ("Tin", None)
        for n, values in enumerate(daily_values)
        for value in values
    ]
    quotes = prepare_quotes(make_df(spark, "raw_prices", rows))
    run = checked_var(prepare_positions(make_df(spark, "raw_positions", [])), quotes)
    assert (run.n_quotes, run.n_outliers) == (len(rows), 12)
    assert outliers.count_outliers(quotes).first().n_outliers == 12


def test_current_report_has_no_stale_sections(spark, awkward_dir, tmp_path):
    reports.daily_var_report(spark, awkward_dir, str(tmp_path))
    with watch(spark) as run:
        published = reports.parametric_var_report(spark, awkward_dir, str(tmp_path))
    current_report = read_report(spark, str(tmp_path))
    assert rows_of(current_report.select(*published.columns)) == rows_of(published)
    assert {row.section for row in current_report.collect()} == {
        "Total_VaR",
        "VaR_by_BUSINESS_LINE",
    }
    publish_report(published, f"{tmp_path}/as_text", "csv")
    csv_report = read_report(spark, f"{tmp_path}/as_text", "csv")
    assert rows_of(csv_report.select(*published.columns)) == rows_of(published)

    stored_df = VersionedTable(spark, f"{tmp_path}/row_counts").read()
    audit = query_to_pandas(ingest_sql.RELOAD_RAW_TABLES, awkward_dir)[
        stored_df.columns
    ]
    expected = sorted(audit.itertuples(index=False, name=None))
    assert (
        rows_of(stored_df)
        == sorted(r.args for r in run.logged("records rejected"))
        == expected
    )


def test_report_row_counts_need_no_extra_scan(spark, awkward_dir):
    with watch(spark) as run:
        reports.daily_var_report(spark, awkward_dir)
    assert len(run.logged("records rejected")) == 2
    assert "ReadSchema: struct<>" not in "".join(run.plans)


def test_load_profile_is_computed_during_landing_writes(spark, awkward_dir, tmp_path):
    with watch(spark) as run:
        ingest.load_profile(spark, awkward_dir, str(tmp_path))
    assert sum("Scan parquet" in plan for plan in run.plans) == 2
    landed_prices = (
        LandingZone(spark, str(tmp_path))
        .prices.read()
        .drop("received_at", "other_columns")
    )
    assert_same_table(
        landed_prices.toArrow(),
        run_reference_query(ingest_sql.INGEST_PRICE_FILES, awkward_dir),
    )


def test_unexpected_observed_row_count_triggers_recount(spark):
    observed_df, get_count = observe_row_count(spark.range(0, 100, 1, 1), expected=100)
    assert len(observed_df.take(3)) == 3 and get_count() == 100
    observed_df, get_count = observe_row_count(spark.range(90), expected=100)
    assert len(observed_df.collect()) == get_count() == 90


def test_report_writes_row_counts_when_no_position_has_valid_volume(spark, tmp_path):
    positions = make_df(
        spark, "raw_positions", [awkward.position("A", "steady", volume="n/a")]
    )
    assert run_var_report(
        positions, make_df(spark, "raw_prices", []), str(tmp_path)
    ).isEmpty()
    counts = VersionedTable(spark, f"{tmp_path}/row_counts").read()
    assert rows_of(counts) == [("raw_positions", 0, 1, 1), ("raw_prices", 0, 0, 0)]


def test_all_invalid_requests_are_stored_and_logged(spark, tmp_path):
    requests = [{"request_id": n, "confidence": 1.0 + n} for n in range(150)]
    data_dir = awkward.write_tables(tmp_path, {"var_requests": requests})
    with watch(spark) as run:
        assert reports.var_analysis(spark, data_dir, f"{tmp_path}/out").isEmpty()
    stored_df = VersionedTable(spark, f"{tmp_path}/out/request_problems").read()
    assert sorted(row.request_id for row in stored_df.collect()) == list(range(150))
    assert len(run.logged("rejected: confidence")) == 150


def test_late_quotes_are_written_to_separate_table(spark, awkward_dir, tmp_path):
    feeds.stream_price_bars(spark, awkward_dir, str(tmp_path))
    late_sql = f"""WITH {INPUT_CTES}, {FEED_CTES} SELECT update_id FROM quote_feed
        WHERE valid AND price_date = timezone('UTC', sent_at)::DATE
            AND epoch(received_at) - epoch(sent_at) > 7200"""
    stored_rows = VersionedTable(spark, f"{tmp_path}/late_quotes").read().collect()
    assert sorted(row.update_id for row in stored_rows) == sorted(
        query_to_pandas(late_sql, awkward_dir)["update_id"]
    )
    assert stored_rows


def test_rejected_feed_records_are_quarantined(spark, awkward_dir, tmp_path):
    feeds.stream_price_files(spark, awkward_dir, str(tmp_path))
    rejected = query_to_pandas(
        f"WITH {DELIVERY_CTES} FROM sent_prices_records WHERE rejected", awkward_dir
    )
    stored_df = VersionedTable(spark, f"{tmp_path}/file_rejects").read()
    csv_records = stored_df.where(F.col("record").contains(",")).collect()
    assert csv_records and sorted(row.file_id for row in csv_records) == sorted(
        rejected["file_id"]
    )
