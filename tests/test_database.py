"""Tests for what downstream readers see through the catalog tables and the report path."""

import pytest
from pyspark.sql import functions as F

from ingotrisk import RiskDatabase, VarSettings
from ingotrisk.sources.catalog import overwrite_in_place, register_external_table
from tests.awkward import BUSINESS_DAYS, position, make_quote
from tests.building import make_df, rows_of
from tests.measuring import create_unoptimised_session
from tests.stopping import Stopped, stop_at_write


def load(spark, n_positions: int, n_days: int):
    position_rows = [
        position(f"book {i}", "steady", position_id=i) for i in range(n_positions)
    ]
    quotes = [
        make_quote("steady", day, 9 - i, quote_id=i)
        for i, day in enumerate(BUSINESS_DAYS[:n_days])
    ]
    return make_df(spark, "raw_positions", position_rows), make_df(
        spark, "raw_prices", quotes
    )


def query_tables_by_name(spark, database_name: str) -> tuple:
    reader_session = spark.newSession()
    counts = (
        reader_session.table(f"{database_name}.raw_{table}").count()
        for table in ("positions", "prices")
    )
    return *counts, rows_of(
        reader_session.sql(
            f"SELECT section, member, var FROM {database_name}.var_report"
        )
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_tables_and_report_path_expose_only_latest_run(spark, tmp_path, file_format):
    report_path = f"{tmp_path}/today"
    database_dir = f"{tmp_path}/the desk's tables"
    database = RiskDatabase(
        spark, database_dir, report_path=report_path, report_format=file_format
    )

    def read_report_by_path() -> list[tuple]:
        report_df = spark.newSession().read.load(report_path, file_format, header=True)
        return rows_of(report_df.selectExpr("section", "member", "double(var)"))

    database.run(*load(spark, 2, 3), VarSettings(levels=["Total", "METAL"]))
    first_report = [("Total_VaR", "Total", 20), ("VaR_by_METAL", "Nickel", 20)]
    assert (
        query_tables_by_name(spark, database.name) == (2, 3, first_report)
        and read_report_by_path() == first_report
    )
    first_run_files = {path for path in tmp_path.rglob("*") if path.is_file()}

    positions_df, quotes_df = load(spark, 1, 4)
    database.run(
        positions_df.withColumn("desk", F.lit("north")),
        quotes_df,
        VarSettings(levels=["desk"]),
    )
    second_report = [("VaR_by_DESK", "north", 10)]
    assert (
        query_tables_by_name(spark, database.name) == (1, 4, second_report)
        and read_report_by_path() == second_report
    )
    assert database.table("raw_positions").first().desk == "north"
    assert all(path.exists() for path in first_run_files) and database.path_is_current()
    overwrite_in_place(database.table("var_report").limit(0), report_path, file_format)
    assert not database.path_is_current()


@pytest.mark.parametrize("write_no", [1, 2, 4])
def test_interrupted_run_is_not_visible_to_readers(spark, tmp_path, write_no):
    database = RiskDatabase(spark, str(tmp_path))
    settings = VarSettings(levels=["Total"])
    database.run(*load(spark, 2, 3), settings)
    with stop_at_write(tmp_path, write_no, after=True), pytest.raises(Stopped):
        database.run(*load(spark, 5, 4), settings)
    expected = 2, 3, [("Total_VaR", "Total", 20)]
    assert query_tables_by_name(spark, database.name) == expected
    assert spark.read.parquet(database.report_path).first()["var"] == 20

    attached_database = RiskDatabase(
        spark.newSession(), str(tmp_path), f"{database.name}_again"
    )
    attached_database.attach()
    assert query_tables_by_name(spark, attached_database.name) == expected


def test_partial_write_failure_preserves_previous_load(spark, tmp_path):
    database, (positions_df, quotes_df) = RiskDatabase(spark, str(tmp_path)), load(
        spark, 6, 2
    )
    database.land(positions_df.limit(2), quotes_df)
    failing_col = F.when(F.col("position_id") < 5, "A").otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        database.land(
            positions_df.repartition(6).withColumn("source_book", failing_col),
            quotes_df.limit(1),
        )
    assert (
        database.table("raw_positions").count()
        == database.table("raw_prices").count()
        == 2
    )
    database.land(positions_df, quotes_df.limit(0))
    assert (
        database.table("raw_positions").count(),
        database.table("raw_prices").count(),
    ) == (6, 0)


def test_overwrite_with_fewer_rows_empties_leftover_files(spark, tmp_path):
    overwrite_in_place(create_unoptimised_session(spark).range(100), str(tmp_path))
    file_names = {path.name for path in tmp_path.glob("current-*")}
    assert len(file_names) > 1 and spark.read.parquet(str(tmp_path)).count() == 100
    overwrite_in_place(spark.range(7, 8), str(tmp_path))
    assert {path.name for path in tmp_path.glob("current-*")} == file_names
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(7,)]


def test_refuses_to_overwrite_tables_and_paths_it_did_not_publish(spark, tmp_path):
    database = RiskDatabase(spark, str(tmp_path))
    database.attach()
    spark.range(3).write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ValueError, match="did not publish"):
        register_external_table(
            spark, f"{database.name}.theirs", f"{tmp_path}/ours", "id long"
        )
    with pytest.raises(ValueError, match="did not publish"):
        overwrite_in_place(spark.range(1), f"{tmp_path}/database/theirs")
    assert database.table("theirs").count() == 3
    with pytest.raises(ValueError, match="database name"):
        RiskDatabase(spark, str(tmp_path), "a; b")
