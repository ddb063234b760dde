"""Tests for rolls, run logs, replays and liquidity using small, hand-calculated cases."""

from datetime import UTC, date, datetime

import pytest

from ingotrisk import PARAMETRIC, VarSettings
from ingotrisk.plans import feeds, positions, reports
from ingotrisk.sources.inputs import read_table
from tests import awkward
from tests.awkward import position, make_quote
from tests.building import rows_of
from tests.watching import watch


def make_september_quotes(
    instrument: str, prices: dict[int, float], **overrides
) -> list[dict]:
    return [
        make_quote(instrument, date(2026, 9, day), price, **overrides)
        for day, price in prices.items()
    ]


def test_roll_skips_expiring_and_unpriced_contract_months(spark, tmp_path):
    curve = {
        "10/21/2026": {28: 100, 29: 98},
        "9/30/2026": {30: 97},
        "11/18/2026": {29: 101},
        "12/16/2026": {28: 110, 29: 107, 30: 104},
        "4/21/2027": {30: 120},
    }
    quotes = [
        row
        for expiry, prices in curve.items()
        for row in make_september_quotes("steady", prices, maturity=expiry)
    ]
    position_rows = [
        position("A", "steady", maturity="10/21/2026"),
        position("A", "steady", "S", "4"),
        position("B", "steady", maturity="8/19/2026"),
        position("B", "steady", maturity="10/21/2026", exchange="KLMQ"),
        position("C", "steady"),
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"raw_positions": position_rows, "raw_prices": quotes}
    )
    assert rows_of(positions.roll_expiring_holdings(spark, data_dir)) == [
        ("A", 1, 0, 10 * (104 - 98), 10 * 2 - 4 * 3, 6 * 3),
        ("B", 0, 2, 0, None, None),
        ("C", 0, 0, 0, 30, 30),
    ]


def test_parametric_run_log_records_price_panel_events(spark, tmp_path):
    quotes = make_september_quotes("steady", {21: 10, 22: 11, 24: 12, 28: 13})
    quotes += make_september_quotes("spiked", {22: 20, 23: 21, 25: 22, 28: 23})
    quotes += make_september_quotes("frozen", {24: 30, 28: 31}) + make_september_quotes(
        "constant", {26: 1}
    )
    instruments = ["steady", "spiked", "frozen", "never quoted", "never quoted"]
    position_rows = [
        *(position("A", name) for name in instruments),
        position("B", "constant"),
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"raw_positions": position_rows, "raw_prices": quotes}
    )
    settings = VarSettings(method=PARAMETRIC, levels=["source_book", "TRADER"])
    with watch(spark) as run:
        log_df = reports.parametric_run_log(spark, data_dir, settings=settings)
    events_df = log_df.filter("member IS NOT NULL")
    assert rows_of(
        events_df.selectExpr("member", "event", "instrument", "day(price_date)", "n")
    ) == [
        ("A", "dropped_day", None, 21, 2),
        ("A", "dropped_day", None, 22, 1),
        ("A", "dropped_day", None, 23, 1),
        ("A", "filled_day", None, 24, 1),
        ("A", "filled_day", None, 25, 2),
        ("A", "left_out", "Unobtainium_Dec-2026_ORVX", None, 2),
        ("A", "partial", None, None, 2),
        ("B", "no_data", None, None, 0),
    ]
    assert [record.args for record in run.logged("have no VaR")] == [
        (1, "source_book", "no_data")
    ]
    assert run.logged("Skipping level 'TRADER'")


def write_late_amendment(tmp_path) -> str:
    """Write tables with an amendment from 10 to 15 tonnes, sent on 1 October and received a day late."""

    def make_metadata(update_id: int, sent_day: int, received_day: int) -> dict:
        timestamps = (
            datetime(2026, 10, day, 12, tzinfo=UTC) for day in (sent_day, received_day)
        )
        return dict(
            zip(["update_id", "sent_at", "received_at"], [update_id, *timestamps])
        )

    amendment = position("A", "steady", volume="15", position_id=1, change_type="amend")
    rows_by_table = {
        "raw_positions": [position("A", "steady", position_id=1)],
        "raw_prices": make_september_quotes("steady", {29: 104, 30: 100}),
        "position_updates": [amendment | make_metadata(1, 1, 2)],
        "price_updates": [
            make_quote("steady", date(2026, 10, 1), 96) | make_metadata(1, 1, 1),
            make_quote("steady", date(2026, 10, 2), 99) | make_metadata(2, 2, 2),
        ],
    }
    return awkward.write_tables(tmp_path, rows_by_table)


def test_price_correction_republishes_only_affected_portfolios(spark, tmp_path):
    quotes = [
        *make_september_quotes("steady", {29: 104, 30: 100}),
        *make_september_quotes("frozen", {29: 51, 30: 50}),
    ]
    position_rows = [position("A", "steady"), position("A", "frozen")]
    for table_name, rows in (("raw_positions", position_rows), ("raw_prices", quotes)):
        awkward.write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
    for update_id, price in enumerate([52, 53]):
        timestamps = dict.fromkeys(
            ["sent_at", "received_at"], datetime(2026, 10, 1, update_id, tzinfo=UTC)
        )
        rows = make_september_quotes(
            "frozen", {29: price}, update_id=update_id, **timestamps
        )
        path = tmp_path / f"price_updates.parquet/{update_id}.parquet"
        awkward.write_table(path, "price_updates", rows)
        live_var_df = feeds.stream_var_refresh(spark, str(tmp_path), f"{tmp_path}/out")
    expected = {"Total": 70, "Flow": 70, "Nickel": 40, "Zinc": 30}
    assert dict(live_var_df.select("member", "var").collect()) == expected
    last_write_df = spark.read.parquet(str(max((tmp_path / "out/live_var").iterdir())))
    assert {row.member for row in last_write_df.collect()} == {"Total", "Flow", "Zinc"}


def test_liquidation_horizon_assumes_20_percent_of_mean_daily_volume(spark, tmp_path):
    contract = {
        "maturity": "12/16/2026",
        "metal": "Nickel",
        "exchange": "ORVX",
        "unit": "MT",
    }
    activity_rows = [
        ("9/28/2026", "999", "1"),
        ("9/28/2026", "100", "400"),
        ("9/29/2026", "0", None),
    ]
    fields = ["trade_date", "traded_volume", "open_interest"]
    rows_by_table = {
        "raw_positions": [position("A", "steady"), position("B", "steady", "S", "50")],
        "market_activity": [
            contract | dict(zip(fields, row), activity_id=i)
            for i, row in enumerate(activity_rows)
        ],
    }
    result_df = positions.liquidation_horizon(
        spark, awkward.write_tables(tmp_path, rows_by_table)
    )
    assert rows_of(result_df) == [
        ("Nickel_Dec-2026_ORVX", 50, 400, -40, 4, pytest.approx(0.1))
    ]
