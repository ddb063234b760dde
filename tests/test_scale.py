"""Scalability tests for scans, shuffles, checkpoints and data skew handling."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ingotrisk.models import quote_quality
from ingotrisk.operators import parametric
from ingotrisk.operators.attribution import compute_trade_impact
from ingotrisk.operators.calendar import Calendar
from ingotrisk.operators.cleaning import prepare_quotes
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.relational import (
    MAX_ROWS_IN_TASK,
    blocked_lookup,
    lookup,
    salted_lookup,
)
from ingotrisk.operators.valuation import compute_calendar_values
from ingotrisk.plans import feeds
from ingotrisk.plans.catalog import QUERIES
from ingotrisk.sources.tables import VersionedTable
from tests import awkward
from tests.building import make_df, make_price_history, make_holdings, rows_of
from tests.comparing import assert_same_table
from tests.measuring import (
    largest_task_share,
    get_operator_metrics,
    create_unoptimised_session,
    get_output_row_counts,
)
from tests.watching import watch


@pytest.mark.parametrize(
    "name",
    [
        "historical_var_by_level",
        "parametric_var_by_level",
        "daily_var_report",
        "parametric_var_report",
    ],
)
def test_var_run_scans_quotes_at_most_twice(spark, awkward_dir, name):
    with watch(spark) as run:
        QUERIES[name](spark, awkward_dir).collect()
    assert (
        1
        <= len(run.scans("price_date:string"))
        == len(run.scans("quote_value:string"))
        <= 2
    )
    assert len(run.scans("volume:string")) == 1


@pytest.mark.parametrize("name", ["var_analysis", "var_by_book"])
def test_var_methods_share_one_holdings_checkpoint(spark, awkward_dir, name):
    with watch(spark) as run:
        QUERIES[name](spark, awkward_dir)
    assert sum("net_volume" in df.columns for df in run.checkpointed) == 1


def test_revaluation_shuffles_holdings_but_not_price_series(spark, awkward_dir):
    plan = (
        QUERIES["approx_historical_var"](spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|BroadcastHashJoin", plan.toString()
    )
    assert plan_nodes == ["BroadcastHashJoin", "Exchange hashpartitioning"]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_valuation_handles_portfolios_above_and_below_task_row_limit(spark, broadcasts):
    spark = spark if broadcasts else create_unoptimised_session(spark)
    metals = [f"metal {n}" for n in range(MAX_ROWS_IN_TASK + 1)]
    holdings = make_holdings(
        spark, [("small", metals[0], 3), *((None, m, 1) for m in metals)]
    )
    values = compute_calendar_values(
        holdings, make_price_history(spark, dict.fromkeys(metals, [1, 2])), BOOK_KEYS
    )
    expected = [("small", [3, 6]), (None, [len(metals), 2 * len(metals)])]
    assert rows_of(values.select(*BOOK_KEYS, "values")) == expected


def test_blocked_lookup_matches_plain_lookup(spark):
    rows = [("a", 1), ("a", 1), ("a", None), (None, 1), (None, 2), ("b", 3), ("b", 2)]
    df = make_df(spark, "g string, k long", rows)
    lookup_df = make_df(
        spark, "k int, v string", [(1, "x"), (2, None), (None, "y"), (4, "z")]
    )
    assert rows_of(blocked_lookup(df, lookup_df, ["k"], ["g"])) == rows_of(
        lookup(df, lookup_df, ["k"])
    )
    assert blocked_lookup(df.limit(0), lookup_df, ["k"], ["g"]).isEmpty()


def test_blocked_lookup_limits_partitions_per_group_and_distributes_hot_key(spark):
    session = create_unoptimised_session(spark)
    skewed_key_expr = "if(id % 3 = 0, 0, pmod(hash(id), 400)) AS k"
    df = session.range(40_000).selectExpr("id % 400 AS g", skewed_key_expr)
    lookup_df = session.range(400).selectExpr("int(id) AS k", "id AS v")
    joined_df = blocked_lookup(df, lookup_df, ["k"], ["g"])
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (joined_pdf["v"] == joined_pdf["k"]).all()
    assert joined_pdf.groupby("g")["task"].nunique().max() == 4
    assert joined_pdf.groupby("k")["task"].nunique().max() == 4
    assert joined_pdf["task"].value_counts(normalize=True).max() < 1 / 6


@pytest.mark.parametrize(
    "name",
    [
        "approx_historical_var",
        "var_analysis",
        "var_cube",
        "portfolio_volatility",
        "component_var",
    ],
)
def test_revaluation_with_block_join_matches_broadcast_join(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with watch(session) as run:
        block_join_result = QUERIES[name](session, awkward_dir).toArrow()
    run.assert_plans_scale()
    assert any("_block" in plan for plan in run.plans)
    assert_same_table(block_join_result, QUERIES[name](spark, awkward_dir).toArrow())


def test_parametric_var_shuffles_one_partial_sum_per_book_with_broadcast_disabled(
    spark,
):
    session = create_unoptimised_session(spark)
    rng = random.Random(1)
    prices = {f"metal {n}": [rng.uniform(9, 11) for _ in range(20)] for n in range(100)}
    holding_rows = [
        (f"book {n}", metal, 1)
        for n in range(400)
        for metal in rng.sample([*prices], 30)
    ]
    inputs = (
        make_holdings(session, holding_rows),
        make_price_history(session, prices),
        BOOK_KEYS,
    )
    volatilities = parametric.portfolio_volatility(
        parametric.with_holding_returns(*inputs), BOOK_KEYS
    )
    assert [row.status for row in volatilities.collect()] == ["ok"] * 400
    # The second exchange from the top shuffles the partial sums. Joining by instrument would
    # produce 14 per book.
    assert (
        get_operator_metrics(volatilities, "Exchange", "shuffleRecordsWritten")[1]
        == 400
    )


def test_salting_replicates_lookup_rows_only_for_hot_keys(spark):
    session = create_unoptimised_session(spark)
    df = session.range(0, 9000, 1, 2).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = session.range(9000).selectExpr("int(id) AS k", "id + 1 AS v")
    joined_df = salted_lookup(df, lookup_df, ["k"])
    assert [row.v - row.k for row in joined_df.collect()] == [1] * 9000
    assert get_output_row_counts(joined_df, "Generate") == [9000 + 31]
    assert largest_task_share(joined_df) < 1 / 8


def test_trade_impact_avoids_skew_on_single_book_and_instrument(spark):
    session = create_unoptimised_session(spark)
    holdings = make_holdings(session, [("A", "Tin", 1)])
    trades = holdings.withColumn(
        "update_id", F.explode(F.sequence(F.lit(1), F.lit(6000)))
    )
    impact = compute_trade_impact(
        trades, holdings, make_price_history(session, {"Tin": [100, 90, 94]}), BOOK_KEYS
    )
    assert largest_task_share(impact.where("var_impact > 0")) < 1 / 5


def test_quote_scoring_avoids_skew_on_single_instrument_and_date(spark):
    session = create_unoptimised_session(spark)
    rows = [
        (n, "9/30/2026", "12/16/2026", "100", "Tin", "ORVX", "USD/MT")
        for n in range(6000)
    ]
    quotes = prepare_quotes(make_df(session, "raw_prices", rows))
    reviews = make_df(session, "quote_reviews", [(1, 1, True)])
    scored_df = quote_quality.score_recent_quotes(quotes, reviews, Calendar.of(quotes))
    assert largest_task_share(scored_df) < 1 / 5


def test_indexed_lookup_avoids_full_table_scan(spark, tmp_path):
    session = create_unoptimised_session(spark)
    table = VersionedTable(session, str(tmp_path), ["id"], index_by=["id"])
    table.replace(session.range(0, 200_000, 1, 1).withColumn("v", F.lit(1)))
    table.upsert(session.range(77, 79).withColumn("v", F.lit(2)))
    matched_df = table.matching(make_df(session, "id int", [(77,), (150_000,)]), ["id"])
    assert rows_of(matched_df) == [(150_000, 1), (77, 2)]
    assert sum(get_output_row_counts(matched_df, "Scan parquet")) < 10_000


@pytest.mark.parametrize(
    ("name", "feed", "stored_column", "narrowed_by"),
    [
        ("stream_book_holdings", "position_updates", "cancelled:boolean", "_slot"),
        ("stream_book_holdings", "position_updates", "net_volume:double", "_slot"),
        ("stream_outlier_alerts", "price_updates", "moments:struct", "_slot"),
        (
            "stream_var_refresh",
            "price_updates",
            "price:double",
            r"(In|EqualTo)\(price_date",
        ),
    ],
)
def test_small_batch_pushes_filters_down_to_store_scans(
    spark, tmp_path, name, feed, stored_column, narrowed_by
):
    tables = awkward.tables()
    for table in ("raw_positions", "raw_prices"):
        awkward.write_table(tmp_path / f"{table}.parquet", table, tables[table])
    messages = [row for row in tables[feed] if row.get("metal") == "Nickel"]
    for batch_no, message in enumerate(messages[:2]):
        awkward.write_table(
            tmp_path / f"{feed}.parquet/{batch_no}.parquet", feed, [message]
        )
        with watch(spark) as run:
            getattr(feeds, name)(spark, str(tmp_path), str(tmp_path / "out"))
    scans = run.scans(stored_column)
    assert scans and all(re.search(narrowed_by, filters) for filters in scans)
