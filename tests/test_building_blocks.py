"""Tests for generic joins and aggregations, against brute-force results and under data skew."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ingotrisk.functions import series
from ingotrisk.operators.graphs import (
    connected_components,
    hub_salt_count,
    with_min_neighbour,
)
from ingotrisk.operators.relational import (
    TILE_COLUMNS,
    asof_join,
    lookup,
    build_matrix_cells,
    salted_lookup,
    assign_tiles,
)
from ingotrisk.operators.vectors import compute_gram_matrices, sum_series
from ingotrisk.session import materialize, new_scratch_dir, get_checkpoint_dir
from ingotrisk.sources.inputs import LandedQuotes, read_holdings
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows, assert_same_table
from tests.measuring import largest_task_share, create_unoptimised_session


@pytest.mark.parametrize("decay", [0.0, 0.94, 1.0])
def test_decayed_sums_match_recurrence_at_any_length(spark, decay):
    rows = [
        (np.random.default_rng(n).random(n).tolist(),)
        for n in (0, 1, 2, 3, 8, 9, 257, 3000)
    ]
    df = make_df(spark, "s array<double>", [*rows, (None,)])
    for values, sums in df.select(
        "s", series.decayed_sums(F.col("s"), decay)
    ).collect():
        expected = values and list(accumulate(values, lambda acc, x: x + decay * acc))
        assert sums == (expected and pytest.approx(expected, rel=1e-12))


def test_series_are_summed_across_block_boundaries(spark):
    values = np.random.default_rng(0).normal(size=(6, 70))
    rows = [
        (key, float(n), list(values[n])) for n, key in enumerate(["a"] * 4 + [None] * 2)
    ]
    rows += [("a", 1.0, None), ("b", 1.0, None), ("c", 2.0, [None, 1.0, math.nan])] * 2
    df = make_df(spark, "k string, w double, s array<double>", rows)
    summed = sum_series(df, ["k"], "s", F.col("w"), {"n": F.count("*")})
    actual = {key: (total, count) for key, total, count in summed.collect()}
    assert actual["a"] == (pytest.approx(np.arange(4) @ values[:4]), 6)
    assert actual[None] == (pytest.approx(np.arange(4, 6) @ values[4:]), 2)
    assert actual["b"] == ([], 2)
    assert str(actual["c"]) == "([None, 4.0, nan], 2)"

    gram_matrices = dict(
        compute_gram_matrices(
            df.filter("size(s) = 70"), ["k"], "s", F.col("w")
        ).collect()
    )
    assert gram_matrices[None] == pytest.approx(
        (values[4:].T * [4, 5] @ values[4:]).ravel()
    )


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(2)
    start = datetime(2026, 10, 1, tzinfo=UTC)

    def make_messages(count):
        times = [
            start + timedelta(seconds=20 * rng.randint(0, 60)) for _ in range(count)
        ]
        return [
            (rng.choice("aaab"), time, message_id)
            for message_id, time in enumerate(times)
        ]

    events = make_messages(80) + [("c", start, 80)]
    ticks = make_messages(40)
    schema = "k string, at timestamp, id int"
    joined = asof_join(
        make_df(spark, schema, events), make_df(spark, schema, ticks), ["k"], "at", 100
    )

    def find_latest_tick_id(key, time):
        cutoff = time - timedelta(seconds=100)
        candidates = [
            tick for tick in ticks if tick[0] == key and cutoff <= tick[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    expected = {
        event_id: find_latest_tick_id(key, time) for key, time, event_id in events
    }
    assert dict(joined.select("id", "tick.id").collect()) == expected


def test_tiles_split_large_group_and_cover_each_cell_once(spark):
    ids_by_group = {"large": range(40), "small": range(40, 43)}
    df = make_df(
        spark,
        "k string, id int",
        [(k, n) for k, ids in ids_by_group.items() for n in ids],
    )
    cells = build_matrix_cells(df, ["k"], "id", size=8).select("id_a", "id_b")
    expected = [pair for ids in ids_by_group.values() for pair in product(ids, ids)]
    assert rows_of(cells) == sorted(expected, key=repr)
    left, _ = assign_tiles(df, df, ["k"], "id", size=8)
    n_tiles = dict(left.groupBy("k").agg(F.count_distinct(*TILE_COLUMNS)).collect())
    assert n_tiles == {"large": 25, "small": 1}


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 120)),
        (200, 200),
    ] * 2
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 120), 150], 100
    )
    assert (
        dict(connected_components(make_df(spark, "a int, b int", edges)).collect())
        == expected
    )


def test_plan_size_estimate_does_not_grow_with_iterations(spark):
    chain = spark.range(20_000).selectExpr("id", "id + 1 AS next")
    components = connected_components(chain)
    assert rows_of(components.groupBy("lowest").count()) == [(0, 20_000)]
    assert (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6
    )


def test_hub_neighbours_are_spread_across_tasks_without_aqe(spark):
    star = (
        create_unoptimised_session(spark)
        .range(20_000)
        .selectExpr("30000L AS node", "id AS neighbour")
    )
    assert (
        largest_task_share(
            with_min_neighbour(star, hub_salt_count(star)).filter("lowest = 0")
        )
        < 1 / 5
    )
    assert rows_of(connected_components(star).groupBy("lowest").count()) == [
        (0, 20_000)
    ]


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101)
    df = session.range(0, 20_000, 1, 4).withColumn("k", skewed_key)
    joined = lookup(df, df.groupBy("k").count(), ["k"])
    assert len(joined.collect()) == 20_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_salting_spreads_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 8000, 1, 1).selectExpr(
        "id AS row_id", "if(id > 0, 'hot', NULL) AS k"
    )
    joined = salted_lookup(df, make_df(session, "k string, v int", [("hot", 1)]), ["k"])
    partition_counts = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("v")).collect()
    )
    _, n_rows, n_matched = zip(*partition_counts)
    assert (sum(n_rows), sum(n_matched)) == (8000, 7999) and max(n_rows) < 8000 / 3


def test_netting_prunes_unused_columns(spark, awkward_dir, capsys):
    read_holdings(spark, awkward_dir, ["source_book"]).explain("formatted")
    [read_schema] = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert (
        "source_book" in read_schema
        and "strategy" not in read_schema
        and "position_id" not in read_schema
    )


def test_lookback_filter_is_pushed_down_unless_too_many_date_strings(
    spark, awkward_dir, capsys
):
    pushdown, fallback = (
        LandedQuotes.read(spark, awkward_dir, limit) for limit in (20_000, 10)
    )
    assert fallback.spellings is None and fallback.calendar == pushdown.calendar
    window = pushdown.calendar.lookback(30)
    assert_same_rows(pushdown.on(window), fallback.on(window))
    pushdown.on(window).explain("formatted")
    assert "PushedFilters: [In(price_date" in capsys.readouterr().out


def test_intermediate_tables_use_shared_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(get_checkpoint_dir(spark))
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


@pytest.mark.parametrize("other", [[1.0, 2.000001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": [2.0, 1.0]}), pa.table({"x": other}))
