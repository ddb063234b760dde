"""Test how many time series are shuffled with broadcasts disabled, on synthetic books and prices."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from ingotrisk.models.parity import risk_parity
from ingotrisk.operators import analysis, attribution, parametric
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.operators.relational import BLOCK_COLUMN, MAX_ROWS_IN_TASK
from ingotrisk.operators.valuation import (
    compute_calendar_values,
    revalue,
    revalue_per_history,
)
from ingotrisk.plans.catalog import QUERIES
from tests.building import (
    FIRST_DAY,
    PRICES_SCHEMA,
    make_df,
    make_price_history,
    make_holdings,
    rows_of,
)
from tests.comparing import (
    assert_same_table,
    run_reference_query,
    get_reference_queries,
)
from tests.measuring import (
    get_shuffled_columns,
    create_unoptimised_session,
    get_output_row_counts,
    get_shuffle_row_counts,
    count_wide_shuffled_rows,
)
from tests.watching import watch

HOLDINGS_SCHEMA = (
    "source_book string, strategy string, metal string, maturity_month string, exchange string, "
    "net_volume double, gross_volume double, n_positions bigint"
)
MATURITY_MONTHS = [f"Dec-{year}" for year in range(2027, 2037)]


def make_holdings_and_prices(spark, n_books=600):
    """Generate holdings, their price history and the raw price series.

    Each book holds two of 200 metals across ten maturity months, with one strategy per month.
    """
    rng = random.Random(1)
    metals = [f"metal {n}" for n in range(200)]
    prices = {
        (m, month): rng.choices(range(50, 99), k=8)
        for m in metals
        for month in MATURITY_MONTHS
    }
    price_rows = [
        (*key, "ORVX", FIRST_DAY + timedelta(day), float(price))
        for key, series in prices.items()
        for day, price in enumerate(series)
    ]
    holding_rows = [
        (
            f"book {n}" if n else None,
            f"strategy {i}",
            metal,
            month,
            "ORVX",
            tonnes,
            tonnes,
            1,
        )
        for n in range(n_books)
        for metal in rng.sample(metals, 2)
        for i, month in enumerate(MATURITY_MONTHS)
        for tonnes in [float(rng.randint(1, 9))]
    ]
    return (
        make_df(spark, HOLDINGS_SCHEMA, holding_rows),
        PriceHistory.from_prices(make_df(spark, PRICES_SCHEMA, price_rows)),
        prices,
    )


@pytest.mark.parametrize(
    ("keys", "n_series"),
    [
        (BOOK_KEYS, 5500),
        ((*BOOK_KEYS, "strategy"), 9000),
        ((*BOOK_KEYS, "metal"), 4500),
    ],
)
def test_valuation_shuffles_fewer_series_than_holdings(spark, keys, n_series):
    holdings, history, prices = make_holdings_and_prices(
        create_unoptimised_session(spark)
    )
    expected = defaultdict(int)
    holding_rows = holdings.collect()
    for row in holding_rows:
        series = row.net_volume * np.array(prices[row.metal, row.maturity_month])
        expected[tuple(row[key] for key in keys)] += np.append(series, [1, 1])
    values = compute_calendar_values(holdings, history, keys)
    assert {key: list(sums) for key, sums in expected.items()} == {
        row[: len(keys)]: [*row["values"], row.n_positions, row.n_instruments]
        for row in values.collect()
    }
    # Subtract the narrow holding rows, which share one shuffle with the series.
    assert (
        count_wide_shuffled_rows(values) - len(holding_rows)
        < n_series
        < len(holding_rows)
    )


def test_parametric_var_shuffles_one_partial_sum_per_book_and_metal(spark):
    holdings, history, _ = make_holdings_and_prices(create_unoptimised_session(spark))
    returns = parametric.with_holding_returns(holdings, history, BOOK_KEYS)
    volatilities = parametric.portfolio_volatility(returns, BOOK_KEYS)
    assert [(row.status, row.n_instruments) for row in volatilities.collect()] == [
        ("ok", 20)
    ] * 600
    assert count_wide_shuffled_rows(volatilities) - holdings.count() < 6200


def test_multi_history_revaluation_matches_separate_revaluations(spark):
    holdings = make_holdings(
        spark, [("A", "Tin", 2), (None, "Zinc", 1), ("B", "Lead", 1)]
    )
    histories = {
        "old": make_price_history(spark, {"Tin": [1, None, 3], "Zinc": [4, 5, 6]}),
        "new": make_price_history(spark, {"Tin": [7, 8, 9, 11]}),
    }
    combined_df = revalue_per_history(holdings, histories, BOOK_KEYS)
    columns = [*BOOK_KEYS, "dates", "values", "pnl"]
    for name, history in histories.items():
        actual = combined_df.filter(combined_df["history"] == name)
        assert rows_of(actual[columns]) == rows_of(
            revalue(holdings, history, BOOK_KEYS)[columns]
        )


def test_distributed_risk_parity_limits_partitions_by_metal_count(spark):
    session = create_unoptimised_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    holdings = make_holdings(session, [("A", "Tin", 1), ("A", "Zinc", 1)])
    history = make_price_history(
        session, {"Tin": [5, 7, 4, 8, 6], "Zinc": [3, 4, 6, 5, 2]}
    )
    with watch(session) as run:
        shares = risk_parity(holdings, history, BOOK_KEYS, max_in_task=1).collect()
    assert [row.risk_share for row in shares] == pytest.approx([0.5, 0.5])
    checkpointed_df = next(df for df in run.checkpointed if "row" in df.columns)
    assert checkpointed_df.rdd.getNumPartitions() == 1


@pytest.mark.parametrize(
    "name",
    [
        "var_backtest_summary",
        "roll_expiring_holdings",
        "var_analysis",
        "diversification_benefit",
        "worst_loss_days",
        "incremental_var",
        "expected_shortfall",
    ],
)
def test_query_aggregates_within_blocks_and_matches_reference_sql(
    spark, awkward_dir, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with watch(session) as run:
        actual = QUERIES[name](session, awkward_dir).toArrow()
    assert_same_table(
        actual, run_reference_query(get_reference_queries()[name], awkward_dir)
    )
    assert re.search(r"Keys \[\d+\]: \[_block#.*_offset#", "".join(run.plans))


def test_volatility_shuffle_volume_stays_bounded_as_block_count_grows(spark):
    shuffle_counts = []
    for n_partitions in (2, 8):
        session = create_unoptimised_session(spark)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        holdings, history, _ = make_holdings_and_prices(session, n_books=1000)
        returns = parametric.with_holding_returns(holdings, history, BOOK_KEYS)
        volatilities = parametric.portfolio_volatility(returns, BOOK_KEYS)
        assert len(volatilities.collect()) == 1000
        shuffle_counts.append(count_wide_shuffled_rows(volatilities))
    # In the worst case, each book's two metals are now in different blocks.
    assert shuffle_counts[1] - shuffle_counts[0] <= 1000


def test_blockwise_ten_day_var_matches_covariance_matrix_var(spark):
    holdings, history, prices = make_holdings_and_prices(
        create_unoptimised_session(spark)
    )
    returns = parametric.with_holding_returns(holdings, history, BOOK_KEYS)
    volatilities = parametric.portfolio_volatility(returns, BOOK_KEYS)
    var_df = parametric.parametric_var(volatilities, BOOK_KEYS, horizon_days=10)
    holding_rows = holdings.filter("source_book IS NULL").collect()
    panel = np.array([prices[row.metal, row.maturity_month] for row in holding_rows])
    exposures = panel[:, -1] * [row.net_volume for row in holding_rows]
    stddev = np.sqrt(
        10 * exposures @ np.cov(np.diff(panel) / panel[:, :-1]) @ exposures
    )
    var_by_book = {row.source_book: row.var for row in var_df.collect()}
    assert var_by_book[None] == pytest.approx(
        parametric.normal_quantile(0.99) * stddev, abs=0.02
    )
    assert count_wide_shuffled_rows(var_df) - holdings.count() < 6200


def test_trades_are_shuffled_without_book_value_series(spark):
    holdings, history, _ = make_holdings_and_prices(create_unoptimised_session(spark))
    impact = attribution.compute_trade_impact(holdings, holdings, history, BOOK_KEYS)
    assert [row.n_obs for row in impact.collect()] == [7] * 12_000
    # Subtract the narrow holding and trade rows, which each share one shuffle with the series.
    assert count_wide_shuffled_rows(impact) - 2 * 12_000 < 12_000
    assert not any(
        {"net_volume", "values"} <= columns for columns in get_shuffled_columns(impact)
    )


def test_each_aggregation_level_is_valued_only_over_its_requested_lookback(spark):
    session = create_unoptimised_session(spark)
    holdings = make_holdings(session, [(f"book {n}", "Tin", 1) for n in range(50)])
    history = make_price_history(
        session, {"Tin": [1000 - day * day / 100 for day in range(200)]}
    )
    request_rows = [
        (1, True, ["Total"], 0.5, 365, 1),
        (2, True, [*BOOK_KEYS], 0.5, 3, 1),
    ]
    request_rows.append((3, True, [*BOOK_KEYS], 0.5, 1, 1))
    requests = analysis.validate_requests(
        make_df(session, "var_requests", request_rows)
    )
    results = analysis.run_requests(
        holdings.selectExpr("*", "true AS usable"), history, requests
    )
    actual = Counter(
        (row.request_id, row.n_obs, round(row.var, 6)) for row in results.collect()
    )
    assert actual == {(1, 199, 99.5): 1, (2, 3, 3.95): 50, (3, 1, 3.97): 50}
    # Series are summed in chunks of 32 dates; the full calendar would need seven chunks per book.
    assert max(get_output_row_counts(results, "Generate")) < 2 * 50


def test_volatility_partial_sums_are_shuffled_without_chunking(spark):
    holdings, history, _ = make_holdings_and_prices(create_unoptimised_session(spark))
    returns = parametric.with_holding_returns(holdings, history, BOOK_KEYS)
    blockwise_df = parametric.portfolio_volatility(returns, BOOK_KEYS).drop("moves")
    baseline_df = parametric.portfolio_volatility(
        returns.drop(BLOCK_COLUMN), BOOK_KEYS
    ).drop("moves")
    assert_same_table(blockwise_df.toArrow(), baseline_df.toArrow())
    assert not any(
        "_offset" in columns for columns in get_shuffled_columns(blockwise_df)
    )


def test_each_series_is_shuffled_once_to_its_metal_block(spark):
    holdings, history, prices = make_holdings_and_prices(
        create_unoptimised_session(spark)
    )
    returns = parametric.with_holding_returns(holdings, history, BOOK_KEYS)
    assert [len(row.returns) for row in returns.collect()] == [8] * 12_000
    assert count_wide_shuffled_rows(returns) - 12_000 == len(prices)


def test_business_line_is_netted_before_price_join(spark):
    session = create_unoptimised_session(spark)
    holdings = make_holdings(
        session, [(f"book {n}", "Tin", 2 if n % 2 else -1) for n in range(100)]
    )
    history = make_price_history(session, {"Tin": [10, 8, 10, 8, 10]})
    business_line_holdings = holdings.selectExpr("*", "string(NULL) AS business_line")
    benefit = attribution.diversification_benefit(business_line_holdings, history)
    assert rows_of(benefit) == [(None, 100, 0, 100.0, 300.0, 200.0)]
    assert max(get_shuffle_row_counts(benefit)) < 110


def test_oversized_book_shares_blocks_and_series_with_other_books(spark):
    session = create_unoptimised_session(spark)
    rng = random.Random(1)
    prices = {
        f"metal {n}": rng.choices(range(50, 99), k=3)
        for n in range(MAX_ROWS_IN_TASK + 1)
    }
    holdings, history, _ = make_holdings_and_prices(session)
    # One metal in the oversized book is a hot key, held by too many books for a single block.
    holding_rows = [("all", metal, 2) for metal in prices] + [
        (f"B{n}", "metal 0", 1) for n in range(2000)
    ]
    holdings = holdings.drop("strategy").union(make_holdings(session, holding_rows))
    history = PriceHistory.from_prices(
        history.prices.union(make_price_history(session, prices).prices)
    )
    values = compute_calendar_values(holdings, history, BOOK_KEYS)
    rows_by_book = {row.source_book: row for row in values.collect()}
    assert len(rows_by_book) == 2601 and rows_by_book["all"].n_instruments == len(
        prices
    )
    assert rows_by_book["all"]["values"][:3] == list(
        2 * np.sum([*prices.values()], axis=0)
    )
    assert all(
        rows_by_book[f"B{n}"]["values"][:3] == prices["metal 0"] for n in range(2000)
    )
    assert sum("_row" in columns for columns in get_shuffled_columns(values)) == 1
