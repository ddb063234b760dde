"""Tests for unwinding, risk parity and hedging against brute force, on both execution paths."""

import numpy as np
import pandas as pd
import pytest

from ingotrisk.models.hedging import HedgeRules, compute_minimum_risk_hedge
from ingotrisk.models.parity import risk_parity
from ingotrisk.models.unwind import greedy_unwind
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.plans import models, positions_sql
from ingotrisk.plans.common_sql import INPUT_CTES, LABEL
from ingotrisk.sources.inputs import read_holdings, read_lookback_history
from tests.building import make_df, make_price_history, make_holdings
from tests.comparing import assert_same_rows, query_to_pandas


def var(pnl):
    return -np.quantile(pnl, 0.01)


def load_price_matrix(data_dir):
    prices = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT {LABEL} AS label, * FROM recent_prices", data_dir
    )
    return prices.pivot(index="price_date", columns="label", values="price")


def compute_holding_pnl(data_dir, key="source_book"):
    """Return a P&L matrix (fully priced dates by holdings) for each portfolio that has any P&L."""
    prices = load_price_matrix(data_dir)
    pnl_by_portfolio = {}
    holdings_sql = (
        f"SELECT coalesce({key}, '') AS name, {LABEL} AS label, net_volume FROM usable"
    )
    for portfolio, rows in query_to_pandas(
        f"WITH {INPUT_CTES} {holdings_sql}", data_dir
    ).groupby("name"):
        net_volumes = rows.groupby("label")["net_volume"].sum()
        market_values = prices.reindex(columns=net_volumes.index).dropna() * net_volumes
        if len(market_values) > 1:
            pnl_by_portfolio[portfolio] = market_values.diff()
    return pnl_by_portfolio


def group_by_portfolio(result_df, key="source_book"):
    return dict(list(result_df.toPandas().fillna({key: ""}).groupby(key)))


def test_greedy_unwind_matches_brute_force(spark, data_dir):
    expected = []
    for book, pnl in compute_holding_pnl(data_dir).items():
        pnl = pnl.iloc[1:]
        for step_no in range(1, min(5, pnl.shape[1]) + 1):
            total_pnl = pnl.sum(axis=1)
            residual_var = -pnl.rsub(total_pnl, axis=0).quantile(0.01)
            if residual_var.min() >= var(total_pnl) - 0.01:
                break
            closed_holding = min(
                residual_var.index[residual_var <= residual_var.min() + 0.01]
            )
            expected.append(
                (
                    book,
                    step_no,
                    closed_holding,
                    var(total_pnl),
                    residual_var[closed_holding],
                )
            )
            pnl = pnl.drop(columns=closed_holding)
    actual = sorted(models.greedy_unwind(spark, data_dir).fillna("").collect())
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    var_amounts = ([row[3:] for row in sorted(rows)] for rows in (actual, expected))
    np.testing.assert_allclose(*var_amounts, atol=1e-4)


def test_risk_parity_equalises_risk_contributions(spark, data_dir):
    weights_by_book = group_by_portfolio(models.risk_parity_weights(spark, data_dir))
    for book, pnl in compute_holding_pnl(data_dir).items():
        metal_pnl = (
            pnl.iloc[1:].T.groupby(lambda label: label.rsplit("_", 2)[0]).sum().T
        )
        metal_pnl = metal_pnl.loc[:, metal_pnl.std() >= 0.01]
        if metal_pnl.empty:
            continue
        rows = weights_by_book.pop(book).set_index("metal").sort_index()
        assert list(rows.index) == list(metal_pnl.columns)
        covariance = 0.9 * metal_pnl.cov() + 0.1 * np.diag(metal_pnl.var())
        contributions = rows["scale_factor"] * (covariance @ rows["scale_factor"])
        assert (rows["scale_factor"] > 0).all() and rows[
            "scale_factor"
        ].mean() == pytest.approx(1)
        risk_shares = [contributions / contributions.sum(), rows["risk_share"]]
        np.testing.assert_allclose(risk_shares, 1 / len(rows), rtol=1e-8)
    assert not weights_by_book


@pytest.mark.parametrize("optimise", [greedy_unwind, risk_parity])
def test_distributed_path_matches_single_task_path(spark, data_dir, optimise):
    inputs = (
        read_holdings(spark, data_dir, BOOK_KEYS),
        read_lookback_history(spark, data_dir),
        BOOK_KEYS,
    )
    assert_same_rows(optimise(*inputs, max_in_task=1), optimise(*inputs))


def check_hedges(hedges_df, data_dir) -> pd.DataFrame:
    """Replay each business line's trades and check that no further trade materially reduces VaR.

    Return the trade count and the residual share of VaR for each line.
    """
    prices = load_price_matrix(data_dir)
    pnl_by_line = compute_holding_pnl(data_dir, "business_line")
    summary_rows = []
    liquidity = query_to_pandas(positions_sql.LIQUIDATION_HORIZON, data_dir).set_index(
        "instrument"
    )
    limit_fractions = np.outer([1, -1], 0.5 ** np.arange(11)).ravel()
    for line, trades in group_by_portfolio(hedges_df, "business_line").items():
        if line not in pnl_by_line:
            assert list(trades["status"]) == ["no_data"]
            continue
        dates = pnl_by_line[line].index
        unhedged_pnl = pnl_by_line.pop(line).iloc[1:].sum(axis=1).to_numpy()
        is_priced = prices.loc[[*dates, prices.index.max()]].notna().all()
        limits = 0.2 * liquidity["daily_volume"].reindex(prices.columns[is_priced])
        limits = limits[limits > 0]
        price_changes = prices.loc[dates, limits.index].diff().iloc[1:]
        pnl, net_tonnes = unhedged_pnl, 0 * limits
        for trade in trades.dropna().sort_values("trade_no").itertuples():
            assert trade.var_before == pytest.approx(var(pnl))
            pnl = pnl + trade.hedge_tonnes * price_changes[trade.instrument].to_numpy()
            net_tonnes[trade.instrument] += trade.hedge_tonnes
            assert trade.var_after == pytest.approx(max(var(pnl), 0))
            assert (
                trade.var_after < trade.var_before
                and (net_tonnes.abs() <= limits + 1e-9).all()
            )

        residual_var = max(var(pnl), 0)
        candidate_tonnes = np.outer(limits, limit_fractions)
        for base_pnl, base_tonnes in (
            (pnl, net_tonnes),
            (unhedged_pnl, 0 * net_tonnes),
        ):
            candidate_pnl = (
                base_pnl
                + candidate_tonnes[..., None] * price_changes.T.to_numpy()[:, None]
            )
            candidate_var = -np.quantile(candidate_pnl, 0.01, axis=-1)
            is_within_limit = (
                np.abs((base_tonnes / limits).to_numpy()[:, None] + limit_fractions)
                <= 1 + 1e-9
            )
            best_var = np.maximum(candidate_var[is_within_limit], 0).min(initial=np.inf)
            assert best_var >= residual_var - 0.01 - 0.001 * max(var(unhedged_pnl), 0)
        assert set(trades["status"]) == {
            "hedged" if residual_var < 0.01 else "no_further_gain"
        }
        summary_rows.append(
            (trades["trade_no"].max(), residual_var / max(var(unhedged_pnl), 0.01))
        )
    assert not pnl_by_line
    return pd.DataFrame(summary_rows, columns=["n_trades", "share_left"])


def test_hedges_reduce_var_as_reported_until_convergence(spark, sample_dir):
    summary = check_hedges(models.minimum_risk_hedge(spark, sample_dir), sample_dir)
    assert len(summary) > 10 and summary["share_left"].median() < 0.7
    assert summary["n_trades"].max() > 15


def test_small_contract_batches_do_not_restrict_hedge_search(spark, data_dir):
    hedges_df = models.minimum_risk_hedge(
        spark, data_dir, HedgeRules(contracts_at_once=12)
    )
    assert check_hedges(hedges_df, data_dir)["n_trades"].max() > 0


def test_finds_cross_hedge_in_unheld_metal_and_reports_every_book(spark):
    # Lead's price changes are 1/500 of tin's. Cobalt's price gaps leave no liquid contract on its dates.
    random_walk = np.random.default_rng(0).normal(size=60).cumsum()
    prices = {
        "Tin": [None, *(900 + 5 * random_walk)],
        "Lead": [None, *(50 + random_walk / 100)],
    }
    history = make_price_history(spark, prices | {"Cobalt": [9, 8, 7]})
    holding_rows = [
        ("A", "Tin", 10),
        ("B", "Cobalt", 1),
        ("C", "Unpriced", 1),
        ("D", "Cobalt", -1),
    ]
    volumes = [(metal, "Dec-2026", "ORVX", 50_000.0) for metal in ("Lead", "Cobalt")]
    schema = "metal string, maturity_month string, exchange string, daily_volume double"
    liquidity_df = make_df(spark, schema, volumes)
    hedges_df = compute_minimum_risk_hedge(
        make_holdings(spark, holding_rows), history, liquidity_df, BOOK_KEYS
    )
    assert sorted(hedges_df.drop("var_before").collect()) == [
        ("A", 1, "Lead_Dec-2026_ORVX", -5000, pytest.approx(0, abs=1e-6), "hedged"),
        ("B", 0, None, None, 1, "no_further_gain"),
        ("C", 0, None, None, None, "no_data"),
        ("D", 0, None, None, 0, "hedged"),
    ]
