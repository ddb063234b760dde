"""Tests for the fitted models against brute-force references, synthetic data and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingotrisk.models import (
    factors,
    imputation,
    peer_groups,
    quote_quality,
    similarity,
    simulation,
)
from ingotrisk.operators.holdings import BOOK_KEYS
from ingotrisk.operators.prices import PRICE_KEY, PriceHistory
from ingotrisk.plans import models, parametric_sql, quality_sql, reports_sql
from ingotrisk.plans.common import METAL, load_metal_prices
from ingotrisk.plans.common_sql import BY_BOOK_CTES, INPUT_CTES, INSTRUMENT, LABEL
from ingotrisk.sources.inputs import (
    read_calendar,
    read_history,
    read_holdings,
    read_quotes,
    read_table,
)
from tests.awkward import END
from tests.building import make_df, make_price_history, make_holdings, rows_of
from tests.comparing import assert_same_rows, query_to_pandas
from tests.watching import watch

VECTORS_SCHEMA = "metal string, instrument string, vector array<double>"


def load_active_returns(data_dir):
    """Load clipped lookback returns with one row per active instrument and one column per date."""
    prices = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT {LABEL} AS label, * FROM recent_prices", data_dir
    )
    prices = prices[prices["price"] > 0].sort_values("price_date")
    prices["move"] = prices.groupby("label")["price"].pct_change().clip(-0.1, 0.1)
    returns = prices.pivot(
        index=["metal", "label"], columns="price_date", values="move"
    )
    return returns[(returns.count(axis=1) >= 100) & (returns.abs().max(axis=1) > 1e-9)]


def normalise_rows(matrix):
    matrix = matrix.fillna(0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def check_proxies(result_df, vectors, required_share):
    metals, labels = (vectors.index.get_level_values(level) for level in (0, 1))
    similarities = pd.DataFrame(
        vectors.to_numpy() @ vectors.to_numpy().T, labels, labels
    )
    similarities = similarities.mask(metals.to_numpy()[:, None] == metals.to_numpy())
    actual = result_df.toPandas().sort_values("proxy_rank")
    assert len(actual) == similarities.count().clip(upper=3).sum()
    similarity_gaps = []
    for instrument, rows in actual.groupby("instrument"):
        assert rows["proxy"].is_unique and rows["similarity"].is_monotonic_decreasing
        np.testing.assert_allclose(
            rows["similarity"], similarities.loc[instrument, rows["proxy"]]
        )
        top_similarities = similarities.loc[instrument].dropna().nlargest(3).to_numpy()
        similarity_gaps += list(top_similarities - rows["similarity"])
    assert np.mean(np.array(similarity_gaps) <= 0.03) >= required_share


def check_clusters(result_df, vectors):
    adjacency = (vectors @ vectors.T).to_numpy() >= 0.6
    np.fill_diagonal(adjacency, True)
    reachability = adjacency
    for _ in range(len(adjacency).bit_length()):
        reachability = reachability @ reachability
    expected = [
        (
            metal,
            min(vectors.index[cluster]),
            int(cluster.sum()),
            int(neighbours.sum() - 1),
        )
        for metal, cluster, neighbours in zip(vectors.index, reachability, adjacency)
    ]
    assert rows_of(result_df) == sorted(expected, key=repr)


def test_proxies_are_the_most_similar_instruments(spark, data_dir):
    vectors = normalise_rows(load_active_returns(data_dir))
    check_proxies(
        models.proxy_instrument_search(spark, data_dir), vectors, required_share=1
    )


def test_proxy_search_probes_few_cells_and_stays_accurate(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 30))[rng.integers(40, size=1500)]
    metals = [f"metal {i // 5}" if i % 3 else "one huge metal" for i in range(1500)]
    index = pd.MultiIndex.from_arrays([metals, [f"contract {i}" for i in range(1500)]])
    vectors = normalise_rows(
        pd.DataFrame(centroids + 0.6 * rng.normal(size=centroids.shape), index)
    )
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(*key, list(row)) for key, row in vectors.iterrows()]
    )
    with watch(spark) as run:
        check_proxies(
            similarity.find_proxies(vectors_df, cell_size=25),
            vectors,
            required_share=0.95,
        )
    [(n_probed, n_cells)] = [
        record.args for record in run.logged("cells per instrument")
    ]
    assert n_probed <= n_cells / 4


def test_clusters_match_connected_components_of_full_similarity_matrix(spark, data_dir):
    vectors = normalise_rows(load_active_returns(data_dir).groupby("metal").mean())
    check_clusters(models.correlation_clusters(spark, data_dir), vectors)


def test_clusters_merge_transitively_across_cells(spark):
    rng, basis = np.random.default_rng(1), np.eye(60)
    chain = [basis[i : i + 3].sum(axis=0) for i in range(30)]
    rows = [*chain, *[basis[59]] * 25, *rng.normal(size=(25, 60))]
    vectors = normalise_rows(pd.DataFrame(rows, [f"m{i}" for i in rng.permutation(80)]))
    metal_vectors = [(metal, list(row)) for metal, row in vectors.iterrows()] + [
        ("still", None)
    ]
    metal_vectors = make_df(spark, "metal string, vector array<double>", metal_vectors)
    vectors.loc["still"] = 0.0
    check_clusters(
        similarity.find_correlation_clusters(metal_vectors, cell_size=4), vectors
    )


def check_curve_factors(result_df, data_dir):
    factors_by_metal = dict(
        list(result_df.toPandas().sort_values("factor_no").groupby("metal"))
    )
    for metal, entries in query_to_pandas(
        parametric_sql.RETURN_COVARIANCE, data_dir
    ).groupby("metal"):
        covariance = entries.pivot(
            index="instrument_a", columns="instrument_b", values="covariance"
        )
        if not np.trace(covariance) >= 1e-15 or covariance.isna().any(axis=None):
            continue
        rows = factors_by_metal.pop(metal)
        scaled_covariance = covariance.to_numpy() / np.trace(covariance)
        loadings = np.stack(rows["loadings"])
        explained = rows["explained"].to_numpy()
        assert list(rows["instruments"].iloc[0]) == list(covariance.index)
        np.testing.assert_allclose(
            explained, np.linalg.eigvalsh(scaled_covariance)[::-1][:3], atol=1e-10
        )
        np.testing.assert_allclose(
            rows["factor_variance"], explained * np.trace(covariance)
        )
        np.testing.assert_allclose(
            loadings @ scaled_covariance, loadings * explained[:, None], atol=1e-9
        )
        np.testing.assert_allclose(loadings @ loadings.T, np.eye(len(rows)), atol=1e-9)
    assert not factors_by_metal


def test_curve_factors_are_eigenvectors_of_the_covariance_matrix(spark, data_dir):
    check_curve_factors(models.curve_factors(spark, data_dir), data_dir)


def test_curve_factors_for_metal_exceeding_single_task_limit(spark, data_dir):
    result_df = factors.curve_factors(
        load_metal_prices(spark, data_dir), METAL, max_in_task=1
    )
    check_curve_factors(result_df, data_dir)


def test_factor_var_decomposes_parametric_var_by_principal_components(spark, data_dir):
    actual = (
        models.market_factor_var(spark, data_dir).toPandas().set_index("source_book")
    )
    expected = query_to_pandas(reports_sql.VAR_BY_BOOK, data_dir).set_index(
        "source_book"
    )
    pd.testing.assert_series_equal(
        *(pdf["parametric_var"].sort_index() for pdf in (actual, expected))
    )

    vectors = normalise_rows(load_active_returns(data_dir))
    components = pd.DataFrame(np.linalg.svd(vectors)[2][:5].T, vectors.columns)
    returns = query_to_pandas(
        f"WITH {BY_BOOK_CTES} SELECT p.*, price_date, move FROM weighted_returns",
        data_dir,
    )
    decomposed = actual[
        actual["common_share"].notna()
        & (actual["parametric_var"] > 0)
        & actual.index.notna()
    ]
    assert len(decomposed) >= 5
    for book, row in decomposed.iterrows():
        book_returns = returns[
            (returns["source_book"] == book)
            & returns["price_date"].isin(components.index)
        ]
        design_matrix = components.loc[book_returns["price_date"]].assign(constant=1)
        residual_sum_squares = np.linalg.lstsq(design_matrix, book_returns["move"])[1][
            0
        ]
        unexplained_share = residual_sum_squares / (
            book_returns["move"].var() * (len(book_returns) - 1)
        )
        assert row["specific_var"] == pytest.approx(
            row["parametric_var"] * unexplained_share**0.5
        )
        assert np.hypot(row.common_var, row.specific_var) == pytest.approx(
            row.parametric_var
        )


def test_factor_var_recovers_known_common_share_including_stale_book(spark):
    # Each metal's return is one shared market factor plus noise with a third of the factor's variance.
    rng = np.random.default_rng(2)
    market_factor = 0.01 * rng.normal(size=800)
    returns = market_factor + 0.01 / np.sqrt(3) * rng.normal(size=(60, 800))
    prices = {
        f"m{i}": list(100 * np.cumprod(1 + metal_returns))
        for i, metal_returns in enumerate(returns)
    }
    prices |= {"m1": prices["m1"][:620], "m2": prices["m2"][:400]}
    spread_legs = [
        ("Spread", "m3", 1 / prices["m3"][-1]),
        ("Spread", "m4", -1 / prices["m4"][-1]),
    ]
    holdings_df = make_holdings(
        spark, [("Live", "m0", 1), ("Stale", "m1", 1), ("Gone", "m2", 1), *spread_legs]
    )
    result_df = factors.factor_var(
        holdings_df, make_price_history(spark, prices), BOOK_KEYS, n_factors=1
    )
    expected = {"Live": 0.75, "Stale": 0.75, "Gone": None, "Spread": 0}
    assert dict(
        result_df.select(*BOOK_KEYS, "common_share").collect()
    ) == pytest.approx(expected, abs=0.07)


def test_monte_carlo_var_matches_multivariate_normal_reference(spark, data_dir):
    calendar = query_to_pandas(f"WITH {INPUT_CTES} FROM calendar", data_dir)[
        "price_date"
    ]
    vectors = (
        load_active_returns(data_dir)
        .droplevel("metal")
        .reindex(columns=calendar)
        .fillna(0)
    )
    rng = np.random.default_rng(5)
    covariance = 10 * np.cov(vectors)
    simulated_returns = np.expm1(
        rng.multivariate_normal(np.zeros(len(vectors)), covariance, 200_000)
    )
    exposures_sql = f"SELECT coalesce(p.source_book, '') AS book, {LABEL} AS label, exposure FROM weights"
    actual = (
        models.monte_carlo_var(spark, data_dir)
        .where("level = 'source_book'")
        .fillna("")
    )
    actual = {row.member: row for row in actual.collect()}
    for book, exposures in query_to_pandas(
        f"WITH {BY_BOOK_CTES} {exposures_sql}", data_dir
    ).groupby("book"):
        row, is_modelled = actual.pop(book), exposures["label"].isin(vectors.index)
        assert (row.n_modelled, row.n_left_out) == (
            is_modelled.sum(),
            (~is_modelled).sum(),
        )
        assert (row["var"] is None) == (row.n_modelled == 0)
        pnl = simulated_returns @ exposures.set_index("label")["exposure"].reindex(
            vectors.index, fill_value=0
        )
        low, high = np.quantile(pnl, [0.007, 0.013])
        assert low - 0.01 <= -(row["var"] or 0) <= high + 0.01
    assert not actual


def test_monte_carlo_var_is_independent_of_block_size(spark, awkward_dir):
    inputs = (
        read_holdings(spark, awkward_dir, BOOK_KEYS),
        read_history(spark, awkward_dir),
        BOOK_KEYS,
    )
    config = simulation.SimulationConfig(
        confidence=0.95, horizon_days=1, n_scenarios=1500, seed=3
    )
    blockwise_df = simulation.compute_monte_carlo_var(*inputs, config, block_holdings=2)
    assert_same_rows(blockwise_df, simulation.compute_monte_carlo_var(*inputs, config))


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    def evaluate_garch(returns, alpha, beta):
        log_likelihood, variance = 0, np.mean(returns**2)
        omega = variance * (1 - alpha - beta)
        for daily_return in returns:
            log_likelihood = log_likelihood - 0.5 * (
                np.log(2 * np.pi * variance) + daily_return**2 / variance
            )
            variance = omega + alpha * daily_return**2 + beta * variance
        return log_likelihood, np.sqrt(variance)

    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits_by_instrument = {
        row[:3]: row for row in models.garch_volatility(spark, data_dir).collect()
    }
    history = query_to_pandas(
        f"WITH {INPUT_CTES} FROM returns ORDER BY price_date", data_dir
    )
    for instrument, rows in history.groupby(INSTRUMENT.split(", ")):
        returns = rows["daily_return"].clip(-0.1, 0.1).to_numpy()
        if len(returns) >= 100 and np.abs(returns).max() > 1e-9:
            fit = fits_by_instrument.pop(instrument)
            assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
            assert fit.n_obs == len(returns)
            assert fit.long_variance == pytest.approx(np.mean(returns**2))
            assert fit[-2:] == pytest.approx(
                evaluate_garch(returns, fit.alpha, fit.beta)
            )
            assert fit.log_likelihood >= evaluate_garch(returns, *grid)[0].max() - 1e-6
    assert not fits_by_instrument


def area_under_roc(scores, is_bad):
    n_bad = is_bad.sum()
    return (
        (scores.rank()[is_bad].sum() - n_bad * (n_bad + 1) / 2)
        / n_bad
        / (~is_bad).sum()
    )


def test_quote_scores_outperform_z_score_without_label_leakage(spark, sample_dir):
    with watch(spark) as run:
        scored = models.bad_quote_classifier(spark, sample_dir).toPandas()
    scored = scored.set_index("quote_id").sort_index()
    z_scores = query_to_pandas(quality_sql.ZSCORE_OUTLIERS, sample_dir).set_index(
        "quote_id"
    )["z_score"]
    labelled = scored.assign(baseline=z_scores.abs().fillna(0)).dropna(subset="verdict")
    is_bad = labelled["verdict"].astype(bool)
    baseline_auc = area_under_roc(labelled["baseline"], is_bad)
    assert area_under_roc(labelled["score"], is_bad) > max(0.95, baseline_auc)
    [auc_record] = run.logged("Area under the ROC curve")
    assert auc_record.args[0] == pytest.approx(
        area_under_roc(labelled["score"], is_bad), abs=1e-3
    )

    is_recent = F.col("quote_id").isin(labelled.index.tolist())
    reviews_df = read_table(spark, sample_dir, "quote_reviews")
    flipped_reviews_df = reviews_df.withColumn("is_bad", F.col("is_bad") != is_recent)
    inputs = (
        read_quotes(spark, sample_dir),
        flipped_reviews_df,
        read_calendar(spark, sample_dir),
    )
    rescored = (
        quote_quality.score_recent_quotes(*inputs)
        .toPandas()
        .set_index("quote_id")
        .sort_index()
    )
    assert rescored["score"].equals(scored["score"])


def test_all_recent_quotes_are_scored_with_few_labels(spark, awkward_dir):
    scored = (
        models.bad_quote_classifier(spark, awkward_dir).toPandas().set_index("quote_id")
    )
    recent_quotes_sql = "FROM quotes WHERE valid AND (FROM today) - price_date < 180"
    quotes = query_to_pandas(
        f"WITH {INPUT_CTES} {recent_quotes_sql}", awkward_dir
    ).set_index("quote_id")
    assert (
        sorted(scored.index) == sorted(quotes.index)
        and scored["score"].between(0, 1).all()
    )
    assert (
        scored["score"][quotes["quote_value"] <= 0].min()
        > 0.9
        > 0.1
        > scored["score"].median()
    )


def check_peer_groups(result_df):
    books = result_df.toPandas()
    points = books[list(peer_groups.STYLE_FEATURES)]

    def compute_centroid_distances(cluster_ids):
        return np.linalg.norm(
            points - points.groupby(cluster_ids).transform("mean"), axis=1
        )

    centroids = points.groupby(books["cluster_id"]).mean()
    assert list(centroids.index) == list(range(min(4, len(points.drop_duplicates()))))
    np.testing.assert_allclose(
        books["distance"], compute_centroid_distances(books["cluster_id"]), atol=1e-12
    )
    min_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(books["distance"] <= min_distances + 1e-12) >= 0.99
    for feature in points:
        quartiles = (points[feature].rank(method="first") - 1) * 4 // len(points)
        assert (
            np.sum(books["distance"] ** 2)
            <= np.sum(compute_centroid_distances(quartiles) ** 2) + 1e-12
        )
    return books


def test_peer_groups_are_compact_and_converged(spark, data_dir):
    actual = check_peer_groups(models.book_risk_clusters(spark, data_dir)).set_index(
        "source_book"
    )
    features_sql = f"""WITH {BY_BOOK_CTES}
        SELECT p.source_book, sum(net_volume) / sum(gross_volume) AS net_share,
            sum(abs(net_volume)) / sum(gross_volume) AS open_share,
            max(gross_volume) / sum(gross_volume) AS top_share
        FROM holdings GROUP BY ALL HAVING sum(gross_volume) > 0"""
    expected = (
        query_to_pandas(features_sql, data_dir).set_index("source_book").sort_index()
    )
    pd.testing.assert_frame_equal(actual[expected.columns].sort_index(), expected)


@pytest.mark.parametrize(
    "shares", [[0.5] * 9, [0.1, 0.1, 0.9], [0.0, 1e-6, 2e-6, 1.0, 1.0]]
)
def test_peer_groups_handle_few_or_near_identical_books(spark, shares):
    schema = "source_book string, net_share double, open_share double, top_share double"
    features_df = make_df(
        spark, schema, [(str(i), share, 1.0, 1.0) for i, share in enumerate(shares)]
    )
    check_peer_groups(peer_groups.assign_peer_groups(features_df))


def test_imputation_outperforms_forward_fill(spark, data_dir):
    expected_sql = f"""WITH {INPUT_CTES}, positive AS (FROM prices WHERE price > 0)
        SELECT {INSTRUMENT}, day AS price_date, arg_max(price, price_date) FILTER (price_date < day)
            AS last_price, max(price) FILTER (price_date = day) AS actual_price
        FROM positive SEMI JOIN usable USING ({INSTRUMENT}), calendar days(day)
        WHERE (FROM today) - day < 90 GROUP BY {INSTRUMENT}, day HAVING last_price IS NOT NULL"""
    with watch(spark) as run:
        imputed = models.missing_price_imputation(spark, data_dir).toPandas()
    expected = query_to_pandas(expected_sql, data_dir)
    imputed, expected = (
        pdf.set_index(list(PRICE_KEY)).sort_index() for pdf in (imputed, expected)
    )
    pd.testing.assert_frame_equal(imputed[expected.columns], expected)
    assert (imputed["estimate"] > 0).all()
    has_peers = (
        imputed.groupby(["metal", "price_date"])["actual_price"].transform("count") > 1
    )
    errors_with_peers = (
        (imputed[has_peers].div(imputed["actual_price"][has_peers], axis=0) - 1)
        .abs()
        .median()
    )
    assert errors_with_peers["estimate"] <= 0.7 * errors_with_peers["last_price"]
    overall_errors = (
        (imputed[["estimate", "last_price"]].div(imputed["actual_price"], axis=0) - 1)
        .abs()
        .median()
    )
    assert run.logged("Median relative error")[0].args == pytest.approx(
        tuple(overall_errors), rel=0.03
    )


def test_imputation_fit_uses_prices_older_than_one_year(spark, awkward_dir):
    holdings_df = read_holdings(spark, awkward_dir)
    history = read_history(spark, awkward_dir)
    is_target = F.expr("metal = 'Nickel' AND exchange = 'KLMQ'")
    price_col = F.col("price")
    is_old_price = is_target & (F.col("price_date") == F.lit(END - timedelta(497)))
    perturbed_df = history.prices.withColumn(
        "price", F.when(is_old_price, price_col * 1.1).otherwise(price_col)
    )
    baseline_estimate, perturbed_estimate = (
        imputation.impute_prices(holdings_df, PriceHistory(prices_df, history.calendar))
        .where(is_target)
        .agg(F.max_by("estimate", "price_date"))
        .first()[0]
        for prices_df in (history.prices, perturbed_df)
    )
    assert perturbed_estimate != pytest.approx(baseline_estimate)


def test_imputation_has_no_target_leakage_or_lookahead(spark, awkward_dir):
    holdings_df = read_holdings(spark, awkward_dir)
    history = read_history(spark, awkward_dir)
    target_date = F.lit(END - timedelta(21))
    price_col = F.col("price")
    is_target = F.expr("metal = 'Nickel' AND exchange = 'KLMQ'") & (
        F.col("price_date") == target_date
    )
    is_held_out = is_target | (F.col("price_date") > target_date)
    perturbed_df = history.prices.withColumn(
        "price", F.when(is_held_out, price_col * 1.05).otherwise(price_col)
    )
    estimates = [
        imputation.impute_prices(holdings_df, PriceHistory(prices_df, history.calendar))
        .where(is_target)
        .first()
        for prices_df in (
            history.prices,
            perturbed_df,
            history.prices.where(~is_held_out),
        )
    ]
    assert len({row["actual_price"] for row in estimates}) == 3
    assert len({row["estimate"] for row in estimates}) == 1
