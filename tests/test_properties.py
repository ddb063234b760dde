"""Tests for VaR invariants, and for the parametric shortcut against the full covariance matrix."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingotrisk import HISTORICAL, PARAMETRIC, VarSettings, value_at_risk
from ingotrisk.operators.analysis import portfolio_var
from ingotrisk.operators.holdings import net_holdings
from ingotrisk.plans.common_sql import INPUT_CTES, LABEL
from ingotrisk.sources.inputs import read_history, read_positions
from tests.comparing import query_to_pandas

# Each variant holds one scaled copy of every position per listed multiplier.
VARIANTS = {"same": [1.0], "split": [0.25, 0.75], "tripled": [3.0], "flipped": [-1.0]}


@pytest.mark.parametrize("method", [HISTORICAL, PARAMETRIC])
def test_var_invariants_hold_for_split_scaled_and_negated_positions(
    spark, awkward_dir, method
):
    variant_structs = [
        F.struct(F.lit(name), F.lit(k))
        for name, multipliers in VARIANTS.items()
        for k in multipliers
    ]
    variants_df = (
        read_positions(spark, awkward_dir)
        .select("*", F.inline(F.array(*variant_structs)).alias("variant", "multiple"))
        .withColumn("net_volume", F.col("net_volume") * F.col("multiple"))
    )
    keys = ("source_book", "variant")
    history = read_history(spark, awkward_dir)
    result_df = portfolio_var(
        net_holdings(variants_df, keys), history, keys, VarSettings(method=method)
    )
    var_by_variant = result_df.toPandas().pivot(
        index="source_book", columns="variant", values="var"
    )
    assert var_by_variant["same"].count() > 5
    np.testing.assert_allclose(
        var_by_variant["split"], var_by_variant["same"], atol=0.01
    )
    np.testing.assert_allclose(
        var_by_variant["tripled"], 3 * var_by_variant["same"], atol=0.021
    )
    if method == PARAMETRIC:
        np.testing.assert_allclose(var_by_variant["flipped"], var_by_variant["same"])


def test_parametric_var_matches_full_covariance_quadratic_form(spark, sample_dir):
    prices = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT {LABEL} AS label, * FROM prices", sample_dir
    )
    prices = prices.pivot(index="price_date", columns="label", values="price")
    positions = query_to_pandas(
        f"WITH {INPUT_CTES} SELECT {LABEL} AS label, * FROM usable", sample_dir
    )
    positions["price"] = positions["label"].map(prices.ffill().iloc[-1])
    positions["value"] = positions["net_volume"] * positions["price"]

    settings = VarSettings(method=PARAMETRIC, levels=["source_book"], confidence=0.95)
    inputs = read_positions(spark, sample_dir), read_history(spark, sample_dir)
    results = value_at_risk(*inputs, settings).where("var IS NOT NULL").collect()
    assert len(results) > 100
    for result in results:
        book_positions = positions[positions["source_book"] == result["member"]]
        panel = prices.filter(set(book_positions["label"])).dropna(how="all")
        panel = panel[[(panel.index[-1] - day).days <= 365 for day in panel.index]]
        covariance = panel.dropna(axis=1, how="all").ffill().dropna().pct_change().cov()
        exposures = book_positions.groupby("label")["value"].sum()[covariance.columns]
        weights = exposures / book_positions["value"].abs().sum()
        gross_value = (
            book_positions["net_volume"].abs() * book_positions["price"]
        ).sum()
        expected = (
            gross_value
            * NormalDist().inv_cdf(0.95)
            * np.sqrt(weights @ covariance @ weights)
        )
        assert result["var"] == pytest.approx(expected, abs=0.0051)
