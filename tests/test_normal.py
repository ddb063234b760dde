"""Tests for the normal quantile column expression against `statistics.NormalDist`."""

import math
from statistics import NormalDist

import pytest

from ingotrisk.functions.normal import normal_quantiles
from tests.building import make_df


def test_quantiles_match_stdlib_from_centre_to_extreme_tails(spark):
    probabilities = [n / 1000 for n in range(1, 1000)]
    probabilities += [10.0**-n for n in range(1, 300)] + [
        1 - 10.0**-n for n in range(1, 16)
    ]
    df = make_df(spark, "chance double", [(p,) for p in probabilities])
    actual = dict(df.select("chance", normal_quantiles("chance")).collect())
    assert actual == pytest.approx(
        {p: NormalDist().inv_cdf(p) for p in probabilities}, rel=1e-14, abs=0
    )


def test_quantile_is_null_for_invalid_probabilities(spark):
    df = make_df(
        spark, "chance double", [(p,) for p in (None, -1.0, 0.0, 1.0, 2.0, math.nan)]
    )
    assert [z for (z,) in df.select(normal_quantiles("chance")).collect()] == [None] * 6
