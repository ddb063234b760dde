"""Tests for the approximate nearest-neighbour proxy search on synthetic return vectors."""

import numpy as np
import pandas as pd
import pytest

from ingotrisk.models import similarity
from tests.building import make_df
from tests.test_models import VECTORS_SCHEMA, check_proxies, normalise_rows
from tests.watching import watch


def test_search_on_random_vectors_runs_once_with_high_recall(spark):
    metals = np.arange(1500) // 5
    labels = [f"contract {n}" for n in range(1500)]
    index = pd.MultiIndex.from_arrays([[f"metal {n}" for n in metals], labels])
    vectors = normalise_rows(
        pd.DataFrame(np.random.default_rng(3).normal(size=(1500, 40)), index)
    )
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(*key, list(row)) for key, row in vectors.iterrows()]
    )
    with watch(spark) as run:
        result = similarity.find_proxies(vectors_df, cell_size=25)
        actual_pairs = {(row.instrument, row.proxy) for row in result.collect()}
    assert sum("FlatMapCoGroups" in plan for plan in run.plans) == 1
    cosines = np.where(metals[:, None] == metals, -1, vectors @ vectors.T)
    nearest = np.argsort(-cosines)[:, :3]
    exact_pairs = {
        (labels[i], labels[j])
        for i, neighbours in enumerate(nearest)
        for j in neighbours
    }
    assert len(actual_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    check_proxies(result, vectors, required_share=0.9)


@pytest.mark.parametrize(
    ("n_tin", "n_zinc", "n_rows"), [(0, 0, 0), (40, 0, 0), (40, 2, 86)]
)
def test_returns_fewer_proxies_only_with_too_few_candidates(
    spark, n_tin, n_zinc, n_rows
):
    angles_by_metal = {
        "Tin": np.linspace(0, 1, n_tin),
        "Zinc": np.linspace(3, 4, n_zinc),
    }
    rows = [
        (m, f"{m} {a}", [np.cos(a), np.sin(a)])
        for m, angles in angles_by_metal.items()
        for a in angles
    ]
    assert (
        similarity.find_proxies(
            make_df(spark, VECTORS_SCHEMA, rows), cell_size=4
        ).count()
        == n_rows
    )
