"""Test embedding near-duplicate detection and nearest-neighbour search against brute force."""

import numpy as np
import pytest

from ingotrisk.llm.embedding_dedup import (
    LshPlan,
    ProjectionWindows,
    find_near_duplicate_vectors,
    iter_window_pairs,
)
from ingotrisk.llm.neighbours import PermutationIndex, SearchParams, footrule_distances
from tests.building import make_df, rows_of
from tests.llm.corpus import sort_rows, reference_component_ids, with_colliding_columns

VECTOR_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * VECTOR_DIM,
    *(
        [invalid] + [1.0] * (VECTOR_DIM - 1)
        for invalid in (None, float("nan"), float("-inf"))
    ),
]


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_colliding_columns(make_df(spark, schema, rows).repartition(3))


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return np.array([(vectors * vector).sum(axis=1) for vector in vectors]) / np.outer(
        norms, norms
    )


@pytest.mark.parametrize(
    ("cell_size", "mean_cosine"), [(512, 0), (24, 0), (24, 0.8), (4, 0.8)]
)
def test_near_duplicates_match_brute_force(spark, cell_size, mean_cosine):
    rng = np.random.default_rng(1)
    centres = np.sqrt(1 - mean_cosine) * rng.standard_normal(
        (150, VECTOR_DIM)
    ) + np.sqrt(mean_cosine)
    # A third of the rows form one cluster, with pairwise similarities near the threshold.
    vectors = centres[[0] * 150 + rng.integers(0, 150, 300).tolist()]
    vectors = vectors + 0.1 * rng.standard_normal(vectors.shape)
    vectors = np.concatenate([vectors, vectors[:20], 3 * vectors[200:210]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(0, 5, len(vectors)) // 4

    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (n, k, root, n == root)
        for n, k, root in zip(ids, adjacency.sum(1).tolist(), component_ids)
    ]
    df = table(spark, zip(ids, vectors.tolist(), labels.tolist()))
    assert adjacency.sum() > 2000
    actual = find_near_duplicate_vectors(
        df, LshPlan(cell_size=cell_size, miss_rate=1e-6)
    )
    assert rows_of(actual) == sort_rows(expected)


def test_collision_count_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    plan, rng = LshPlan(), np.random.default_rng(1)
    axes = np.linalg.qr(rng.standard_normal((500, 64, 2)))[0]
    unit_vectors = axes[..., 0]
    neighbours = axes @ [0.98, np.sqrt(1 - 0.98**2)]
    query_proj = plan.project(unit_vectors)
    neighbour_proj = plan.project(neighbours)
    queries, candidates = np.indices((500, 500)).reshape(2, -1)
    windows = ProjectionWindows(
        np.hstack([query_proj, neighbour_proj]), plan.half_window
    )
    counts = windows.collisions(queries, 500 + candidates).reshape(500, 500)
    assert np.array_equal(
        counts,
        (abs(query_proj[..., None] - neighbour_proj[:, None]) <= 0.4).sum(axis=0),
    )
    assert np.array_equal(counts >= plan.min_collisions, np.eye(500))


@pytest.mark.parametrize(
    ("mean_cosine", "most_copies", "most_pairs"),
    [(0, 20, 0.01), (0.5, 32, 0.02), (0.8, 70, 0.07)],
)
def test_anisotropic_vectors_do_not_skew_windows(mean_cosine, most_copies, most_pairs):
    n, rng = 200_000, np.random.default_rng(1)
    sample = np.sqrt(1 - mean_cosine) * rng.standard_normal((8000, 64)) + np.sqrt(
        mean_cosine
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    projections = LshPlan().places(sample, n, np.sqrt(2 - 2 * mean_cosine)).T
    n_pairs = sum(
        len(queries) for proj in projections for queries, _ in iter_window_pairs(proj)
    )
    # For each projection, a vector is replicated to every tile of its cell.
    cell_fractions = np.concatenate(
        [np.unique_counts(proj >> 24).counts for proj in projections]
    ) / len(sample)
    assert cell_fractions @ np.ceil(cell_fractions * n / 1024) < most_copies
    assert n_pairs < most_pairs * len(sample) ** 2 / 2


def test_leading_projections_meet_target_recall_at_threshold():
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((4000, 64, 2)))[0]
    unit_vectors = np.vstack([axes[..., 0], axes @ [0.98, np.sqrt(1 - 0.98**2)]])
    projections = LshPlan(miss_rate=0.02).places(unit_vectors, 10**7, np.sqrt(2)).T
    pairs = np.hstack(
        [np.stack(batch) for proj in projections for batch in iter_window_pairs(proj)]
    )
    recalled = np.unique(pairs.min(axis=0)[abs(pairs[0] - pairs[1]) == 4000])
    assert 0.985 * 4000 < len(recalled) < 4000


def test_similarity_threshold_is_an_inclusive_lower_bound(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [49.0, 9, 3, 3], 0),
        (3, [49.0, -9, -3, -3.000001], 0),
    ]
    actual = find_near_duplicate_vectors(table(spark, rows))
    assert rows_of(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    ones = [1.0] * VECTOR_DIM
    unmatched = [
        *((n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)),
        (20, [1.0], 1),
    ]
    unmatched += [(21, ones, None), (22, ones, None), (23, ones, 2), (None, ones, 1)]
    duplicates = [
        (30, ones, 1),
        (30, ones, 1),
        (31, [1e300] * VECTOR_DIM, 1),
        (32, [1e-300] * VECTOR_DIM, 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert rows_of(
        find_near_duplicate_vectors(table(spark, unmatched + duplicates))
    ) == sort_rows(expected)


def test_empty_input_has_no_duplicates_or_neighbours(spark):
    empty_df = table(spark, [])
    assert find_near_duplicate_vectors(empty_df).count() == 0
    assert (
        PermutationIndex.build(empty_df)
        .search(table(spark, [(1, [1.0], 0)]), 5)
        .count()
        == 0
    )


def test_footrule_distance_sums_rank_differences_over_all_pivots():
    rng = np.random.default_rng(1)
    orders = [rng.permutation(12)[:5].tolist() for _ in range(20)]
    ranks = np.array(
        [[order.index(p) if p in order else 5 for p in range(12)] for order in orders]
    )
    expected = abs(ranks[:7, None] - ranks).sum(axis=2)
    assert np.array_equal(
        footrule_distances(np.array(orders[:7]), np.array(orders)), expected
    )


def test_search_achieves_90_percent_recall_with_exact_scores(spark):
    vectors = np.random.default_rng(1).standard_normal((3300, VECTOR_DIM))
    vectors[::3] = vectors[0]
    df = table(spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())])
    index = PermutationIndex.build(df)
    queries = df.filter("vec_id % 50 = 0")
    scores = cosine_similarity_matrix(vectors)
    np.fill_diagonal(scores, -2)
    expected = [
        (query, rank, neighbour, scores[query, neighbour].item())
        for query in range(0, 3300, 50)
        for rank, neighbour in enumerate(
            np.argsort(-scores[query], kind="stable")[:5].tolist(), 1
        )
    ]
    assert rows_of(index.exact_search(queries, 5)) == sort_rows(expected)

    search_params = index.calibrate(5)
    actual = rows_of(index.search(queries, 5, search_params))
    assert search_params.n_files < len(index.pivots) / 8 and len(actual) == len(
        expected
    )
    assert all(
        score == scores[query, neighbour] for query, _, neighbour, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert {row for row in expected if row[0] % 3 == 0} <= set(actual)
    assert index.recall(queries, 5, SearchParams(1, 0)) < 0.9


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    axes = np.eye(VECTOR_DIM).tolist()
    valid_rows = [(0, axes[0], 0), (0, axes[0], 0), (1, axes[1], None), (2, axes[2], 0)]
    invalid_rows = [
        *((10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)),
        (None, axes[0], 0),
    ]
    df = table(spark, [*valid_rows, *invalid_rows, (30, [1.0], 0)])
    actual = PermutationIndex.build(df, n_postings=1).search(df, 5, SearchParams(1, 0))
    pairs = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert rows_of(actual) == [(*pair, 0.0) for pair in pairs]


def test_search_finds_neighbours_of_matching_dimension(spark):
    rng, rows, expected = np.random.default_rng(1), [], {}
    for dim, count in ((8, 400), (4, 240), (30, 3)):
        vectors, offset = rng.standard_normal((count, dim)), len(rows)
        rows += [(offset + n, vector, 0) for n, vector in enumerate(vectors.tolist())]
        nearest = offset + np.argsort(-cosine_similarity_matrix(vectors))[:, 1:6]
        expected[dim] = {
            (offset + n, neighbour)
            for n, ids in enumerate(nearest)
            for neighbour in ids
        }
    rows = table(spark, rows)
    actual = {
        row[::2] for row in PermutationIndex.build(rows).search(rows, 5).collect()
    }
    assert len(actual) == sum(map(len, expected.values()))
    assert all(len(actual & pairs) >= 0.9 * len(pairs) for pairs in expected.values())
