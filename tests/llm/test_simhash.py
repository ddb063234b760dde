"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from ingotrisk.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.building import make_df, rows_of
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    sort_rows,
    reference_component_ids,
    make_edge_case_rows,
    generate_text,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_fingerprints_and_groups_for_edge_case_rows(spark):
    rows = make_edge_case_rows(generate_text(1, 50_000), "TWO  words")
    groups = {0: 0, 1: 0, 2: 0, 3: 0, 12: 5}
    expected = [
        (n, signed(plain_fingerprint(text)), groups.get(n, n)) for n, text in rows
    ]
    assert rows_of(find_near_duplicate_groups(documents(spark, rows))) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_variants"), [(4, 2**21), (4, 60_000), (3, 2**21)]
)
def test_groups_match_pairwise_comparison(spark, max_distance, bucket_variants):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    fingerprints = [flip_random_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(150)]
    for _ in range(30):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(2, 5)))
    ids = rng.sample(range(-500, 500), len(fingerprints))
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    df = make_df(
        spark, "doc_id long, fingerprint long", zip(ids, map(signed, fingerprints))
    )
    expected = zip(ids, map(signed, fingerprints), reference_component_ids(ids, edges))
    assert rows_of(group_fingerprints(df, max_distance, bucket_variants)) == sort_rows(
        expected
    )


def test_keeps_one_document_per_group_with_all_columns(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 100)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (9, long_text.upper().replace("É", "é")),
        (4, other_text),
    ]
    rows += [(4, other_text), (None, other_text), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected = [
        (3, f"{long_text} more"),
        (4, other_text),
        (None, other_text),
        (7, None),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert rows_of(deduplicated_df) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def test_empty_input_has_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
