"""Test radix sorting and repeated-passage removal against a dictionary of all windows."""

import random
import re

import numpy as np
import pytest

from ingotrisk.llm.radix import find_minimizer_runs, sort_suffixes
from ingotrisk.llm.repeats import find_repeats, remove_repeats
from tests.building import rows_of
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.watching import watch


def reference_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank_by_window.update(
            (text[i : i + window], rank) for i in range(len(text) - window + 1)
        )
    results = []
    for (doc_id, _), (rank, text) in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if min_rank_by_window[text[i : i + window]] < rank:
                repeat_mask[i : i + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"x+", repeat_mask)],
                remaining,
            )
        )
    return results


def overlapping_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(0, 60)
    boilerplate = "a line that very many documents have"
    texts = [passage] * 20 + ["=" * 49, "=" * 50, "=" * 70_000, "ab" * 400, "ba" * 30]
    for seed in range(1, 80):
        start = rng.randrange(len(passage) - 60)
        excerpt = passage[start : start + rng.randint(40, 60)]
        texts.append(
            f"{generate_text(seed, 20)}{excerpt}{generate_text(seed + 100, 5)}{boilerplate}{generate_text(seed + 200, 9)}"
        )
    texts += [
        generate_text(300, 30) * 2,
        generate_text(301, 12_000),
        generate_text(301, 12_000)[20_000:60_000],
    ]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(*texts),
        (None, passage),
        (-5, generate_text(302, 30)),
        (-5, generate_text(302, 30)),
    ]


@pytest.mark.parametrize("depth", [1, 4, 7, 50])
def test_sort_suffixes_orders_and_groups_by_window(depth):
    text = bytes(random.Random(depth).choices(b"\x00\xff", [9, 1], k=3000))
    starts = np.arange(len(text) - depth + 1)
    order, is_group_start = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    windows = [text[i : i + depth] for i in starts[order]]
    assert sorted(order) == starts.tolist() and windows == sorted(windows)
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]


def test_minimizer_runs_cover_each_window_once_with_consistent_anchors():
    texts = [
        b"",
        generate_text(1, 7000).encode(),
        b"short",
        generate_text(1, 7000).encode()[11:],
        b"a" * 200,
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    single_window_runs = find_minimizer_runs(
        np.frombuffer(data, np.uint8), offsets, 50
    ).split(1)
    expected = [
        i for start, end in zip(offsets, offsets[1:]) for i in range(start, end - 49)
    ]
    assert single_window_runs.starts.tolist() == expected
    windows = [data[i : i + 50] for i in expected]
    assert len(set(zip(windows, single_window_runs.anchors))) == len(set(windows))


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (50, {}),
        (50, {"block_bytes": 8000, "crowded_runs": 10}),
        (9, {"crowded_runs": 300}),
    ],
)
def test_spans_match_brute_force_reference(spark, window, limits):
    rows = overlapping_rows()
    actual = find_repeats(documents(spark, rows), window, **limits).collect()
    actual = [
        (n, size, list(map(tuple, spans)), bytes(remaining))
        for n, size, spans, remaining in actual
    ]
    assert sort_rows(actual) == sort_rows(reference_repeats(rows, window))


def test_duplicate_rows_are_processed_once_and_each_gets_a_result(spark):
    passage = generate_text(1, 20)
    rows = [(1, passage), (9, generate_text(2, 20)), (9, generate_text(2, 20))]
    rows += [
        (5, f"{passage} {generate_text(2, 20)}"),
        (None, passage),
        (None, None),
    ] * 500
    with watch(spark) as run:
        actual = find_repeats(documents(spark, rows), block_bytes=8000).collect()
    actual = [
        (n, size, list(map(tuple, spans)), bytes(remaining))
        for n, size, spans, remaining in actual
    ]
    assert sort_rows(actual) == sort_rows(reference_repeats(rows, 50))
    assert max(df.count() for df in run.checkpointed if "kept" in df.columns) == 6


def test_remove_repeats_preserves_utf8_boundaries_and_all_columns(spark):
    passage = generate_text(1, 20)
    # The characters adjacent to the passage differ by row but share one of their two UTF-8 bytes.
    rows = [
        (1, f"ä{passage}é"),
        (2, f"own Ĥ{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    expected = [rows[0], (2, "own  end"), (4, None), (5, "")]
    deduplicated_df = remove_repeats(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert rows_of(deduplicated_df) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    deduplicated_df = remove_repeats(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).count() == 0
