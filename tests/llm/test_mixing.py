"""Tests for source mixing: target allocation, scheduling and block packing."""

import random
import struct
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ingotrisk.llm.mixing import (
    allocate_capped_targets,
    golden_ratio_stride,
    mix_documents,
    plan_mix,
    word_count,
)
from ingotrisk.llm.queries import encode_mix
from tests.building import make_df, rows_of
from tests.llm.corpus import COLLIDING_COLUMNS, generate_text, with_colliding_columns

SIZES_SCHEMA = "doc_id long, source string, size long"
SOURCE_WEIGHTS = {"crawl": 1, "books": 2, "tiny": 3, "blank": 1, None: 1}


def rows_with_token_counts() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["crawl"] * 17_000 + ["books"] * 6000 + [None] * 3000 + ["tiny", "unwanted"] * 3
    )
    rows = [(n, source, rng.randint(0, 30)) for n, source in enumerate(sources)]
    edge_cases = [
        (-1, "blank", None),
        (-2, "books", 9000),
        (None, "tiny", 5),
        (-3, "tiny", -4),
    ]
    return [*rows, *edge_cases, (None, "tiny", 5)]


def test_excess_over_cap_is_redistributed_by_weight():
    assert allocate_capped_targets([1, 2, 3, 1], [900, 40, 10, 0], 100) == [
        50,
        40,
        10,
        0,
    ]
    assert allocate_capped_targets([1, 3, 0], [900, 900, 900], 100) == [25, 75, 0]
    assert allocate_capped_targets([1, 1], [5, 5], 100) == [5, 5]


@pytest.mark.parametrize("n_slots", [1, 2, 12, 1000, 30_030])
def test_stride_visits_every_slot(n_slots):
    assert (
        len(set(np.arange(n_slots) * golden_ratio_stride(n_slots) % n_slots)) == n_slots
    )


def test_blocks_meet_targets_and_interleave_sources_evenly(spark):
    sizes_df = with_colliding_columns(
        make_df(spark, SIZES_SCHEMA, rows_with_token_counts())
    )
    mix = plan_mix(sizes_df, SOURCE_WEIGHTS, block_tokens=32)
    rows, pieces = (
        df.toPandas().fillna({"source": "-"}) for df in (mix.taken(), mix.pieces)
    )

    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "sum"}
    )
    assert (
        len(rows) == len(rows_with_token_counts())
        and (rows["taken"] <= 3 * rows["size"]).all()
    )
    assert sources["target"].sum() == pytest.approx(sources["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) <= 0.5).all()
    assert sources["target"]["books"] == pytest.approx(2 * sources["target"]["-"])
    assert sources["taken"]["tiny"] == 3 * sources["size"]["tiny"]
    assert sources["taken"]["unwanted"] == sources["taken"]["blank"] == 0

    pieces = pieces.sort_values(["slot", "offset"])
    for start_col, group_keys in (("offset", ["slot"]), ("first", ["row_id", "epoch"])):
        end_offsets = pieces.groupby(group_keys)["n_tokens"].cumsum()
        assert (pieces[start_col] + pieces["n_tokens"] == end_offsets).all()
    blocks = pieces.groupby(["slot", "source"], as_index=False)["n_tokens"].sum()
    assert blocks["slot"].tolist() == list(range(len(blocks)))
    assert blocks[blocks["n_tokens"] != 32]["source"].is_unique
    for source in blocks["source"].unique():
        source_mask = (blocks["source"] == source).to_numpy()
        assert abs(np.cumsum(source_mask - source_mask.mean())).max() < 5


def test_mix_depends_on_seed_but_not_partitioning(spark):
    sizes_df = make_df(spark, SIZES_SCHEMA, rows_with_token_counts()[::40])

    def collect_pieces(df, seed):
        return rows_of(plan_mix(df, SOURCE_WEIGHTS, seed=seed).pieces.drop("row_id"))

    assert (
        collect_pieces(sizes_df.repartition(5), 1)
        == collect_pieces(sizes_df, 1)
        != collect_pieces(sizes_df, 2)
    )


def test_duplicate_rows_are_distributed_across_slots(spark):
    rows = [(7 if n % 3 == 0 else 100 + n, "crawl", 4) for n in range(30_000)]
    sizes_df = make_df(spark, SIZES_SCHEMA, rows)
    pieces, repartitioned_pieces = (
        plan_mix(df, SOURCE_WEIGHTS, block_tokens=4000).pieces.drop("row_id")
        for df in (sizes_df, sizes_df.repartition(5))
    )
    slot_counts = [
        n for _, n in pieces.where("doc_id = 7").groupBy("slot").count().collect()
    ]
    assert (
        sum(slot_counts) == 10_000 and len(slot_counts) == 30 and max(slot_counts) < 450
    )
    assert rows_of(pieces) == rows_of(repartitioned_pieces)


def spark_hash(*parts: int | str | bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(
            struct.pack("<q", part) if isinstance(part, int) else part, digest
        )
    return digest - (digest >> 63 << 64)


def reference_schedule(rows: list[tuple], key_fn) -> list[tuple[int, int, int]]:
    """Return (slot, document ID, word index) for each word in a mix of 89 ten-word blocks."""
    n_blocks, words = {"a": 50, "b": 30, "c": 9}, {}
    for source in n_blocks:
        shuffled = sorted(
            (epoch, spark_hash(bytes(4), epoch, *key_fn(row), len(row[1].split())), row)
            for epoch in range(3)
            for row in rows
            if row[2] == source
        )
        words[source] = iter(
            [(r[0], i) for *_, r in shuffled for i in range(len(r[1].split()))]
        )
    block_sources = [source for source, n in n_blocks.items() for _ in range(n)]
    # With 89 slots, a stride of 55 best approximates the inverse golden ratio.
    return [
        (slot, *next(words[block_sources[slot * 55 % 89]]))
        for slot in range(89)
        for _ in range(10)
    ]


def test_slots_and_stored_order_match_reference_schedule(spark, tmp_path):
    rows = [(n, generate_text(n, 1 + n % 23), "abbc"[n % 4]) for n in range(100)]
    docs = make_df(spark, "doc_id long, text string, source string", rows).repartition(
        3
    )
    settings = {"weights": {"a": 50, "b": 30, "c": 9}, "total": 890, "block_tokens": 10}

    result_df = plan_mix(
        docs.withColumn("size", word_count(docs.text)), **settings
    ).taken()
    schedule = reference_schedule(rows, lambda row: row[:1])
    expected_slots = {
        n: sorted({slot for slot, doc_id, _ in schedule if doc_id == n})
        for n in range(100)
    }
    assert {row.doc_id: row.slots for row in result_df.collect()} == expected_slots

    mix_documents(docs, **settings).write.parquet(f"{tmp_path}/mix")
    encoded_df = encode_mix(spark.read.parquet(f"{tmp_path}/mix")).select(
        "position", "doc_id"
    )
    occurrences, latest_by_doc = [], {}
    for _, n, word_index in reference_schedule(
        rows, lambda row: (row[0], row[2], spark_hash(row[1]))
    ):
        if word_index == 0:
            latest_by_doc[n] = [n, 0]
            occurrences.append(latest_by_doc[n])
        latest_by_doc[n][1] += 1
    expected_order = [n for n, n_sampled in occurrences if 2 * n_sampled >= 1 + n % 23]
    assert sorted(encoded_df.collect()) == list(enumerate(expected_order))
    assert encode_mix(docs.limit(1)).first().position is None


def test_long_documents_are_not_split(spark):
    rows = [
        (1, generate_text(1, 200_000), "long"),
        (2, generate_text(2, 100_000), "short"),
    ]
    docs = make_df(spark, "doc_id long, text string, source string", rows)
    mixed_df = mix_documents(docs, {"long": 1, "short": 1}, total=400_000)
    assert rows_of(mixed_df) == [rows[0], rows[1], rows[1]]


def test_mix_upsamples_and_downsamples_whole_documents(spark):
    rows = [(n, generate_text(n, 10), "large") for n in range(28)] + [
        (50, None, "large")
    ]
    rows += [
        (60, generate_text(60, 10), None),
        (60, generate_text(60, 10), None),
        (None, generate_text(61, 20), None),
    ]
    docs = with_colliding_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    counts = Counter(rows_of(mix_documents(docs, {"large": 3, None: 1})))
    assert set(counts) <= {(*row, *COLLIDING_COLUMNS) for row in rows}
    assert {row[0]: n for row, n in counts.items() if row[2] is None} == {
        60: 4,
        None: 2,
    }
    assert [n for row, n in counts.items() if row[2] == "large"] == [1] * 24


@pytest.mark.parametrize("rows", [[], [(1, "crawl", 0)]])
def test_empty_or_zero_size_input_samples_no_tokens(spark, rows):
    result_df = plan_mix(make_df(spark, SIZES_SCHEMA, rows), SOURCE_WEIGHTS).taken()
    assert rows_of(result_df) == [(1, 0, 0, 0.0, 0, "crawl", [])] * len(rows)
