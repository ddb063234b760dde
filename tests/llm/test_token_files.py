"""Tests for directly addressable codes and the token files that use them."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ingotrisk.llm import direct_codes
from ingotrisk.llm.token_files import SEGMENT_TOKENS, TokenFiles
from ingotrisk.llm.vocabulary import get_tokenizer_path
from tests.building import make_df, rows_of
from tests.llm.corpus import (
    BYTE_LEVEL,
    EDGE_CASE_TEXTS,
    WORD_ENDS,
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("n_bits", [1, 16, 32])
def test_codes_round_trip_with_sequential_and_random_access(count, n_bits):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**n_bits, count) >> rng.integers(0, n_bits, count)
    levels = direct_codes.encode(values)
    indices = rng.permutation(count)
    assert np.array_equal(direct_codes.decode(levels, count), values)
    assert np.array_equal(direct_codes.decode_at(levels, indices), values[indices])


def test_small_values_are_encoded_compactly():
    values = np.where(np.arange(10_000) % 100, 9, 50_000)
    levels = direct_codes.encode(values)
    assert [level.width for level in levels] == [4, 12]
    assert 8 * sum(len(buffer) for level in levels for buffer in level[1:]) < 5.5 * len(
        values
    )


def test_files_store_reference_token_ids_in_document_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows(
        generate_text(0, 60_000), *(generate_text(seed, 300) for seed in range(40))
    )
    files = TokenFiles.write(
        documents(session, rows), str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 7
    )

    stored = files.documents().orderBy("start").collect()
    expected = [(n, [*reference_token_ids(BYTE_LEVEL, text), 7]) for n, text in rows]
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    assert [row.doc_id for row in stored] == [*sorted(n for n, _ in rows[:-1]), None]
    end_offsets = np.cumsum([len(row.ids) for row in stored]).tolist()
    assert [row.start + row.n_tokens for row in stored] == end_offsets

    stream = [token for row in stored for token in row.ids]
    assert len(stream) > SEGMENT_TOKENS
    valid_positions = {
        0,
        len(stream) - 1,
        *random.Random(1).sample(range(len(stream)), 500),
    }
    positions_df = make_df(
        session,
        "position long",
        [(pos,) for pos in (*valid_positions, 0, -1, len(stream), None)],
    )
    assert rows_of(files.tokens_at(positions_df)) == sort_rows(
        (pos, stream[pos]) for pos in valid_positions
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_token_ids_match_reference_for_random_edge_case_text(spark, tmp_path, name):
    rng = random.Random(3)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *[" "] * 40,
        "'re",
        "'s",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(3000)]
    files = TokenFiles.write(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(name), 7
    )
    stored = dict(files.documents().select("doc_id", "ids").collect())
    assert stored == {n: [*reference_token_ids(name, text), 7] for n, text in rows}


def test_write_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    write_args = documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 0
    assert TokenFiles.write(*write_args).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(*write_args)
