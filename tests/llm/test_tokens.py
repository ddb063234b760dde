"""Test encoding, decoding and prefix token counts against the tokenizers library."""

import json
import random
from functools import cache
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingotrisk.llm import chunks
from ingotrisk.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    decode_ids,
    encode_texts,
    round_trip,
)
from ingotrisk.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from ingotrisk.llm.vocabulary import (
    Vocabulary,
    byte_alphabet,
    read_tokenizer,
    get_tokenizer_path,
)
from tests.building import make_df, rows_of
from tests.llm.corpus import (
    BYTE_LEVEL,
    WORD_ENDS,
    documents,
    sort_rows,
    library,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,<|>=1²aAelrsvéßΣİ\u0301\u0338語🙂",
    *["  ", "'re", "'ll", "the", " ing", "<|endoftext|>", "<|startoftext|>"],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map(
    "".join
) | st.text(max_size=20)
LONG_TEXTS = [
    generate_text(1, 40_000),
    generate_text(2, 3000).replace(" ", ""),
    "a" * 5001,
    "=-" * 3000,
]


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(read_tokenizer(get_tokenizer_path(name)))


@cache
def encoder(name: str) -> StreamingEncoder:
    return StreamingEncoder(vocabulary(name))


@cache
def counter() -> PrefixCounter:
    return PrefixCounter(vocabulary(BYTE_LEVEL))


def chunked_encoder(name: str) -> chunks.ChunkCache:
    return chunks.ChunkCache(
        lambda batch: list(map(encoder(name).encode, batch)),
        pa.int32(),
        vocabulary(name).specials,
    )


def reference_prefix_counts(text: str | None) -> list[int]:
    return [
        len(reference_token_ids(BYTE_LEVEL, text[: i + 1]))
        for i in range(len(text or ""))
    ]


@PARAMETRIZE_TOKENIZERS
def test_round_trip_matches_library_on_edge_cases(spark, name):
    rows = make_edge_case_rows(*LONG_TEXTS)
    encoded = [(n, reference_token_ids(name, text)) for n, text in rows]
    expected = [(n, ids, library(name).decode(ids, False)) for n, ids in encoded]
    assert rows_of(
        round_trip(documents(spark, rows), get_tokenizer_path(name))
    ) == sort_rows(expected)


def test_byte_level_round_trip_preserves_text(spark):
    rows = make_edge_case_rows()
    path = get_tokenizer_path(BYTE_LEVEL)
    # Synthetic row containing invalid UTF-8 bytes.
    invalid_df = spark.range(99, 100).select(
        "id", F.unhex(F.lit("61FF62")).cast("string")
    )
    docs = documents(spark, rows).select("doc_id", "text").union(invalid_df)
    expected = [*((n, text or "") for n, text in rows), (99, "a\ufffdb")]
    assert rows_of(decode_ids(encode_texts(docs, path), path)) == sort_rows(expected)


@PARAMETRIZE_TOKENIZERS
def test_decoding_arbitrary_ids_matches_library(spark, name):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(40)] for _ in range(50)
    ]
    rows = list(enumerate([*id_lists, None, [], [None, -1, 500, 10**9, 501]]))
    cleaned = [
        (n, [token for token in ids or [] if token not in (None, -1)])
        for n, ids in rows
    ]
    decoded = decode_ids(
        make_df(spark, "doc_id long, ids array<int>", rows), get_tokenizer_path(name)
    )
    assert rows_of(decoded) == sort_rows(
        (n, library(name).decode(ids, False)) for n, ids in cleaned
    )


def test_decoder_buffers_incomplete_utf8_sequence():
    decoder = StreamingDecoder(read_tokenizer(get_tokenizer_path(BYTE_LEVEL)))
    first, *middle, last = reference_token_ids(BYTE_LEVEL, "🙂")
    assert [decoder.feed(ids) for ids in ([first], middle, [last])] == ["", "", "🙂"]
    assert decoder.feed([first]) + decoder.finish() == "\ufffd"


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_chunked_encoding_matches_library(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    assert chunked_encoder(name)(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_BYTES", 8000)
    encode = chunked_encoder(BYTE_LEVEL)
    for text in (generate_text(seed, 200) for seed in range(8)):
        assert encode(pa.array([text])).to_pylist() == [
            reference_token_ids(BYTE_LEVEL, text)
        ]


def test_lookahead_covers_right_to_left_merge_chain():
    # Each pair has higher merge priority than the one to its left, so the first token depends on
    # the last letter.
    letters = "abcdefghij"
    merges = [[a, b] for a, b in zip(letters, letters[1:])][::-1]
    spec = json.loads(read_tokenizer(get_tokenizer_path(BYTE_LEVEL))) | {
        "added_tokens": []
    }
    tokens = [*byte_alphabet(), *map("".join, merges)]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    chain_encoder = StreamingEncoder(Vocabulary(json.dumps(spec)))
    assert chain_encoder.lookahead == 9
    assert chain_encoder.encode(letters)[0] != chain_encoder.encode(letters[:-1])[0]
    rng = random.Random(1)
    symbols = [ord(c) for _ in range(200) for c in letters[: rng.randint(7, 10)]]
    assert list(chain_encoder.transduce(iter(symbols))) == chain_encoder.merge(symbols)


def test_unbounded_word_streams_in_constant_memory():
    byte_encoder, n_read = encoder(BYTE_LEVEL), 0

    def generate_symbols():
        nonlocal n_read
        for letter in cycle("international"):
            n_read += 1
            yield vocabulary(BYTE_LEVEL).symbols[letter]

    tokens = list(islice(byte_encoder.transduce(generate_symbols()), 500))
    assert tokens == reference_token_ids(BYTE_LEVEL, "international" * 1000)[:500]
    assert (
        n_read - sum(map(vocabulary(BYTE_LEVEL).lengths.get, tokens))
        <= byte_encoder.capacity
    )


@settings(deadline=None, max_examples=400)
@given(text=EDGE_CASE_TEXTS)
def test_prefix_counts_match_encoding_each_prefix(text):
    assert counter().counts(text) == [0, *reference_prefix_counts(text)]


def test_prefix_counts_support_truncation_and_token_budget_queries(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows(
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(60))
    )
    counts_col = F.col("prefix_tokens")
    counts_df = count_prefix_tokens(
        documents(spark, rows), get_tokenizer_path(BYTE_LEVEL)
    ).select(
        "doc_id",
        counts_col,
        tokens_in_prefix(counts_col, 12),
        longest_prefix_within(counts_col, 7),
    )
    expected = []
    for doc_id, text in rows:
        counts = [0, *reference_prefix_counts(text)]
        longest = max(length for length, count in enumerate(counts) if count <= 7)
        expected.append((doc_id, counts[1:], counts[:13][-1], longest))
    assert rows_of(counts_df) == sort_rows(expected)


def test_long_texts_are_counted_without_truncation(spark):
    rows = make_edge_case_rows(*LONG_TEXTS)
    counts_df = count_prefix_tokens(
        documents(spark, rows), get_tokenizer_path(BYTE_LEVEL)
    )
    expected = [
        (n, len((t or "").encode()), len(reference_token_ids(BYTE_LEVEL, t)))
        for n, t in rows
    ]
    assert rows_of(counts_df.drop("prefix_tokens")) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_preserves_row_count(spark, rows):
    docs = documents(spark, rows)
    path = get_tokenizer_path(BYTE_LEVEL)
    assert len(round_trip(docs, path).collect()) == len(rows)
    assert len(count_prefix_tokens(docs, path).collect()) == len(rows)


def test_prefix_counting_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="supported layout"):
        count_prefix_tokens(documents(spark, []), get_tokenizer_path(WORD_ENDS))
