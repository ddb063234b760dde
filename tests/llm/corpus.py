"""Synthetic test documents and reference implementations of several operators."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingotrisk.llm.vocabulary import get_tokenizer_path
from tests.building import make_df

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row key node block bucket ids score scores words fingerprint component_id n_tokens spans "
    "kept copies times leads digest order file host path rule token row_id start taken "
    "n_words rejected_by time_0 point cluster distance draw step steps sizes shard prefix depth"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "we're  here,\n\nthey've gone and I'LL don't stay   ",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul e\u0301 日本語のテキスト 🙂👍🏽 \U0001d7d8",
    "wide\u00a0 spaces\u2003\u3000 and\u0085\n separators\x1c \x1f\x00 too\u2028 ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext|><|endoftext <|ENDOFTEXT|>",
    "3.14159, 1,000,000... ?!'s ''ll",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random syllables, with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "ba ko ri tu me sa lo ni fé gu pra den".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra colliding columns."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return rows for the edge-case and extra texts, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        rows[5],
        (6, "another text under a taken id"),
        (None, "a text without an id"),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as :func:`tests.building.rows_of`."""
    return sorted(map(tuple, rows), key=repr)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_component_ids(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the minimum id in each row's connected component; ``edges`` are pairs of row indices."""
    component_ids = list(ids)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
