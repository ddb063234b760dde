"""Compute the exact token count of every prefix of a text by dynamic programming over its bytes.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. A prefix
therefore has one more token than the prefix that ends before its last token, and that last token
can be derived from the last tokens of shorter prefixes. Once the counts are stored, truncation and
token budget queries are array lookups.

Counts match the ``tokenizers`` library for a byte-level tokenizer, with no special tokens added.
They are not monotonic, because one more character may complete a longer token.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingotrisk.llm.arrays import build_list_array
from ingotrisk.llm.chunks import ChunkCache, sanitize_texts
from ingotrisk.llm.frames import map_documents, cache_per_worker
from ingotrisk.llm.vocabulary import NO_MERGE_RANK, Vocabulary, read_tokenizer

# Contractions whose two-character prefix is pre-tokenized as two separate words.
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
# Exclude the four separator characters that Python treats as whitespace but Unicode does not.
_DOUBLE_SPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2}")


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, prefix_tokens`` for every row, regardless of its id.

    Element ``k`` (1-based) of ``prefix_tokens`` is the number of tokens in the first ``k``
    characters. A null or empty text gives an empty array and zero tokens. No shuffle is needed.
    Other columns are ignored regardless of name, and empty input gives an empty result.
    """
    source = read_tokenizer(tokenizer_path, byte_level_only=True)
    get_delta_counter = cache_per_worker(
        docs.sparkSession, source, _build_cached_delta_counter
    )

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        deltas = get_delta_counter()(texts)
        offsets = deltas.offsets.to_numpy()
        totals = np.zeros(offsets[-1] + 1, np.int32)
        np.cumsum(deltas.values.to_numpy(), dtype=np.int32, out=totals[1:])
        totals[1:] -= np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return [
            pc.binary_length(texts).cast(pa.int64()),
            build_list_array(totals[1:], offsets),
        ]

    output_fields = "n_bytes long, prefix_tokens array<int>"
    n_tokens = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast(
        "long"
    )
    return map_documents(
        sanitize_texts(docs), "text", count_batch, output_fields
    ).select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), "prefix_tokens")


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to at most ``n_chars`` characters."""
    last_index = F.least(F.lit(n_chars), F.size(prefix_tokens)) - 1
    return F.coalesce(F.get(prefix_tokens, last_index), F.lit(0))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, i: F.when(count <= budget, i + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


class PrefixCounter:
    """Count the tokens in every prefix of a text in linear time."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Merge ranks, keyed by right token and then by left token.
        self._partners: dict[int, dict[int, int]] = defaultdict(dict)
        # The right spine of each token's merge tree, as (token, rank of the merge that consumes it).
        self._endings = {
            symbol: ((symbol, NO_MERGE_RANK),) for symbol in vocabulary.symbols.values()
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._partners[right][left] = rank
            self._endings[merged] = (
                *self._endings[right][:-1],
                (right, rank),
                (merged, NO_MERGE_RANK),
            )

    def counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:k]`` for every ``k`` from 0 to ``len(text)``."""
        parts = list(self._vocabulary.around_specials(text))
        if len(parts) == 1:
            return self._ordinary_counts(text)
        counts = [0]
        for ordinary, special in parts:
            # An incomplete special token is tokenized as ordinary text.
            base_count, part_counts = counts[-1], self.counts(ordinary + special[:-1])
            counts += [base_count + count for count in part_counts[1:]]
            if special:
                counts.append(base_count + part_counts[len(ordinary)] + 1)
        return counts

    def _ordinary_counts(self, text: str) -> list[int]:
        counts = [0]
        base_count = 0
        prev_base_count = 0
        prev_word = ""
        for word, (start, end) in self._vocabulary.words(text):
            word_counts = self._word_counts(word, base_count)
            if len(word) == end - start:
                counts += word_counts[1:]
            else:
                counts += [
                    word_counts[i]
                    for i in accumulate(len(c.encode()) for c in text[start:end])
                ]
            if word in _LONG_CONTRACTIONS:
                counts[start + 2] = base_count + 2
            elif start and _DOUBLE_SPACE_PATTERN.match(text, start - 1):
                # At the end of a prefix, the pre-tokenizer keeps a whitespace run in one piece.
                whitespace_run = prev_word + word[: len(text[start].encode())]
                counts[start + 1] = self._word_counts(whitespace_run, prev_base_count)[
                    -1
                ]
            base_count, prev_base_count, prev_word = word_counts[-1], base_count, word
        return counts

    def _word_counts(self, word: str, base_count: int) -> list[int]:
        """Return the token count of each byte prefix of a word, offset by ``base_count``."""
        vocabulary = self._vocabulary
        get_merge_ranks = self._partners.get
        spines = self._endings
        symbols = vocabulary.symbols
        merges = vocabulary.merges
        lengths = vocabulary.lengths
        counts, prefix_spines = [base_count], [()]
        for start, char in enumerate(word):
            token = symbols[char]
            # Merge the last token with its left neighbour unless an earlier merge consumes that one.
            while merge_ranks := get_merge_ranks(token):
                for neighbour, consumed_rank in prefix_spines[start]:
                    if (
                        neighbour in merge_ranks
                        and merge_ranks[neighbour] < consumed_rank
                    ):
                        token = merges[merge_ranks[neighbour]][2]
                        start -= lengths[neighbour]
                        break
                else:
                    break
            prefix_spines.append(spines[token])
            counts.append(counts[start] + 1)
        return counts


def _build_cached_delta_counter(source: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a cached function that maps texts to per-character token count deltas."""
    vocabulary = Vocabulary(source)
    counter = PrefixCounter(vocabulary)

    def compute_deltas(chunks: list[str]) -> list[list[int]]:
        return [
            list(map(sub, counts[1:], counts)) for counts in map(counter.counts, chunks)
        ]

    return ChunkCache(compute_deltas, pa.int16(), vocabulary.specials)
