"""BPE encoding with a bounded-lookahead transducer, and decoding with a byte state machine.

Ids and texts match the ``tokenizers`` library, without added BOS or EOS tokens; a special token's
string in a text is encoded as its id. The library is used only to normalize and pre-tokenize text.
Each input row produces one output row regardless of its id, and no shuffle is needed.
"""

import codecs
import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ingotrisk.llm.arrays import (
    flatten_bytes,
    flatten_values,
    list_lengths,
    lengths_to_offsets,
)
from ingotrisk.llm.chunks import ChunkCache, sanitize_texts
from ingotrisk.llm.frames import map_documents, cache_per_worker
from ingotrisk.llm.vocabulary import (
    NO_MERGE_RANK,
    Vocabulary,
    byte_alphabet,
    read_tokenizer,
)

_DECODE_BATCH_SIZE = 2**16


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text; null or empty text yields none."""
    get_encoder = cache_per_worker(
        docs.sparkSession, read_tokenizer(tokenizer_path), _build_cached_encoder
    )
    return map_documents(
        sanitize_texts(docs),
        "text",
        lambda texts: [get_encoder()(texts)],
        "ids array<int>",
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, including special tokens.

    A null list decodes to an empty string, null or unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, read_tokenizer(tokenizer_path), StreamingDecoder
    )
    return map_documents(
        encoded, "ids", lambda ids: [get_decoder().texts(ids)], "text string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode_texts` and :func:`decode_ids` in one pass; return ``doc_id, ids, text``.

    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    source = read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(docs.sparkSession, source, _build_cached_encoder)
    get_decoder = cache_per_worker(docs.sparkSession, source, StreamingDecoder)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder()(texts)
        return [ids, get_decoder().texts(ids)]

    return map_documents(
        sanitize_texts(docs), "text", encode_and_decode, "ids array<int>, text string"
    )


def compute_lookahead(vocabulary: Vocabulary) -> int:
    """Return how many symbols must follow a token before further input can no longer change it.

    The effect of unseen input propagates left one token at a time, by enabling or preventing a
    merge with the preceding token. Each step requires a later merge than the previous step, whose
    right operand starts with the token reached so far. The longest such chain in the merge list is
    the bound; see Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
    """
    left_operands = {merged: left for left, _, merged in vocabulary.merges}
    lookaheads: Counter[int] = Counter()
    for left, right, _ in vocabulary.merges:
        max_lookahead, prefix = 0, right
        while prefix is not None:
            max_lookahead = max(max_lookahead, lookaheads[prefix])
            prefix = left_operands.get(prefix)
        lookaheads[left] = max(
            lookaheads[left], max_lookahead + vocabulary.lengths[left]
        )
    return max(lookaheads.values(), default=0)


class StreamingEncoder:
    """Encode a stream of symbols into tokens, buffering at most ``capacity`` symbols."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self.lookahead = compute_lookahead(vocabulary)
        self.capacity = 2 * self.lookahead + max(vocabulary.lengths.values())

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        vocabulary, ids = self._vocabulary, []
        for plain_text, special_token in vocabulary.around_specials(text):
            for word, _ in vocabulary.words(plain_text):
                last_symbol = vocabulary.last_symbols[word[-1]]
                ids += self.transduce(
                    chain(map(vocabulary.symbols.get, word[:-1]), [last_symbol])
                )
            if special_token:
                ids.append(vocabulary.specials[special_token])
        return ids

    def transduce(self, symbols: Iterator[int]) -> Iterator[int]:
        """Yield the tokens of one word, each once the lookahead guarantees it is stable."""
        window = list(islice(symbols, self.capacity))
        while len(window) == self.capacity:
            consumed = 0
            for token in self.merge(window):
                end = consumed + self._vocabulary.lengths[token]
                if end + self.lookahead > len(window):
                    break
                consumed = end
                yield token
            window = [*window[consumed:], *islice(symbols, consumed)]
        yield from self.merge(window)

    def merge(self, window: list[int]) -> list[int]:
        """Apply BPE merges to a window of symbols, assuming no input follows it."""
        get_rank = self._ranks.get
        tokens = [None, *window, None]
        ranks = [get_rank(pair, NO_MERGE_RANK) for pair in zip(tokens, tokens[1:])]
        while (min_rank := min(ranks)) != NO_MERGE_RANK:
            i = ranks.index(min_rank)
            tokens[i] = merged = self._merged[min_rank]
            del tokens[i + 1], ranks[i]
            ranks[i - 1] = get_rank((tokens[i - 1], merged), NO_MERGE_RANK)
            ranks[i] = get_rank((merged, tokens[i + 1]), NO_MERGE_RANK)
        return tokens[1:-1]


def _build_cached_encoder(source: str) -> Callable[[pa.Array], pa.ListArray]:
    vocabulary = Vocabulary(source)
    encode = StreamingEncoder(vocabulary).encode
    return ChunkCache(
        lambda chunks: list(map(encode, chunks)), pa.int32(), vocabulary.specials
    )


class StreamingDecoder:
    """Incrementally decode token ids into text.

    The state consists of whether a token has been seen and the bytes of any incomplete character.
    If the tokenizer file defines no decoder, tokens are emitted verbatim, separated by spaces.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._separator = b"" if spec["decoder"] else b" "

        def token_to_bytes(token: str) -> bytes:
            if spec["decoder"] and set(token) <= char_to_byte.keys():
                return bytes(map(char_to_byte.get, token))
            return self._separator + token.encode()

        # All unknown ids map to an extra, empty entry at the end.
        token_bytes = [
            token_to_bytes(id_to_token[i]) if i in id_to_token else b""
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self._started = False

    def feed(self, ids: np.ndarray) -> str:
        """Consume the next ids and return the characters they complete."""
        clamped_ids = np.minimum(
            np.asarray(ids).astype(np.uint64), len(self._spellings) - 1
        )
        data = flatten_bytes(self._spellings.take(clamped_ids))[0].tobytes()
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush the decoder, emitting U+FFFD for an incomplete character, and reset its state."""
        self._started = False
        return self._characters.decode(b"", final=True)

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids into a string."""
        ids = flatten_values(id_lists).fill_null(-1).to_numpy()
        texts = []
        for row_ids in np.split(ids, lengths_to_offsets(list_lengths(id_lists))[1:-1]):
            batches = (
                row_ids[i : i + _DECODE_BATCH_SIZE]
                for i in range(0, len(row_ids), _DECODE_BATCH_SIZE)
            )
            texts.append("".join([*map(self.feed, batches), self.finish()]))
        return pa.array(texts, pa.string())
