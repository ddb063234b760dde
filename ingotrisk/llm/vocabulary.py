"""Load BPE tokenizer files in the JSON format of the Hugging Face ``tokenizers`` library.

Two variants are supported: byte-level BPE, which preserves whitespace, and BPE with an end-of-word
suffix, which lower-cases text and drops whitespace. Both pre-tokenize into words before merging.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

from tokenizers import Tokenizer

# Sentinel rank for a pair that is never merged.
NO_MERGE_RANK = 2**30 - 1

# Expected normalizers and pre-tokenizer pattern for a tokenizer with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str, *, byte_level_only: bool = False) -> str:
    """Return a tokenizer file's JSON text. Raises ValueError if its variant is not supported."""
    source = Path(path).read_text(encoding="utf-8")
    config = json.loads(source)
    is_supported = _is_byte_level(config) or (
        _has_end_of_word_suffix(config) and not byte_level_only
    )
    if not (is_supported and _is_plain_bpe(config)):
        raise ValueError(f"{path} is not a BPE tokenizer of a supported layout")
    return source


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("end_of_word_suffix")
    )


def _has_end_of_word_suffix(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    )


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option] for token in added_tokens for option in matching_options
        )
        and (not config["decoder"] or config["decoder"]["type"] == "ByteLevel")
    )


def load_hf_tokenizer(source: str) -> Tokenizer:
    """Load a Hugging Face tokenizer from JSON text, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if printable, otherwise one from U+0100 up."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class Vocabulary:
    """A tokenizer's merges as token ids, with its normalisation and pre-tokenization rules."""

    def __init__(self, source: str):
        config = json.loads(source)
        token_ids = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.symbols = {char: token_ids[char] for char in byte_alphabet()}
        self.last_symbols = {
            char: token_ids[char + word_suffix] for char in self.symbols
        }

        # ``lengths`` maps token id to symbol count; ``merges`` holds (left, right, merged) by rank.
        self.lengths = dict.fromkeys(
            [*self.symbols.values(), *self.last_symbols.values()], 1
        )
        self.merges: list[tuple[int, int, int]] = []
        for pair in config["model"]["merges"]:
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            left = token_ids[first]
            right = token_ids[second]
            merged = token_ids[first + second]
            if (
                merged in self.lengths
                or left not in self.lengths
                or right not in self.lengths
            ):
                raise ValueError(
                    "each merge has to make a new token out of earlier ones"
                )
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
            self.merges.append((left, right, merged))

        hf_tokenizer = load_hf_tokenizer(source)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def around_specials(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text into ``(segment, next special token)`` pairs; the last token is ``""``."""
        parts = iter([*self._special.split(text), ""])
        return zip(parts, parts)

    def words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """Pre-tokenize ordinary text into words in the byte alphabet, with character offsets."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return self._splitter.pre_tokenize_str(text)
