"""Tokenizer file loading, and per-task caching to avoid re-tokenizing repeated pieces of text."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm.ragged import Ragged
from clickledger.llm.texts import SPACE

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_BYTES = 8 << 20

# Split patterns whose matches never cross a boundary produced by `pre_tokenize`.
WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
# Normalizers that give the same result whether applied to a whole text or piece by piece.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Matches a single word of Latin or Cyrillic letters, which normalization can at most lowercase.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"

# Byte-level vocabularies map visible bytes to themselves, and the rest sequentially from U+0100.
_REMAPPED_BYTES = [
    code for code in range(256) if code == SPACE or not chr(code).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + _REMAPPED_BYTES.index(code) if code in _REMAPPED_BYTES else code)
    for code in range(256)
)


@dataclass(frozen=True)
class WordRule:
    """The preprocessing a tokenizer applies to words matching ``PLAIN_WORD_PATTERN``."""

    lowercases: bool
    drops_space: bool

    def pre_tokens(self, words: pa.Array) -> Ragged:
        """Return the bytes of each word's single pre-token."""
        if self.drops_space:
            words = pc.ascii_ltrim_whitespace(words)
        return Ragged.from_binary(pc.utf8_lower(words) if self.lowercases else words)


class PieceEncoder(Protocol):
    """Encodes pieces of text as token ids, one row per piece."""

    def encode_strings(self, strings: list[str]) -> Ragged:
        """Encode arbitrary strings."""

    def encode_pre_tokens(self, pre_tokens: Ragged) -> Ragged:
        """Encode pre-token bytes, which need no further normalization or splitting."""


@dataclass(frozen=True)
class TokenizerFile:
    """The JSON content of a ``tokenizers`` file, shipped to executors in task closures."""

    content: str

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Read ``path``, or the default tokenizer file in the ``TOKENIZER_DIR`` directory."""
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file_path.read_text(encoding="utf-8"))

    def word_rule(self) -> WordRule | None:
        """Return the word rule, or None if splitting with ``pre_tokenize`` might change the tokens."""
        spec = json.loads(self.content)
        normalizers = pipeline_steps(spec["normalizer"])
        all_local = all(step in LOCAL_NORMALIZERS for step in normalizers)
        for token in spec["added_tokens"]:
            if not is_literal(token) or re.search(
                rf"[\s.,]|{PLAIN_WORD_PATTERN}", token["content"]
            ):
                return None
        match pipeline_steps(spec["pre_tokenizer"]):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                return (
                    None
                    if normalizers
                    else WordRule(lowercases=False, drops_space=False)
                )
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False},
            ] if (
                pattern in WORD_PATTERNS and all_local
            ):
                return WordRule(
                    lowercases={"type": "Lowercase"} in normalizers, drops_space=True
                )
        return None


def pipeline_steps(component: dict | None) -> list[dict]:
    """Return the steps of a tokenizer file's normalizer or pre-tokenizer."""
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def is_literal(added_token: dict) -> bool:
    """Return whether an added token is matched literally against the raw text."""
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )


def pre_tokenize(texts: Ragged) -> Ragged:
    """Split before a word's leading space, and before a period, comma or newline after a word."""
    data = texts.values
    before, after = data[:-1], data[1:]
    is_leading_space = (before == SPACE) & (after > SPACE)
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        is_leading_space &= after != lead_byte
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    ends_word = is_letter & ((after == ord(".")) | (after == ord(",")))
    ends_line = (before > SPACE) & (before < 0x7F) & (after == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_leading_space
    is_boundary[1:-1] |= ends_word | ends_line
    is_boundary[texts.offsets] = True
    return Ragged(data, np.flatnonzero(is_boundary))


class CachingEncoder:
    """Encodes texts piece by piece, caching the token ids of up to ``CACHE_BYTES`` of pieces.

    Without a ``rule``, each text is treated as a single piece.
    """

    def __init__(self, encoder: PieceEncoder, rule: WordRule | None) -> None:
        self._encoder = encoder
        self._rule = rule
        self._forget()

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices = self._entries(texts)
        return cache_indices.sum_rows(self._ids.sizes[cache_indices.values])

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        cache_indices = self._entries(texts)
        piece_tokens = self._ids.take(cache_indices.values)
        return Ragged(piece_tokens.values, piece_tokens.offsets[cache_indices.offsets])

    def _entries(self, texts: Ragged) -> Ragged:
        """Return the cache indices of each text's pieces, encoding and caching any misses."""
        if self._pieces.nbytes > CACHE_BYTES:
            self._forget()
        pieces = (
            pre_tokenize(texts)
            if self._rule
            else Ragged(texts.values, np.unique(texts.offsets))
        )
        encoded = pieces.to_binary().dictionary_encode()
        hits = pc.index_in(self._pieces, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._remember(encoded.dictionary.take(misses))
        text_offsets = np.searchsorted(pieces.offsets, texts.offsets)
        return Ragged(cache_indices[encoded.indices.to_numpy()], text_offsets)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache new pieces, plain words first, and return each piece's cache index."""
        strings = _decode_utf8(pieces)
        is_plain = np.zeros(len(pieces), bool)
        parts = [self._ids]
        if self._rule:
            is_plain = pc.match_substring_regex(strings, PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            pre_tokens = self._rule.pre_tokens(strings.filter(is_plain))
            parts.append(self._encoder.encode_pre_tokens(pre_tokens))
        parts.append(
            self._encoder.encode_strings(strings.filter(~is_plain).to_pylist())
        )
        order = np.argsort(~is_plain, kind="stable")
        cache_indices = len(self._pieces) + np.argsort(order, kind="stable")
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(order)])
        self._ids = Ragged.concat(parts)
        return cache_indices

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = Ragged.from_sizes(np.zeros(0, np.int32), [])


def _decode_utf8(pieces: pa.Array) -> pa.Array:
    """Decode as UTF-8, replacing invalid bytes with U+FFFD since Spark does not validate strings."""
    try:
        return pieces.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        )
