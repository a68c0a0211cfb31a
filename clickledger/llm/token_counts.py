"""Token counting with vectorized byte-pair encoding (BPE) over batches of pre-tokens.

A batch's pre-tokens are stored in one ragged array. Each pass merges the lowest-ranked pair of
every pre-token and removes fully merged pre-tokens from the active set. The final symbols are the
tokens. The tokenizer library is used only for Unicode normalization and pre-tokenization.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickledger.llm.ragged import Ragged, sizes_to_offsets, run_start_mask
from clickledger.llm.texts import BatchFunction, map_texts
from clickledger.llm.tokenizing import (
    BYTE_ALPHABET,
    CachingEncoder,
    TokenizerFile,
    is_literal,
    pipeline_steps,
)

NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` using a byte-level BPE ``tokenizers`` file.

    Counts match the library's without truncation, padding or added special tokens. A special token
    that appears in a text counts as one token. No shuffle is required.

    Null and empty texts count as 0, and long texts are not truncated. Rows are counted
    independently, so duplicate rows and null ids are preserved, and empty input produces empty
    output. Other columns are kept, except that existing ``n_bytes`` or ``n_tokens`` are replaced.
    """
    file = TokenizerFile.read(tokenizer_path)
    encoder, rule = ArrayBpe(file), file.word_rule()

    def make_batch_fn() -> BatchFunction:
        caching_encoder = CachingEncoder(encoder, rule)
        return lambda texts: {
            "n_bytes": texts.sizes,
            "n_tokens": caching_encoder.count(texts),
        }

    return map_texts(docs, make_batch_fn, "n_bytes long, n_tokens long")


class MergeTable:
    """BPE merge rules, given as rows of (left, right, merged) symbols in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.T
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge must rank after the merges that make its parts")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)

    def merge(self, sequences: Ragged) -> Ragged:
        """Merge pairs in each symbol sequence until no rule applies. Sequences must be non-empty."""
        symbols = sequences.values
        sizes = sequences.sizes
        rows = np.arange(len(sequences))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        completed = [sequences[0:0]]
        completed_rows = [rows[:0]]
        while len(rows):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == NO_MERGE
            is_active = np.repeat(~done, sizes)
            completed.append(Ragged.from_sizes(symbols[~is_active], sizes[done]))
            completed_rows.append(rows[done])

            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == np.repeat(min_ranks, sizes)))
            )
            merged = self._merged[ranks[merge_starts]]
            is_active[merge_starts + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            ranks = ranks[active_indices]
            sizes = (sizes - np.diff(np.searchsorted(merge_starts, offsets)))[~done]
            rows = rows[~done]

            merged_indices = np.searchsorted(active_indices, merge_starts)
            symbols[merged_indices] = merged
            for left in (merged_indices - 1, merged_indices):
                ranks[left] = self._rank(
                    symbols[left], symbols.take(left + 1, mode="clip")
                )
        return Ragged.concat(completed).take(np.argsort(np.concatenate(completed_rows)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)


class ArrayBpe:
    """Encodes strings with a tokenizer file's vocabulary and a ``MergeTable``."""

    def __init__(self, file: TokenizerFile) -> None:
        spec = json.loads(file.content)
        _require_byte_level_bpe(spec)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = spec["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            [vocabulary[part] for part in (*pair, "".join(pair))] for pair in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner_ids = np.array(
            [vocabulary[byte] for byte in BYTE_ALPHABET], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[byte + word_suffix] for byte in BYTE_ALPHABET], np.int32
        )

    def encode_pre_tokens(self, pre_tokens: Ragged) -> Ragged:
        """Return the token ids of each pre-token."""
        return self._table.merge(self._symbols(pre_tokens))

    def encode_strings(self, strings: list[str]) -> Ragged:
        """Return the token ids of each string."""
        pre_tokens, bounds, special_ids = [], [0], {}
        for string in strings:
            for part in self._special.split(string):
                if part in self._special_ids:
                    # Use a one-symbol placeholder for the special token; its id is filled in below.
                    special_ids[len(pre_tokens)] = self._special_ids[part]
                    pre_tokens.append("?")
                else:
                    pre_tokens += self._pre_tokenize(part)
            bounds.append(len(pre_tokens))
        char_to_byte = {
            ord(character): code for code, character in enumerate(BYTE_ALPHABET)
        }
        data = np.frombuffer(
            "".join(pre_tokens).translate(char_to_byte).encode("latin-1"), np.uint8
        )
        sequences = self._symbols(Ragged.from_sizes(data, list(map(len, pre_tokens))))
        sequences.values[sequences.offsets[list(special_ids)]] = list(
            special_ids.values()
        )
        tokens = self._table.merge(sequences)
        return Ragged(tokens.values, tokens.offsets[bounds])

    def _symbols(self, pre_tokens: Ragged) -> Ragged:
        symbols = self._inner_ids[pre_tokens.values]
        last_indices = pre_tokens.offsets[1:] - 1
        symbols[last_indices] = self._final_ids[pre_tokens.values[last_indices]]
        return Ragged(symbols, pre_tokens.offsets)

    def _pre_tokenize(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [token for token, _ in self._pre_tokenizer.pre_tokenize_str(text)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting with the first."""
    is_run_start = run_start_mask(starts - np.arange(len(starts)))
    run_starts = np.maximum.accumulate(np.where(is_run_start, starts, 0))
    return starts[(starts - run_starts) % 2 == 0]


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or all(
            step["type"] != "ByteLevel"
            for step in pipeline_steps(spec["pre_tokenizer"])
        )
        or not all(map(is_literal, spec["added_tokens"]))
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
