"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes, those at positions in the cover, is fully ranked. For any two
positions there is a shift smaller than the period that moves both into the sample. Suffixes that
share a prefix of at least one period can therefore be compared using two stored ranks, regardless
of the prefix length. Each bucket of the suffix array can be sorted independently, then discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clickledger.llm.ragged import run_start_mask

PERIOD = 64
# A minimum difference cover: every residue modulo the period is a difference of two elements.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# A sort key packs the tie group id in its high bits, and five text bytes or a rank in its low bits.
KEY_BYTES = 5
KEY_BITS = 8 * KEY_BYTES
MAX_TEXT_BYTES = 2 << (64 - KEY_BITS)
WORD_BYTES = 8
BUCKET_SUFFIXES = 1 << 16

_IN_COVER = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
_SHIFTS = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)
_COVER_SLOTS = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a byte array. The difference cover sample is ranked on construction."""

    def __init__(self, text: np.ndarray) -> None:
        if len(text) >= MAX_TEXT_BYTES:
            raise ValueError(f"one text must have under {MAX_TEXT_BYTES} bytes")
        self._length = len(text)
        padded = np.append(text, np.zeros(PERIOD + WORD_BYTES, np.uint8))
        self._words = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions, one bucket at a time.

        Suffixes that begin with the same ``KEY_BYTES`` bytes share a bucket.
        """
        prefix_keys = self._key_at(positions)
        stride = max(bucket_suffixes // 64, 1)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[:: bucket_suffixes // stride][1:]
        )
        buckets = np.searchsorted(splitters, prefix_keys)
        for bucket in range(len(splitters) + 1):
            ordering = self._sort_by_period(positions[buckets == bucket])
            self._break_ties(ordering)
            if len(ordering.positions):
                yield ordering.positions

    def matches_previous(self, suffixes: np.ndarray, prefix_length: int) -> np.ndarray:
        """Flag suffixes whose first ``prefix_length`` bytes (8 or more) match the previous suffix."""
        candidates = np.arange(1, len(suffixes))
        for offset in (
            *range(0, prefix_length - WORD_BYTES, WORD_BYTES),
            prefix_length - WORD_BYTES,
        ):
            words = self._words[offset:].view(np.uint64)
            candidates = candidates[
                words[suffixes[candidates]] == words[suffixes[candidates - 1]]
            ]
        matches = np.zeros(len(suffixes), bool)
        matches[candidates] = True
        return matches

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling; shifts by whole periods stay within the sample."""
        sample = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        ordering = self._sort_by_period(sample[sample < self._length])
        prefix_length = PERIOD
        while True:
            self._ranks[_sample_index(ordering.positions)] = np.cumsum(ordering.heads)
            if len(ordering.tied) == 0:
                return
            ordering.refine(self._rank_at(ordering.tied_positions + prefix_length))
            prefix_length *= 2

    def _sort_by_period(self, positions: np.ndarray) -> _PartialOrdering:
        ordering = _PartialOrdering(positions)
        for offset in range(0, PERIOD, KEY_BYTES):
            ordering.refine(self._key_at(ordering.tied_positions + offset))
        return ordering

    def _break_ties(self, ordering: _PartialOrdering) -> None:
        """Quicksort all tie groups at once; each comparison looks up two sample ranks."""
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            positions = ordering.tied_positions
            group_starts = np.flatnonzero(ordering.heads[ordering.tied])
            sizes = np.diff(group_starts, append=len(positions))
            pivots = np.repeat(positions[group_starts + rng.integers(sizes)], sizes)
            shifts = _SHIFTS[positions % PERIOD, pivots % PERIOD]
            rank_diff = self._rank_at(positions + shifts) - self._rank_at(
                pivots + shifts
            )
            ordering.refine(np.sign(rank_diff) + 1)

    def _key_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions] >> (64 - KEY_BITS)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return sort keys for sample positions. Keys decrease with distance past the text's end."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        signed_ranks = np.where(
            positions < self._length, ranks, self._length - positions
        )
        return signed_ranks + (1 << (KEY_BITS - 1))


class _PartialOrdering:
    """Partially sorted positions: ``heads`` marks group starts, ``tied`` indexes unresolved ties."""

    def __init__(self, positions: np.ndarray) -> None:
        self.positions = positions
        self.tied = np.arange(len(positions))
        self.heads = self.tied == 0

    @property
    def tied_positions(self) -> np.ndarray:
        return self.positions[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort within each tie group, given one key per tied position."""
        group_ids = np.cumsum(self.heads[self.tied], dtype=np.uint64)
        keys = (group_ids << KEY_BITS) | keys.view(np.uint64)
        order = np.argsort(keys)
        self.positions[self.tied] = self.tied_positions[order]
        is_group_start = self.heads[self.tied] = run_start_mask(keys[order])
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_SLOTS[positions % PERIOD]
