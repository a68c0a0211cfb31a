"""Wu-Manber multi-pattern search (1994) over arrays of token ids.

Each cursor hashes the last block of symbols in its window. The shift table gives the distance it
can advance without missing a match. Only when the shift is zero are the patterns ending in that
block compared with the text. The scan is vectorized by splitting the text into stripes and
advancing one cursor per stripe in lockstep.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickledger.llm.ragged import concat_ranges, mix64

BLOCK_SYMBOLS = 3
STRIPE_SYMBOLS = 256


class WuManber:
    """Multi-pattern matcher for the rows of ``patterns``, a matrix of non-negative symbols."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_SYMBOLS, (self.length + 1) // 2)
        self.slot_bits = min(patterns.size.bit_length() + 2, 24)

        self.shifts = np.full(
            1 << self.slot_bits, self.length - self.block + 1, np.int16
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self.bucket_members = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_members]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(text) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(text, self.length)
        candidates = self._stops(windows)
        keys = self._bucket_keys(windows[candidates])
        bucket_starts = np.searchsorted(self.bucket_keys, keys, "left")
        counts = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(candidates, counts)
        pattern_ids = self.bucket_members[concat_ranges(bucket_starts, counts)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), STRIPE_SYMBOLS)
        stripe_ends = np.minimum(cursors + STRIPE_SYMBOLS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._slots(windows[cursors, -self.block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stripe_ends
            cursors = cursors[is_active]
            stripe_ends = stripe_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self.slot_bits)

    def _bucket_keys(self, sequences: np.ndarray) -> np.ndarray:
        """Combine the last block's bucket with a prefix hash to narrow down large buckets."""
        bucket = self._slots(sequences[:, -self.block :])
        return (bucket << 32) | (_hash_rows(sequences[:, : -self.block]) >> 32)


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(matrix), np.uint64)
    for column in matrix.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes
