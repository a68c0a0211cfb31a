"""Ragged arrays: variable-length rows in a flat NumPy array, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``limit`` values and return their starts and sizes."""
    n_chunks = -(-sizes // limit)
    offsets = limit * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    return starts.repeat(n_chunks) + offsets, np.minimum(
        sizes.repeat(n_chunks) - offsets, limit
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the prior row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices totaling at most ``limit`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Ragged:
    """Ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(
        cls, values: np.ndarray, sizes: np.ndarray | Sequence[int]
    ) -> Ragged:
        """Build a ragged array from flat values and row sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Ragged:
        """Read an Arrow string or binary column's bytes as ``dtype``. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls.from_sizes(np.zeros(0, dtype), [])
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concat(cls, parts: Sequence[Ragged]) -> Ragged:
        """Concatenate the rows of one or more ragged arrays, in order."""
        return cls.from_sizes(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def __getitem__(self, rows: slice) -> Ragged:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged.from_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def sum_rows(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``weights``, which holds one integer per value."""
        return np.diff(sizes_to_offsets(weights)[self.offsets])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.from_sizes(self.values[mask], self.sum_rows(mask))

    def batches(self, limit: int) -> Iterator[Ragged]:
        """Yield batches of rows as defined by ``bounded_slices``."""
        return (self[rows] for rows in bounded_slices(self.offsets, limit))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's bytes."""
        values = np.ascontiguousarray(self.values)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(values)]
        )

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
