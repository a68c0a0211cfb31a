"""Compute one tile of the product of a document-by-shingle incidence matrix and its transpose."""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from clickledger.llm.ragged import (
    Ragged,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)

# Dense multiplication is cheaper for columns contributing to at least this fraction of tile cells.
DENSITY_THRESHOLD = 1 / 256
DENSE_COLUMNS = 1_024
PRODUCTS_PER_STEP = 1 << 20

Counts = TypeVar("Counts", np.ndarray, Column)


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the columns shared by each left/right row pair. Rows must list distinct columns."""
    columns, column_indices = np.unique(
        np.append(left.values, right.values), return_inverse=True
    )
    left_columns = _transpose(left, column_indices[: len(left.values)], len(columns))
    right_columns = _transpose(right, column_indices[len(left.values) :], len(columns))
    pair_counts = left_columns.sizes * right_columns.sizes
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts >= DENSITY_THRESHOLD * overlaps.size

    dense_ids = np.flatnonzero(is_dense)
    for start in range(0, len(dense_ids), DENSE_COLUMNS):
        column_ids = dense_ids[start : start + DENSE_COLUMNS]
        left_block = left_columns.take(column_ids)
        right_block = right_columns.take(column_ids)
        overlaps += (
            _densify(left_block, len(left)).T @ _densify(right_block, len(right))
        ).astype(np.int64)

    sparse_ids = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in bounded_slices(
        sizes_to_offsets(pair_counts[sparse_ids]), PRODUCTS_PER_STEP
    ):
        left_block = left_columns.take(sparse_ids[batch])
        right_block = right_columns.take(sparse_ids[batch])
        column = left_block.owners()
        right_rows = right_block.values[
            concat_ranges(right_block.offsets[column], right_block.sizes[column])
        ]
        flat_indices = (
            np.repeat(left_block.values * len(right), right_block.sizes[column])
            + right_rows
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def meets_jaccard_threshold(
    overlap: Counts, size_sum: Counts, threshold: Fraction
) -> Counts:
    """Check ``overlap / (size_sum - overlap) >= threshold`` for NumPy arrays or Spark columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node id in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _transpose(rows: Ragged, columns: np.ndarray, n_columns: int) -> Ragged:
    """Build an inverted index from each column to the rows that contain it."""
    sizes = np.bincount(columns, minlength=n_columns)
    return Ragged.from_sizes(rows.owners()[np.argsort(columns)], sizes)


def _densify(columns: Ragged, n_rows: int) -> np.ndarray:
    matrix = np.zeros((len(columns), n_rows), np.float32)
    matrix[columns.owners(), columns.values] = 1
    return matrix
