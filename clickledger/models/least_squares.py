"""Distributed least squares: Spark aggregates rows into a small Gram matrix that is solved locally.

In a Gram matrix, the first ``num_effects`` columns are the effects of interest, the last is the
target, and those in between are unconstrained control variables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SWEEPS = 2_000

# Singular values of the control block below this fraction of the largest are rounding noise.
RANK_TOLERANCE = 1e-12


def gram_matrices(
    df: DataFrame, get_observations: Callable[[tuple], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Sum ``matrix.T @ matrix`` by key over the pairs ``get_observations`` yields for each row.

    The caller must bound the number of keys and columns; the number of rows is unbounded.
    """

    def compute_row_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for row in batch.to_pandas().itertuples():
            for key, matrix in get_observations(row):
                yield key, matrix.T @ matrix

    return sum_gram_matrices(df, compute_row_grams)


def sum_gram_matrices(
    df: DataFrame,
    compute_grams: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum Gram matrices by key, like ``gram_matrices`` but with a per-batch callback."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, gram in compute_grams(batch):
                sums[key] = sums.get(key, 0.0) + gram
        for key, gram in sums.items():
            yield pa.RecordBatch.from_pydict({"key": [key], "gram": [gram.ravel()]})

    flattened_grams = (
        df.mapInArrow(sum_partition, "key long, gram array<double>")
        .select("key", F.posexplode("gram").alias("cell", "value"))
        .groupBy("key", "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "value")))["value"])
    )
    return {
        key: np.reshape(values, (math.isqrt(len(values)), -1))
        for key, values in flattened_grams.collect()
    }


def residualizing_matrix(gram: np.ndarray, num_effects: int) -> np.ndarray:
    """Return the matrix that maps a row to its effects and target, with controls partialled out."""
    control_cols = slice(num_effects, -1)
    output_cols = [*range(num_effects), len(gram) - 1]
    transform = np.eye(len(gram))[:, output_cols]
    inverse = np.linalg.pinv(
        gram[control_cols, control_cols], RANK_TOLERANCE, hermitian=True
    )
    transform[control_cols] = -inverse @ gram[control_cols, output_cols]
    return transform


def fit_coefficients(
    gram: np.ndarray, num_effects: int, penalty: float = 0.0
) -> np.ndarray:
    """Fit the coefficients that predict the target from all other columns.

    Effect coefficients are constrained to be non-negative. They also get a ridge (L2) ``penalty``,
    which stabilizes weakly identified effects.
    """
    transform = residualizing_matrix(gram, num_effects)
    residual_gram = transform.T @ gram @ transform
    hessian = residual_gram[:-1, :-1] + penalty * np.eye(num_effects)
    target = residual_gram[:-1, -1]

    # An effect that is collinear with the controls keeps a coefficient of 0.
    identifiable = np.flatnonzero(
        np.diag(residual_gram)[:-1] > 1e-9 * np.diag(gram)[:num_effects]
    )
    weights = np.zeros(num_effects)
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for i in identifiable:
            step = (target[i] - hessian[i] @ weights) / hessian[i, i]
            weights[i] = max(0.0, weights[i] + step)
        if np.allclose(weights, previous_weights, rtol=1e-9, atol=1e-12):
            break
    return (transform @ np.append(weights, -1.0))[:-1]


def squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the residual sum of squares of ``coefficients`` on the rows summarized by ``gram``."""
    residual_weights = np.append(-coefficients, 1.0)
    return max(float(residual_weights @ gram @ residual_weights), 0.0)
