"""Panel regression of revenue on spend across many channels.

The revenue of each series, such as a product or a market, is explained by

- a per-series baseline, and shared calendar terms scaled by the size of the series;
- each channel's spend, transformed by geometric adstock (carryover into all later periods) and
  then by saturation (diminishing returns within a period).

Series change their spend at different times, which identifies channels that are collinear in
aggregate. Each task processes one block of series at a time and returns only Gram matrices.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.models.least_squares import (
    fit_coefficients,
    squared_error,
    sum_gram_matrices,
    residualizing_matrix,
)
from clickledger.session import using_all_cores
from clickledger.sources.tables import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Periods are split into contiguous folds. The last folds are held out from the shape search.
FOLDS = 10
HELD_OUT_FOLDS = 2
# Student's t critical value for a two-sided 95% interval with FOLDS - 1 degrees of freedom.
CRITICAL_VALUE_95 = 2.26

SHAPE_LIMIT = 0.99
SEARCH_STEPS = (0.2, 0.05, 0.01)

# Elements per dense array in a block: enough to amortize NumPy overhead while fitting in CPU cache.
BLOCK_CELLS = 1 << 16


class ResponseShape(NamedTuple):
    """Adstock and saturation parameters, each ranging from 0 to ``SHAPE_LIMIT``.

    Attributes:
        decay: The fraction of a period's effect that carries over to the next period.
        saturation: The fraction of the return lost at a typical period's spend.
    """

    decay: float
    saturation: float


class ResponseFit(NamedTuple):
    """A fitted model. The arrays have one entry per channel.

    Attributes:
        mean_return: Incremental revenue per unit of spend.
        low: The lower bound of its 95% confidence interval, conditional on the shape.
        high: The upper bound of that interval.
        marginal_return: Incremental revenue from one additional unit of spend.
        shape: The best-fitting shape.
        holdout_r_squared: R-squared on the holdout periods of a model fitted to the training
            periods; None if the holdout has no variation.
    """

    mean_return: np.ndarray
    low: np.ndarray
    high: np.ndarray
    marginal_return: np.ndarray
    shape: ResponseShape
    holdout_r_squared: float | None


def fit_response(
    cells: DataFrame, n_channels: int, calendar: np.ndarray
) -> ResponseFit:
    """Fit the model to data with one row per ``series``, ``period`` and ``channel``.

    Periods and channels are zero-indexed, and ``calendar`` holds the shared terms for each period.
    Rows have ``cost`` and ``revenue``; rows with a null channel contribute only revenue.
    """
    with using_all_cores(cells.sparkSession):
        panel = materialize(_collect_series_arrays(cells))
    revenue, cost, n_obs = panel.agg(
        _absolute_total("revenue"),
        _absolute_total("cost"),
        F.sum(len(calendar) - F.array_min("period")),
    ).first()
    # The prior assumes that a channel's return is at most roughly total revenue over total cost.
    prior_variance = max(revenue / cost, 1e-6) ** 2
    fold_ids = FOLDS * np.arange(len(calendar)) // len(calendar)
    is_training = fold_ids < FOLDS - HELD_OUT_FOLDS

    def compute_training_errors(shapes: Sequence[ResponseShape]) -> list[float]:
        def iter_shape_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for block in _iter_series_blocks(batch, n_channels, calendar):
                yield from enumerate(block.grams(shapes, [is_training]))

        grams = [
            gram
            for _, gram in sorted(sum_gram_matrices(panel, iter_shape_grams).items())
        ]
        return [
            squared_error(gram, fit_coefficients(gram, n_channels)) for gram in grams
        ]

    shape = search_shape(compute_training_errors)

    def iter_fold_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for block in _iter_series_blocks(batch, n_channels, calendar):
            yield from enumerate(
                block.grams([shape], [fold_ids == fold for fold in range(FOLDS)])
            )

    grams = [
        gram for _, gram in sorted(sum_gram_matrices(panel, iter_fold_grams).items())
    ]
    total = sum(grams)
    holdout = sum(grams[-HELD_OUT_FOLDS:])
    noise_variance = squared_error(total, fit_coefficients(total, n_channels)) / max(
        n_obs - len(total), 1
    )
    penalty = noise_variance / prior_variance + 1e-12 * max(np.trace(total), 1.0)

    coefs = fit_coefficients(total, n_channels, penalty)[:n_channels]
    margins = CRITICAL_VALUE_95 * _standard_errors(
        grams, coefs, penalty, prior_variance
    )
    holdout_error = squared_error(
        holdout, fit_coefficients(total - holdout, n_channels, penalty)
    )
    mean, marginal = _average_and_marginal_response(panel, n_channels, calendar, shape)
    return ResponseFit(
        mean_return=coefs * mean,
        low=np.maximum(coefs - margins, 0) * mean,
        high=(coefs + margins) * mean,
        marginal_return=coefs * marginal,
        shape=shape,
        holdout_r_squared=(
            1 - holdout_error / float(holdout[-1, -1]) if holdout[-1, -1] else None
        ),
    )


def search_shape(
    error_fn: Callable[[Sequence[ResponseShape]], list[float]],
) -> ResponseShape:
    """Find the lowest-error shape by coarse-to-fine grid search, recentring on the best point."""
    errors: dict[ResponseShape, float] = {}
    best = ResponseShape(0.4, 0.4)
    for step in SEARCH_STEPS:
        while True:
            axes = (
                np.add.outer(best, step * np.arange(-2, 3))
                .clip(0, SHAPE_LIMIT)
                .round(6)
            )
            grid = {
                ResponseShape(*point) for point in itertools.product(*axes.tolist())
            }
            if candidates := sorted(grid - errors.keys()):
                errors.update(zip(candidates, error_fn(candidates), strict=True))
            centre, best = best, min(errors, key=errors.get)
            if np.abs(np.subtract(best, centre)).max() < 1.5 * step:
                break
    return best


class _SeriesBlock:
    """Series with the same start period, as dense arrays indexed by channel, period and series."""

    def __init__(
        self, rows: pa.RecordBatch, n_channels: int, calendar: np.ndarray
    ) -> None:
        series = rows["period"].value_parent_indices().to_numpy()
        period, channel, cost, revenue = (
            rows[name].flatten().to_numpy()
            for name in ("period", "channel", "cost", "revenue")
        )
        is_paid = (channel >= 0) & (cost > 0)
        self._spend = np.zeros((n_channels, len(calendar), len(rows)))
        self._spend[channel[is_paid], period[is_paid], series[is_paid]] = cost[is_paid]
        total_spend = self._spend.sum(axis=1, keepdims=True)
        n_paid_periods = np.count_nonzero(self._spend, axis=1, keepdims=True)
        self._usual = np.where(
            n_paid_periods, total_spend / np.maximum(n_paid_periods, 1), 1.0
        )
        self._revenue = np.zeros((len(calendar), len(rows)))
        np.add.at(self._revenue, (period, series), revenue)
        self._has_begun = np.arange(len(calendar)) >= period.min()
        self._calendar = calendar
        self._carried: dict[float, np.ndarray] = {}

    def acting_spend(self, shape: ResponseShape) -> tuple[np.ndarray, np.ndarray]:
        """Return the adstocked spend for each period and its saturation damping factor."""
        if shape.decay not in self._carried:
            carryover = self._carried[shape.decay] = (1 - shape.decay) * self._spend
            for period in range(1, len(self._calendar)):
                carryover[:, period] += shape.decay * carryover[:, period - 1]
        adstock = self._carried[shape.decay]
        curvature = shape.saturation / (1 - shape.saturation) / self._usual
        return adstock, 1 / (1 + adstock * curvature)

    def grams(
        self, shapes: Sequence[ResponseShape], masks: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the Gram matrix of the observations for each shape and period mask.

        An observation holds the channel responses, calendar terms and revenue of one series in
        one period. Demeaning over the union of the masks removes the baseline. Dividing by the
        square root of series size stops large series, whose revenue is noisier, from dominating
        the fit. Calendar terms differ between series only by a scale factor, so their cross
        products are computed once for the block.
        """
        is_included = np.any(masks, axis=0) & self._has_begun
        weights = is_included / max(is_included.sum(), 1)
        size = weights @ (np.abs(self._revenue) + self._spend.sum(axis=0))
        scale = 1 / np.sqrt(np.where(size, size, 1.0))
        calendar = self._calendar - weights @ self._calendar
        for shape in shapes:
            adstock, damping = self.acting_spend(shape)
            series_terms = np.concatenate([adstock * damping, self._revenue[None]])
            series_terms -= (weights @ series_terms)[:, None]
            series_terms *= scale
            for mask in masks:
                periods = np.flatnonzero(mask & is_included)
                yield _compute_gram_matrix(
                    series_terms.take(periods, axis=1), calendar[periods], size * scale
                )


def _iter_series_blocks(
    batch: pa.RecordBatch, n_channels: int, calendar: np.ndarray
) -> Iterator[_SeriesBlock]:
    """Yield a batch's series in blocks of up to ``BLOCK_CELLS`` elements, or one series if larger."""
    periods = batch["period"]
    starts = np.full(len(batch), len(calendar))
    np.minimum.at(
        starts, periods.value_parent_indices().to_numpy(), periods.flatten().to_numpy()
    )
    block_size = max(BLOCK_CELLS // (n_channels * len(calendar)), 1)
    for start in np.unique(starts):
        indices = np.flatnonzero(starts == start)
        for offset in range(0, len(indices), block_size):
            yield _SeriesBlock(
                batch.take(indices[offset : offset + block_size]), n_channels, calendar
            )


def _compute_gram_matrix(
    series_terms: np.ndarray, shared: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix over (period, series) rows without building the design matrix.

    Each row has the columns of ``series_terms``, which is indexed by column, period and series.
    The period's ``shared`` terms, scaled by the series' factor, go before the last column.
    """
    n_columns = len(series_terms) + shared.shape[1]
    series_cols = [*range(len(series_terms) - 1), n_columns - 1]
    shared_cols = slice(len(series_terms) - 1, -1)
    columns = series_terms.reshape(len(series_terms), -1)
    gram = np.empty((n_columns, n_columns))
    gram[np.ix_(series_cols, series_cols)] = columns @ columns.T
    gram[series_cols, shared_cols] = series_terms @ factors @ shared
    gram[shared_cols, series_cols] = gram[series_cols, shared_cols].T
    gram[shared_cols, shared_cols] = (factors @ factors) * (shared.T @ shared)
    return gram


def _absolute_total(name: str) -> Column:
    return F.sum(F.aggregate(name, F.lit(0.0), lambda acc, value: acc + F.abs(value)))


def _collect_series_arrays(cells: DataFrame) -> DataFrame:
    """Collect each series into arrays, whose length is bounded by the period and channel counts."""
    fields = {
        "period": F.col("period"),
        "channel": F.coalesce("channel", F.lit(-1)),
        "cost": F.coalesce("cost", F.lit(0.0)),
        "revenue": F.coalesce("revenue", F.lit(0.0)),
    }
    projected_df = cells.select(
        "series", *(value.alias(name) for name, value in fields.items())
    )
    # Repartition first: map-side aggregation would add a sort without reducing the shuffle size.
    by_series = projected_df.repartition("series").groupBy("series")
    collected_df = by_series.agg(F.collect_list(F.struct(*fields)).alias("cells"))
    return collected_df.select(*(f"cells.{name}" for name in fields))


def _standard_errors(
    grams: Sequence[np.ndarray],
    coefs: np.ndarray,
    penalty: float,
    prior_variance: float,
) -> np.ndarray:
    """Return the larger of the i.i.d. and fold-clustered standard errors for each coefficient."""
    transform = residualizing_matrix(sum(grams), len(coefs))
    fold_grams = np.array([transform.T @ gram @ transform for gram in grams])
    inverse = np.linalg.inv(
        fold_grams.sum(axis=0)[:-1, :-1] + penalty * np.eye(len(coefs))
    )
    influences = (fold_grams[:, :-1] @ np.append(-coefs, 1.0)) @ inverse
    clustered_variance = (influences**2).sum(axis=0) * FOLDS / (FOLDS - 1)
    return np.sqrt(
        np.maximum(penalty * prior_variance * np.diag(inverse), clustered_variance)
    )


def _average_and_marginal_response(
    panel: DataFrame, n_channels: int, calendar: np.ndarray, shape: ResponseShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each channel's average and marginal response per unit of spend after saturation."""

    def iter_channel_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for block in _iter_series_blocks(batch, n_channels, calendar):
            adstock, damping = (
                values.reshape(n_channels, -1) for values in block.acting_spend(shape)
            )
            # The Gram matrix of these columns sums adstock weighted by 1, damping and damping squared.
            columns = np.stack([np.sqrt(adstock), np.sqrt(adstock) * damping], axis=1)
            yield from enumerate(columns @ columns.swapaxes(1, 2))

    sums = np.array(
        [
            gram
            for _, gram in sorted(sum_gram_matrices(panel, iter_channel_grams).items())
        ]
    )
    return sums[:, 0, 1] / sums[:, 0, 0], sums[:, 1, 1] / sums[:, 0, 0]
