"""Length bucketing with padding-minimizing boundaries, and batching under a token budget.

Each sequence is padded to the upper boundary of its bucket. Optimal boundaries are computed from
the length histogram, which has at most ``max_length`` rows regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.ragged import sizes_to_offsets
from clickledger.operators.large_groups import with_running_totals
from clickledger.sources.tables import materialize


def pack_into_buckets(
    lengths_df: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign each sequence to a length bucket, a batch and a slot within that batch.

    ``lengths_df`` must have ``doc_id`` and ``n_tokens``. Documents longer than ``max_length`` are
    split into consecutive sequences, so no tokens are dropped. Within a bucket, sequences are
    ordered by a hash of their id and grouped into batches of at most ``batch_tokens`` tokens,
    including padding. Only the last batch of a bucket can be partial, and the result is
    independent of partitioning.

    Returns one row per sequence: ``doc_id``, ``token_start`` (offset in the document),
    ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` (contiguous from 0) and ``slot``.

    A null, zero or negative length produces one row with 0 tokens and null assignment columns.
    Duplicate rows each get their own slots, and null ids are preserved. Ties between boundaries
    resolve to the smaller one. Other columns are ignored. Empty input gives an empty result.
    """
    if not (1 <= max_length <= batch_tokens and n_buckets >= 1):
        raise ValueError(
            "a batch must hold the longest sequence, and there must be a bucket"
        )
    sequences = materialize(_split_into_sequences(lengths_df, max_length))
    nonempty = sequences.where(F.col("n_tokens") > 0)
    histogram = np.array(
        sorted(nonempty.groupBy("n_tokens").count().collect()), np.int64
    )
    lengths, counts = histogram.reshape(-1, 2).T

    boundaries = np.array(
        optimal_boundaries(lengths, counts, n_buckets) or [max_length]
    )
    bucket_counts = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, boundaries, "right")],
        prepend=0,
    )
    batch_sizes = batch_tokens // boundaries
    batch_offsets = sizes_to_offsets(-(-bucket_counts // batch_sizes))[:-1]

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<long>")[F.col("bucket")]

    bucket = sum(
        (F.col("n_tokens") > int(boundary)).cast("int") for boundary in boundaries
    )
    sort_keys = [
        F.xxhash64("doc_id", "token_start"),
        F.col("doc_id"),
        F.col("token_start"),
    ]
    ranked = with_running_totals(
        nonempty.withColumn("bucket", bucket),
        ["bucket"],
        [*sort_keys, F.col("row")],
        {"rows": F.lit(1)},
    )
    rank = F.col("running_rows") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    assigned = ranked.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets) + F.call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )
    empty = sequences.where(F.col("n_tokens") == 0).drop("row")
    return assigned.unionByName(empty, allowMissingColumns=True)


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` upper bounds that minimize padding for ascending ``lengths``."""
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    prefix_counts = sizes_to_offsets(counts)
    upper_bounds = np.append(0, lengths)
    cost = upper_bounds * prefix_counts
    backpointers = []
    for _ in range(n_buckets - 1):
        cost, splits = _add_bucket(cost, upper_bounds, prefix_counts)
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [int(upper_bounds[end]) for end in reversed(ends) if end]


def _add_bucket(
    cost: np.ndarray, upper_bounds: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one dynamic programming step, where ``cost[end]`` covers the first ``end`` lengths.

    Returns the costs with one more bucket and that bucket's start index for each end. The optimal
    start is non-decreasing in the end index, so divide and conquer takes ``O(n log n)`` overall.
    """
    new_cost = np.zeros_like(cost)
    splits = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 2)]
    while stack:
        first_end, last_end, low, high = stack.pop()
        if first_end <= last_end:
            end = (first_end + last_end) // 2
            starts = slice(low, min(high, end - 1) + 1)
            totals = cost[starts] + upper_bounds[end] * (
                prefix_counts[end] - prefix_counts[starts]
            )
            best_start = low + int(totals.argmin())
            new_cost[end], splits[end] = totals[best_start - low], best_start
            stack += [
                (first_end, end - 1, low, best_start),
                (end + 1, last_end, best_start, high),
            ]
    return new_cost, splits


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` tokens.

    ``row`` is a unique tiebreaker, so even identical sequences can be distributed across tasks.
    """
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    return lengths_df.select(
        "doc_id", total.alias("total"), F.explode(starts).alias("start")
    ).select(
        "doc_id",
        F.col("start").alias("token_start"),
        F.least(F.col("total") - F.col("start"), F.lit(max_length)).alias("n_tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
