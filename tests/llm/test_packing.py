"""Test bucket boundaries against an exhaustive search, and check batch invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.packing import optimal_boundaries, pack_into_buckets
from clickledger.llm.queries import length_bucket_batches, token_counts
from tests.inputs import make_df
from tests.llm.corpus import sort_rows


def total_padding(histogram, boundaries):
    return sum(
        count
        * (min(boundary for boundary in boundaries if boundary >= length) - length)
        for length, count in histogram.items()
    )


def min_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    return min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def make_lengths_df(spark, rows):
    return make_df(spark, "doc_id bigint, n_tokens bigint", rows)


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(*np.array(sorted(histogram.items())).T, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min_padding(histogram, n_buckets)


def test_batches_preserve_all_tokens_and_respect_token_budget(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 30 if doc_id % 3 else rng.randrange(1, 40)) for doc_id in range(600)
    ]
    rows += [(700, 32), (701, 33), (702, 5_000), (703, 7), (703, 7), (None, 9)]
    no_token_rows = [(800, 0), (801, None), (802, -4)]
    plan = pack_into_buckets(
        make_lengths_df(spark, rows + no_token_rows), 32, 3, 200
    ).collect()
    repartitioned_df = pack_into_buckets(
        make_lengths_df(spark, rows + no_token_rows).repartition(7), 32, 3, 200
    )
    assert sort_rows(repartitioned_df.collect()) == sort_rows(plan)

    assert sorted(row for row in plan if not row.n_tokens) == [
        (doc_id, 0, 0, None, None, None, None) for doc_id, _ in no_token_rows
    ]
    packed_rows = [row for row in plan if row.n_tokens]
    assert sort_rows(row[:3] for row in packed_rows) == sort_rows(
        (doc_id, start, min(n_tokens - start, 32))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens, 32)
    )
    histogram = Counter(row.n_tokens for row in packed_rows)
    assert sum(row.padded_length - row.n_tokens for row in packed_rows) == min_padding(
        histogram, 3
    )

    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 200 for (_, length), slots in batches.items())
    assert (
        sum(len(slots) < 200 // length for (_, length), slots in batches.items()) <= 3
    )


def test_packing_job_includes_end_token_for_each_document(spark, small_tables):
    packed_totals_df = (
        length_bucket_batches(spark, small_tables).groupBy("doc_id").sum("n_tokens")
    )
    count_rows = token_counts(spark, small_tables).collect()
    assert dict(packed_totals_df.collect()) == {
        row.doc_id: row.n_tokens + 1 for row in count_rows
    }
