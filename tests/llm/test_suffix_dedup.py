"""Test suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import suffix_dedup
from clickledger.llm.queries import deduplicated_substrings
from clickledger.llm.suffix_dedup import remove_repeated_substrings
from clickledger.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.faults import simulate_executor_loss
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    deduplicate_by_id,
    generate_text,
    read_table_rows,
)


def brute_force(rows, min_bytes):
    seen, result = set(), []
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append((doc_id, len(data), spans, deduped_bytes))
    return result


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=4), st.integers(1, 120)),
        max_size=5,
    )
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(runs):
    text = "".join(pattern * repeats for pattern, repeats in runs).encode() * 2
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_suffixes=50)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert [start for bucket in buckets for start in bucket] == expected


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = generate_text(1, 40)[:100]
    rows = [
        (1, passage),
        (2, f"#{passage[:99]}#"),
        (3, f"<{passage}>"),
        (4, passage * 2),
    ]
    rows += [(5, passage[:50]), (6, passage[50:]), (7, "z" * 101)]
    result = remove_repeated_substrings(documents(spark, rows)).collect()
    spans = {row.doc_id: row.removed_spans for row in result if row.removed_spans}
    assert spans == {3: [(1, 101)], 4: [(0, 200)], 7: [(1, 101)]}


def test_edge_cases_match_brute_force_before_and_after_executor_loss(spark):
    result = remove_repeated_substrings(documents(spark, edge_case_documents()))
    assert sorted(result.collect()) == brute_force(edge_case_documents(), 100)
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == brute_force(edge_case_documents(), 100)


@pytest.mark.parametrize("min_bytes", [16, 100])
def test_split_buckets_and_small_blocks_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    shared_text = generate_text(0, 60)
    passages = [
        shared_text[rng.randrange(150) :][: rng.randrange(250)] for _ in range(150)
    ]
    rows = [
        (n, generate_text(n, 8, 6) + passage + "ab" * n)
        for n, passage in enumerate(passages)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes, bucket_bytes=1_000, block_bytes=3_000
    )
    assert sorted(result.collect()) == brute_force(rows, min_bytes)


def test_splitting_skewed_bucket_assigns_each_suffix_once():
    assignments = suffix_dedup._assign_buckets(
        generate_text(0, 60).encode()[:162], 7, splits=9, min_bytes=100
    )
    assert len(assignments) > 5
    assert sum(mask for _, mask in assignments) == 2**63 - 1


def test_dedup_job_matches_brute_force_and_shuffles_text_once(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    result = deduplicated_substrings(spark, medium_tables)
    assert sorted(result.collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force(rows, 100)
    ]
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("- Exchange") == 5
