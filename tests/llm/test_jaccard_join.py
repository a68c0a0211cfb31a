"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import jaccard_join
from clickledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from clickledger.llm.queries import near_duplicate_groups
from clickledger.llm.ragged import Ragged
from clickledger.llm.sparse_product import component_labels, overlap_counts
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    deduplicate_by_id,
    generate_text,
    read_table_rows,
    sort_rows,
    word,
)


def brute_force(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    link_counts, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def sequential_words(start, stop):
    return " ".join(map(word, range(start, stop)))


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    matrices = [
        rng.random((n_rows, 3_000)) < rng.random(3_000) ** 4 for n_rows in (70, 50)
    ]
    sparse = [
        Ragged.from_sizes(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in matrices
    ]
    assert (overlap_counts(*sparse) == matrices[0].astype(int) @ matrices[1].T).all()


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(200)
    assert component_labels(201, chain[:-1], chain[1:]).tolist() == [0] * 200 + [200]


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    # Sharing 90 of 100 shingles meets the threshold; sharing 89 of 100 does not.
    at_threshold = [(200, sequential_words(0, 102)), (201, sequential_words(0, 92))]
    below_threshold = [
        (202, sequential_words(500, 602)),
        (203, sequential_words(500, 591)),
    ]
    rows = edge_case_documents() + at_threshold + below_threshold
    result = sorted(jaccard_components(documents(spark, rows), 3, 0.9).collect())
    assert result == brute_force(rows, 3, 0.9)
    assert [row.component_id for row in result if 200 <= row.doc_id <= 203] == [
        200,
        200,
        202,
        203,
    ]


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.8), (1, 0.5)])
def test_tiling_preserves_links_in_large_clusters_and_chains(spark, size, threshold):
    rng = random.Random(size)
    original = generate_text(0, 120).split()
    near_duplicates = [
        " ".join(
            word(rng.randrange(9)) if rng.random() < 0.015 else token
            for token in original
        )
        for _ in range(90)
    ]
    chain = [
        sequential_words(start, start + 60 + start // 3) for start in range(0, 120, 3)
    ]
    texts = (
        near_duplicates
        + chain
        + [generate_text(seed, 8, 12) for seed in range(40)]
        + [generate_text(1, 30)] * 80
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    expected = brute_force(rows, size, threshold)
    with_counts_df = jaccard_components(docs, size, threshold, block_entries=6_000)
    assert sorted(with_counts_df.collect()) == expected
    without_counts_df = jaccard_components(
        docs, size, threshold, count_links=False, block_entries=6_000
    )
    assert sorted(without_counts_df.collect()) == [row[:3] for row in expected]


@pytest.mark.parametrize("count_links", [True, False])
def test_sparse_graph_replicates_documents_only_to_tiles_with_candidates(
    spark, monkeypatch, count_links
):
    def make_text(doc_id):
        passages = (doc_id, (7 * doc_id + 1) % 601, (131 * doc_id + 5) % 601)
        return " ".join(f"p{passage}w{i}" for passage in passages for i in range(20))

    original_multiply = jaccard_join._multiply_tiles
    plan_row_counts = []

    def multiply_tiles_spy(sets, plan, bound):
        plan_row_counts.append(plan.count())
        return original_multiply(sets, plan, bound)

    monkeypatch.setattr(jaccard_join, "_multiply_tiles", multiply_tiles_spy)
    truncated = [make_text(doc_id).rsplit(" ", 3)[0] for doc_id in range(0, 601, 30)]
    rows = list(enumerate([*map(make_text, range(601)), *truncated]))
    result = jaccard_components(
        documents(spark, rows), 3, 0.7, count_links, block_entries=6_000
    )
    expected = [row[: len(result.columns)] for row in brute_force(rows, 3, 0.7)]
    assert sorted(result.collect()) == expected
    # There are about 60 blocks, but each document shares passages with only about six others.
    assert sum(plan_row_counts) <= 10 * len(rows)


def test_copies_with_unique_words_link_only_when_threshold_is_met(spark):
    def make_copy(doc_id, start, n_unique_words):
        unique_words = (f"{doc_id}-{n}" for n in range(n_unique_words))
        return doc_id, " ".join([sequential_words(start, start + 100), *unique_words])

    above_threshold = [make_copy(doc_id, 0, 2) for doc_id in range(30)]
    below_threshold = [make_copy(doc_id, 200, 8) for doc_id in range(30, 40)]
    with_original = [make_copy(doc_id, 400, 8) for doc_id in range(40, 50)] + [
        make_copy(50, 400, 0)
    ]
    rows = above_threshold + below_threshold + with_original
    result = sorted(jaccard_components(documents(spark, rows), 3, 0.9).collect())
    assert result == brute_force(rows, 3, 0.9)
    assert [result[doc_id][2:] for doc_id in (29, 39, 49)] == [
        (0, 29),
        (39, 0),
        (40, 1),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs = documents(spark, rows).withColumns({"_copy": F.lit(1), "_rank": F.lit(2)})
    expected = [(2, text + " more"), (4, None), (5, None), (None, text)]
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        (*row, 1, 2) for row in expected
    )


def test_near_duplicate_job_matches_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    assert sorted(near_duplicate_groups(spark, small_tables).collect()) == brute_force(
        rows, 3, 0.9
    )
