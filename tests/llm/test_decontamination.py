"""Test Wu-Manber search and contamination flagging against brute-force references."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.queries import benchmark_contamination
from clickledger.llm.wu_manber import WuManber
from tests.inputs import make_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
    sort_rows,
)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("length", [1, 2, 5, 13])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(3, size=2_000)
    patterns = np.array(
        [text[start : start + length] for start in (0, 250, 250, 2_000 - length)]
    )
    expected = {
        (start, pattern_id)
        for start in range(len(text) - length + 1)
        for pattern_id, pattern in enumerate(patterns)
        if (text[start : start + length] == pattern).all()
    }
    assert sorted(zip(*WuManber(patterns).find(text))) == sorted(expected)


def test_shift_table_skips_most_windows():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1_000, size=(500, 13)))
    windows = np.lib.stride_tricks.sliding_window_view(
        rng.integers(1_000, size=50_000), 13
    )
    assert len(matcher._stops(windows)) < len(windows) / 100


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_edge_cases_match_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    passage = generate_text(20, 13)
    items = [
        (10, passage),
        (9, passage),
        (9, generate_text(1, 80)),
        (None, "same line"),
        (3, "ONE, two!"),
    ]
    items += [(4, None), (5, "?!"), (6, "É"), (7, "ab " * 20)]
    prefix, suffix = passage.split(" ", 1)
    rows = edge_case_documents() + [(200, prefix), (201, suffix)]
    rows += [
        (202, passage + generate_text(21, 247)),
        (203, passage + generate_text(21, 248)),
    ]

    flagged_df = flag_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), part_bytes=part_bytes
    )
    result = flagged_df.drop("text", "n_hit").collect()
    assert sort_rows(result) == sort_rows(brute_force(rows, items))
    boundary_rows = sorted(row for row in result if row.doc_id in (202, 203))
    assert [row[3:] for row in boundary_rows] == [
        (["10", "9"], True),
        (["10", "9"], False),
    ]


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contamination(
        documents(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert flagged_df.collect() == [(1, "two words", 2, [], [], 0, False)]


def test_contamination_job_matches_brute_force(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    items = read_table_rows(medium_tables, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            flag,
        )
        for doc_id, n_words, hit_positions, ids, flag in brute_force(rows, items)
    ]
    assert sorted(benchmark_contamination(spark, medium_tables).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
