"""Test the quality ledger against plain Python, and policies and ablations against known values."""

from __future__ import annotations

import re
from collections import Counter

from clickledger.llm import quality
from clickledger.llm.quality import (
    Policy,
    ablate_rules,
    apply_policy,
    build_ledger,
    rule_mask,
)
from clickledger.llm.queries import quality_rule_ablations, quality_verdicts
from tests.inputs import make_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
    sort_rows,
    word,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def sequential_words(n_words):
    return " ".join(map(word, range(100, 100 + n_words)))


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_documents() + [
        (200 + n, generate_text(n, 5 * n, 2)) for n in range(40)
    ]
    rows += [(300 + n, "x " * n) for n in (7, 8, 9)]
    verdicts_df = apply_policy(build_ledger(documents(spark, rows))).select(
        *METRIC_COLUMNS, "base_failed"
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        brute_force(*row) for row in rows
    )


def test_each_rule_sets_its_failure_bit_in_persisted_ledger(spark, tmp_path):
    failures_by_text = {
        sequential_words(20): [],
        sequential_words(19): ["too_few_words"],
        f"{sequential_words(85)} {sequential_words(15)}": [],
        f"{sequential_words(84)} {sequential_words(15)}": ["repeated_words"],
        sequential_words(100_001): ["too_many_words"],
        " ".join("abcdefghijklmnopqrstuvwxyz"): ["short_words"],
        sequential_words(20).replace(" ", "x" * 15 + " "): ["long_words"],
        sequential_words(20) + "#$%": ["many_symbols"],
        sequential_words(20) + "\nsame" * 3: ["repeated_lines"],
        "- " + sequential_words(20): ["bullet_lines"],
        sequential_words(20) + "... ": ["ellipsis_lines"],
    }
    build_ledger(
        documents(spark, enumerate(failures_by_text)), str(tmp_path / "ledger")
    )
    ledger_rows = sorted(spark.read.parquet(str(tmp_path / "ledger")).collect())
    assert [row.failure_bits for row in ledger_rows] == list(
        map(rule_mask, failures_by_text.values())
    )


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    failures = [
        [],
        ["too_few_words"],
        ["many_symbols"],
        ["many_symbols", "too_few_words"],
        ["bullet_lines"],
        ["bullet_lines", "repeated_lines"],
    ]
    rows = [
        (doc_id, 10 * doc_id, rule_mask(rule_names))
        for doc_id, rule_names in enumerate(failures)
    ]
    ledger_df = make_df(
        spark, "doc_id bigint, n_words bigint, failure_bits bigint", rows
    )

    def get_kept_ids(policy):
        return sorted(
            row.doc_id
            for row in apply_policy(ledger_df, policy).where("kept").collect()
        )

    assert get_kept_ids(quality.BASE_POLICY) == [0, 2, 4, 5]
    assert get_kept_ids(quality.CURRENT_POLICY) == [0, 4]
    assert get_kept_ids(Policy(3, fatal=("bullet_lines",))) == [0, 2]
    ablations = {row[:2]: row[2:] for row in ablate_rules(ledger_df).collect()}
    assert ablations[2, "many_symbols"] == (2, 1, rule_mask(failures[3]), 2, 1, 20)
    assert ablations[2, "repeated_lines"] == (1, 0, rule_mask(failures[5]), 2, 1, 50)
    assert ablations[1, "too_few_words"] == (2, 1, rule_mask(failures[3]), 4, 2, 40)


def test_quality_jobs_match_brute_force_and_each_other(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    verdicts = quality_verdicts(spark, medium_tables).collect()
    assert sorted(row[:7] for row in verdicts) == sorted(
        brute_force(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)

    kept_ids = {row.doc_id for row in verdicts if row.kept}
    high_quality_ids = {
        doc_id
        for doc_id, label in read_table_rows(
            medium_tables, "labels", "doc_id", "quality"
        )
        if label
    }
    assert len(high_quality_ids & kept_ids) >= 0.95 * len(high_quality_ids)
    ablations = (
        quality_rule_ablations(spark, medium_tables)
        .where("policy_version = 2")
        .collect()
    )
    assert {row.n_kept for row in ablations} == {len(kept_ids)}
