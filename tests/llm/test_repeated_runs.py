"""Test line and sentence deduplication against known values and a sequential reference."""

from __future__ import annotations

import re
from itertools import islice

from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.queries import deduplicated_lines, deduplicated_sentences
from clickledger.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
    sort_rows,
)

SENTENCE_PATTERN = r"""(?sa)(?!\Z)\s*.*?(?:[.!?…]["'”»)]?\s+|[\n。！？]\s*|\Z)"""


def line_runs(text):
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
    windows = zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:])
    runs = [
        (window[0], window[-1] + 1, tuple(lines[i].encode().strip() for i in window))
        for window in windows
    ]
    return lines, "\n", runs


def sentence_runs(text):
    sentences = re.findall(SENTENCE_PATTERN, text)
    words = [tuple(sentence.encode().split()) for sentence in sentences]

    def filter_spans(spans, min_words):
        return (
            (start, stop)
            for start, stop in spans
            if sum(map(len, words[start:stop])) >= min_words
        )

    n_sentences = len(words)
    spans = set(
        filter_spans(
            ((i, i + size) for size in (1, 2) for i in range(n_sentences - size + 1)),
            25,
        )
    )
    for i in range(n_sentences - 2):
        spans.update(
            islice(
                filter_spans(((i, stop) for stop in range(i + 3, n_sentences + 1)), 20),
                1,
            )
        )
        spans.update(
            islice(filter_spans(((start, i + 3) for start in range(i, -1, -1)), 20), 1)
        )
    runs = [(start, stop, sum(words[start:stop], ())) for start, stop in sorted(spans)]
    return sentences, "", runs


def brute_force(rows, extract_runs):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        segments, separator, runs = extract_runs(row[1] or "")
        removed_indices = set()
        for start, stop, content in runs:
            if content in seen:
                removed_indices.update(range(start, stop))
            seen.add(content)
        deduped_text = separator.join(
            segment for i, segment in enumerate(segments) if i not in removed_indices
        )
        results[row] = (row[0], len(removed_indices), row[1] and deduped_text)
    return sort_rows(results[row] for row in rows)


def test_removes_duplicate_line_windows_and_merges_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b \r\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
        (5, "a\nb\nc"),
    ]
    assert sorted(remove_repeated_lines(documents(spark, rows)).collect()) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [(1, 6), (7, 10)]),
        (3, "a\nb\nz\nc\nd", 5, 0, []),
        (4, "p\nq\nr", 6, 3, [(3, 6)]),
        (5, "", 3, 3, [(0, 3)]),
    ]


def test_sentence_dedup_requires_minimum_span_length(spark):
    two_sentences = (
        "The old mill by the bridge stood still. Nobody came to it on that day! "
    )
    three_sentences = two_sentences + "Had the river run dry again? "
    long_sentence = " ".join(["on and"] * 13) + " on. "
    menu = "".join(f"item{i}\n" for i in range(20))
    rows = [
        (1, f"{three_sentences}Yes. No. Why? {long_sentence}{menu}"),
        (2, "First. " + three_sentences.replace(" ", "  ") + "Last."),
        (3, two_sentences + "Then it rained for a week."),
        (4, "Yes. No. Why?"),
        (5, f"Before. {long_sentence}After."),
        (6, f"{menu}News."),
    ]
    assert sorted(remove_repeated_sentences(documents(spark, rows)).collect()) == [
        (*rows[0], 27, 0, []),
        (2, "First. Last.", 5, 3, [(1, 4)]),
        (*rows[2], 3, 0, []),
        (*rows[3], 3, 0, []),
        (5, "Before. After.", 3, 1, [(1, 2)]),
        (6, "News.", 21, 20, [(0, 20)]),
    ]


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    shared_passage = "\n" + generate_text(0, 100) + "\n"
    rows = edge_case_documents() + [
        (200 + n, generate_text(200 + n, 30) + shared_passage) for n in range(20)
    ]
    quoted_text = "\n \nHe said “stop.” She… left!) 語。文？ . . " * 9
    rows += [(300, quoted_text), (301, quoted_text[3:] + "x")]
    docs = documents(spark, rows).repartition(5)
    lines_df = remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")
    sentences_df = remove_repeated_sentences(docs).select(
        "doc_id", "n_removed_sentences", "text"
    )
    assert sort_rows(lines_df.collect()) == brute_force(rows, line_runs)
    assert sort_rows(sentences_df.collect()) == brute_force(rows, sentence_runs)


def test_highly_repetitive_document_keeps_only_first_sentence(spark):
    docs = documents(spark, [(1, "x\n" * 100_000)])
    for operator in (remove_repeated_lines, remove_repeated_sentences):
        assert operator(docs).collect()[0].text == "x\n"


def test_dedup_jobs_match_brute_force(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    for job, extract_runs in (
        (deduplicated_lines, line_runs),
        (deduplicated_sentences, sentence_runs),
    ):
        result = job(spark, medium_tables).collect()
        assert sort_rows(row[::2] for row in result) == brute_force(rows, extract_runs)
