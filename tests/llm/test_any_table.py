"""Tests shared by all operators: empty input, null or empty text, and column name collisions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries
from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.jaccard_join import jaccard_components
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.quality import build_ledger, measure_texts
from clickledger.llm.sentence_dedup import remove_repeated_sentences
from clickledger.llm.suffix_dedup import remove_repeated_substrings
from clickledger.llm.token_counts import count_tokens
from clickledger.llm.token_files import write_token_store
from clickledger.session import run_concurrently
from clickledger.sources.folders import new_scratch_folder
from tests.llm.corpus import documents, generate_text, sort_rows

CLASHING_NAMES = (
    "_pieces _runs run high low "
    "_fields _firsts _before _slice _group owner numbers rank block bucket start piece mask hash "
    "score predicted n_bytes n_tokens n_words n_lines measurements fingerprint content row"
).split()


def stored_tokens(docs):
    store = write_token_store(docs, new_scratch_folder(docs.sparkSession))
    return store.with_start(store.documents()).select("doc_id", "start", "ids")


def contamination(docs):
    return flag_contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))


def toxicity(docs):
    return queries.fit_and_score_toxicity(docs, docs.withColumn("toxic", F.lit(0)))


OPERATORS = [
    queries.batch_plan,
    contamination,
    remove_repeated_lines,
    toxicity,
    remove_repeated_sentences,
    remove_repeated_substrings,
    count_tokens,
    jaccard_components,
    build_ledger,
    stored_tokens,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_input_blank_text_and_extra_columns(spark, operator):
    base_df = documents(
        spark,
        enumerate([generate_text(1, 90), generate_text(1, 90), generate_text(2, 9)]),
    )
    wide_df = base_df.withColumns(
        dict.fromkeys([*CLASHING_NAMES, "odd.name"], F.lit("extra"))
    )
    inputs = [
        documents(spark, []),
        documents(spark, [(1, None), (2, "")]),
        base_df,
        wide_df,
    ]
    empty_rows, blank_rows, expected, wide_rows = run_concurrently(
        spark, [lambda docs=docs: operator(docs).collect() for docs in inputs]
    )
    assert empty_rows == []
    assert sorted(row.doc_id for row in blank_rows) == [1, 2]
    output_fields = expected[0].asDict()
    assert sort_rows(
        [row[name] for name in output_fields] for row in wide_rows
    ) == sort_rows(expected)
    assert all(
        row[name] == "extra"
        for row in wide_rows
        for name in row.asDict().keys() - output_fields
    )


@pytest.mark.parametrize("operator", [remove_repeated_lines, measure_texts])
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_tables, capsys, operator):
    operator(queries.read_input(spark, small_tables)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
