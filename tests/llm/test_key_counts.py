"""Test corpus-wide key counts with direct and relayed routing to shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import blocks
from clickledger.llm.blocks import DocumentBlocks
from clickledger.llm.jaccard_join import jaccard_components, shingle_sets
from clickledger.llm.key_counts import CellCounts, ask_relays, ask_shards, keys_to_cells
from clickledger.llm.ragged import Ragged
from clickledger.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    deduplicate_by_id,
    generate_text,
)

CORPORA = {
    "odd rows": edge_case_documents(),
    "a word in every text": [
        (n, "everywhere " + generate_text(n, 30, 900)) for n in range(300)
    ],
    "no repeats": [(n, f"word{n}") for n in range(20)],
    "no words": [(1, None), (2, " ")],
    "no rows": [],
}


@pytest.mark.parametrize(
    "direct_shards", [blocks.DIRECT_SHARDS, 0], ids=["direct", "relayed"]
)
@pytest.mark.parametrize("rows", CORPORA.values(), ids=CORPORA)
def test_key_counts_match_document_frequencies(spark, monkeypatch, rows, direct_shards):
    def lookup_frequencies(doc_ids, texts, counter):
        words = shingle_sets(texts, 1)
        counts = Ragged(counter(words.values), words.offsets)
        return pa.table({"doc_id": doc_ids, "counts": counts.to_list()})

    monkeypatch.setattr(blocks, "DIRECT_SHARDS", direct_shards)
    result = DocumentBlocks.of(
        documents(spark, rows), block_bytes=3_000
    ).with_key_counts(
        lambda texts: shingle_sets(texts, 1).values,
        lookup_frequencies,
        "doc_id long, counts array<long>",
    )
    words_by_doc = {
        doc_id: set(text.encode().lower().split())
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    doc_frequencies = Counter(word for words in words_by_doc.values() for word in words)
    assert {row.doc_id: sorted(row.counts) for row in result.collect()} == {
        doc_id: sorted(doc_frequencies[word] for word in words)
        for doc_id, words in words_by_doc.items()
    }


@pytest.mark.parametrize(("ask", "arrays"), [(ask_shards, 100), (ask_relays, 10)])
def test_relays_reduce_fan_out_to_sqrt_of_shard_count(spark, ask, arrays):
    def count_cells(_):
        cells = keys_to_cells(np.arange(5_000, dtype=np.uint64), 100)
        return CellCounts(*np.unique(cells, return_counts=True))

    responses_df = ask(spark.range(100).toDF("block"), "block", count_cells, 100)
    assert sorted(responses_df.groupBy("block").count().collect()) == [
        (n, arrays) for n in range(100)
    ]


@pytest.mark.parametrize("operator", [jaccard_components, remove_repeated_substrings])
def test_relayed_results_match_direct_results(spark, monkeypatch, operator):
    docs = documents(spark, edge_case_documents())
    direct_rows = sorted(operator(docs).collect())
    monkeypatch.setattr(blocks, "DIRECT_SHARDS", 0)
    assert sorted(operator(docs).collect()) == direct_rows
