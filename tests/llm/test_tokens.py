"""Test token counts and token files against the tokenizers library, plus Elias-Fano round trips."""

from __future__ import annotations

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clickledger.llm import tokenizing
from clickledger.llm.elias_fano import EliasFano
from clickledger.llm.queries import stored_token_ids, token_counts
from clickledger.llm.ragged import Ragged
from clickledger.llm.token_counts import ArrayBpe, count_tokens
from clickledger.llm.token_files import Shard, _LibraryEncoder, write_token_store
from clickledger.llm.tokenizing import CachingEncoder, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    deduplicate_by_id,
    read_table_rows,
    sort_rows,
)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def tokenizer_edge_cases():
    rng = random.Random(0)
    fragments = [
        *"aZéÉßЯ1.,'!<|  \n\t\r\x1c\x85  　́Σİ語",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    unicode_text = " ".join(f"a{chr(code)} {chr(code)}" for code in range(0x80, 0x530))
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    )
    return [*EDGE_CASE_TEXTS, unicode_text, *random_texts]


@pytest.mark.parametrize("encoder", [ArrayBpe, _LibraryEncoder])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_path, encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 20_000)
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert tokenizer_file.word_rule() is not None
    caching_encoder = CachingEncoder(
        encoder(tokenizer_file), tokenizer_file.word_rule()
    )
    texts = tokenizer_edge_cases()
    batches = Ragged.from_binary(pa.array(texts)).batches(2_000)
    ids = [row.tolist() for batch in batches for row in caching_encoder.encode(batch)]
    assert ids == [encode_token_ids(tokenizer, text) for text in texts]


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    spec = json.loads(TokenizerFile.read().content)
    spec["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer_file = TokenizerFile(json.dumps(spec))
    assert tokenizer_file.word_rule() is None
    texts = ["a b a b", "", "xa by"]
    counts = CachingEncoder(ArrayBpe(tokenizer_file), None).count(
        Ragged.from_binary(pa.array(texts))
    )
    tokenizer = Tokenizer.from_str(tokenizer_file.content)
    assert counts.tolist() == [len(encode_token_ids(tokenizer, text)) for text in texts]


def test_edge_case_token_counts_match_reference_tokenizer(spark, library):
    counts_df = count_tokens(documents(spark, edge_case_documents())).drop("text")
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
        for doc_id, text in edge_case_documents()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), min_size=1),
    st.integers(1, 300),
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values + values[:1] * repeats)
    serialized = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.from_buffer(serialized + b"rest")
        .select(np.arange(len(values)))
        .tolist()
        == values
    )


def test_elias_fano_size_is_near_optimal():
    boundaries = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < np.log2(1_000) + 2.5
    assert (encoded.select(np.arange(0, 50_000, 7)) == boundaries[::7]).all()


def test_edge_cases_round_trip_through_token_store(spark, library, tmp_path):
    expected = {
        doc_id: [*encode_token_ids(library, text), 2]
        for doc_id, text in deduplicate_by_id(edge_case_documents()).items()
    }
    store = write_token_store(
        documents(spark, edge_case_documents()), str(tmp_path), shard_ids=100
    )
    rows = sorted(
        store.with_start(store.documents()).select("doc_id", "start", "ids").collect()
    )
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    } == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected.values()))][
        :-1
    ]

    shard_paths = sorted(Path(tmp_path, "shards").glob("part-*"))
    shards = [
        Shard.from_buffer(np.memmap(path, mode="r"))
        for path in shard_paths
        if path.stat().st_size
    ]
    assert len(shards) > 1
    assert np.concatenate([shard.ids for shard in shards]).tolist() == sum(
        expected.values(), []
    )
    assert store.find(102).tolist() == expected[102]
    with pytest.raises(KeyError):
        store.find(99)


def test_token_store_supports_32_bit_ids_and_rejects_overwrite(
    spark, library, tmp_path
):
    docs = documents(spark, [(1, "hello")])
    store = write_token_store(docs, str(tmp_path), end_id=70_000)
    assert store.find(1).tolist() == [*encode_token_ids(library, "hello"), 70_000]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, str(tmp_path))


def test_token_jobs_match_reference_tokenizer(spark, library, small_tables):
    texts = deduplicate_by_id(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    expected_counts = []
    expected_checksums = []
    offset = 0
    for doc_id, text in texts.items():
        ids = encode_token_ids(library, text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_checksums.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert sorted(token_counts(spark, small_tables).collect()) == expected_counts
    assert sorted(stored_token_ids(spark, small_tables).collect()) == expected_checksums
