"""Tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from clickledger.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_path(request) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{request.param}"


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")
