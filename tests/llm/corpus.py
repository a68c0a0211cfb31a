"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.inputs import make_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\r\n\t",
    "one",
    "One TWO",
    "\0 \0\0 a\0b",
    "Ünïcödé É é ß İstanbul ΟΔΟΣ Привет, мир. 日本語のテキスト。🌱🌱 é ́x",
    "no break wide 　 space line\x1c\x85 end",
    "it's they'RE don't 's 12,345.67 a..b,,c <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "a" * 3_000,
    "ab " * 700,
    "same line\n" * 40,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic words grouped into sentences and lines of random length."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [". ", ".\n"]
    return "".join(
        word(rng.randrange(vocab_size)) + rng.choice(separators)
        for _ in range(num_words)
    )


def word(number: int) -> str:
    return "".join(
        "bdfgklmnst"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(number)
    )


def edge_case_documents() -> list[Document]:
    """Return edge-case and very long texts, duplicates, and repeated, null and extreme IDs."""
    shared_text = generate_text(1, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (100, generate_text(2, 30_000) + shared_text),
        *[(101, generate_text(3, 90))] * 3,
        (102, generate_text(4, 90)),
        (102, generate_text(5, 90)),
        (None, shared_text),
        (-(2**63), generate_text(6, 90)),
        (2**63 - 2, generate_text(6, 90)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def deduplicate_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, in ascending ID order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_table_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
