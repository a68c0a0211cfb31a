"""Executor-side text processing: size-bounded batches of UTF-8 bytes and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.documents import with_struct_fields
from clickledger.llm.ragged import Ragged, split_ranges

BATCH_BYTES = 1 << 21
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE = ord(" ")

# Word separator sets: whitespace only, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BatchFunction = Callable[[Ragged], Mapping[str, "np.ndarray | pa.Array"]]


class WordBatch(NamedTuple):
    """Dictionary-encoded words: each text's ``ids`` index the batch's distinct ``spellings``."""

    spellings: pa.Array
    ids: Ragged


def word_ranges(
    in_word: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of ``in_word`` bytes, split at ``boundaries``."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def split_words(
    texts: Ragged, separators: bytes, max_bytes: int | None = None
) -> WordBatch:
    """Lowercase A-Z and split texts into words on ``separators``, which must include the space.

    Words longer than ``max_bytes`` are split into multiple words.
    """
    translation_table = bytes(
        SPACE if code in separators else code for code in range(256)
    ).lower()
    data = np.frombuffer(texts.values.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    starts, sizes = word_ranges(in_word, texts.offsets)
    if max_bytes and sizes.max(initial=0) > max_bytes:
        starts, sizes = split_ranges(starts, sizes, max_bytes)
    encoded = Ragged.from_sizes(data[in_word], sizes).to_binary().dictionary_encode()
    ids = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return WordBatch(encoded.dictionary, ids)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already has a limit.

    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(2 * BATCH_BYTES - BATCH_BYTES // 8))


def map_texts(
    docs: DataFrame,
    make_batch_fn: Callable[[], BatchFunction],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` in batches of whole texts.

    ``make_batch_fn`` is called once per task and returns a function mapping a batch to its columns.
    """

    def process_partition(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for column in columns:
            for texts in Ragged.from_binary(column).batches(batch_bytes):
                yield pa.record_batch(dict(batch_fn(texts))).to_struct_array()

    limit_arrow_batches(docs.sparkSession)
    text_udf = F.arrow_udf(process_partition, schema)
    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it for filters.
    return with_struct_fields(
        docs, text_udf.asNondeterministic()(F.col("text").cast("string"))
    )
