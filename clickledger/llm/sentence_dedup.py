"""Substring deduplication using sliding windows of consecutive sentences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.ragged import Ragged, sizes_to_offsets, run_start_mask
from clickledger.llm.repeated_runs import RunRule, remove_repeated_runs
from clickledger.llm.texts import SPACE, limit_arrow_batches, word_ranges

# A sentence ends at terminal punctuation followed by whitespace, at a newline or at full-width
# terminal punctuation, and includes any trailing whitespace. The pattern is applied to bytes.
SENTENCE_END_PATTERN = (
    r"""(?:[.!?]|…)(?:["')]|”|»)?[\t-\r ]+|(?:\n|。|！|？)[\t-\r ]*"""
)
# Sentinel byte that never occurs in valid UTF-8.
END_MARK = 0xFF


def remove_repeated_sentences(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 20, long_words: int = 25
) -> DataFrame:
    """Remove all sentences covered by a span that also occurs earlier in the corpus.

    A span is ``span_sentences`` consecutive sentences. Spans with fewer than ``min_words`` words,
    such as "Yes. No. Why?", can repeat by chance, so they are extended to that length, once
    forward and once backward. A run of fewer sentences also counts as a span if it has at least
    ``long_words`` words, which catches duplicate passages of one or two long sentences. Words are
    split on whitespace, so use ``min_words=1`` for scripts written without spaces. Spans are
    compared with whitespace collapsed, and duplicates are detected on the input, before any
    removal. Occurrences are ordered by ``doc_id``, then by start position in the text.

    Returns all input rows and columns with the deduplicated ``text``, plus ``n_sentences``,
    ``n_removed_sentences`` and ``removed_spans`` (merged, zero-based, end-exclusive ranges of
    removed sentences). Input columns with these names are overwritten.

    Null and empty texts and texts with no spans are unchanged. Long texts are not truncated.
    Rows with the same id and text are treated as one document and get the same result. Ties on
    id are broken by text hash, and null ids sort last. Empty input gives an empty result.
    """
    if min(span_sentences, min_words) < 1:
        raise ValueError("a span needs at least one sentence and one word")

    @F.arrow_udf("array<string>")
    def split_sentences(texts: pa.Array) -> pa.Array:
        sentences = _SentenceBatch.of(Ragged.from_binary(texts))
        strings = sentences.pieces.to_binary().view(pa.string())
        return pa.ListArray.from_arrays(sentences.by_text.offsets, strings)

    @F.arrow_udf("array<struct<first: int, last: int, high: long, low: long>>")
    def hash_spans(texts: pa.Array) -> pa.Array:
        sentences = _SentenceBatch.of(Ragged.from_binary(texts))
        return sentences.describe(
            *sentences.spans(span_sentences, min_words, long_words)
        )

    limit_arrow_batches(docs.sparkSession)
    return remove_repeated_runs(
        docs, RunRule("sentences", split_sentences, "", hash_spans)
    )


class _SentenceBatch(NamedTuple):
    """Sentence segmentation of a batch of texts, with batch-wide sentence indices.

    Attributes:
        pieces: The bytes of each sentence. Concatenating them reproduces the texts.
        by_text: The sentence indices of each text.
        words: The bytes of each word.
        words_before: The word offset of each sentence, followed by the total word count.
    """

    pieces: Ragged
    by_text: Ragged
    words: Ragged
    words_before: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> _SentenceBatch:
        data = texts.values
        sanitized = Ragged(np.minimum(data, END_MARK - 1), texts.offsets).to_binary()
        marked = pc.replace_substring_regex(
            sanitized, SENTENCE_END_PATTERN, rb"\0" + bytes([END_MARK])
        )
        sentinel_offsets = np.flatnonzero(Ragged.from_binary(marked).values == END_MARK)
        ends = sentinel_offsets - np.arange(len(sentinel_offsets))

        is_word_byte = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        word_starts, word_sizes = word_ranges(
            is_word_byte, np.append(ends, texts.offsets)
        )
        # Newlines before a text's first word belong to its first sentence.
        text_starts = texts.offsets[texts.row_at(ends - 1)]
        ends = ends[
            np.searchsorted(word_starts, ends)
            > np.searchsorted(word_starts, text_starts)
        ]
        boundaries = _distinct(np.append(ends, texts.offsets))
        by_text = Ragged(
            np.arange(len(boundaries) - 1), np.searchsorted(boundaries, texts.offsets)
        )
        words = Ragged.from_sizes(data[is_word_byte], word_sizes)
        return cls(
            Ragged(data, boundaries),
            by_text,
            words,
            np.searchsorted(word_starts, boundaries),
        )

    def spans(
        self, size: int, min_words: int, long_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop sentence indices of each distinct span, in order."""
        word_offsets, candidates = self.words_before, []
        for length in range(1, size):
            starts = np.flatnonzero(
                word_offsets[length:] - word_offsets[:-length] >= long_words
            )
            candidates.append((starts, starts + length))
        stops = np.arange(size, len(word_offsets))
        starts = stops - size
        min_stops = np.searchsorted(word_offsets, word_offsets[starts] + min_words)
        max_starts = (
            np.searchsorted(word_offsets, word_offsets[stops] - min_words, "right") - 1
        )
        candidates += [
            (starts, np.maximum(min_stops, stops)),
            (np.minimum(max_starts, starts), stops),
        ]

        starts, stops = np.concatenate(candidates, axis=1)
        in_same_text = self.by_text.row_at(starts) == self.by_text.row_at(stops - 1)
        return np.divmod(
            _distinct((starts * len(word_offsets) + stops)[in_same_text]),
            len(word_offsets),
        )

    def describe(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Hash whitespace-normalized spans and group them by text in ``RunRule.runs`` format."""
        normalized = np.insert(
            self.words.values, self.words.offsets[1:], SPACE
        ).tobytes()
        byte_offsets = sizes_to_offsets(self.words.sizes + 1)[self.words_before]
        bounds = zip(byte_offsets[starts].tolist(), byte_offsets[stops].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in bounds]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T

        text_starts = self.by_text.offsets[self.by_text.row_at(starts)]
        first, last = np.array(
            [starts - text_starts, stops - 1 - text_starts], np.int32
        )
        fields = pa.record_batch(
            {"first": first, "last": last, "high": high, "low": low}
        )
        offsets = np.searchsorted(starts, self.by_text.offsets)
        return pa.ListArray.from_arrays(offsets, fields.to_struct_array())


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
