"""Benchmark decontamination: find passages of test items in documents with a Wu-Manber search.

The search index is sent to every task, so the corpus is never shuffled. A benchmark too large for
one index is split into size-bounded chunks, which are matched one at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.documents import ROW_BYTES, unique_column_name
from clickledger.llm.ragged import Ragged, concat_ranges
from clickledger.llm.texts import NON_ALPHANUMERIC, map_texts, split_words
from clickledger.llm.wu_manber import WuManber
from clickledger.operators.large_groups import with_running_totals
from clickledger.sources.tables import materialize


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that match a window of a benchmark item.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item,
    or the entire item if it is shorter. Each search index covers ``part_bytes`` of item text,
    plus at most one item.

    Returns all input rows and columns, adding or replacing these columns: ``n_words``,
    ``hit_words`` (zero-based positions), ``item_ids`` (sorted strings), ``n_hit``, and
    ``contaminated`` (at least one word and at least ``min_percent`` percent of words match).

    Null and empty texts in either input have no words, and long texts are not truncated. Rows are
    evaluated independently, so duplicate rows and null ids are preserved. ``item_ids`` is
    deduplicated; an item with a null id still matches but is not listed. Empty ``items`` produces
    no matches, and empty ``docs`` produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    chunks = _iter_item_chunks(items, part_bytes)
    matches = _match_item_windows(docs, next(chunks), window_words)
    for chunk in chunks:
        prev_col, array_cols = unique_column_name(matches, "_before"), (
            "hit_words",
            "item_ids",
        )
        merged = {
            name: F.sort_array(F.array_union(name, F.col(prev_col)[name]))
            for name in array_cols
        }
        # Materialize intermediate matches so a task never holds the indexes of multiple chunks.
        matches = materialize(matches.withColumn(prev_col, F.struct(*array_cols)))
        matches = (
            _match_item_windows(matches, chunk, window_words)
            .withColumns(merged)
            .drop(prev_col)
        )
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return matches.withColumns({"n_hit": n_hit, "contaminated": contaminated})


class ItemIndex:
    """Index of item windows, with one matcher per length so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.spellings, words = split_words(
            Ragged.from_binary(items["text"]), NON_ALPHANUMERIC
        )
        lengths = np.minimum(words.sizes, window_words)
        self.searches: list[tuple[WuManber, Ragged]] = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.sizes[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], window_counts)
            windows = np.lib.stride_tricks.sliding_window_view(words.values, length)[
                starts
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            window_items = np.repeat(item_indices, window_counts)[
                np.argsort(pattern_ids)
            ]
            items_by_pattern = Ragged.from_sizes(window_items, np.bincount(pattern_ids))
            self.searches.append((WuManber(patterns), items_by_pattern))

    def __call__(self, texts: Ragged) -> dict[str, np.ndarray | pa.Array]:
        vocabulary, words = split_words(texts, NON_ALPHANUMERIC)
        word_to_symbol = pc.index_in(vocabulary, self.spellings).fill_null(
            len(self.spellings)
        )
        symbols = word_to_symbol.to_numpy()[words.values]
        hit_mask = np.zeros(len(symbols), bool)
        item_ids_by_row: dict[int, set[str | None]] = defaultdict(set)
        for matcher, items_by_pattern in self.searches:
            starts, patterns = matcher.find(symbols)
            rows = words.row_at(starts)
            in_bounds = starts + matcher.length <= words.offsets[rows + 1]
            hit_mask[starts[in_bounds, None] + np.arange(matcher.length)] = True
            for row, pattern in set(
                zip(rows[in_bounds].tolist(), patterns[in_bounds].tolist())
            ):
                item_indices = items_by_pattern[pattern : pattern + 1].values
                item_ids_by_row[row].update(
                    self.item_ids[index] for index in item_indices
                )
        hit_indices = np.flatnonzero(hit_mask)
        positions = (hit_indices - words.offsets[words.row_at(hit_indices)]).astype(
            np.int32
        )
        item_ids = [sorted(item_ids_by_row[row] - {None}) for row in range(len(texts))]
        return {
            "n_words": words.sizes,
            "hit_words": Ragged(
                positions, np.searchsorted(hit_indices, words.offsets)
            ).to_list(),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }


def _match_item_windows(
    docs: DataFrame, items: pa.Table, window_words: int
) -> DataFrame:
    index = ItemIndex(items, window_words)
    fields = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts(docs, lambda: index, fields)


def _iter_item_chunks(items: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as one or more size-bounded Arrow tables."""
    items = items.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    item_bytes = F.octet_length("text").cast("long") + ROW_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    order_by = [F.col("item_id"), F.col("text")]
    chunked = with_running_totals(items.distinct(), [], order_by, {"bytes": item_bytes})
    chunk_expr = F.floor((F.col("running_bytes") - item_bytes) / part_bytes)
    chunked = materialize(chunked.select("item_id", "text", chunk_expr.alias("part")))
    for (chunk_id,) in chunked.select("part").distinct().collect():
        yield chunked.where(F.col("part") == chunk_id).toArrow()
