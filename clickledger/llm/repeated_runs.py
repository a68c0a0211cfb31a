"""Corpus-wide deduplication of runs of consecutive text segments (lines or sentences).

Each run is reduced to a 128-bit hash, and an aggregation finds the first occurrence of each hash.
Only first occurrences are joined back to their documents; all other runs are duplicates. The hash
is never a join key, which avoids skew: even a passage that appears in a third of all documents
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.documents import (
    bind_once,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class RunRule:
    """Defines how text is split into segments and grouped into hashed runs.

    Attributes:
        units: Segment label used in output column names, such as "lines".
        cut: Splits a text into an array of segments.
        separator: Delimiter used to join segments back into text.
        runs: Maps a text to an ordered array of runs. Each has its ``first`` and ``last`` segment
            index and the ``high`` and ``low`` halves of its hash.
    """

    units: str
    cut: Callable[[Column], Column]
    separator: str
    runs: Callable[[Column], Column]


def remove_repeated_runs(docs: DataFrame, rule: RunRule) -> DataFrame:
    """Remove the segments covered by duplicate runs from ``text``, preserving all rows."""
    first_runs_col, segments_col, runs_col = (
        unique_column_name(docs, name) for name in ("_firsts", "_pieces", "_runs")
    )
    first_runs = _find_first_occurrences(docs, rule).select(
        F.struct("owner", "numbers").alias(first_runs_col)
    )
    joined = docs.join(
        first_runs, _document_key() == F.col(first_runs_col)["owner"], "left"
    ).withColumns(
        {segments_col: rule.cut(text_or_empty()), runs_col: rule.runs(text_or_empty())}
    )
    first_run_indices = F.coalesce(
        F.col(first_runs_col)["numbers"], F.array().cast("array<int>")
    )
    dup_indices = bind_once(
        F.col(runs_col), lambda runs: _duplicate_positions(runs, first_run_indices)
    )
    result = bind_once(
        F.struct(F.col(segments_col).alias("pieces"), dup_indices.alias("covered")),
        lambda doc: _remove_pieces(doc["pieces"], doc["covered"], rule),
    )
    return with_struct_fields(joined, result).drop(
        first_runs_col, segments_col, runs_col
    )


def positions(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(array, lambda _, i: i)


def _document_key() -> Column:
    """Build the document join and sort key, allowing for duplicate or null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("variant"))


def _find_first_occurrences(docs: DataFrame, rule: RunRule) -> DataFrame:
    """Return the indices (``numbers``) of first-occurrence runs per document key (``owner``)."""
    # Use an outer explode: a plain one makes Spark recompute the runs to filter out empty arrays.
    return (
        docs.select(
            _document_key().alias("owner"), rule.runs(text_or_empty()).alias("runs")
        )
        .select("owner.*", F.posexplode_outer("runs").alias("number", "run"))
        .where(F.col("number").isNotNull())
        .groupBy("run.high", "run.low")
        .agg(F.min(F.struct("id", "variant", "number")).alias("place"))
        .groupBy("place.id", "place.variant")
        .agg(F.collect_list("place.number").alias("numbers"))
        .select(F.struct("id", "variant").alias("owner"), "numbers")
    )


def _duplicate_positions(runs: Column, first_run_indices: Column) -> Column:
    """Return the sorted indices of segments in runs that are not first occurrences."""
    dup_run_indices = F.array_except(positions(runs), first_run_indices)
    spans = F.transform(
        dup_run_indices, lambda i: F.sequence(runs[i]["first"], runs[i]["last"])
    )
    return F.sort_array(F.array_distinct(F.flatten(spans)))


def _remove_pieces(segments: Column, dup_indices: Column, rule: RunRule) -> Column:
    retained = F.transform(
        F.array_except(positions(segments), dup_indices), lambda i: segments[i]
    )
    next_indices = F.transform(dup_indices, lambda i: i + 1)
    removed_spans = F.zip_with(
        F.array_except(dup_indices, next_indices),
        F.array_except(next_indices, dup_indices),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    n_segments = F.when(text_or_empty() == "", 0).otherwise(F.size(segments))
    return F.struct(
        F.when(F.col("text").isNotNull(), F.array_join(retained, rule.separator)).alias(
            "text"
        ),
        n_segments.cast("long").alias(f"n_{rule.units}"),
        F.size(dup_indices).cast("long").alias(f"n_removed_{rule.units}"),
        removed_spans.alias("removed_spans"),
    )
