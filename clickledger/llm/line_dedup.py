"""Line-level deduplication using sliding windows of lines. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.documents import bind_once
from clickledger.llm.repeated_runs import RunRule, positions, remove_repeated_runs


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines covered by a window that also occurs earlier in the corpus.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace.
    Blank lines inside a duplicate window are removed too. Occurrences are ordered by ``doc_id``,
    then by position in the text. Duplicates are detected on the input, before any removal.

    Returns all input rows and columns with the deduplicated ``text``, plus ``n_lines``,
    ``n_removed_lines`` and ``removed_spans`` (merged, zero-based, end-exclusive ranges of removed
    lines). Input columns with these names are overwritten.

    Null and empty texts and texts shorter than one window are unchanged. Long texts are not
    truncated. Rows with the same id and text are treated as one document and get the same result.
    Ties on id are broken by text hash, and null ids sort last. Empty input gives an empty result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")

    def build_windows(text: Column) -> Column:
        trimmed = F.transform(
            _split_lines(text), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
        )
        return bind_once(trimmed, lambda lines: _line_windows(lines, window_lines))

    return remove_repeated_runs(
        docs, RunRule("lines", _split_lines, "\n", build_windows)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_windows(lines: Column, size: int) -> Column:
    def hash_window(nonblank_indices: Column, start: Column) -> Column:
        content = [lines[nonblank_indices[start + offset]] for offset in range(size)]
        return F.struct(
            nonblank_indices[start].alias("first"),
            nonblank_indices[start + (size - 1)].alias("last"),
            F.xxhash64(*content).alias("high"),
            F.xxhash64(F.lit(1), *content).alias("low"),
        )

    def hash_all_windows(nonblank_indices: Column) -> Column:
        starts = F.filter(
            positions(nonblank_indices), lambda i: i + size <= F.size(nonblank_indices)
        )
        return F.transform(starts, lambda start: hash_window(nonblank_indices, start))

    return bind_once(
        F.filter(positions(lines), lambda i: lines[i] != ""), hash_all_windows
    )
