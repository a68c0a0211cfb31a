"""Exact substring deduplication using a suffix array that is built bucket by bucket.

Each suffix is bucketed by its anchor (minimizer): the minimum hash among the substrings in its
first ``min_bytes``. Suffixes with the same prefix therefore share a bucket. Adjacent suffixes in a
text usually do too, so they are shuffled as one piece of text with a bitmask of start offsets.

1. Count anchors across the corpus. A bucket whose anchor occurs once contains no repeats.
2. Shuffle the pieces of all other buckets. Skewed buckets are salted with a hash of each suffix's
   first ``min_bytes``, and identical pieces within a block are sent only once.
3. Sort each task's suffixes with a difference cover, in batches of bounded size. Among adjacent
   sorted suffixes that share a prefix of ``min_bytes``, all but the first occurrence are repeats.
4. Join the repeats back to their documents and remove the bytes they cover.

Hashes are used only for partitioning. Repeats are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.blocks import BLOCK_BYTES, DocumentBlocks, KeyCounter
from clickledger.llm.ragged import (
    Ragged,
    bounded_slices,
    split_ranges,
    run_start_mask,
    run_offsets,
)
from clickledger.llm.suffix_sort import WORD_BYTES, SuffixSorter

# Maximum suffixes per piece, limited by the bits available in a signed 64-bit mask.
PIECE_SUFFIXES = 63
SCAN_BYTES = 1 << 16
SORT_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15

SPANS_TYPE = "array<struct<start: long, end: long>>"
BUCKET_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct([("bucket", pa.int64()), ("mask", pa.int64())])
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_bytes: int = 2 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings never span documents, may
    overlap, and are matched against the original input. ``bucket_bytes`` and ``block_bytes`` limit
    per-task memory use and do not affect the result.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``removed_spans`` (the maximal removed
    ranges, as end-exclusive byte offsets) and ``kept`` (the remaining bytes). ``kept`` is binary
    because a span boundary can fall inside a multi-byte character.

    Null texts are treated as empty, and long texts are not truncated. Rows are deduplicated by
    ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` are dropped because they
    cannot be ordered. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 2 * WORD_BYTES:
        raise ValueError(f"repeats must have at least {2 * WORD_BYTES} bytes")
    pieces_per_bucket = max(bucket_bytes // (min_bytes + PIECE_SUFFIXES), 1)
    blocks = DocumentBlocks.of(docs, block_bytes)
    pieces = blocks.with_key_counts(
        lambda texts: _find_anchor_runs(texts, min_bytes).occurrences(),
        lambda ids, texts, counter: _extract_candidate_pieces(
            ids, texts, counter, min_bytes, pieces_per_bucket
        ),
        "doc_id long, start long, piece binary, shares array<struct<bucket: long, mask: long>>",
    )
    bucket = F.coalesce("bucket", F.xxhash64("doc_id", F.shiftright("start", 12)))
    repeats = (
        pieces.select("doc_id", "start", "piece", F.inline("shares"))
        .withColumn("bucket", bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: (
                _find_repeats(table, min_bytes) for table in _rebatch_by_bucket(batches)
            ),
            "doc_id long, start long, mask long",
        )
    )
    return blocks.with_rows(
        repeats,
        lambda ids, texts, block_repeats: _remove_repeats(
            ids, texts, block_repeats, min_bytes
        ),
        f"doc_id long, n_bytes long, removed_spans {SPANS_TYPE}, kept binary",
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive suffixes that share an anchor, and the anchors that recur within a run."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray

    def occurrences(self) -> np.ndarray:
        return np.append(self.anchors, self.recurring)


def _find_anchor_runs(texts: Ragged, min_bytes: int) -> _AnchorRuns:
    """Group each text's suffixes of at least ``min_bytes`` into runs with block-relative starts."""
    window_size = min(PIECE_SUFFIXES, 2 * min_bytes // 3)
    ngram_size = min_bytes - window_size + 1
    powers, inverse_powers = (
        np.full(SCAN_BYTES + min_bytes, base, np.uint64).cumprod()
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    boundaries = np.unique(np.append(texts.offsets, texts.offsets - min_bytes + 1))
    runs = [_AnchorRuns(*np.zeros((2, 0), np.int64), *np.zeros((2, 0), np.uint64))]
    for offset in range(0, len(texts.values) - min_bytes + 1, SCAN_BYTES):
        data = texts.values[offset : offset + SCAN_BYTES + min_bytes - 1]
        sums = np.append(np.uint64(0), (data * powers[1 : len(data) + 1]).cumsum())
        hashes = (sums[ngram_size:] - sums[:-ngram_size]) * inverse_powers[
            : len(sums) - ngram_size
        ]
        anchors = _sliding_minimum(hashes, window_size)

        is_start = run_start_mask(anchors)
        recurring = np.unique(
            anchors[~is_start & (hashes[window_size - 1 :] == anchors)]
        )
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(is_start)]))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        starts, sizes = split_ranges(
            starts, np.diff(starts, append=len(is_start)), PIECE_SUFFIXES
        )
        in_bounds = (
            offset + starts + min_bytes
            <= texts.offsets[texts.row_at(offset + starts) + 1]
        )
        runs.append(
            _AnchorRuns(
                offset + starts[in_bounds],
                sizes[in_bounds],
                anchors[starts[in_bounds]],
                recurring,
            )
        )
    return _AnchorRuns(*map(np.concatenate, zip(*runs)))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _extract_candidate_pieces(
    doc_ids: np.ndarray,
    texts: Ragged,
    counter: KeyCounter,
    min_bytes: int,
    pieces_per_bucket: int,
) -> pa.Table:
    """Extract runs whose anchor recurs. Duplicates within a block get a null piece and bucket."""
    runs = _find_anchor_runs(texts, min_bytes)
    counts = counter(runs.anchors)
    columns = (
        runs.starts,
        runs.sizes,
        runs.anchors.view(np.int64),
        -(-counts // pieces_per_bucket),
    )
    data = texts.values.tobytes()
    seen = set()
    pieces = []
    assignments = []
    for start, size, anchor, splits in zip(
        *(column[counts > 1].tolist() for column in columns)
    ):
        piece = data[start : start + size + min_bytes - 1]
        if piece in seen:
            pieces.append(None)
            assignments.append([(None, (1 << size) - 1)])
        else:
            seen.add(piece)
            pieces.append(piece)
            assignments.append(_assign_buckets(piece, anchor, splits, min_bytes))
    rows = texts.row_at(runs.starts[counts > 1])
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "start": runs.starts[counts > 1] - texts.offsets[rows],
            "piece": pa.array(pieces, pa.binary()),
            "shares": pa.array(assignments, BUCKET_ASSIGNMENTS_TYPE),
        }
    )


def _assign_buckets(
    piece: bytes, anchor: int, splits: int, min_bytes: int
) -> list[tuple[int, int]]:
    """Return a piece's (bucket, mask) pairs; each mask selects the suffixes for that bucket."""
    size = len(piece) - min_bytes + 1
    if splits == 1:
        return [(anchor, (1 << size) - 1)]
    masks: dict[int, int] = defaultdict(int)
    for offset in range(size):
        salt = xxhash.xxh3_64_intdigest(piece[offset : offset + min_bytes]) % splits
        masks[anchor ^ salt] |= 1 << offset
    return list(masks.items())


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch bucket-sorted rows into tables of about ``SORT_BYTES`` without splitting a bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        bounds = run_offsets(table["bucket"].to_numpy())
        cumulative_bytes = (
            Ragged.from_binary(table["piece"]).offsets[bounds] + 32 * bounds
        )
        *complete, last = bounded_slices(cumulative_bytes, SORT_BYTES)
        yield from (
            table[bounds[chunk.start] : bounds[chunk.stop]] for chunk in complete
        )
        pending = table[bounds[last.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_repeats(pieces: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Find repeats in complete buckets by clearing the mask bit of each first occurrence."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    distinct = (
        pieces.append_column("row", [np.arange(len(pieces))])
        .drop_null()
        .group_by(["piece", "mask"], use_threads=False)
        .aggregate([("row", "min")])
    )
    first_rows = np.sort(distinct["row_min"].to_numpy())
    text = Ragged.from_binary(pieces["piece"].take(first_rows))
    flags = _unpack_masks(pieces["mask"].to_numpy())
    piece_indices, offsets = np.nonzero(flags[first_rows])

    # Pieces are in corpus order, so the minimum position in a group is its first occurrence.
    sorter = SuffixSorter(text.values)
    is_first = np.zeros(len(text.values), bool)
    positions = text.offsets[piece_indices] + offsets
    for suffixes in sorter.sorted_buckets(positions):
        group_starts = np.flatnonzero(~sorter.matches_previous(suffixes, min_bytes))
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    flags[first_rows[piece_indices], offsets] = ~is_first[positions]

    masks = np.packbits(flags, bitorder="little").view("<i8")
    key_columns = {name: pieces[name].to_numpy() for name in ("doc_id", "start")}
    return pa.record_batch({**key_columns, "mask": masks}).filter(masks != 0)


def _unpack_masks(masks: np.ndarray) -> np.ndarray:
    """Unpack each bitmask into a row of 64 booleans."""
    bits = np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
    return bits.view(bool).reshape(-1, 64)


def _remove_repeats(
    doc_ids: np.ndarray, texts: Ragged, repeats: pa.Table, min_bytes: int
) -> pa.Table:
    """Merge repeats into spans and remove those spans from a block's documents."""
    doc_indices = np.searchsorted(doc_ids, repeats["doc_id"].to_numpy())
    piece_starts = texts.offsets[doc_indices] + repeats["start"].to_numpy()
    flags = _unpack_masks(repeats["mask"].to_numpy())
    piece_indices, edges = np.nonzero(np.diff(flags, axis=1, prepend=False))
    edges += piece_starts[piece_indices]
    starts = np.sort(edges[0::2])
    ends = np.sort(edges[1::2]) + min_bytes - 1

    rows = texts.row_at(starts)
    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.column_stack([starts, ends]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    removed = Ragged(ends - starts, np.searchsorted(starts, texts.offsets))
    deduplicated = Ragged.from_sizes(
        texts.values[keep_mask], texts.sizes - removed.sum_rows(removed.values)
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.sizes,
            "removed_spans": pa.ListArray.from_arrays(removed.offsets, spans),
            "kept": deduplicated.to_binary(),
        }
    )
