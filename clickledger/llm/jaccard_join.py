"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps.
Nearly all entries fall below the minimum overlap implied by the set sizes and are never computed:

1. Prefix filtering: a set of ``n`` shingles shares at least ``ceil(t * n)`` with any match. With
   shingles in a global order, rarest first, matching sets must therefore share one of their first
   ``n - ceil(t * n) + 1`` shingles. Rows whose prefix shingles occur nowhere else are pruned. Rows
   of equal size that differ only in shingles unique to them have the same overlap with every other
   row, so they are collapsed into one set.
2. Clustering: rows connected by shared prefix shingles form a cluster. The link matrix is block
   diagonal, with no links between clusters.
3. Tiling: each cluster's rows are sorted by size and split into blocks. For a pair of blocks, the
   rows with shared prefix shingles and compatible sizes form a tile, which one task multiplies. The
   cost of a huge cluster of loosely overlapping texts thus depends only on its prefix matches.
4. Aggregation: a tile returns one row per linked set, with its link count and the minimum set id
   reachable within the tile. Individual pairs never leave the task.

No link is missed, and no task holds more than two blocks. Exact duplicates, and duplicates that
differ only in an id or a date, add no cost. Counting the links among ``g`` distinct near-duplicates
takes ``g * g / 2`` comparisons, spread across tiles; finding just their component avoids that cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.blocks import DocumentBlocks, KeyCounter
from clickledger.llm.documents import rank_within_id, materialize, unique_column_name
from clickledger.llm.ragged import (
    Ragged,
    bounded_slices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from clickledger.llm.sparse_product import (
    component_labels,
    overlap_counts,
    meets_jaccard_threshold,
)
from clickledger.llm.texts import BATCH_BYTES, WHITE_SPACE, split_words
from clickledger.operators.components import connected_components
from clickledger.operators.large_groups import (
    with_group_minimum,
    salted_left_join,
    with_running_totals,
)
from clickledger.session import using_all_cores

# Per-row overhead in matrix entries, which also caps the number of rows in a block.
ROW_ENTRIES = 512
# Number of Arrow batches of edges that a task contracts at a time.
EDGE_BATCHES = 64

TILE_PLAN_COLUMNS = ("set_id", "cluster", "block", "partner")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_entries: int = 1 << 19,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of ``shingle_words`` words, or the entire text if it is shorter; shingles are compared
    by 64-bit hash. ``block_entries`` limits the matrix block size and does not affect the result.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    ``doc_id`` in its connected component) and ``n_links`` (the number of other documents linked to
    it). If ``count_links`` is false, ``n_links`` is omitted and intra-component tiles are skipped.

    Null texts and texts without words have an empty set and no links. Long texts are not truncated.
    Rows are deduplicated by ``doc_id``, keeping the greatest text, and rows with a null id are
    dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    rows = materialize(_build_incidence_rows(docs, shingle_words, bound))
    sets = materialize(
        rows.where(F.size("prefix") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "n_shared", "prefix", "shared")
            ),
        )
    )
    clustered = sets.select("set_id", "n_shingles", "n_shared").join(
        _cluster_by_prefix(sets), "set_id"
    )
    set_blocks = _assign_blocks(
        clustered.withColumn("root", F.lit(None).cast("long")), block_entries
    )
    if count_links:
        links = _multiply_tiles(
            sets, _plan_all_tiles(sets, set_blocks, bound, block_entries), bound
        )
        return _expand_to_documents(rows, sets, links, bound)
    links = _find_spanning_edges(sets, set_blocks, bound, block_entries)
    return _expand_to_documents(rows, sets, links, bound).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document, with all its columns, per ``jaccard_components`` component.

    Rows are deduplicated by id, keeping one with the greatest text. All null-id rows are kept.
    """
    duplicate_id_col = unique_column_name(docs, "_copy")
    rank_col = unique_column_name(docs, "_rank")
    duplicates = (
        jaccard_components(docs, shingle_words, threshold, count_links=False)
        .where(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias(duplicate_id_col))
    )
    return (
        docs.where(F.col("doc_id").isNotNull())
        .join(duplicates, F.col("doc_id") == F.col(duplicate_id_col), "left_anti")
        .withColumn(rank_col, rank_within_id())
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(docs.where(F.col("doc_id").isNull()))
    )


def shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    vocabulary, word_ids = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that a short text still produces one full shingle.
    pad_width = shingle_words - 1
    padded = np.insert(
        word_hashes[word_ids.values], np.repeat(word_ids.offsets[1:], pad_width), 0
    )
    hashes = np.zeros(len(padded) - pad_width, np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    counts = np.maximum(word_ids.sizes - pad_width, word_ids.sizes > 0)
    starts = word_ids.offsets[:-1] + pad_width * np.arange(len(word_ids))
    shingles = Ragged.from_sizes(hashes[concat_ranges(starts, counts)], counts)
    for row in shingles:
        row.sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners()))


def _build_incidence_rows(
    docs: DataFrame, shingle_words: int, bound: Fraction
) -> DataFrame:
    """Build the incidence matrix, with one row per document.

    ``prefix`` holds the row's prefix shingles that also occur in other documents. If it is
    non-empty, ``shared`` holds all of the row's shingles that occur elsewhere, since only those
    can contribute to an overlap. ``fingerprint`` is a hash of ``shared`` and the set size.
    """

    def extract_shingles(texts: Ragged) -> np.ndarray:
        chunks = [
            shingle_sets(batch, shingle_words).values
            for batch in texts.batches(BATCH_BYTES)
        ]
        return np.concatenate(chunks)

    def build_rows(doc_ids: np.ndarray, texts: Ragged, counter: KeyCounter) -> pa.Table:
        return pa.concat_tables(
            _describe_sets(
                doc_ids[batch],
                shingle_sets(texts[batch], shingle_words),
                counter,
                bound,
            )
            for batch in bounded_slices(texts.offsets, BATCH_BYTES)
        )

    return DocumentBlocks.of(docs).with_key_counts(
        extract_shingles,
        build_rows,
        "doc_id long, fingerprint binary, n_shingles long, n_shared long, prefix array<long>, "
        "shared binary",
    )


def _describe_sets(
    doc_ids: np.ndarray, sets: Ragged, counter: KeyCounter, bound: Fraction
) -> pa.Table:
    frequencies = counter(sets.values)
    min_overlaps = -(-sets.sizes * bound.numerator // bound.denominator)
    prefix_sizes = np.maximum(sets.sum_rows(frequencies > 1) - min_overlaps + 1, 0)
    prefix_sizes[sets.sizes == 0] = 0
    shared_mask = (frequencies > 1) & np.repeat(prefix_sizes > 0, sets.sizes)
    shared = sets.where(shared_mask)
    rarest_first = shared.values[
        np.lexsort((frequencies[shared_mask], shared.owners()))
    ]
    prefixes = rarest_first[concat_ranges(shared.offsets[:-1], prefix_sizes)].view(
        np.int64
    )
    fingerprints = map(xxhash.xxh3_128_digest, shared, sets.sizes.tolist())
    return pa.table(
        {
            "doc_id": doc_ids,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "n_shingles": sets.sizes,
            "n_shared": shared.sizes,
            "prefix": Ragged.from_sizes(prefixes, prefix_sizes).to_list(),
            "shared": shared.to_binary(),
        }
    )


def _cluster_by_prefix(sets: DataFrame) -> DataFrame:
    """Return ``set_id`` and ``cluster`` for sets that share a prefix shingle with another set."""
    postings = sets.select("set_id", F.explode("prefix").alias("shingle"))
    prefix_edges = with_group_minimum(postings, ["shingle"], "set_id", "root")
    roots = _find_component_roots(prefix_edges)
    return roots.union(roots.select("root", "root").distinct()).toDF(
        "set_id", "cluster"
    )


def _assign_blocks(clustered: DataFrame, block_entries: int) -> DataFrame:
    """Assign each set a ``block`` within its ``cluster``, ordering by ``root`` and then by size."""
    entries = F.col("n_shared") + ROW_ENTRIES
    order_by = [F.col(name) for name in ("root", "n_shingles", "n_shared", "set_id")]
    running_totals = with_running_totals(
        clustered, ["cluster"], order_by, {"entries": entries}
    )
    block = F.floor((F.col("running_entries") - entries) / block_entries)
    return materialize(running_totals.withColumn("block", block))


def _plan_all_tiles(
    sets: DataFrame, set_blocks: DataFrame, bound: Fraction, block_entries: int
) -> DataFrame:
    """Return one row per set and ``partner`` block that could yield a link not already implied."""
    fits_one_block = F.col("total_entries") <= block_entries
    single_block = set_blocks.where(fits_one_block).withColumn(
        "partner", F.col("block")
    )
    postings = (
        set_blocks.where(~fits_one_block)
        .join(sets.select("set_id", "prefix"), "set_id")
        .withColumn("shingle", F.explode("prefix"))
    )
    multi_block = postings.join(
        _find_candidate_block_pairs(postings, bound), ["shingle", "block"]
    )
    return single_block.select(*TILE_PLAN_COLUMNS).union(
        multi_block.select(*TILE_PLAN_COLUMNS).distinct()
    )


def _find_candidate_block_pairs(postings: DataFrame, bound: Fraction) -> DataFrame:
    """For each ``shingle`` and ``block``, find the ``partner`` blocks that could yield a new link.

    Blocks within the shingle's most common component are never paired with each other, so a group
    of near-duplicates that is already connected costs one row per shingle and block.
    """
    component = F.coalesce("root", "set_id")
    top_component = F.mode("component", deterministic=True).over(
        Window.partitionBy("shingle")
    )
    block_stats = (
        postings.groupBy("shingle", "block")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shared").alias("most_shared"),
            F.when(F.min(component) == F.max(component), F.min(component)).alias(
                "component"
            ),
        )
        .withColumn(
            "united", F.coalesce(F.col("component") == top_component, F.lit(False))
        )
    )
    unmerged = block_stats.where(~F.col("united")).select(
        "shingle", F.struct("*").alias("other")
    )
    max_overlap = F.least("most_shared", "other.most_shared")
    symmetric_pairs = [
        F.struct(F.col(left).alias("block"), F.col(right).alias("partner"))
        for left, right in permutations(["block", "other.block"])
    ]
    return (
        block_stats.join(unmerged, "shingle")
        .where(F.col("united") | (F.col("block") <= F.col("other.block")))
        .where(
            meets_jaccard_threshold(
                max_overlap, F.col("smallest") + F.col("other.smallest"), bound
            )
        )
        .where(F.coalesce(F.col("component") != F.col("other.component"), F.lit(True)))
        .select("shingle", F.inline(F.array_distinct(F.array(*symmetric_pairs))))
    )


def _find_spanning_edges(
    sets: DataFrame, set_blocks: DataFrame, bound: Fraction, block_entries: int
) -> DataFrame:
    """Find a subset of links with the same connected components as the full graph.

    Tiles of adjacent blocks are processed first, which connects most near-duplicates in a group.
    Large clusters are then repartitioned by component, and intra-component tiles are skipped.
    """
    block = F.col("block")
    last_block = F.floor(F.col("total_entries") / block_entries)
    neighbours = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, last_block)
    )
    links = _multiply_tiles(
        sets, set_blocks.withColumn("partner", F.explode(neighbours)), bound
    )
    large_clusters = set_blocks.where(last_block > 1).select(
        "set_id", "n_shingles", "n_shared", "cluster"
    )
    if large_clusters.isEmpty():
        return links
    regrouped = _assign_blocks(
        large_clusters.join(_find_component_roots(links), "set_id", "left"),
        block_entries,
    )
    remaining_plan = _plan_all_tiles(sets, regrouped, bound, block_entries)
    return links.union(_multiply_tiles(sets, remaining_plan, bound))


def _multiply_tiles(sets: DataFrame, plan: DataFrame, bound: Fraction) -> DataFrame:
    """Return the linked document count (``links``) and local ``root`` per tile and linked set."""
    tile = F.struct(F.least("block", "partner"), F.greatest("block", "partner"))
    links = (
        sets.drop("fingerprint", "prefix")
        .join(plan.select(*TILE_PLAN_COLUMNS), "set_id")
        .withColumn("tile", tile)
        .groupBy("cluster", "tile")
        .applyInArrow(
            lambda rows: _find_tile_edges(rows, bound),
            "set_id long, root long, links long",
        )
    )
    with using_all_cores(sets.sparkSession):
        return materialize(links)


def _find_tile_edges(tile: pa.Table, bound: Fraction) -> pa.Table:
    """Multiply two blocks, or one block by itself, and aggregate the resulting links per set."""
    set_ids, blocks, sizes, doc_counts = (
        tile[name].to_numpy() for name in ("set_id", "block", "n_shingles", "copies")
    )
    matrix = Ragged.from_binary(tile["shared"], np.uint64)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    overlaps = overlap_counts(matrix.take(left), matrix.take(right))
    adjacency = meets_jaccard_threshold(
        overlaps, sizes[left, None] + sizes[right], bound
    )
    if blocks.min() == blocks.max():
        adjacency = np.triu(adjacency, 1)

    links = np.zeros(len(tile), np.int64)
    links[left] += adjacency @ doc_counts[right]
    links[right] += doc_counts[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    labels = component_labels(len(tile), left[src], right[dst])
    roots = set_ids.copy()
    np.minimum.at(roots, labels, set_ids)
    return pa.table({"set_id": set_ids, "root": roots[labels], "links": links}).filter(
        links > 0
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Resolve (``set_id``, ``root``) edges so that ``root`` is each component's minimum set id.

    Each task first contracts its local edges, which reduces the passes over the full edge list.
    """
    edges = (
        links.select("set_id", "root")
        .where(F.col("set_id") != F.col("root"))
        .distinct()
    )
    contracted_edges = edges.mapInArrow(_contract_edges, "set_id long, root long")
    return connected_components(contracted_edges).toDF("set_id", "root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, EDGE_BATCHES)):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        set_ids, nodes = np.unique(endpoints, return_inverse=True)
        roots = set_ids[component_labels(len(set_ids), *nodes.reshape(2, -1))]
        yield pa.record_batch({"set_id": set_ids, "root": roots})


def _expand_to_documents(
    rows: DataFrame, sets: DataFrame, links: DataFrame, bound: Fraction
) -> DataFrame:
    """Join each set's results back to its documents, which need not be linked to each other."""
    members_linked = meets_jaccard_threshold(
        F.col("n_shared"), 2 * F.col("n_shingles"), bound
    )
    n_links = F.coalesce("links", F.lit(0)) + F.when(
        members_linked, F.col("copies") - 1
    ).otherwise(0)
    set_results = (
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(_find_component_roots(links), "set_id", "left")
        .withColumns({"component_id": F.coalesce("root", "set_id"), "n_links": n_links})
        .where(F.col("n_links") > 0)
        .select("fingerprint", "component_id", "n_links")
    )
    return salted_left_join(
        rows, set_results, ["fingerprint"], spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
