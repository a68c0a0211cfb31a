"""Partition the corpus into size-bounded blocks, each processed by a single task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.documents import (
    estimate_partition_count,
    repartition_round_robin,
    select_texts_with_id,
    deduplicate_by_id,
)
from clickledger.llm.key_counts import (
    CellCounts,
    ask_relays,
    ask_shards,
    keys_to_cells,
    decode_responses,
)
from clickledger.llm.ragged import Ragged
from clickledger.llm.texts import limit_arrow_batches

BLOCK_BYTES = 6 << 20
# At this shard count, a block has about one key per shard. Above it, relays shuffle fewer bytes.
DIRECT_SHARDS = 1 << 20

KeyCounter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlocks:
    """One row per ``doc_id`` with its ``text``, hash-partitioned by id into ``count`` blocks.

    The texts are shuffled once per query, no matter how often the query reads the blocks.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Compute the corpus size and partition it into blocks of about ``block_bytes``."""
        limit_arrow_batches(docs.sparkSession)
        texts = select_texts_with_id(docs)
        num_blocks = estimate_partition_count(texts, block_bytes)
        partitioned = repartition_round_robin(
            texts.withColumn("block", _block_id(num_blocks)), "block", num_blocks
        )
        return cls(deduplicate_by_id(partitioned, "block"), num_blocks)

    def with_key_counts(
        self,
        extract_keys: Callable[[Ragged], np.ndarray],
        block_fn: Callable[[np.ndarray, Ragged, KeyCounter], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across the corpus, then call ``block_fn(doc_ids, texts, counter)`` per block.

        ``extract_keys`` returns the texts' 64-bit keys, and ``counter`` returns the corpus-wide
        counts of keys in its block. Keys are truncated for the shuffle, so collisions overcount a
        few in ten thousand. No key is undercounted, and counts are consistent across blocks.
        """
        shards = self.count

        def count_cells(block: pa.Table) -> CellCounts:
            keys = extract_keys(Ragged.from_binary(block.sort_by("doc_id")["text"]))
            return CellCounts(
                *np.unique(keys_to_cells(keys, shards), return_counts=True)
            )

        def apply_with_counts(
            doc_ids: np.ndarray, texts: Ragged, responses: pa.Table
        ) -> pa.Table:
            totals = decode_responses(responses)
            return block_fn(
                doc_ids,
                texts,
                lambda keys: totals.count_of(keys_to_cells(keys, shards)),
            )

        request_counts = ask_shards if shards <= DIRECT_SHARDS else ask_relays
        return self._cogroup(
            request_counts(self.rows, "block", count_cells, shards),
            apply_with_counts,
            schema,
        )

    def with_rows(
        self,
        other: DataFrame,
        block_fn: Callable[[np.ndarray, Ragged, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``other`` by its ids' blocks and call ``block_fn(doc_ids, texts, rows)``."""
        return self._cogroup(
            other.withColumn("block", _block_id(self.count)), block_fn, schema
        )

    def _cogroup(self, other: DataFrame, block_fn: Callable, schema: str) -> DataFrame:
        def process_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            block = block.sort_by("doc_id")
            return block_fn(
                block["doc_id"].to_numpy(), Ragged.from_binary(block["text"]), rows
            )

        other_grouped = repartition_round_robin(other, "block", self.count).groupBy(
            "block"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(other_grouped)
            .applyInArrow(process_block, schema)
        )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
