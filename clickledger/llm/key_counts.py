"""Count 64-bit keys across the corpus and return the totals to the blocks that contain them.

One Spark row per key is too expensive for operators that emit a key for every few bytes of text.
Instead, each block pre-aggregates its keys and sends them as packed arrays to the shards that own
them. A shard responds only for keys that occur at least twice. Even the hottest key is sent to its
shard only once per sender.

There are as many shards as blocks, so in a very large corpus a block has barely one key per shard.
Keys are then routed through relays, an intermediate aggregation stage. With ``n`` blocks, a relay
sums the counts from ``sqrt(n)`` blocks for ``sqrt(n)`` shards, about one block's worth of data, and
queries the shards on their behalf. This limits fan-out to ``sqrt(n)`` receivers, about 4,000 at
100 TB. Both routes produce the same counts.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm.documents import repartition_round_robin
from clickledger.llm.ragged import Ragged, run_offsets, mix64

MAX_COUNT = np.iinfo(np.uint32).max

SHARD_MESSAGE_SCHEMA = "sender int, shard int, tags binary, counts binary"
RELAY_MESSAGE_SCHEMA = "sender int, relay int, cells binary, counts binary"


class CellCounts(NamedTuple):
    """Distinct ``cells`` in ascending order, with their ``counts``."""

    cells: np.ndarray
    counts: np.ndarray

    def count_of(self, query_cells: np.ndarray) -> np.ndarray:
        """Look up the count of each query cell, defaulting to 1 for missing cells."""
        if len(self.cells) == 0:
            return np.ones(len(query_cells), np.int64)
        # Search in ascending order for better CPU cache locality.
        order = np.argsort(query_cells)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(self.cells[:-1], query_cells[order])
        return np.where(
            self.cells[indices] == query_cells, self.counts[indices], np.int64(1)
        )


CellCountsFunction = Callable[[pa.Table], CellCounts]


def keys_to_cells(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash each key to a cell: shard id in the high 32 bits, tag within the shard in the low 32."""
    hashes = mix64(keys)
    return ((hashes >> 32) * np.uint64(shards) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def ask_shards(
    rows: DataFrame, sender: str, tally_of: CellCountsFunction, shards: int
) -> DataFrame:
    """Count cells per ``sender`` and return the shards' responses, keyed by sender id."""

    def build_requests(group: pa.Table) -> pa.Table:
        cells, counts = tally_of(group)
        offsets = run_offsets(cells >> 32)
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, group[sender][0].as_py(), np.int32),
                "shard": (cells[offsets[:-1]] >> 32).astype(np.int32),
                "tags": Ragged(cells.astype(np.uint32), offsets).to_binary(),
                "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
            }
        )

    requests = repartition_round_robin(
        rows.groupBy(sender).applyInArrow(build_requests, SHARD_MESSAGE_SCHEMA),
        "shard",
        shards,
    )
    responses = requests.groupBy("shard").applyInArrow(
        _build_shard_response, SHARD_MESSAGE_SCHEMA
    )
    return responses.withColumnRenamed("sender", sender)


def ask_relays(
    rows: DataFrame, sender: str, tally_of: CellCountsFunction, shards: int
) -> DataFrame:
    """Like ``ask_shards``, but routed through relays. Sender ids must be less than ``shards``."""
    fan_out = isqrt(shards - 1) + 1

    def build_requests(group: pa.Table) -> pa.Table:
        cells, counts = tally_of(group)
        sender_id = group[sender][0].as_py()
        relay_ids = sender_id // fan_out * fan_out + (cells >> 32) // fan_out
        offsets = run_offsets(relay_ids)
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender_id, np.int32),
                "relay": relay_ids[offsets[:-1]].astype(np.int32),
                "cells": Ragged(cells, offsets).to_binary(),
                "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
            }
        )

    requests = repartition_round_robin(
        rows.groupBy(sender).applyInArrow(build_requests, RELAY_MESSAGE_SCHEMA),
        "relay",
        fan_out**2,
    )
    totals = repartition_round_robin(
        ask_shards(requests, "relay", _sum_relay_messages, shards), "relay", fan_out**2
    )
    cogrouped = requests.groupBy("relay").cogroup(totals.groupBy("relay"))
    return cogrouped.applyInArrow(
        _build_relay_response, RELAY_MESSAGE_SCHEMA
    ).withColumnRenamed("sender", sender)


def decode_responses(answers: pa.Table) -> CellCounts:
    """Decode shard or relay responses into corpus-wide counts of one sender's repeated cells."""
    if "cells" in answers.column_names:
        answers = answers.sort_by("relay")
        cells = Ragged.from_binary(answers["cells"], np.uint64).values
    else:
        answers = answers.sort_by("shard")
        tags = Ragged.from_binary(answers["tags"], np.uint32)
        shard_ids = answers["shard"].to_numpy().astype(np.uint64)
        cells = np.repeat(shard_ids << 32, tags.sizes) | tags.values
    return CellCounts(cells, Ragged.from_binary(answers["counts"], np.uint32).values)


def _sum_by_value(
    values: np.ndarray, requests: pa.Table
) -> tuple[CellCounts, np.ndarray]:
    """Sum the packed counts by value. Also return each input value's index in the result."""
    distinct, inverse = np.unique(values, return_inverse=True)
    totals = np.bincount(
        inverse, Ragged.from_binary(requests["counts"], np.uint32).values
    )
    return (
        CellCounts(distinct, np.minimum(totals, MAX_COUNT).astype(np.uint32)),
        inverse,
    )


def _sum_relay_messages(parcels: pa.Table) -> CellCounts:
    return _sum_by_value(
        Ragged.from_binary(parcels["cells"], np.uint64).values, parcels
    )[0]


def _build_shard_response(tallies: pa.Table) -> pa.Table:
    tags = Ragged.from_binary(tallies["tags"], np.uint32)
    totals, inverse = _sum_by_value(tags.values, tallies)
    return _build_response(tallies, tags, totals.counts[inverse])


def _build_relay_response(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    cells = Ragged.from_binary(parcels["cells"], np.uint64)
    return _build_response(
        parcels, cells, decode_responses(answers).count_of(cells.values)
    )


def _build_response(requests: pa.Table, keys: Ragged, totals: np.ndarray) -> pa.Table:
    """Replace the request counts with corpus-wide totals, dropping keys that occur only once."""
    sender, receiver = requests.columns[:2]
    repeated_keys = keys.where(totals > 1)
    counts = Ragged(totals[totals > 1].astype(np.uint32), repeated_keys.offsets)
    columns = [sender, receiver, repeated_keys.to_binary(), counts.to_binary()]
    return pa.table(columns, requests.column_names).filter(repeated_keys.sizes > 0)
