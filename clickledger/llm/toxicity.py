"""Toxicity scoring: fit a recurrent network on a bounded labelled sample, then score every text.

Spark selects the sample, and the model is trained in a single task. The weights have a fixed size
of about 10 MB and are sent to every task, so scoring needs no shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.documents import select_texts_with_id, deduplicate_by_id
from clickledger.llm.ragged import Ragged
from clickledger.llm.texts import BatchFunction, map_texts
from clickledger.llm.toxicity_model import score_texts, train

FOLDS = 5
SCORING_BYTES = 1 << 20


def is_held_out() -> Column:
    """Return a predicate matching the fixed 20% of ``doc_id`` values held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_rows: int = 4_000,
    max_sample_bytes: int = 12 << 20,
    steps: int = 200,
    seed: int = 0,
) -> bytes:
    """Train a text classifier on ``labels.toxic`` (0 or 1, by ``doc_id``) and return .npz bytes.

    For each class, the sample has at most ``max_sample_rows`` whole texts and
    ``max_sample_bytes`` bytes, selected by a hash of the id. Training is deterministic.

    Labels with a null id or value are ignored, and an id with several labels is toxic if any of
    them is. Rows are deduplicated by ``doc_id``, keeping the greatest text. Texts without words
    are excluded from training. If either class has no examples, the model predicts the smoothed
    share of toxic labels for every text.
    """
    doc_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_count, labelled_count = doc_labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    toxic_share = (toxic_count + 0.1) / (labelled_count + 1)

    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    clean_ids, toxic_ids = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_sample_rows)
        for label in (0, 1)
    )
    texts = select_texts_with_id(docs).join(
        F.broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    text_bytes = F.octet_length("text")
    sample = (
        deduplicate_by_id(texts)
        .where(text_bytes <= max_sample_bytes)
        .withColumn(
            "bytes",
            F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy(*sort_keys)),
        )
        .where(F.col("bytes") <= max_sample_bytes)
        .select("doc_id", "text", "toxic")
    )

    def fit(batches: Iterable[pa.RecordBatch]) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **train(*_collect_examples(list(batches)), toxic_share, steps, seed)
        )
        return buffer.getvalue()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [fit(batches)]})

    # Spark runs no task on an empty sample, so that case falls back to the driver.
    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return bytes(model_rows[0].model) if model_rows else fit([])


def score_toxicity(docs: DataFrame, model: bytes, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (the highest window score) and ``predicted`` (1 if ``score >= threshold``).

    All overlapping windows of a text are scored, regardless of its length. Null texts and texts
    without words score 0. Rows are scored independently, so duplicates and null ids are preserved
    and empty input gives empty output. Existing columns are kept, except the two being written.
    """

    def init_scorer() -> BatchFunction:
        weights = dict(np.load(io.BytesIO(model)))
        return lambda texts: {"score": score_texts(weights, texts)}

    scored = map_texts(docs, init_scorer, "score double", SCORING_BYTES)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _collect_examples(batches: list[pa.RecordBatch]) -> tuple[Ragged, np.ndarray]:
    """Return the sample's texts and labels, sorted by ``doc_id`` so shuffle order has no effect."""
    if not batches:
        return Ragged.from_sizes(np.zeros(0, np.uint8), []), np.zeros(0, np.int32)
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    return Ragged.from_binary(table["text"]), table["toxic"].to_numpy()
