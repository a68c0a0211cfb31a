"""Helpers for reading input tables as streams and writing to ``foreachBatch`` sinks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.money import RAW_MONEY_TYPE
from clickledger.session import default_options, is_local_mode
from clickledger.sources.feeds import FEEDS, Feeds, InputTable, read_input
from clickledger.sources.tables import (
    PartitionedTable,
    read_text_metadata,
    write_text_metadata,
)

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Default number of hash buckets for tables that are looked up by key; jobs can override it.
# A micro-batch reads only the buckets that contain its keys.
DEFAULT_BUCKETS = 64
BATCHES_PER_FOLDER = 64

# One sentinel per type that never occurs in a feed. The reader uses it to fill missing columns.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<absent column>'",
    "binary": "X'00AB5E4700'",
    "bigint": "-9123456789012345678L",
    RAW_MONEY_TYPE: "-912345678901.234567BD",
    "timestamp_ntz": "TIMESTAMP_NTZ'1901-02-03 04:05:06'",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        interval: The processing-time trigger interval, such as "5 minutes". If None, process all
            available data and then stop.
        files_per_batch: The maximum number of files per table in a micro-batch; no limit if None.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_input(
    spark: SparkSession, input_dir: str, table: InputTable, trigger: TriggerConfig
) -> DataFrame:
    """Read an input table as a file stream using its declared schema.

    A missing table or column raises immediately. A later file that is missing a column used by the
    stream raises before its batch is committed. An empty directory is treated as no data yet.
    """
    try:
        read_input(spark, input_dir, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    schema = StructType.fromDDL(table.schema)
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[table.columns[field.name]]
        }
    reader = spark.readStream.schema(schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    df = reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", table.path(input_dir)))
    return df.select(
        *(_require_column(name, dtype) for name, dtype in table.columns.items())
    )


def stream_feeds(spark: SparkSession, input_dir: str, trigger: TriggerConfig) -> Feeds:
    """Read all three feeds as streams."""
    return Feeds(*(stream_input(spark, input_dir, feed, trigger) for feed in FEEDS))


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
) -> None:
    """Run a stream, passing each micro-batch's new or updated rows and its ID to ``write_batch``.

    On restart, Spark replays the uncommitted batch with the same rows and ID, so ``write_batch``
    must be idempotent.
    """
    spark = stream_df.sparkSession
    options = dict(STATE_STORE_OPTIONS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and each opens its own RocksDB instance.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with default_options(spark, options):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def require_same_rules(spark: SparkSession, checkpoint: str, rules: str) -> None:
    """Save the rules on a stream's first run, and raise if it is resumed with different ones."""
    path = f"{checkpoint}/rules"
    saved_rules = read_text_metadata(spark, path)
    if saved_rules is None:
        write_text_metadata(spark, path, rules)
    elif saved_rules != rules:
        raise ValueError(
            f"the stream began under other rules, so use a new folder: {saved_rules}"
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the block so that a sink can read it multiple times."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def hash_bucket(key_col: str, num_buckets: int) -> Column:
    """Return the hash bucket ID for a key column."""
    return F.pmod(F.hash(key_col), F.lit(num_buckets))


def batch_table(df: DataFrame, path: str, partition_col: str) -> PartitionedTable:
    """Return a table for appending micro-batches, with the schema of ``df`` plus ``batch_id``."""
    schema = StructType([*df.schema]).add("batch_id", "long")
    return PartitionedTable(df.sparkSession, path, schema, partition_col)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch exactly once. Consecutive batches share a partition for compaction."""
    partition = batch_id // BATCHES_PER_FOLDER
    df = df.withColumn("batch_folder", F.lit(partition))
    batch_table(df, path, "batch_folder").append_batch(df, batch_id, [partition])


def _require_column(name: str, dtype: str) -> Column:
    error_message = F.concat(
        F.col("_metadata.file_path"), F.lit(f" lacks the column {name}")
    )
    is_missing = F.col(name) == F.expr(_MISSING_COLUMN_SENTINELS[dtype])
    return (
        F.when(is_missing, F.raise_error(error_message))
        .otherwise(F.col(name))
        .alias(name)
    )
