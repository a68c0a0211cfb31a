"""Parquet table I/O: full overwrites and partition-level appends, replacements and upserts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import TypeAlias

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.session import default_options, using_all_cores
from clickledger.sources.folders import new_scratch_folder, path_exists

logger = logging.getLogger(__name__)

# A partition that accumulates this many small files is compacted before the next append.
SMALL_FILE_BYTES = 32 << 20
MAX_SMALL_FILES = 16

PartitionValue: TypeAlias = date | int


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    logger.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage so that it survives executor loss."""
    return write_table(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def kept_in_order(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a sorted DataFrame within the block so that multiple writes can reuse it.

    Reading a table back does not preserve row order, so this persists to executor disk instead.
    Spark recomputes any lost partition.
    """
    options = {
        # Without this, a small result would be written as one file per shuffle partition.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Similar rows compress well in a shuffle, but must fit in task memory once decompressed.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with default_options(rows.sparkSession, options):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()


def write_partitioned_table(
    rows: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Like ``write_table``, but partition by a low-cardinality column without shuffling."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_col).parquet(path)
    logger.info("wrote %s", path)
    return read_table(rows.sparkSession, path, rows.schema)


def read_text_metadata(spark: SparkSession, path: str) -> str | None:
    """Return the text that ``write_text_metadata`` stored at ``path``, if any."""
    row = read_table(spark, path, StructType.fromDDL("note string")).first()
    return row and row.note


def write_text_metadata(spark: SparkSession, path: str, text: str) -> None:
    """Store a short metadata string for a later run."""
    write_table(spark.range(1, numPartitions=1).select(F.lit(text).alias("note")), path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return _read_folders(
        spark, path, [path] if path_exists(spark, path) else [], schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def dates_table(spark: SparkSession, dates: Collection[date]) -> DataFrame:
    """Return a DataFrame with the given dates in a ``day`` column."""
    date_array = F.from_json(F.lit(json.dumps(list(dates), default=str)), "array<date>")
    return spark.range(1, numPartitions=1).select(F.explode(date_array).alias("day"))


def distinct_dates(rows: DataFrame, day: Column | str) -> set[date]:
    """Collect a column's distinct non-null dates. Cardinality stays low at any data volume."""
    return {row[0] for row in rows.select(day).distinct().dropna().collect()}


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table that supports partition-level updates from a single writer.

    Attributes:
        spark: The session used for reads and writes.
        path: The table's root directory.
        schema: The table schema, including the partition column.
        partition: The partition column, never null. It holds a date or a bucket ID, so its
            cardinality stays low at any data volume.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            return read_table(self.spark, self.path, self.schema)
        return _read_folders(
            self.spark, self.path, self._stored_folders(partitions), self.schema
        )

    def partitions_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in ``rows``."""
        return {value for (value,) in rows.select(self.partition).distinct().collect()}

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "overwrite", scope="static")

    def append_batch(
        self, rows: DataFrame, batch_id: int, partitions: Collection[PartitionValue]
    ) -> None:
        """Append a micro-batch with a ``batch_id`` column. Its rows must fall in ``partitions``.

        A partition is rewritten first if it needs compaction or holds rows from an earlier attempt
        at the same batch.
        """
        self._finish_pending()
        if self._stored_folders(partitions):
            is_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
            num_small_files = F.count_distinct(
                F.when(is_small, F.col("_metadata.file_name"))
            )
            needs_rewrite = (num_small_files >= MAX_SMALL_FILES) | (
                F.max("batch_id") == batch_id
            )
            status_df = (
                self.read(partitions)
                .groupBy(self.partition)
                .agg(needs_rewrite.alias("untidy"))
            )
            if to_rewrite := self.partitions_of(status_df.where("untidy")):
                self._commit(
                    to_rewrite,
                    self.read(to_rewrite).where(F.col("batch_id") != batch_id),
                )
        self._write(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "append"
        )

    def read_before(
        self, batch_id: int, partitions: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the rows that micro-batches before ``batch_id`` appended to the given partitions."""
        self._finish_pending()
        return self.read(partitions).where(F.col("batch_id") < batch_id)

    def replace(self, partitions: Collection[PartitionValue], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, emptying any that receive no rows."""
        self._finish_pending()
        self._commit(partitions, rows)

    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        An interrupted rewrite is applied again, so ``transform`` must be idempotent.
        """
        self._finish_pending()
        self._commit(partitions, transform(self.read(partitions)))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> set[PartitionValue]:
        """Upsert ``rows`` by ``keys`` and return the affected partitions.

        A key must always map to the same partition. ``rows`` is evaluated more than once, so it
        should be cheap to read.
        """
        partitions = self.partitions_of(rows)
        self.rewrite(
            partitions,
            lambda df: df.join(rows, list(keys), "left_anti").unionByName(rows),
        )
        return partitions

    def _commit(self, partitions: Collection[PartitionValue], rows: DataFrame) -> None:
        # Spark deletes a partition before moving in its replacement, so a crash in between would
        # lose data. Stage the new rows and mark their partitions as pending before publishing.
        if not self._stored_folders(partitions):
            self._write(rows, "overwrite")
            return
        write_table(rows.select(*self.schema.names), self._staged_path)
        self._note_pending(partitions)
        self._publish(partitions)

    def _finish_pending(self) -> None:
        if path_exists(self.spark, self._pending_path):
            if pending := read_text_metadata(self.spark, self._pending_path):
                self._publish(pending.split())

    def _publish(self, partitions: Collection[PartitionValue | str]) -> None:
        staged_df = read_table(self.spark, self._staged_path, self.schema)
        self._write(staged_df, "overwrite")
        empty_partitions = set(map(str, partitions)) - set(
            map(str, self.partitions_of(staged_df))
        )
        for folder in self._stored_folders(empty_partitions):
            write_table(
                empty_dataframe(self.spark, self.schema).drop(self.partition), folder
            )
        self._note_pending(())

    def _note_pending(self, partitions: Collection[PartitionValue]) -> None:
        write_text_metadata(
            self.spark, self._pending_path, " ".join(map(str, partitions))
        )

    def _write(self, rows: DataFrame, mode: str, scope: str = "dynamic") -> None:
        # Rebalancing writes a few large files per partition while still splitting skewed ones.
        writer = (
            rows.select(*self.schema.names)
            .hint("rebalance", self.partition)
            .write.mode(mode)
            .option("partitionOverwriteMode", scope)
            .partitionBy(self.partition)
        )
        with using_all_cores(rows.sparkSession):
            writer.parquet(self.path)
        logger.info("wrote partitions of %s", self.path)

    def _stored_folders(
        self, partitions: Collection[PartitionValue | str]
    ) -> list[str]:
        if not path_exists(self.spark, self.path):
            return []
        folders = (
            f"{self.path}/{self.partition}={value}" for value in sorted(partitions)
        )
        return [folder for folder in folders if path_exists(self.spark, folder)]

    @property
    def _staged_path(self) -> str:
        return f"{self.path}/_change/rows"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_change/pending"


def _read_folders(
    spark: SparkSession, table_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", table_path)
    # By default Spark launches one file-listing task per directory; one per core is enough.
    num_cores = spark.sparkContext.defaultParallelism
    listing_options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
    }
    with default_options(spark, listing_options):
        return reader.parquet(*folders).select(*schema.names)
