"""Readers for feeds delivered as CSV files.

An input folder contains either the table ``feed_files.parquet``, with one row per file, or the
files themselves in the subfolders ``direct``, ``ga`` and ``crm``. ``FeedPaths`` gives an explicit
path for each feed instead. Rejected files and lines are quarantined without failing the load.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.deliveries import to_feeds, validate_lines, rejected_lines
from clickledger.session import run_concurrently
from clickledger.sources.delivery_lines import read_folder_lines, extract_table_lines
from clickledger.sources.feeds import DELIVERIES, DIRECT, Feeds, read_input
from clickledger.sources.file_formats import FILE_FORMATS, FileFormat
from clickledger.sources.folders import OutputFolder, new_scratch_folder, path_exists
from clickledger.sources.tables import write_partitioned_table, write_table

DELIVERED_LINES_TABLE = "delivered_lines"


class FeedPaths(NamedTuple):
    """Path to each feed's CSV file or folder. Jobs accept it in place of an input folder."""

    direct: str
    ga: str
    crm: str


Source = str | FeedPaths


def is_csv_only_source(spark: SparkSession, source: Source) -> bool:
    """Return whether the source has CSV deliveries and no feed tables."""
    if isinstance(source, FeedPaths):
        return True
    delivery_paths = (DELIVERIES.path(source), f"{source}/{DIRECT.name}")
    table_paths = (file_format.feed.path(source) for file_format in FILE_FORMATS)
    exists = partial(path_exists, spark)
    return not any(map(exists, table_paths)) and any(map(exists, delivery_paths))


def feed_lines(
    spark: SparkSession, source: Source, file_format: FileFormat
) -> DataFrame:
    """Read the lines of one feed's files. ``source`` can also be that feed's own folder or file."""
    feed_name = file_format.feed.name
    if isinstance(source, FeedPaths):
        return read_folder_lines(spark, getattr(source, feed_name), file_format)
    if path_exists(spark, DELIVERIES.path(source)):
        return extract_table_lines(
            read_input(spark, source, DELIVERIES).where(F.col("feed") == feed_name)
        )
    subfolder = f"{source}/{feed_name}"
    return read_folder_lines(
        spark, subfolder if path_exists(spark, subfolder) else source, file_format
    )


def read_delivered_feeds(
    spark: SparkSession, source: Source, output: OutputFolder
) -> Feeds:
    """Read all delivered files and return their valid lines in the raw feed schemas."""
    if isinstance(source, FeedPaths):
        readers = [
            partial(feed_lines, spark, source, file_format)
            for file_format in FILE_FORMATS
        ]
        lines_df = reduce(DataFrame.unionByName, run_concurrently(spark, readers))
    elif path_exists(spark, DELIVERIES.path(source)):
        lines_df = extract_table_lines(read_input(spark, source, DELIVERIES))
    else:
        subfolders = FeedPaths(*(f"{source}/{feed}" for feed in FeedPaths._fields))
        return read_delivered_feeds(spark, subfolders, output)
    return to_feeds(
        validate_and_stage_lines(lines_df, output.quarantine(DELIVERED_LINES_TABLE))
    )


def validate_and_stage_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse lines once, stage them so each feed reads its own partition, and quarantine rejects."""
    staging_dir = new_scratch_folder(lines_df.sparkSession)
    staged_df = write_partitioned_table(
        validate_lines(lines_df), staging_dir, "destination"
    )
    write_table(rejected_lines(staged_df), quarantine_path)
    return staged_df
