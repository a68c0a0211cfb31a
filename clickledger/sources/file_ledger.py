"""Track which dates each feed file contains, so incremental refreshes can skip unaffected files.

Files are identified by path, size and modification time. Change detection therefore never relies
on row arrival timestamps, and also catches replaced or deleted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.sources.feeds import Feeds
from clickledger.sources.tables import materialize, read_table, write_table

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_SCHEMA = (
    "feed string, file bigint, day date, earliest timestamp_ntz, latest timestamp_ntz"
)


def get_file_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ``file`` id of each non-empty source file without reading any data columns."""
    return raw_df.selectExpr(f"{_FILE_ID_EXPR} AS file").distinct()


def filter_feeds_by_files(feeds: Feeds, entries_df: DataFrame) -> Feeds:
    """Filter the feeds to the files in ``entries_df``; Spark prunes the rest from the scan."""
    # Collects only one id per file to the driver, which already holds the full file listing.
    id_literals = [
        f"{file_id}L" for (file_id,) in entries_df.select("file").distinct().collect()
    ]
    predicate = (
        f"{_FILE_ID_EXPR} IN ({', '.join(id_literals)})" if id_literals else "false"
    )
    return feeds.map(lambda _, raw_df: raw_df.where(predicate))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read any stored ``earliest`` and ``latest`` arrivals per ``feed``, ``file`` and ``day``."""
    return read_table(spark, path, StructType.fromDDL(_SCHEMA))


def update_ledger(feeds: Feeds, ledger_df: DataFrame, path: str) -> DataFrame:
    """Write and return the ledger of current files, scanning only those not in ``ledger_df``."""
    current_files_df = materialize(feeds.stack(lambda _, raw_df: get_file_ids(raw_df)))
    new_rows_df = filter_feeds_by_files(
        feeds, current_files_df.join(ledger_df, "file", "left_anti")
    ).stack(
        lambda feed, raw_df: raw_df.select(
            F.expr(_FILE_ID_EXPR).alias("file"), feed.day().alias("day"), "loaded_at"
        )
    )
    new_entries_df = new_rows_df.groupBy("feed", "file", "day").agg(
        F.min("loaded_at").alias("earliest"), F.max("loaded_at").alias("latest")
    )
    return write_table(
        new_entries_df.unionByName(
            ledger_df.join(current_files_df, "file", "left_semi")
        ),
        path,
    )
