"""Load facts from feed tables, CSV files or a stored fact table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivered import (
    FeedPaths,
    Source,
    read_delivered_feeds,
    is_csv_only_source,
)
from clickledger.operators.facts import fact_schema, build_fact_table, facts_from_feeds
from clickledger.operators.filters import filter_since
from clickledger.settings import Settings
from clickledger.sources.feeds import Feeds, read_feeds
from clickledger.sources.folders import OutputFolder, path_exists
from clickledger.sources.refresh_log import Refresh, RefreshLog
from clickledger.sources.tables import PartitionedTable

FACTS_TABLE = "facts"


class StaleFactsError(RuntimeError):
    """Raised when a stored fact table is incomplete or does not match the job's settings."""


def read_facts(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output: OutputFolder | None = None,
) -> DataFrame:
    """Read facts from a source, with at least the six key columns and five measures.

    The source is a folder of feed tables, a location of CSV deliveries, or the output folder of
    ``update_stored_facts`` or ``files_to_facts``. Stored facts are pre-aggregated and partitioned
    by date, which avoids the largest shuffle and allows partition pruning. Rejected CSV lines are
    quarantined in ``output``, or in the shared folder by default.
    """
    return make_facts_reader(spark, source, output)(settings)


def make_facts_reader(
    spark: SparkSession, source: Source, output: OutputFolder | None = None
) -> Callable[[Settings], DataFrame]:
    """Return ``read_facts`` as a function of the settings, for jobs that read one source twice."""
    folder = None if isinstance(source, FeedPaths) else OutputFolder(str(source))
    if folder is None or not path_exists(spark, folder.progress(FACTS_TABLE)):
        return partial(facts_from_feeds, read_source_feeds(spark, source, output))

    def read_stored_facts(settings: Settings) -> DataFrame:
        _check_freshness(RefreshLog(spark, folder.progress(FACTS_TABLE)), settings)
        return filter_since(
            get_fact_table(spark, folder, settings).read(), settings.history_start
        )

    return read_stored_facts


def read_source_feeds(
    spark: SparkSession, source: Source, output: OutputFolder | None = None
) -> Feeds:
    """Read the raw feed tables, falling back to CSV deliveries, which have no ``loaded_at``."""
    if is_csv_only_source(spark, source):
        return read_delivered_feeds(
            spark, source, output or OutputFolder.of(spark, None)
        )
    return read_feeds(spark, source)


def overwrite_fact_table(
    facts_df: DataFrame, output: OutputFolder, settings: Settings
) -> PartitionedTable:
    """Overwrite the folder's fact table and log the refresh for readers' freshness checks."""
    spark = facts_df.sparkSession
    table = get_fact_table(spark, output, settings)
    with RefreshLog(spark, output.progress(FACTS_TABLE)).recording(
        Refresh.under(settings)
    ):
        table.overwrite(build_fact_table(facts_df))
    return table


def get_fact_table(
    spark: SparkSession, folder: OutputFolder, settings: Settings
) -> PartitionedTable:
    """Return the date-partitioned fact table stored in ``folder``."""
    return PartitionedTable(
        spark, folder.table(FACTS_TABLE), fact_schema(settings), "stat_date"
    )


def _check_freshness(log: RefreshLog, settings: Settings) -> None:
    last_refresh = log.finished
    if last_refresh is None or log.interrupted:
        raise StaleFactsError("the last refresh of the stored facts has not finished")
    if last_refresh.as_of != settings.as_of:
        raise StaleFactsError(
            f"the stored facts are as of {last_refresh.as_of}, not {settings.as_of}"
        )
    if last_refresh.history_start > settings.history_start:
        raise StaleFactsError(
            f"the stored facts only start on {last_refresh.history_start}"
        )
    if last_refresh.rules != settings.fact_rules:
        raise StaleFactsError(
            f"the stored facts follow other rules: {last_refresh.rules}"
        )
