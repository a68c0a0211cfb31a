"""Shared job steps for quarantining feed rows and publishing results."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.facts import build_export_rows
from clickledger.operators.prepare import rejected_rows
from clickledger.operators.reports import DETAIL, Report, sorted_detail
from clickledger.session import run_concurrently
from clickledger.settings import Settings
from clickledger.sources.csv_export import (
    FEED_HEADERS,
    REPORT_HEADERS,
    unencodable_rows,
    write_csv,
)
from clickledger.sources.feeds import DIMENSIONS, Feeds
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import (
    kept_in_order,
    write_partitioned_table,
    write_table,
)

FACT_EXPORT = "fact_export"
DIGEST = "digest_table"

# Partition column of the fact export: 1 on or after the start of the trailing period, else 0.
IS_RECENT = "is_recent"


def quarantine_feed_rows(feeds: Feeds, output: OutputFolder) -> None:
    """Write invalid raw rows to quarantine so that they can be reviewed and fixed."""
    write_table(feeds.stack(rejected_rows), output.quarantine("feed_rows"))


def store_fact_export(
    cleaned: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    """Write the row-level export partitioned by ``IS_RECENT`` and return it with that column.

    The partitioned write already requires a sort in each task. Also sorting by campaign clusters
    identical strings, which improves compression in both the files and downstream shuffles.
    """
    is_recent = (F.col("stat_date") >= settings.trailing_start).cast("int")
    sorted_df = cleaned.sortWithinPartitions(
        is_recent, "campaign", *DIMENSIONS, "stat_date"
    )
    export_df = build_export_rows(sorted_df, settings).withColumn(IS_RECENT, is_recent)
    return write_partitioned_table(export_df, output.table(FACT_EXPORT), IS_RECENT)


def export_facts(stored: DataFrame, output: OutputFolder) -> None:
    """Write the stored row-level export as CSV with unformatted numbers."""
    export_df = stored.drop(IS_RECENT)
    _export(FACT_EXPORT, export_df, export_df, FEED_HEADERS, output)


def store_report(
    report: Report, facts: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    """Compute a report once, write it as a typed table and return its rows."""
    return write_table(report.build(facts, settings), output.table(report.name))


def export_report(
    report: Report, stored: DataFrame, output: OutputFolder, settings: Settings
) -> None:
    """Write a stored report as CSV, sorted and formatted for display."""
    _export(
        report.name, stored, report.display(stored, settings), REPORT_HEADERS, output
    )


def publish_report(
    report: Report, facts: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    """Write a report as a table and a CSV export, and return its typed rows."""
    if report == DETAIL:
        return _publish_detail(facts, output, settings)
    stored = store_report(report, facts, output, settings)
    export_report(report, stored, output, settings)
    return stored


def _publish_detail(
    facts: DataFrame, output: OutputFolder, settings: Settings
) -> DataFrame:
    with kept_in_order(sorted_detail(facts, settings)) as sorted_df:
        stored = write_table(sorted_df, output.table(DETAIL.name))
        _export(
            DETAIL.name,
            stored,
            DETAIL.formatted(sorted_df, settings),
            REPORT_HEADERS,
            output,
        )
    return stored


def _export(
    name: str,
    stored: DataFrame,
    cells: DataFrame,
    headers: Mapping[str, str],
    output: OutputFolder,
) -> None:
    write_tasks = [partial(write_csv, cells, output.csv(name), headers)]
    if any(dtype == "string" for _, dtype in stored.dtypes):
        write_tasks.append(
            partial(write_table, unencodable_rows(stored), output.unencodable(name))
        )
    run_concurrently(stored.sparkSession, write_tasks)
