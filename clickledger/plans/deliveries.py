"""Jobs that ingest delivered CSV files from any source supported by the ``delivered`` module."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivered import (
    DELIVERED_LINES_TABLE,
    Source,
    read_delivered_feeds,
    feed_lines,
    validate_and_stage_lines,
)
from clickledger.facts import overwrite_fact_table
from clickledger.operators import deliveries, reports
from clickledger.operators.facts import facts_from_feeds
from clickledger.plans.publishing import publish_report
from clickledger.plans.refresh import publish_all
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.delivery_lines import extract_table_lines
from clickledger.sources.feeds import DELIVERIES, read_input
from clickledger.sources.file_formats import (
    CRM_FILES,
    DIRECT_FILES,
    GA_FILES,
    FileFormat,
)
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import materialize


def read_direct_files(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse windows-1251 Direct files into typed rows, mapping columns by each file's header."""
    return _read_feed_files(spark, input_dir, output_dir, DIRECT_FILES)


def read_ga_files(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse UTF-8 GA files into typed rows, mapping columns by each file's header."""
    return _read_feed_files(spark, input_dir, output_dir, GA_FILES)


def read_crm_files(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse windows-1251 CRM files into typed rows. Dimensions are optional; counts required."""
    return _read_feed_files(spark, input_dir, output_dir, CRM_FILES)


def feed_file_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate files in the delivery table and report their status, line counts and duplicates."""
    files = read_input(spark, input_dir, DELIVERIES)
    output = OutputFolder.of(spark, output_dir)
    validated_lines, fingerprints = run_concurrently(
        spark,
        [
            lambda: validate_and_stage_lines(
                extract_table_lines(files), output.quarantine(DELIVERED_LINES_TABLE)
            ),
            lambda: materialize(deliveries.fingerprint_files(files)),
        ],
    )
    count_cols = [f"{status}_lines" for status in deliveries.LINE_STATUSES]
    return (
        deliveries.flag_duplicate_files(fingerprints)
        .join(deliveries.summarize_file_statuses(validated_lines), "file_id")
        .select("file_id", "feed", "status", *count_cols, "repeat_of")
    )


def files_to_facts(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and write the fact table directly from delivered files.

    Overwrites the existing table. Downstream report and analysis jobs can use the output
    directory as their input directory.
    """
    output = OutputFolder.of(spark, output_dir)
    facts = facts_from_feeds(read_delivered_feeds(spark, input_dir, output), settings)
    return overwrite_fact_table(facts, output, settings).read()


def files_to_daily_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the daily report directly from the delivered files of all three feeds."""
    output = OutputFolder.of(spark, output_dir)
    feeds = read_delivered_feeds(spark, input_dir, output)
    return publish_report(
        reports.DAILY, facts_from_feeds(feeds, settings), output, settings
    )


def files_daily_refresh(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the daily refresh directly from delivered CSV files and publish all twelve outputs."""
    output = OutputFolder.of(spark, output_dir)
    feeds = read_delivered_feeds(spark, input_dir, output)
    return publish_all(feeds, output, settings)


def _read_feed_files(
    spark: SparkSession, source: Source, output_dir: str | None, file_format: FileFormat
) -> DataFrame:
    quarantine_path = OutputFolder.of(spark, output_dir).quarantine(
        f"{file_format.feed.name}_lines"
    )
    validated_lines = validate_and_stage_lines(
        feed_lines(spark, source, file_format), quarantine_path
    )
    return deliveries.accepted_lines(validated_lines, file_format)
