"""Jobs that transform raw feeds into prepared feeds, the fact table and its row-level export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.facts import (
    clean_rows,
    build_export_rows,
    build_fact_table,
    facts_from_feeds,
)
from clickledger.operators.prepare import (
    prepare_crm,
    prepare_direct,
    prepare_ga,
    rejected_rows,
    union_feeds,
)
from clickledger.plans.publishing import FACT_EXPORT, export_facts, quarantine_feed_rows
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, DIRECT, GA, Feed, read_feeds, read_input
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import write_table


def prepare_direct_spend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate the raw Direct feed by the six keys, quarantining rows without a valid date."""
    return prepare_direct(
        _read_validated_feed(spark, input_dir, output_dir, DIRECT), settings
    )


def prepare_ga_spend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate paid GA spend by the six keys and apply the markup.

    Rows without a valid date are quarantined.
    """
    return prepare_ga(_read_validated_feed(spark, input_dir, output_dir, GA), settings)


def prepare_crm_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the earliest day from the CRM feed, quarantining rows without a valid date or counts."""
    return prepare_crm(
        _read_validated_feed(spark, input_dir, output_dir, CRM), settings
    )


def build_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Union the three feeds into the cleaned, classified fact table, quarantining invalid rows."""
    feeds = read_feeds(spark, input_dir)
    quarantine_feed_rows(feeds, OutputFolder.of(spark, output_dir))
    return build_fact_table(facts_from_feeds(feeds, settings))


def build_facts_corrected(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the fact table under the corrected rules."""
    return build_facts(spark, input_dir, output_dir, settings.with_corrections())


def fact_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export cleaned rows for all dates, with row-level ratios and their original product."""
    cleaned = clean_rows(union_feeds(read_feeds(spark, input_dir), settings), settings)
    output = OutputFolder.of(spark, output_dir)
    stored = write_table(
        build_export_rows(cleaned, settings), output.table(FACT_EXPORT)
    )
    export_facts(stored, output)
    return stored


def _read_validated_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    raw_df = read_input(spark, input_dir, feed)
    quarantine_path = OutputFolder.of(spark, output_dir).quarantine(f"{feed.name}_rows")
    write_table(rejected_rows(feed, raw_df), quarantine_path)
    return raw_df
