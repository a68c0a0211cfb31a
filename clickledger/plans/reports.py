"""Jobs that publish one report each, as a typed table and as a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.operators import reports
from clickledger.operators.reports import Report
from clickledger.plans.publishing import publish_report
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.csv_export import REPORT_HEADERS, read_csv
from clickledger.sources.folders import OutputFolder


def daily_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish clicks, cost, goals, sales, revenue and their ratios by day."""
    return _publish(reports.DAILY, spark, input_dir, output_dir, settings)


def daily_yandex_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the daily report for Yandex traffic."""
    return _publish(reports.DAILY_YANDEX, spark, input_dir, output_dir, settings)


def daily_google_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the daily report for Google traffic."""
    return _publish(reports.DAILY_GOOGLE, spark, input_dir, output_dir, settings)


def source_mtd_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish month-to-date metrics by traffic source."""
    return _publish(reports.SOURCES, spark, input_dir, output_dir, settings)


def product_day_vs_mtd(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish yesterday's metrics versus the month to date for each product."""
    return _publish(reports.PRODUCTS, spark, input_dir, output_dir, settings)


def unclassified_yesterday(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish yesterday's campaigns with no assigned product, sorted by descending cost."""
    return _publish(reports.UNCLASSIFIED, spark, input_dir, output_dir, settings)


def weekly_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish metrics by year and ISO week."""
    return _publish(reports.WEEKLY, spark, input_dir, output_dir, settings)


def weekly_report_corrected(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish metrics by ISO year and week under the corrected rules."""
    return weekly_report(spark, input_dir, output_dir, settings.with_corrections())


def monthly_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish metrics by calendar month."""
    return _publish(reports.MONTHLY, spark, input_dir, output_dir, settings)


def campaign_day_vs_7d(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish yesterday's metrics versus the trailing seven days for each classified campaign."""
    return _publish(reports.CAMPAIGNS, spark, input_dir, output_dir, settings)


def campaign_day_vs_7d_corrected(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the campaign comparison under the corrected rules, including brand campaigns."""
    return campaign_day_vs_7d(spark, input_dir, output_dir, settings.with_corrections())


def detail_report(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish metrics by date, campaign, device, source, placement and product."""
    return _publish(reports.DETAIL, spark, input_dir, output_dir, settings)


def detail_report_csv(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the detail report and return the rows read back from its CSV export."""
    return _publish_and_read_back(
        reports.DETAIL, spark, input_dir, output_dir, settings
    )


def campaign_comparison_csv(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the campaign comparison and return the rows read back from its CSV export."""
    return _publish_and_read_back(
        reports.CAMPAIGNS, spark, input_dir, output_dir, settings
    )


def _publish(
    report: Report,
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    output = OutputFolder.of(spark, output_dir)
    facts = read_facts(
        spark, source, settings.starting(report.first_day(settings)), output
    )
    return publish_report(report, facts, output, settings)


def _publish_and_read_back(
    report: Report,
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    output = OutputFolder.of(spark, output_dir)
    report_df = _publish(report, spark, source, output.root, settings)
    schema = report.display(report_df, settings).schema
    return read_csv(spark, output.csv(report.name), schema, REPORT_HEADERS)
