"""Jobs that publish the digest without publishing its underlying reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import make_facts_reader
from clickledger.operators.digest import (
    DETAIL_ROWS,
    build_digest,
    render_digest_html,
    get_section_reports,
)
from clickledger.operators.reports import OVERVIEW_KEYS, OVERVIEW_REPORTS, Report
from clickledger.operators.summaries import sum_by
from clickledger.plans.publishing import DIGEST
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.csv_export import REPORT_HEADERS, get_display_headers
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import distinct_dates, materialize, write_table


def digest_table(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the daily email digest: the top rows of nine reports, formatted for display."""
    output = OutputFolder.of(spark, output_dir)
    digest_df = build_digest(
        _load_section_reports(spark, input_dir, output, settings), settings
    )
    return write_table(digest_df, output.table(DIGEST))


def digest_table_corrected(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the digest under the corrected rules, ending with the campaign comparison."""
    return digest_table(spark, input_dir, output_dir, settings.with_corrections())


def digest_html(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the digest as a table and as UTF-8 HTML for use as an email body."""
    output = OutputFolder.of(spark, output_dir)
    report_dfs = _load_section_reports(spark, input_dir, output, settings)
    digest_df = write_table(build_digest(report_dfs, settings), output.table(DIGEST))
    headers = [
        get_display_headers(df.columns, REPORT_HEADERS) for df in report_dfs.values()
    ]
    html_lines = render_digest_html(digest_df, headers)
    sorted_html = html_lines.orderBy("section_no", "line_no").select("html")
    sorted_html.write.mode("overwrite").text(output.html(DIGEST))
    return html_lines


def _load_section_reports(
    spark: SparkSession, input_dir: Source, output: OutputFolder, settings: Settings
) -> dict[Report, DataFrame]:
    """Build the typed report DataFrame for each digest section, in section order.

    The full history is scanned once to build a small rollup. Campaign-level sections need only
    the last few days, so only those dates are scanned again.
    """
    facts_reader = make_facts_reader(spark, input_dir, output)
    overview = materialize(sum_by(facts_reader(settings), *OVERVIEW_KEYS))
    recent_facts = facts_reader(
        settings.starting(_campaign_start_date(overview, settings))
    )
    return {
        report: report.build(
            overview if report in OVERVIEW_REPORTS else recent_facts, settings
        )
        for report in get_section_reports(settings)
    }


def _campaign_start_date(overview: DataFrame, settings: Settings) -> date:
    """Return a lower bound on the dates needed by the campaign-level sections.

    Each overview row aggregates at least one detail row, so the latest N detail rows are no older
    than the latest N overview rows.
    """
    latest_rows = overview.orderBy(F.desc("stat_date")).limit(DETAIL_ROWS)
    return min({settings.trailing_start, *distinct_dates(latest_rows, "stat_date")})
