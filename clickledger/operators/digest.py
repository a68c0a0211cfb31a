"""The daily digest: the top rows of nine reports, formatted for display in one table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.display import escape_html, format_html_row
from clickledger.functions.evaluation import evaluate_once
from clickledger.operators import reports
from clickledger.operators.large_groups import with_running_totals
from clickledger.operators.reports import Report
from clickledger.session import run_concurrently
from clickledger.settings import Settings
from clickledger.sources.tables import materialize


@dataclass(frozen=True)
class Section:
    """One captioned table of the digest.

    Attributes:
        title: The table caption.
        report: The report to display, in its own sort order.
        limit: The maximum number of rows to display; unlimited if None.
        row_per_period: Whether the row count is bounded by the number of calendar periods.
        corrected_report: The report to display instead under the corrected rules.
    """

    title: str
    report: Report
    limit: int | None = None
    row_per_period: bool = False
    corrected_report: Report | None = None

    def shown_report(self, settings: Settings) -> Report:
        """Return the report to display under the given settings."""
        return (settings.corrected and self.corrected_report) or self.report


DETAIL_ROWS = 50

# The digest's captions, reports and row limits, in display order.
SECTIONS = (
    Section("динамика", reports.DAILY, 14),
    Section("динамика яндекс", reports.DAILY_YANDEX, 14),
    Section("динамика google", reports.DAILY_GOOGLE, 14),
    Section("по неделям", reports.WEEKLY, row_per_period=True),
    Section("по месяцам", reports.MONTHLY, row_per_period=True),
    Section("по источникам за месяц", reports.SOURCES),
    Section("по продуктам за день/месяц", reports.PRODUCTS, 20),
    Section("по НД кампаниям за вчера", reports.UNCLASSIFIED, 25),
    Section(
        "по кампаниям за вчера\\за 7 дней",
        reports.DETAIL,
        DETAIL_ROWS,
        corrected_report=reports.CAMPAIGNS,
    ),
)


def get_section_reports(settings: Settings) -> list[Report]:
    """Return each section's report, in display order."""
    return [section.shown_report(settings) for section in SECTIONS]


def build_digest(
    report_rows: Mapping[Report, DataFrame], settings: Settings
) -> DataFrame:
    """Format typed reports as digest rows of ``section_no``, ``title``, ``row_no`` and ``cells``."""
    section_tasks = [
        partial(_section_rows, section_no, section, report_rows, settings)
        for section_no, section in enumerate(SECTIONS, start=1)
    ]
    spark = next(iter(report_rows.values())).sparkSession
    return reduce(DataFrame.unionByName, run_concurrently(spark, section_tasks))


def render_digest_html(
    digest_rows: DataFrame, headers: Sequence[Sequence[str]]
) -> DataFrame:
    """Render the digest as ``html`` lines, to be concatenated in ``section_no``, ``line_no`` order.

    ``headers`` holds the column titles of each section. Empty sections keep their caption and
    header row so that the email does not look broken.
    """
    section_index = F.col("section_no") - 1
    section_headers = F.get(F.lit([list(titles) for titles in headers]), section_index)
    opening_html = F.concat(
        F.lit('<table border="1"><caption>'),
        escape_html(
            F.get(F.lit([section.title for section in SECTIONS]), section_index)
        ),
        F.lit("</caption>"),
        format_html_row(section_headers, "th"),
    )
    all_sections = digest_rows.sparkSession.range(1, len(SECTIONS) + 1, numPartitions=1)
    wrapper_lines = (
        digest_rows.select("section_no", "row_no")
        .union(all_sections.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("section_no")
        .agg(F.max("row_no").alias("last_row"))
        .select(
            "section_no",
            F.stack(
                F.lit(2),
                F.lit(0),
                opening_html,
                F.col("last_row") + 1,
                F.lit("</table>"),
            ),
        )
    )
    body_lines = digest_rows.select(
        "section_no", "row_no", format_html_row(F.col("cells"), "td")
    )
    return body_lines.union(wrapper_lines).toDF("section_no", "line_no", "html")


def top_rows(
    report: Report, df: DataFrame, limit: int, settings: Settings
) -> DataFrame:
    """Return a report's first ``limit`` rows. Each task keeps only its top N, avoiding a full sort."""
    return df.orderBy(*report.order(settings)).limit(limit)


def _section_rows(
    section_no: int,
    section: Section,
    report_rows: Mapping[Report, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Materialize one section. Planning nine small queries concurrently is faster than their union."""
    report = section.shown_report(settings)
    df = report_rows[report]
    order_by = report.order(settings)
    section_cols = {"section_no": F.lit(section_no), "title": F.lit(section.title)}
    if section.limit is None and not section.row_per_period:
        running_count_df = with_running_totals(df, [], order_by, {"rows": F.lit(1)})
        numbered_df = running_count_df.withColumns(
            {**section_cols, "row_no": F.col("running_rows").cast("int")}
        )
    else:
        bounded_df = (
            df
            if section.limit is None
            else top_rows(report, df, section.limit, settings)
        )
        row_no = F.row_number().over(
            Window.partitionBy("section_no").orderBy(*order_by)
        )
        numbered_df = evaluate_once(bounded_df, section_cols).withColumn(
            "row_no", row_no
        )
    cells = F.array(*(report.cell(name, settings) for name in df.columns))
    return materialize(
        numbered_df.select(*section_cols, "row_no", cells.alias("cells"))
    )
