"""Definitions of the ten daily reports: aggregation, sort order and display formatting.

A report reads only the keys that it filters or groups by, so it can be built from the fact table
or from any rollup that retains those keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import calendar_parts, iso_year
from clickledger.functions.display import DAY_SUFFIX, format_report_column, split_side
from clickledger.functions.money import TOTAL_MONEY_TYPE, truncate
from clickledger.functions.ratios import RATIOS
from clickledger.operators import filters
from clickledger.operators.facts import MEASURES
from clickledger.operators.summaries import compare_periods, sum_by, summarize
from clickledger.settings import Settings
from clickledger.sources.feeds import DIMENSIONS, KEYS

CAMPAIGN_KEYS = ("traffic_source", "campaign")


def daily(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate metrics by day. Days without facts are omitted."""
    daily_df = summarize(facts, ["stat_date"], settings)
    return daily_df.select(
        "stat_date", F.weekday("stat_date").alias("dayweek"), *MEASURES, *RATIOS
    )


def daily_yandex(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate Yandex traffic by day. The standard rules truncate ``vps`` to one decimal place."""
    daily_df = daily(filters.filter_by_source(facts, "yandex"), settings)
    if settings.corrected:
        return daily_df
    return daily_df.withColumn("vps", truncate(F.col("vps"), 1).cast(TOTAL_MONEY_TYPE))


def daily_google(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate Google traffic by day."""
    return daily(filters.filter_by_source(facts, "google"), settings)


def sources_month_to_date(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate month-to-date metrics by traffic source, as of yesterday."""
    return summarize(
        filters.filter_month_to_date(facts, settings), ["traffic_source"], settings
    )


def product_comparison(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compare yesterday's metrics with the month to date for each product."""
    is_yesterday = F.col("stat_date") == settings.yesterday
    comparison = compare_periods(
        filters.filter_month_to_date(facts, settings),
        ["product"],
        is_yesterday,
        settings,
    )
    stat_date = F.when(
        F.col(f"clicks{DAY_SUFFIX}").isNotNull(), F.lit(settings.yesterday)
    )
    return comparison.select(stat_date.alias("stat_date"), "*")


def unclassified_campaigns(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate yesterday's metrics for campaigns with no assigned product."""
    unclassified = filters.filter_unclassified(
        filters.yesterday(facts, settings), settings
    )
    return summarize(unclassified, CAMPAIGN_KEYS, settings)


def weekly(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate metrics by ISO week.

    The standard rules group by calendar year and week, which splits a week that spans two
    years. The corrected rules group by ISO year and week.
    """
    day = F.col("stat_date")
    year = (
        iso_year(day).alias("iso_year")
        if settings.corrected
        else F.year(day).alias("year")
    )
    return summarize(facts, [year, F.weekofyear(day).alias("week")], settings)


def monthly(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate metrics by calendar month."""
    month_keys = [
        F.year("stat_date").alias("year"),
        F.month("stat_date").alias("month"),
    ]
    return summarize(facts, month_keys, settings)


def campaign_comparison(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compare yesterday's metrics with the trailing period for each classified campaign."""
    recent_facts = filters.filter_classified(
        filters.trailing_days(facts, settings), settings
    )
    is_yesterday = F.col("stat_date") == settings.yesterday
    return compare_periods(recent_facts, CAMPAIGN_KEYS, is_yesterday, settings)


def detail(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate metrics by all six key columns.

    Under the standard rules the ``day`` column duplicates the week number.
    """
    calendar = calendar_parts(F.col("stat_date"))
    if not settings.corrected:
        calendar["day"] = calendar["week"]
    date_cols = [
        calendar[name].alias(name)
        for name in ("year", "month", "week", "day", "dayweek")
    ]
    aggregated = summarize(facts, KEYS, settings)
    return aggregated.select(
        "stat_date", *date_cols, "campaign", *DIMENSIONS, *MEASURES, *RATIOS
    )


@dataclass(frozen=True)
class Report:
    """A report definition: name, build function, sort order and formatting.

    Attributes:
        name: Name of the output table and CSV export.
        build: Builds the typed report DataFrame from facts.
        descending: Optional leading sort column, sorted in descending order.
        ascending: Remaining sort columns. With ``descending``, they define a total order.
        corrected_descending: Descending sort columns that override both under the corrected rules.
        floors_cps: Whether the standard rules floor the displayed cost per sale.
        first_day: Returns the earliest date that the report reads.
    """

    name: str
    build: Callable[[DataFrame, Settings], DataFrame]
    descending: str | None = None
    ascending: tuple[str, ...] = ()
    corrected_descending: tuple[str, ...] = ()
    floors_cps: bool = False
    first_day: Callable[[Settings], date] = attrgetter("history_start")

    def order(self, settings: Settings) -> list[Column]:
        """Return the sort expressions for the typed rows."""
        if settings.corrected and self.corrected_descending:
            return [F.desc(name) for name in self.corrected_descending]
        leading = [F.desc(self.descending)] if self.descending else []
        return leading + [F.asc(name) for name in self.ascending]

    def cell(self, column: str, settings: Settings) -> Column:
        """Format a column as a display string."""
        return format_report_column(
            column, floor_cps=self.floors_cps and not settings.corrected
        )

    def display(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Sort the typed rows, then format them for export."""
        return self.formatted(df.orderBy(*self.order(settings)), settings)

    def formatted(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Format the typed rows for export, preserving row order. CPC columns stay numeric."""
        formatted_cols = [
            (
                F.col(name)
                if split_side(name)[0] == "cpc"
                else self.cell(name, settings).alias(name)
            )
            for name in df.columns
        ]
        return df.select(*formatted_cols)


DAILY = Report("daily_report", daily, descending="stat_date")
DAILY_YANDEX = Report("daily_yandex_report", daily_yandex, descending="stat_date")
DAILY_GOOGLE = Report(
    "daily_google_report", daily_google, descending="stat_date", floors_cps=True
)
SOURCES = Report(
    "source_mtd_report",
    sources_month_to_date,
    descending="traffic_source",
    floors_cps=True,
    first_day=attrgetter("month_start"),
)
PRODUCTS = Report(
    "product_day_vs_mtd",
    product_comparison,
    ascending=("product",),
    floors_cps=True,
    first_day=attrgetter("month_start"),
)
UNCLASSIFIED = Report(
    "unclassified_yesterday",
    unclassified_campaigns,
    descending="cost",
    ascending=CAMPAIGN_KEYS,
    floors_cps=True,
    first_day=attrgetter("yesterday"),
)
WEEKLY = Report(
    "weekly_report",
    weekly,
    descending="week",
    ascending=("year",),
    corrected_descending=("iso_year", "week"),
)
MONTHLY = Report(
    "monthly_report",
    monthly,
    descending="month",
    ascending=("year",),
    corrected_descending=("year", "month"),
)
CAMPAIGNS = Report(
    "campaign_day_vs_7d",
    campaign_comparison,
    ascending=CAMPAIGN_KEYS,
    floors_cps=True,
    first_day=attrgetter("trailing_start"),
)
DETAIL = Report(
    "detail_report", detail, descending="stat_date", ascending=("campaign", *DIMENSIONS)
)

# These reports only need OVERVIEW_KEYS, so they can share one small rollup.
OVERVIEW_KEYS = ("stat_date", "traffic_source", "product")
OVERVIEW_REPORTS = (
    DAILY,
    DAILY_YANDEX,
    DAILY_GOOGLE,
    SOURCES,
    PRODUCTS,
    WEEKLY,
    MONTHLY,
)
CAMPAIGN_REPORTS = (DETAIL, CAMPAIGNS, UNCLASSIFIED)


def sorted_detail(facts: DataFrame, settings: Settings) -> DataFrame:
    """Build the detail report, globally sorted across partitions.

    The report is nearly as large as the fact table and is sorted by its grouping keys, so one
    range shuffle serves both the aggregation and the sort. Spend is already aggregated by raw key
    values. Outcomes are not, so they are pre-aggregated to avoid partition skew from hot keys.
    """
    has_spend = ((F.col("clicks") != 0) | (F.col("cost") != 0)).eqNullSafe(True)
    spend = facts.where(has_spend).select(*KEYS, *MEASURES)
    outcomes = sum_by(facts.where(~has_spend), *KEYS)
    sort_cols = DETAIL.order(settings)
    range_partitioned = spend.unionByName(outcomes).repartitionByRange(*sort_cols)
    return DETAIL.build(range_partitioned, settings).sortWithinPartitions(*sort_cols)
