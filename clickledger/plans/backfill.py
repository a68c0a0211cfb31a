"""Jobs that backfill the day-versus-period comparisons for all past dates in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.dates import date_range
from clickledger.operators.filters import filter_classified
from clickledger.operators.reports import CAMPAIGN_KEYS
from clickledger.operators.summaries import compare_periods, sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import PartitionedTable


def comparison_history(
    facts: DataFrame,
    keys: Sequence[str],
    last_report_day: Column,
    first_day: date,
    settings: Settings,
) -> DataFrame:
    """Build a comparison for each ``report_day`` from ``first_day`` through yesterday.

    ``last_report_day`` is the last report day whose period includes a fact's ``stat_date``. Facts
    are aggregated by day and repartitioned by key before being exploded to one row per report day
    they contribute to, so the exploded rows are never shuffled.
    """
    start_date = F.greatest("stat_date", F.lit(first_day))
    end_date = F.least(last_report_day, F.lit(settings.yesterday))
    exploded = (
        sum_by(facts.where(start_date <= end_date), *keys, "stat_date")
        .repartition(*keys)
        .withColumn("report_day", F.explode(F.sequence(start_date, end_date)))
    )
    is_report_day = F.col("stat_date") == F.col("report_day")
    return compare_periods(exploded, ["report_day", *keys], is_report_day, settings)


def campaign_7d_backfill(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date | None = None,
) -> DataFrame:
    """Backfill the daily versus trailing seven-day comparison for each classified campaign.

    Overwrites the ``report_day`` partitions from ``first_day`` onward (default: the full history).
    """
    first_day = first_day or settings.history_start
    lookback_start = first_day - timedelta(days=settings.trailing_days - 1)
    facts = filter_classified(
        read_facts(spark, input_dir, settings.starting(lookback_start)), settings
    )
    last_report_day = F.date_add("stat_date", settings.trailing_days - 1)
    history = comparison_history(
        facts, CAMPAIGN_KEYS, last_report_day, first_day, settings
    )
    path = OutputFolder.of(spark, output_dir).table("campaign_history")
    return _store_history(history, path, date_range(first_day, settings.yesterday))


def product_mtd_backfill(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date | None = None,
) -> DataFrame:
    """Backfill the daily versus month-to-date comparison for each product.

    Overwrites the ``report_day`` partitions from ``first_day`` onward (default: the full history).
    """
    first_day = first_day or settings.history_start
    facts = read_facts(spark, input_dir, settings.starting(first_day.replace(day=1)))
    history = comparison_history(
        facts, ["product"], F.last_day("stat_date"), first_day, settings
    )
    path = OutputFolder.of(spark, output_dir).table("product_history")
    return _store_history(history, path, date_range(first_day, settings.yesterday))


def _store_history(
    history: DataFrame, path: str, report_days: Sequence[date]
) -> DataFrame:
    table = PartitionedTable(history.sparkSession, path, history.schema, "report_day")
    table.replace(report_days, history)
    return table.read()
