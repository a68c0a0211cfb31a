"""Incremental fact table refresh that overwrites only the dates affected by new or late data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.facts import FACTS_TABLE, get_fact_table
from clickledger.functions.dates import date_range, is_in_dates
from clickledger.operators.facts import (
    MEASURES,
    build_fact_table,
    facts_from_feeds,
    build_facts_for_days,
)
from clickledger.operators.filters import exclude_today
from clickledger.operators.summaries import measure_sums
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, Feeds, read_feeds
from clickledger.sources.file_ledger import (
    filter_feeds_by_files,
    read_ledger,
    update_ledger,
)
from clickledger.sources.folders import OutputFolder, path_exists
from clickledger.sources.refresh_log import Refresh, RefreshLog
from clickledger.sources.tables import PartitionedTable, distinct_dates, materialize

FILE_LEDGERS = "fact_files"


def refresh_facts(
    feeds: Feeds,
    output: OutputFolder,
    settings: Settings,
    loaded_before: datetime | None = None,
) -> PartitionedTable:
    """Refresh the fact table to reflect all rows that arrived before ``loaded_before``.

    The feeds must be file-based. Every date in a file that was added, replaced or removed since
    the last refresh is rebuilt regardless of load timestamps, reading only the files that contain
    those dates. As a result, late-arriving spend is aggregated with its group before truncation,
    and the refresh is idempotent. A full rebuild happens only on the first run or after the rules
    have changed.
    """
    spark = feeds.direct.sparkSession
    log = RefreshLog(spark, output.progress(FACTS_TABLE))
    ledger_dir = output.progress(FILE_LEDGERS)
    prev_ledger = read_ledger(spark, f"{ledger_dir}/{log.finished_no}")
    ledger = update_ledger(feeds, prev_ledger, f"{ledger_dir}/{log.run_no}")

    is_crm = F.col("feed") == CRM.name
    crm_days = ledger.where(is_crm & _is_before("earliest", loaded_before))
    crm_first_day = crm_days.agg(F.min("day")).first()[0]
    refresh = replace(
        Refresh.under(settings),
        loaded_before=loaded_before,
        crm_first_day=crm_first_day,
    )
    feeds = feeds.map(lambda _, df: df.where(_is_before("loaded_at", loaded_before)))
    table = get_fact_table(spark, output, settings)

    if not (
        _can_refresh_incrementally(log, settings)
        and path_exists(spark, f"{ledger_dir}/{log.finished_no}")
    ):
        with log.recording(refresh):
            table.overwrite(build_fact_table(facts_from_feeds(feeds, settings)))
        return table

    days = _affected_days(log, refresh, prev_ledger, ledger, settings)
    with log.recording(replace(refresh, days=days)):
        if days:
            # Also read the earliest CRM date, so that a later date is not mistaken for it.
            is_crm_first_day = is_crm & is_in_dates("day", {crm_first_day} - {None})
            required_files = ledger.where(is_in_dates("day", days) | is_crm_first_day)
            facts = build_facts_for_days(
                filter_feeds_by_files(feeds, required_files), days, settings
            )
            table.replace(days, build_fact_table(exclude_today(facts, settings)))
    return table


def update_stored_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a single refresh of the stored fact table and return its rows."""
    output = OutputFolder.of(spark, output_dir)
    return refresh_facts(read_feeds(spark, input_dir), output, settings).read()


def incremental_fact_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    days_between: int = 7,
) -> DataFrame:
    """Build the facts as of ``days_between`` days ago, refresh them and compare daily totals."""
    feeds = read_feeds(spark, input_dir)
    output = OutputFolder.of(spark, output_dir)
    baseline_settings = replace(
        settings, as_of=settings.as_of - timedelta(days=days_between)
    )
    baseline_cutoff = datetime.combine(
        baseline_settings.as_of, time(settings.report_hour)
    )

    totals_before = materialize(
        _daily_totals(
            refresh_facts(feeds, output, baseline_settings, baseline_cutoff)
        ).select(
            "stat_date",
            F.col("fact_rows").alias("rows_before"),
            F.col("cost").alias("cost_before"),
        )
    )
    totals_after = _daily_totals(refresh_facts(feeds, output, settings))
    metric_cols = ("rows_before", "cost_before", "fact_rows", *MEASURES)
    return totals_before.join(totals_after, "stat_date", "full").select(
        "stat_date", *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_cols)
    )


def _can_refresh_incrementally(log: RefreshLog, settings: Settings) -> bool:
    if log.finished is None or any(attempt.days is None for attempt in log.interrupted):
        return False
    run_configs = {
        (attempt.history_start, attempt.rules)
        for attempt in (log.finished, *log.interrupted)
    }
    return run_configs == {(settings.history_start, settings.fact_rules)}


def _affected_days(
    log: RefreshLog,
    refresh: Refresh,
    prev_ledger: DataFrame,
    ledger: DataFrame,
    settings: Settings,
) -> list[date]:
    prev_refresh = log.finished
    changed_files = ledger.join(prev_ledger, "file", "left_anti").unionByName(
        prev_ledger.join(ledger, "file", "left_anti")
    )
    if prev_refresh.loaded_before != refresh.loaded_before:
        cutoffs = (prev_refresh.loaded_before, refresh.loaded_before)
        min_cutoff, max_cutoff = sorted(
            cutoffs, key=lambda cutoff: cutoff or datetime.max
        )
        between_cutoffs = _is_before("earliest", max_cutoff) & ~_is_before(
            "latest", min_cutoff
        )
        changed_files = changed_files.unionByName(ledger.where(between_cutoffs))

    days = distinct_dates(changed_files, "day").union(
        *(attempt.days for attempt in log.interrupted)
    )
    if prev_refresh.as_of != refresh.as_of:
        as_of_dates = sorted([prev_refresh.as_of, refresh.as_of])
        days.update(date_range(*as_of_dates) if settings.corrected else as_of_dates)
    if prev_refresh.crm_first_day != refresh.crm_first_day:
        days |= {prev_refresh.crm_first_day, refresh.crm_first_day} - {None}
    return sorted(day for day in days if day >= settings.history_start)


def _is_before(timestamp_col: str, cutoff: datetime | None) -> Column:
    if cutoff is None:
        return F.lit(True)
    # A datetime literal would use the system time zone, but load timestamps are timezone-naive.
    return F.col(timestamp_col) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _daily_totals(table: PartitionedTable) -> DataFrame:
    facts = table.read()
    return facts.groupBy("stat_date").agg(
        F.count("*").alias("fact_rows"), *measure_sums(facts)
    )
