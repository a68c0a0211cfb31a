"""Incremental updates to the daily report from streaming feeds.

Cost is truncated per spend group, so a late row's effect on the daily total depends on the group's
earlier rows. There are nearly as many groups as rows and none ever expires, which is too much for
a state store. Instead, each micro-batch's partial sums are appended to a table partitioned by day,
and only the affected days are re-aggregated from it, using the same code as the batch report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.dates import is_in_dates
from clickledger.functions.evaluation import evaluate_once
from clickledger.operators.facts import build_facts_for_days, quantize_revenue
from clickledger.operators.filters import exclude_today
from clickledger.operators.prepare import has_missing_counts
from clickledger.operators.reports import daily
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, FEEDS, KEYS, Feeds
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import (
    PartitionedTable,
    dates_table,
    distinct_dates,
    empty_dataframe,
    read_table,
)
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    batch_table,
    cached,
    require_same_rules,
    run_stream,
    stream_feeds,
)

LIVE_DAILY_REPORT = "live_daily_report"

_SPEND_MEASURES = ("impression_count", "click_count", "cost_amount", "net_cost")


class LiveDailyReport:
    """The daily report table and the intermediate tables used to update it incrementally.

    The report table has a row for every day, including the current partial day, so it stays
    correct as the reporting date advances.

    Args:
        raw_df: The union of all raw feed streams, with each row's source in the ``feed`` column.
        output: The output location for the tables.
        settings: The reporting date and business rules. The rules must not change between runs.
    """

    def __init__(
        self, raw_df: DataFrame, output: OutputFolder, settings: Settings
    ) -> None:
        self._spark = raw_df.sparkSession
        self._settings = settings
        self._crm_first_days = output.table("crm_first_days")
        empty_sums_df = _partial_sums(
            empty_dataframe(self._spark, raw_df.schema), settings
        )
        self._received = batch_table(
            empty_sums_df, output.table("received_sums"), "day"
        )
        report_schema = self._report_rows(empty_sums_df, set()).schema
        self._report = PartitionedTable(
            self._spark, output.table(LIVE_DAILY_REPORT), report_schema, "month_start"
        )

    def read(self) -> DataFrame:
        """Read the report, excluding the current partial day."""
        return exclude_today(self._report.read().drop("month_start"), self._settings)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial sums and recompute the affected days."""
        with cached(_partial_sums(batch_df, self._settings)) as sums_df:
            # Safe to collect: at most one row per feed and calendar day.
            feed_days = sums_df.select("feed", "day").distinct().collect()
            affected_days = {row.day for row in feed_days}
            self._received.append_batch(sums_df, batch_id, affected_days)

        old_first_day = self._crm_first_day_before(batch_id)
        crm_days = {row.day for row in feed_days if row.feed == CRM.name} | {
            old_first_day
        }
        new_first_day = min(crm_days - {None}, default=None)
        if new_first_day != old_first_day:
            append_batch(
                dates_table(self._spark, [new_first_day]),
                self._crm_first_days,
                batch_id,
            )
            affected_days |= {old_first_day} - {None}
        self._update_days(affected_days, new_first_day)

    def _crm_first_day_before(self, batch_id: int) -> date | None:
        schema = StructType.fromDDL("day date, batch_id bigint")
        days_df = read_table(self._spark, self._crm_first_days, schema)
        return min(
            distinct_dates(days_df.where(F.col("batch_id") < batch_id), "day"),
            default=None,
        )

    def _update_days(self, days: set[date], crm_first_day: date | None) -> None:
        # Also read the earliest CRM day so that a later day is not mistaken for it.
        required_days = days | ({crm_first_day} - {None})
        sums_df = self._received.read(required_days)
        updates_df = self._report_rows(sums_df, days)
        self._report.rewrite(
            {day.replace(day=1) for day in days},
            lambda df: df.where(~is_in_dates("stat_date", days)).unionByName(
                updates_df
            ),
        )

    def _report_rows(self, sums_df: DataFrame, days: set[date]) -> DataFrame:
        feeds = Feeds(*(sums_df.where(F.col("feed") == feed.name) for feed in FEEDS))
        report_df = daily(
            build_facts_for_days(feeds, days, self._settings), self._settings
        )
        return report_df.withColumn("month_start", F.trunc("stat_date", "month"))


def stream_daily_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily report from the three feeds, including late-arriving rows."""
    output = OutputFolder.of(spark, output_dir)
    raw_df = stream_feeds(spark, input_dir, pace).stack(
        lambda _, df: df.drop("loaded_at")
    )
    report = LiveDailyReport(raw_df, output, settings)
    checkpoint = output.progress(LIVE_DAILY_REPORT)
    require_same_rules(
        spark, checkpoint, f"{settings.fact_rules} from {settings.history_start}"
    )
    run_stream(raw_df, report.take_in, checkpoint, pace)
    return report.read()


def _partial_sums(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Pre-aggregate rows by feed and raw keys without changing the resulting report.

    This requires applying the two row-level CRM rules before aggregating.
    """
    crm_measures = {
        "goal_count": F.col("goal_count"),
        "transaction_count": F.col("transaction_count"),
        "revenue_amount": quantize_revenue(F.col("revenue_amount"), settings),
    }
    is_valid = ~has_missing_counts()
    day = F.coalesce(
        *(F.when(F.col("feed") == feed.name, feed.day()) for feed in FEEDS)
    )
    return (
        raw_df.groupBy("feed", *KEYS, "source_medium")
        .agg(
            *(F.sum(name).alias(name) for name in _SPEND_MEASURES),
            *(
                F.sum(F.when(is_valid, value)).alias(name)
                for name, value in crm_measures.items()
            ),
        )
        .transform(evaluate_once, {"day": day})
        .where(F.col("day").isNotNull())
    )
