"""Streaming aggregations whose updated rows are upserted into Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.dates import is_late_arrival
from clickledger.functions.evaluation import evaluate_once
from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE, sum_or_zero
from clickledger.operators.filters import drop_null_keys, filter_by_source
from clickledger.operators.prepare import has_missing_key
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, DIRECT, Feeds
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import PartitionedTable
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    cached,
    run_stream,
    stream_feeds,
    stream_input,
)

CAMPAIGN_DAYS = "campaign_days"
CAMPAIGN_DAY_KEYS = ("stat_date", "campaign")

HOURLY_LOADS = "hourly_loads"
HOURLY_LOAD_KEYS = ("feed", "load_date", "load_hour")


def campaign_days(direct_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Aggregate Yandex spend and outcomes by day and campaign, for batch or streaming input.

    A union followed by an aggregation matches the feeds regardless of arrival order. It keeps one
    state row per campaign and day, whereas a stream-stream join would keep every input row.
    """
    union_df = direct_df.withColumn("is_spend", F.lit(True)).unionByName(
        crm_df.withColumn("is_spend", F.lit(False)), allowMissingColumns=True
    )
    keys = {"stat_date": DIRECT.day(), "campaign": F.lower("campaign")}
    valid_df = drop_null_keys(
        evaluate_once(filter_by_source(union_df, "yandex"), keys), CAMPAIGN_DAY_KEYS
    )
    match_status = (
        F.when(F.bool_and("is_spend"), "spend_only")
        .when(F.bool_or("is_spend"), "both")
        .otherwise("outcomes_only")
    )
    return valid_df.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        match_status.alias("sides"),
        sum_or_zero("click_count").alias("clicks"),
        sum_or_zero("cost_amount").cast(TOTAL_RAW_MONEY_TYPE).alias("cost"),
        sum_or_zero("goal_count").alias("goals"),
        sum_or_zero("transaction_count").alias("transactions"),
        sum_or_zero("revenue_amount").cast(TOTAL_RAW_MONEY_TYPE).alias("revenue"),
    )


def hourly_loads(feeds: Feeds, settings: Settings) -> DataFrame:
    """Count total, invalid and late rows by feed and load hour, for batch or streaming input."""
    arrivals_df = feeds.stack(
        lambda feed, df: df.select(
            feed.day().alias("day"), has_missing_key().alias("lacks_key"), "loaded_at"
        )
    )
    day, loaded_at = F.col("day"), F.col("loaded_at")
    hour_keys = loaded_at.cast("date").alias("load_date"), F.hour(loaded_at).alias(
        "load_hour"
    )
    return arrivals_df.groupBy("feed", *hour_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(day.isNull()).alias("bad_date_rows"),
        F.count_if("lacks_key").alias("null_key_rows"),
        F.count_if(is_late_arrival(day, loaded_at, settings.report_hour)).alias(
            "late_rows"
        ),
    )


def stream_campaign_day_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of Direct spend and CRM outcomes by campaign and day."""
    daily_df = campaign_days(
        *(stream_input(spark, input_dir, feed, pace) for feed in (DIRECT, CRM))
    )
    output = OutputFolder.of(spark, output_dir)
    period = F.trunc("stat_date", "week")
    return _upsert_streaming_aggregate(
        daily_df, CAMPAIGN_DAY_KEYS, period, output, CAMPAIGN_DAYS, pace
    )


def stream_load_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor each feed's hourly loads for volume, invalid dates, missing keys and late rows."""
    hourly_df = hourly_loads(stream_feeds(spark, input_dir, pace), settings)
    output = OutputFolder.of(spark, output_dir)
    period = F.trunc("load_date", "month")
    return _upsert_streaming_aggregate(
        hourly_df, HOURLY_LOAD_KEYS, period, output, HOURLY_LOADS, pace
    )


def _upsert_streaming_aggregate(
    totals_df: DataFrame,
    keys: Sequence[str],
    period: Column,
    output: OutputFolder,
    table_name: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert an aggregation's updated rows. They hold full totals, so replays are idempotent."""
    stream_df = totals_df.withColumn("period_start", period)
    table = PartitionedTable(
        stream_df.sparkSession,
        output.table(table_name),
        stream_df.schema,
        "period_start",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            table.upsert(updates_df, keys)

    run_stream(stream_df, upsert_batch, output.progress(table_name), pace)
    return table.read().drop(table.partition)
