"""Alerts for unclassified campaigns whose cumulative spend reaches a threshold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE, sum_or_zero
from clickledger.operators.filters import drop_null_keys, filter_unclassified
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIRECT
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import PartitionedTable
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_BUCKETS,
    TriggerConfig,
    hash_bucket,
    cached,
    require_same_rules,
    run_stream,
    stream_input,
)

ALERTS = "unclassified_alerts"
UNCLASSIFIED_SPEND = "unclassified_spend"
ALERT_THRESHOLD = Decimal(1000)

_ALERTS_SCHEMA = f"campaign string, alert_date date, cost_at_alert {TOTAL_RAW_MONEY_TYPE}, bucket int"


def unclassified_spend(direct_df: DataFrame, settings: Settings) -> DataFrame:
    """Sum unclassified Direct cost by campaign and load date, for batch or streaming input."""
    keys = F.lower("campaign").alias("campaign"), F.col("loaded_at").cast("date").alias(
        "load_date"
    )
    return (
        filter_unclassified(drop_null_keys(direct_df, ["campaign"]), settings)
        .groupBy(*keys)
        .agg(sum_or_zero("cost_amount").cast(TOTAL_RAW_MONEY_TYPE).alias("cost"))
    )


def first_alerts(spend_df: DataFrame, limit: Decimal) -> DataFrame:
    """Return the first date on which each campaign's end-of-day running cost reached ``limit``."""
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("campaign").orderBy("load_date")
    )
    return (
        spend_df.withColumn("accumulated", cumulative_cost)
        .where(F.col("accumulated") >= F.lit(limit))
        .groupBy("campaign")
        .agg(
            F.min("load_date").alias("alert_date"),
            F.min_by("accumulated", "load_date").alias("cost_at_alert"),
        )
    )


def stream_unclassified_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    limit: Decimal = ALERT_THRESHOLD,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Raise one alert per campaign when its unclassified Direct spend reaches ``limit``.

    Each micro-batch recomputes alerts for the affected campaigns from their daily totals. Rows
    loaded after the alert date therefore leave an alert unchanged, while rows loaded on that date
    can update it. Totals and alerts are hash-partitioned by campaign into ``buckets`` buckets, and
    a micro-batch reads only the affected ones.
    """
    output = OutputFolder.of(spark, output_dir)
    bucket = hash_bucket("campaign", buckets)
    direct_df = stream_input(spark, input_dir, DIRECT, pace)
    totals_df = unclassified_spend(direct_df, settings).withColumn("bucket", bucket)
    spend_table = PartitionedTable(
        spark, output.table(UNCLASSIFIED_SPEND), totals_df.schema, "bucket"
    )
    alerts_table = PartitionedTable(
        spark, output.table(ALERTS), StructType.fromDDL(_ALERTS_SCHEMA), "bucket"
    )

    def update_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            affected_buckets = spend_table.upsert(updates_df, ["campaign", "load_date"])
            history_df = spend_table.read(affected_buckets).join(
                updates_df, "campaign", "left_semi"
            )
            alerts_df = first_alerts(history_df, limit).withColumn("bucket", bucket)
            alerts_table.rewrite(
                affected_buckets,
                lambda df: df.join(updates_df, "campaign", "left_anti").unionByName(
                    alerts_df
                ),
            )

    rules = (
        limit,
        settings.unclassified_label,
        settings.brand_label,
        settings.corrected,
        buckets,
    )
    require_same_rules(spark, output.progress(ALERTS), ", ".join(map(str, rules)))
    run_stream(totals_df, update_alerts, output.progress(ALERTS), pace)
    return alerts_table.read().drop("bucket")
