"""Upsert the platform's restatements (corrected totals) into the stored Direct spend.

Spend is stored as two tables and merged on read. The base table holds the aggregated feed and is
written only when the feed changes. The restatement table holds the latest restatement per key and
overrides the base. A merge therefore rewrites only the affected weekly restatement partitions.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE
from clickledger.operators.facts import facts_from_feeds
from clickledger.operators.filters import drop_null_keys
from clickledger.operators.reports import DAILY
from clickledger.plans.publishing import publish_report
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIRECT, KEYS, RESTATEMENTS, read_feeds, read_input
from clickledger.sources.file_ledger import get_file_ids
from clickledger.sources.folders import OutputFolder, path_exists
from clickledger.sources.tables import (
    PartitionedTable,
    materialize,
    read_text_metadata,
    write_text_metadata,
    write_table,
)

BASE_SPEND = "summed_spend"
RESTATED_SPEND = "restated_spend"
RESTATED_DAILY = replace(DAILY, name="restated_daily_report")

# Maps each stored measure to its raw source column.
SPEND_MEASURES = {
    "impressions": "impression_count",
    "clicks": "click_count",
    "cost": "cost_amount",
}

# Sentinel partition value for keys with an unparseable date.
UNDATED = date(1970, 1, 1)


def store_spend(direct_df: DataFrame, output: OutputFolder) -> None:
    """Overwrite the base table with Direct rows summed by the six raw keys; keep restatements."""
    write_table(_aggregate_base_spend(direct_df), output.table(BASE_SPEND))


def merge_restatements(restatements_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert or soft-delete the restated keys and return the resulting spend.

    The latest arrival takes precedence, with ties broken by highest id. Withdrawn keys are kept as
    tombstones so older restatements cannot restore them: batches may be replayed or out of order.
    """
    spark = restatements_df.sparkSession
    base_df = spark.read.parquet(output.table(BASE_SPEND))
    updates_df = materialize(_latest_restatements(restatements_df))
    table = PartitionedTable(
        spark, output.table(RESTATED_SPEND), updates_df.schema, "week_start"
    )
    table.rewrite(
        table.partitions_of(updates_df),
        lambda existing_df: _keep_latest_version(existing_df.unionByName(updates_df)),
    )
    return _apply_restatements(base_df, table.read())


def restatement_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the input restatements into the stored Direct spend and return the result.

    Restatements from earlier runs still apply. The base table is built on the first run and
    rebuilt only if the input has Direct rows and their set of source files has changed.
    """
    restatements_df = read_input(spark, input_dir, RESTATEMENTS)
    output = OutputFolder.of(spark, output_dir)
    fingerprint_path = output.progress(BASE_SPEND)
    stored_fingerprint = read_text_metadata(spark, fingerprint_path)
    if not stored_fingerprint or path_exists(spark, DIRECT.path(input_dir)):
        direct_df = read_input(spark, input_dir, DIRECT)
        (fingerprint,) = get_file_ids(direct_df).agg(F.bit_xor("file")).first()
        if not stored_fingerprint or (
            fingerprint is not None and str(fingerprint) != stored_fingerprint
        ):
            write_text_metadata(spark, fingerprint_path, "")
            store_spend(direct_df, output)
            write_text_metadata(spark, fingerprint_path, str(fingerprint))
    return merge_restatements(restatements_df, output)


def restated_daily_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the daily report with the platform's restatements replacing the original totals."""
    feeds = read_feeds(spark, input_dir)
    latest_df = _latest_restatements(read_input(spark, input_dir, RESTATEMENTS))
    restated_df = _apply_restatements(
        _aggregate_base_spend(feeds.direct), latest_df
    ).withColumnsRenamed(SPEND_MEASURES)
    facts = facts_from_feeds(feeds._replace(direct=restated_df), settings)
    return publish_report(
        RESTATED_DAILY, facts, OutputFolder.of(spark, output_dir), settings
    )


def _aggregate_base_spend(direct_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(raw_col).alias(raw_col) for raw_col in SPEND_MEASURES.values())
    return (
        drop_null_keys(direct_df)
        .groupBy(*KEYS)
        .agg(*sum_exprs)
        .select(*KEYS, *_stored_measures())
    )


def _latest_restatements(restatements_df: DataFrame) -> DataFrame:
    versions_df = drop_null_keys(restatements_df).select(
        *KEYS,
        *_stored_measures(),
        "restatement_id",
        F.col("loaded_at").alias("restated_at"),
        F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"),
        F.coalesce(F.trunc(DIRECT.day(), "week"), F.lit(UNDATED)).alias("week_start"),
    )
    return _keep_latest_version(versions_df)


def _apply_restatements(base_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return current totals for non-withdrawn keys, with the id of any restatement applied."""
    active_df = latest_df.where(~F.col("withdrawn")).select(
        *KEYS, *SPEND_MEASURES, "restatement_id"
    )
    unchanged_df = base_df.join(latest_df, list(KEYS), "left_anti")
    return unchanged_df.unionByName(active_df, allowMissingColumns=True)


def _stored_measures() -> list[Column]:
    return [
        F.coalesce(raw_col, F.lit(0))
        .cast(TOTAL_RAW_MONEY_TYPE if name == "cost" else "bigint")
        .alias(name)
        for name, raw_col in SPEND_MEASURES.items()
    ]


def _keep_latest_version(versions_df: DataFrame) -> DataFrame:
    # Spark applies this rank limit in each task before the shuffle, limiting skew from hot keys.
    recency_window = Window.partitionBy(*KEYS).orderBy(
        F.desc("restated_at"), F.desc("restatement_id")
    )
    ranked_df = versions_df.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.where(F.col("recency") == 1).drop("recency")
