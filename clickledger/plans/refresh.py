"""Daily refresh that publishes the fact export, ten reports and the digest from the same facts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.display import PERIOD_SUFFIX
from clickledger.functions.money import TOTAL_MONEY_TYPE, sum_or_zero
from clickledger.operators.digest import build_digest
from clickledger.operators.facts import clean_rows, to_reportable_facts
from clickledger.operators.prepare import union_feeds
from clickledger.operators.reports import (
    CAMPAIGN_REPORTS,
    OVERVIEW_KEYS,
    OVERVIEW_REPORTS,
    Report,
)
from clickledger.operators.summaries import sum_by
from clickledger.plans import publishing
from clickledger.plans.publishing import DIGEST, FACT_EXPORT, IS_RECENT
from clickledger.session import default_options, run_concurrently
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import Feeds, read_feeds
from clickledger.sources.folders import OutputFolder
from clickledger.sources.tables import materialize, empty_dataframe, write_table

SUMMARY = "run_summary"

_SUMMARY_SCHEMA = (
    f"output_name string, row_count bigint, total_cost {TOTAL_MONEY_TYPE}, as_of date"
)

_FACT_TABLE_OPTIONS = {
    # Feed data expands 20x when decompressed, so aggregating or sorting a larger split would spill.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the feeds, quarantine invalid rows and publish all twelve outputs.

    Every output is fully overwritten, so rerunning the job recovers from a partial failure.
    Returns the row count and total cost of each output, read back from the stored tables.
    """
    feeds = read_feeds(spark, input_dir)
    output = OutputFolder.of(spark, output_dir)
    quarantine_task = partial(publishing.quarantine_feed_rows, feeds, output)
    return publish_all(feeds, output, settings, side_tasks=[quarantine_task])


def publish_all(
    feeds: Feeds,
    output: OutputFolder,
    settings: Settings,
    side_tasks: Sequence[Callable[[], None]] = (),
) -> DataFrame:
    """Publish the twelve outputs from raw feeds and return a summary row for each.

    The feeds are aggregated once into the fact export table, which every report then reads.
    The summary table acts as a commit marker: it is truncated first and written last, so a
    non-empty summary means that all outputs come from one completed run whose ``side_tasks``
    also succeeded.
    """
    spark = feeds.direct.sparkSession
    write_table(
        empty_dataframe(spark, StructType.fromDDL(_SUMMARY_SCHEMA)),
        output.table(SUMMARY),
    )
    cleaned = clean_rows(union_feeds(feeds, settings), settings)
    store_export = partial(publishing.store_fact_export, cleaned, output, settings)
    with default_options(spark, _FACT_TABLE_OPTIONS):
        exported, *_ = run_concurrently(spark, [store_export, *side_tasks])
        report_dfs, _ = run_concurrently(
            spark,
            [
                partial(_publish_reports, exported, output, settings),
                partial(publishing.export_facts, exported, output),
            ],
        )
    digest_df = write_table(build_digest(report_dfs, settings), output.table(DIGEST))

    tables = {FACT_EXPORT: exported} | {
        report.name: df for report, df in report_dfs.items()
    }
    summaries = [_summary_row(name, df, _total_cost(df)) for name, df in tables.items()]
    summaries.append(_summary_row(DIGEST, digest_df, F.lit(None)))
    summary = reduce(DataFrame.unionByName, summaries).withColumn(
        "as_of", F.lit(settings.as_of)
    )
    return write_table(summary, output.table(SUMMARY)).drop("as_of")


def report_facts(report: Report, exported: DataFrame, settings: Settings) -> DataFrame:
    """Return a report's facts from the stored export, pruning the older partition if possible."""
    if report.first_day(settings) >= settings.trailing_start:
        exported = exported.where(F.col(IS_RECENT) == 1)
    return to_reportable_facts(exported, settings)


def _publish_reports(
    exported: DataFrame, output: OutputFolder, settings: Settings
) -> dict[Report, DataFrame]:
    overview = materialize(
        sum_by(to_reportable_facts(exported, settings), *OVERVIEW_KEYS)
    )
    inputs = {
        report: report_facts(report, exported, settings) for report in CAMPAIGN_REPORTS
    }
    inputs |= dict.fromkeys(OVERVIEW_REPORTS, overview)
    write_tasks = [
        partial(publishing.publish_report, report, facts, output, settings)
        for report, facts in inputs.items()
    ]
    return dict(
        zip(inputs, run_concurrently(exported.sparkSession, write_tasks), strict=True)
    )


def _total_cost(df: DataFrame) -> Column:
    return sum_or_zero("cost" if "cost" in df.columns else f"cost{PERIOD_SUFFIX}")


def _summary_row(name: str, df: DataFrame, total_cost: Column) -> DataFrame:
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        total_cost.cast(TOTAL_MONEY_TYPE).alias("total_cost"),
    )
