"""Metrics aggregated by dimensions other than those of the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.campaigns import NAME_PART_POSITIONS, parse_campaign_name
from clickledger.functions.money import safe_divide
from clickledger.operators.facts import clean_rows
from clickledger.operators.prepare import prepare_direct
from clickledger.operators.summaries import measure_sums, sum_by, summarize, with_ratios
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIRECT, read_input

CUBE_DIMENSIONS = ("month_start", "traffic_source", "placement", "device", "product")


def aggregate_by_name_parts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate by geography, type and subtype; a part is null if the name is too short."""
    with_name_parts = facts.withColumns(parse_campaign_name(F.col("campaign")))
    return summarize(with_name_parts, list(NAME_PART_POSITIONS), settings)


def compute_impression_rates(direct_rows: DataFrame) -> DataFrame:
    """Compute CTR (in percent) and CPM (cost per thousand impressions) from cleaned Direct rows."""
    month_cols = F.year("stat_date").alias("year"), F.month("stat_date").alias("month")
    totals = sum_by(
        direct_rows,
        *month_cols,
        "device",
        "placement",
        measures=["impressions", "clicks", "cost"],
    )
    return totals.withColumns(
        {
            "ctr": 100 * safe_divide("clicks", "impressions"),
            "cpm": 1000 * safe_divide("cost", "impressions"),
        }
    )


def compute_subtotals(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute metrics for every subset of the cube's dimensions; rolled-up dimensions are null.

    Facts are pre-aggregated to the finest grain, so the 32x cube expansion applies to fewer rows.
    """
    with_month = facts.withColumn("month_start", F.trunc("stat_date", "month"))
    base_totals = sum_by(with_month, *CUBE_DIMENSIONS)
    return with_ratios(
        base_totals.cube(*CUBE_DIMENSIONS).agg(*measure_sums(base_totals)), settings
    )


def geo_type_report(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report by the geography, type and subtype that campaign names encode."""
    return aggregate_by_name_parts(read_facts(spark, input_dir, settings), settings)


def direct_impression_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report Direct's CTR and CPM by month, device and placement."""
    prepared = prepare_direct(read_input(spark, input_dir, DIRECT), settings)
    return compute_impression_rates(clean_rows(prepared, settings))


def kpi_cube(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute every subtotal over month, source, placement, device and product."""
    return compute_subtotals(read_facts(spark, input_dir, settings), settings)
