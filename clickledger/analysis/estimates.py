"""Approximate metrics with stated error bounds, computed from mergeable sketches."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import safe_divide
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIRECT, read_input

# 2**14 HyperLogLog registers give a standard error of 0.8%, so 5% is about six standard errors.
SKETCH_LOG_SIZE = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

CLICK_COUNTERS = 8_192


def estimate_active_campaigns(facts: DataFrame) -> DataFrame:
    """Count fact rows and distinct campaigns (within 5%) by month and source, with subtotals.

    Subtotals merge the finest-grain sketches, so fact rows are neither replicated nor shuffled.
    """
    # Hash the name first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("campaign"), SKETCH_LOG_SIZE)
    return (
        facts.groupBy(
            F.trunc("stat_date", "month").alias("month_start"), "traffic_source"
        )
        .agg(F.count("*").alias("fact_rows"), sketch.alias("sketch"))
        .cube("month_start", "traffic_source")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("campaigns"),
        )
    )


def click_price_quantiles(direct_rows: DataFrame) -> DataFrame:
    """Estimate cost-per-click quantiles over the raw rows, per product and placement."""
    valid_rows = direct_rows.where(F.col("click_count") > 0).dropna(
        subset=["cost_amount", "product", "placement"]
    )
    quantiles = F.percentile_approx(
        safe_divide("cost_amount", "click_count"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return valid_rows.groupBy("product", "placement").agg(
        F.count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_campaigns(
    direct_rows: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return the campaigns with at least ``min_share`` of all clicks.

    The first pass sums clicks into a fixed number of hash buckets by campaign name. A heavy
    hitter's bucket must reach the threshold, and at most ``1 / min_share`` buckets can. The second
    pass shuffles and sums only the campaigns in those buckets, so ``estimated_clicks`` is exact.
    """
    valid_rows = direct_rows.where(
        F.col("campaign").isNotNull() & (F.col("click_count") > 0)
    )
    campaign = F.lower("campaign")
    bucket = F.pmod(F.xxhash64(campaign), F.lit(CLICK_COUNTERS))
    bucket_clicks = dict(valid_rows.groupBy(bucket).agg(F.sum("click_count")).collect())
    total_clicks = sum(bucket_clicks.values())
    min_clicks = math.ceil(min_share * total_clicks)
    candidate_buckets = [
        bucket_id for bucket_id, clicks in bucket_clicks.items() if clicks >= min_clicks
    ]
    return (
        valid_rows.where(bucket.isin(candidate_buckets))
        .groupBy(campaign.alias("campaign"))
        .agg(F.sum("click_count").alias("estimated_clicks"))
        .where(F.col("estimated_clicks") >= min_clicks)
        .withColumn("total_clicks", F.lit(total_clicks).cast("bigint"))
    )


def approx_active_campaigns(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct active campaigns per month and source, with subtotals."""
    return estimate_active_campaigns(read_facts(spark, input_dir, settings))


def approx_cpc_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate Direct's p50, p90 and p99 cost per click by product and placement."""
    return click_price_quantiles(read_input(spark, input_dir, DIRECT))


def approx_heavy_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the campaigns that account for at least 0.5% of all Direct clicks."""
    return find_heavy_hitter_campaigns(read_input(spark, input_dir, DIRECT))
