"""Measure the impact of switching the reports from the standard to the corrected rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_source_feeds
from clickledger.functions.campaigns import is_blocked
from clickledger.functions.evaluation import evaluate_once
from clickledger.functions.money import sum_or_zero
from clickledger.operators.facts import quantize_cost, quantize_revenue
from clickledger.operators.filters import is_finished, filter_since
from clickledger.operators.prepare import (
    MISSING_LABEL,
    drop_earliest_date,
    has_missing_counts,
    has_missing_key,
    paid_cost,
    filter_paid_rows,
    normalize_campaign,
)
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, DIMENSIONS, KEYS, Feed, Feeds

COMPARED_MEASURES = ("clicks", "cost", "goals", "revenue")


def compute_correction_impact(feeds: Feeds, settings: Settings) -> DataFrame:
    """Compute standard monthly totals per source and their deltas under the corrected rules.

    Each row holds its measures under both rule sets, null where a rule set excludes the row, so
    that a spend feed is scanned and aggregated by its raw keys only once.
    """
    standard = replace(settings, corrected=False)
    corrected = settings.with_corrections()
    rows = feeds.stack(
        lambda feed, raw: (_select_measures_by_rule_set if feed is CRM else _spend)(
            feed, raw, standard, corrected
        )
    )
    measures = [*COMPARED_MEASURES, *(f"new_{name}" for name in COMPARED_MEASURES)]
    facts = (
        filter_since(rows, settings.history_start)
        .dropna("all", subset=measures)
        .fillna(0, measures)
    )
    month_cols = F.year("stat_date").alias("year"), F.month("stat_date").alias("month")
    deltas = {
        f"{name}_change": F.col(f"new_{name}") - F.col(name)
        for name in COMPARED_MEASURES
    }
    totals = sum_by(
        facts, *month_cols, "traffic_source", measures=measures
    ).withColumns(deltas)
    return totals.select("year", "month", "traffic_source", *COMPARED_MEASURES, *deltas)


def correction_impact(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how the totals per month and source change under the corrected rules."""
    return compute_correction_impact(read_source_feeds(spark, input_dir), settings)


def _spend(
    feed: Feed, raw: DataFrame, standard: Settings, corrected: Settings
) -> DataFrame:
    """Aggregate spend by raw keys (standard), then roll it up by normalized keys (corrected)."""

    def compute_cost(amount: Column) -> Column:
        return quantize_cost(paid_cost(feed, amount, standard))

    stat_date = F.col("stat_date")
    is_standard = ~has_missing_key() & _is_reported(
        stat_date, normalize_campaign(feed, standard), standard
    )
    is_corrected = _is_reported(stat_date, F.col("campaign"), corrected)
    normalized_keys = {
        "campaign": normalize_campaign(feed, corrected),
        "device": F.lower("device"),
    }
    return (
        filter_paid_rows(raw, feed, standard, standard.history_start)
        .groupBy(*KEYS)
        .agg(
            sum_or_zero("click_count").alias("clicks"),
            sum_or_zero(feed.amount).alias("amount"),
        )
        .transform(evaluate_once, {"stat_date": feed.day()})
        .withColumns({"is_standard": is_standard, **normalized_keys})
        .fillna(MISSING_LABEL, list(DIMENSIONS))
        .groupBy(*KEYS)
        .agg(
            F.sum(F.when(F.col("is_standard"), F.col("clicks"))).alias("clicks"),
            F.sum(F.when(F.col("is_standard"), compute_cost(F.col("amount")))).alias(
                "cost"
            ),
            F.when(is_corrected, F.sum("clicks")).alias("new_clicks"),
            F.when(is_corrected, compute_cost(F.sum("amount"))).alias("new_cost"),
        )
    )


def _select_measures_by_rule_set(
    feed: Feed, raw: DataFrame, standard: Settings, corrected: Settings
) -> DataFrame:
    measures = {}
    for prefix, settings in (("", standard), ("new_", corrected)):
        is_included = _is_reported(
            F.col("stat_date"), normalize_campaign(feed, settings), settings
        )
        revenue = quantize_revenue(F.col("revenue_amount"), settings)
        measures[f"{prefix}goals"] = F.when(is_included, F.col("goal_count"))
        measures[f"{prefix}revenue"] = F.when(is_included, revenue)
    with_date = evaluate_once(
        raw.where(~has_missing_counts()), {"stat_date": feed.day()}
    )
    outcomes = drop_earliest_date(with_date, raw).withColumns(measures)
    return outcomes.fillna(MISSING_LABEL, "traffic_source")


def _is_reported(stat_date: Column, campaign: Column, settings: Settings) -> Column:
    return (
        is_finished(stat_date, settings)
        & campaign.isNotNull()
        & ~is_blocked(campaign, settings)
    )
