"""Audits of blocklisted campaigns and campaigns with broken tracking."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_source_feeds, read_facts
from clickledger.functions.campaigns import is_blocked, split_campaign_name
from clickledger.operators.facts import fill_missing, quantize_measures
from clickledger.operators.prepare import normalize_campaign, union_feeds
from clickledger.operators.reports import CAMPAIGN_KEYS
from clickledger.operators.summaries import measure_sums
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CRM, Feed, Feeds


def find_blocked_campaigns(feeds: Feeds, settings: Settings) -> DataFrame:
    """Return one row per campaign and blocked term in its name, with the campaign's totals.

    If ``whole_piece`` is false, the term matches only a substring rather than a whole token, so
    the block is probably a false positive.
    """

    def prefilter_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        # Leave the CRM feed unfiltered, because its earliest date must be computed over all rows.
        has_term = is_blocked(
            normalize_campaign(feed, settings), replace(settings, corrected=False)
        )
        return raw if feed is CRM else raw.where(has_term)

    terms = F.lit(sorted({term.lower() for term in settings.blocked_terms})).cast(
        "array<string>"
    )
    campaign = F.col("campaign")
    rows = quantize_measures(
        fill_missing(union_feeds(feeds.map(prefilter_feed), settings)), settings
    )
    return (
        rows.withColumn("term", F.explode(terms))
        .where(campaign.contains(F.col("term")))
        .groupBy("campaign", "term")
        .agg(
            F.array_contains(split_campaign_name(campaign), F.col("term")).alias(
                "whole_piece"
            ),
            F.min("stat_date").alias("first_date"),
            F.max("stat_date").alias("last_date"),
            *measure_sums(rows, ["cost", "goals"]),
        )
    )


def find_unmatched_campaigns(facts: DataFrame) -> DataFrame:
    """Return the source and campaign pairs that have only spend facts or only outcome facts."""
    outcome_count = F.count_if(F.col("feed") == CRM.name)
    mismatch = F.when(outcome_count == 0, "spend_only").when(
        outcome_count == F.count("*"), "outcomes_only"
    )
    return (
        facts.groupBy(*CAMPAIGN_KEYS)
        .agg(
            mismatch.alias("mismatch"),
            F.count("*").alias("fact_rows"),
            F.min("stat_date").alias("first_date"),
            F.max("stat_date").alias("last_date"),
            *measure_sums(facts, ["cost", "goals", "revenue"]),
        )
        .where(F.col("mismatch").isNotNull())
    )


def blocked_campaign_audit(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the campaigns that the blocklist excludes, their spend, and how the term matched."""
    return find_blocked_campaigns(read_source_feeds(spark, input_dir), settings)


def spend_outcome_mismatches(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find broken tracking: campaigns with spend but no CRM rows, or CRM rows but no spend."""
    return find_unmatched_campaigns(read_facts(spark, input_dir, settings))
