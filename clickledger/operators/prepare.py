"""Conform each raw feed to the fact table schema.

Spend is aggregated before cost is marked up and truncated, so the grouping affects the cents.
The standard rules group by the raw key strings and normalize them afterwards; the corrected rules
normalize the keys first, in the same way for all feeds.

``first_day`` is the earliest date the caller needs, which lets the scan skip older data.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.campaigns import strip_campaign_tag
from clickledger.functions.evaluation import evaluate_once
from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE, gross_cost, sum_or_zero
from clickledger.operators.filters import (
    drop_null_keys,
    filter_paid_traffic,
    prefilter_by_date,
)
from clickledger.settings import Settings
from clickledger.sources.feeds import CRM, DIMENSIONS, DIRECT, GA, KEYS, Feed, Feeds

# Placeholder for a null dimension value.
MISSING_LABEL = "0"


def prepare_direct(
    raw: DataFrame, settings: Settings, first_day: date | None = None
) -> DataFrame:
    """Aggregate Direct impressions, clicks and exact cost per spend group."""
    aggregations = {
        "impressions": sum_or_zero("impression_count"),
        "clicks": sum_or_zero("click_count"),
        "cost": paid_cost(DIRECT, sum_or_zero("cost_amount"), settings),
    }
    return sum_spend(
        filter_paid_rows(raw, DIRECT, settings, first_day),
        DIRECT,
        aggregations,
        settings,
    )


def prepare_ga(
    raw: DataFrame, settings: Settings, first_day: date | None = None
) -> DataFrame:
    """Aggregate paid GA clicks and marked-up cost per spend group."""
    aggregations = {
        "clicks": sum_or_zero("click_count"),
        "cost": paid_cost(GA, sum_or_zero("net_cost"), settings),
    }
    return sum_spend(
        filter_paid_rows(raw, GA, settings, first_day), GA, aggregations, settings
    )


def filter_paid_rows(
    raw: DataFrame, feed: Feed, settings: Settings, first_day: date | None
) -> DataFrame:
    """Prefilter a spend feed by date and keep only paid traffic."""
    df = prefilter_by_date(raw, feed, first_day)
    return filter_paid_traffic(df, settings) if feed is GA else df


def paid_cost(feed: Feed, amount: Column, settings: Settings) -> Column:
    """Convert a spend group's total ``amount`` to the cost paid, applying markups for GA."""
    return (
        gross_cost(amount, settings.markups)
        if feed is GA
        else amount.cast(TOTAL_RAW_MONEY_TYPE)
    )


def prepare_crm(
    raw: DataFrame, settings: Settings, first_day: date | None = None
) -> DataFrame:
    """Return valid CRM rows, one per outcome, excluding the feed's earliest day."""
    valid_df = prefilter_by_date(raw, CRM, first_day).where(~has_missing_counts())
    return drop_earliest_date(_normalize_keys(valid_df, CRM, settings), raw).select(
        *KEYS,
        F.col("goal_count").alias("goals"),
        F.col("transaction_count").alias("transactions"),
        F.col("revenue_amount").alias("revenue"),
    )


def earliest_crm_date(raw: DataFrame) -> DataFrame:
    """Return exactly one row with the earliest valid date in the entire CRM feed."""
    return raw.agg(F.min(CRM.day()).alias("stat_date"))


def drop_earliest_date(outcomes: DataFrame, raw: DataFrame) -> DataFrame:
    """Drop the raw CRM feed's first day, which may be incomplete in an extract."""
    return outcomes.join(F.broadcast(earliest_crm_date(raw)), "stat_date", "left_anti")


def has_missing_key(keys: Sequence[str] = KEYS) -> Column:
    """Check whether a raw row has a null in any of ``keys``."""
    return reduce(operator.or_, (F.col(key).isNull() for key in keys))


def has_missing_counts() -> Column:
    """Check whether a raw CRM row has a null goal or transaction count."""
    return F.col("goal_count").isNull() | F.col("transaction_count").isNull()


def normalize_campaign(feed: Feed, settings: Settings) -> Column:
    """Lowercase the campaign name and, for GA or under the corrected rules, strip its tag."""
    campaign = F.lower("campaign")
    if feed is GA or settings.corrected:
        return strip_campaign_tag(campaign, settings.campaign_tag)
    return campaign


def rejected_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return invalid raw rows with the rejection reason and the full row as JSON."""
    reason = F.when(F.col("stat_date").isNull(), "null_date").when(
        feed.day().isNull(), "bad_date"
    )
    if feed is CRM:
        reason = reason.when(has_missing_counts(), "null_count")
    return raw.where(reason.isNotNull()).select(
        reason.alias("reason"),
        "stat_date",
        "campaign",
        "loaded_at",
        F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias(
            "raw_row"
        ),
    )


def union_feeds(
    feeds: Feeds, settings: Settings, first_day: date | None = None
) -> DataFrame:
    """Prepare and union all feeds, recording each row's source in ``feed``.

    Rows are not merged: spend rows have null outcomes and CRM rows have null spend.
    """
    direct_df = prepare_direct(feeds.direct, settings, first_day)
    ga_df = prepare_ga(feeds.ga, settings, first_day)
    crm_df = prepare_crm(feeds.crm, settings, first_day)
    return (
        direct_df.withColumn("feed", F.lit(DIRECT.name))
        .unionByName(ga_df.withColumn("feed", F.lit(GA.name)), allowMissingColumns=True)
        .unionByName(
            crm_df.withColumn("feed", F.lit(CRM.name)), allowMissingColumns=True
        )
    )


def sum_spend(
    raw: DataFrame, feed: Feed, aggregations: Mapping[str, Column], settings: Settings
) -> DataFrame:
    """Return one row of ``aggregations`` per spend group, with normalized keys."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if settings.corrected:
        normalized_df = _normalize_keys(
            drop_null_keys(raw, ["campaign"]), feed, settings
        )
        return normalized_df.groupBy(*KEYS).agg(*agg_exprs)
    return _normalize_keys(
        drop_null_keys(raw).groupBy(*KEYS).agg(*agg_exprs), feed, settings
    )


def _normalize_keys(df: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    key_exprs = {
        "stat_date": feed.day(),
        "campaign": normalize_campaign(feed, settings),
    }
    if feed is not CRM or settings.corrected:
        key_exprs["device"] = F.lower("device")
    normalized_df = evaluate_once(df, key_exprs).where(F.col("stat_date").isNotNull())
    return (
        normalized_df.fillna(MISSING_LABEL, list(DIMENSIONS))
        if settings.corrected
        else normalized_df
    )
