"""Row filters for raw feeds and facts. Like ``where``, each drops rows whose predicate is null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.campaigns import (
    is_blocked,
    is_classified,
    is_unclassified,
    contains_ignore_case,
)
from clickledger.functions.dates import may_be_on_or_after
from clickledger.settings import Settings
from clickledger.sources.feeds import KEYS, Feed


def filter_paid_traffic(ga_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep GA rows from the paid medium."""
    return ga_df.where(F.col("source_medium").contains(settings.paid_medium))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return df.dropna(subset=list(keys))


def prefilter_by_date(raw: DataFrame, feed: Feed, first_day: date | None) -> DataFrame:
    """Prune most raw rows before ``first_day`` at scan time; ``filter_since`` drops the rest later."""
    if first_day is None:
        return raw
    return raw.where(
        may_be_on_or_after(F.col("stat_date"), first_day, feed.dates_have_midnight)
    )


def exclude_campaigns(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows whose campaign is null or blocked."""
    campaign = F.col("campaign")
    return df.where(campaign.isNotNull() & ~is_blocked(campaign, settings))


def is_finished(day: Column, settings: Settings) -> Column:
    """Return false for the reporting date and, under the corrected rules, for later dates too."""
    return day < settings.as_of if settings.corrected else day != settings.as_of


def exclude_today(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows for incomplete days."""
    return df.where(is_finished(F.col("stat_date"), settings))


def filter_since(facts: DataFrame, first_day: date) -> DataFrame:
    """Keep facts dated on or after ``first_day``."""
    return facts.where(F.col("stat_date") >= first_day)


def filter_until(facts: DataFrame, last_day: date) -> DataFrame:
    """Keep facts dated on or before ``last_day``."""
    return facts.where(F.col("stat_date") <= last_day)


def yesterday(facts: DataFrame, settings: Settings) -> DataFrame:
    """Keep facts for the last complete day."""
    return facts.where(F.col("stat_date") == settings.yesterday)


def filter_month_to_date(facts: DataFrame, settings: Settings) -> DataFrame:
    """Keep facts dated on or after the first day of yesterday's month."""
    return filter_since(facts, settings.month_start)


def trailing_days(facts: DataFrame, settings: Settings) -> DataFrame:
    """Keep facts dated on or after the start of the trailing period."""
    return filter_since(facts, settings.trailing_start)


def filter_by_source(facts: DataFrame, term: str) -> DataFrame:
    """Keep facts whose traffic source contains ``term``, ignoring case."""
    return facts.where(contains_ignore_case(F.col("traffic_source"), term))


def filter_unclassified(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows whose campaign is not assigned to a product."""
    return df.where(is_unclassified(F.col("product"), settings))


def filter_classified(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows whose campaign is assigned to a product."""
    return df.where(is_classified(F.col("product"), settings))
