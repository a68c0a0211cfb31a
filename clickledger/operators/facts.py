"""Build the fact table by unioning, cleaning and classifying the prepared feeds."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.campaigns import (
    NAME_PART_POSITIONS,
    parse_campaign_name,
    override_product,
)
from clickledger.functions.dates import CALENDAR_COLUMNS, calendar_parts, is_in_dates
from clickledger.functions.money import ROW_MONEY_TYPE, truncate
from clickledger.functions.ratios import RATIOS, ratio_columns
from clickledger.operators.filters import exclude_campaigns, exclude_today, filter_since
from clickledger.operators.prepare import MISSING_LABEL, union_feeds
from clickledger.settings import Settings
from clickledger.sources.feeds import CRM, DIMENSIONS, KEYS, Feed, Feeds

MEASURES = ("clicks", "cost", "goals", "transactions", "revenue")
FACT_COLUMNS = (*KEYS, *MEASURES, *CALENDAR_COLUMNS, *NAME_PART_POSITIONS)
EXPORT_COLUMNS = (*KEYS, "impressions", *MEASURES, *CALENDAR_COLUMNS, *RATIOS)


def facts_from_feeds(feeds: Feeds, settings: Settings) -> DataFrame:
    """Build the facts used by every report: six keys, the measures and the source ``feed``.

    Spend and outcomes remain separate rows until a report aggregates them.
    """
    prepared_df = union_feeds(feeds, settings, first_day=settings.history_start)
    return to_reportable_facts(clean_rows(prepared_df, settings), settings)


def build_facts_for_days(
    feeds: Feeds, days: Collection[date], settings: Settings
) -> DataFrame:
    """Build facts for ``days``, including incomplete ones, without aggregating other days' spend."""

    def filter_to_days(feed: Feed, raw: DataFrame) -> DataFrame:
        # Leave the CRM feed unfiltered because its earliest date is computed over all rows.
        if feed is CRM:
            return raw
        return (
            raw.withColumn("day", feed.day())
            .where(is_in_dates("day", days))
            .drop("day")
        )

    first_day = max(settings.history_start, min(days, default=date.min))
    prepared_df = union_feeds(feeds.map(filter_to_days), settings, first_day)
    facts = to_reportable_facts(_clean_all_days(prepared_df, settings), settings)
    return facts.where(is_in_dates("stat_date", days))


def clean_rows(prepared_df: DataFrame, settings: Settings) -> DataFrame:
    """Drop blocked campaigns and incomplete days, fill nulls and truncate monetary amounts."""
    return exclude_today(_clean_all_days(prepared_df, settings), settings)


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null measures with 0 and null dimensions with ``MISSING_LABEL``."""
    measures = [name for name in ("impressions", *MEASURES) if name in df.columns]
    return df.fillna(
        dict.fromkeys(DIMENSIONS, MISSING_LABEL) | dict.fromkeys(measures, 0)
    )


def quantize_measures(df: DataFrame, settings: Settings) -> DataFrame:
    """Truncate cost to cents and apply ``quantize_revenue`` to revenue, if present."""
    amounts = {"cost": quantize_cost(F.col("cost"))}
    if "revenue" in df.columns:
        amounts["revenue"] = quantize_revenue(F.col("revenue"), settings)
    return df.withColumns(amounts)


def quantize_cost(cost: Column) -> Column:
    """Truncate a spend group's cost to cents."""
    return truncate(cost, 2).cast(ROW_MONEY_TYPE)


def quantize_revenue(revenue: Column, settings: Settings) -> Column:
    """Truncate an outcome's revenue to whole units, or to cents under the corrected rules."""
    return (
        truncate(revenue, 2).cast(ROW_MONEY_TYPE)
        if settings.corrected
        else revenue.cast("bigint")
    )


def to_reportable_facts(cleaned_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter cleaned rows to the reporting history and apply product overrides."""
    product = override_product(
        F.col("campaign"), F.col("product"), settings.product_overrides
    )
    return filter_since(cleaned_df, settings.history_start).withColumn(
        "product", product
    )


def build_fact_table(facts: DataFrame) -> DataFrame:
    """Project facts to the published schema, adding calendar and campaign name parts."""
    derived_cols = calendar_parts(F.col("stat_date")) | parse_campaign_name(
        F.col("campaign")
    )
    return facts.withColumns(derived_cols).select(*FACT_COLUMNS)


def fact_schema(settings: Settings) -> StructType:
    """Return the output schema of ``build_fact_table``."""
    types = {
        **dict.fromkeys((*KEYS, *NAME_PART_POSITIONS), "string"),
        **dict.fromkeys(MEASURES, "bigint"),
        **dict.fromkeys(CALENDAR_COLUMNS, "int"),
        "stat_date": "date",
        "cost": ROW_MONEY_TYPE,
        "revenue": ROW_MONEY_TYPE if settings.corrected else "bigint",
    }
    return StructType.fromDDL(
        ", ".join(f"{name} {types[name]}" for name in FACT_COLUMNS)
    )


def build_export_rows(cleaned_df: DataFrame, settings: Settings) -> DataFrame:
    """Project cleaned rows to the export schema, adding calendar parts and row-level ratios."""
    derived_cols = calendar_parts(F.col("stat_date")) | ratio_columns(
        settings.corrected
    )
    return cleaned_df.withColumns(derived_cols).select(*EXPORT_COLUMNS)


def _clean_all_days(prepared_df: DataFrame, settings: Settings) -> DataFrame:
    return quantize_measures(
        fill_missing(exclude_campaigns(prepared_df, settings)), settings
    )
