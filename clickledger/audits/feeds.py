"""Data quality audits of the raw feeds: dropped, duplicate, missing and late-arriving rows."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.campaigns import is_blocked
from clickledger.functions.dates import is_late_arrival, count_missed_reports
from clickledger.functions.evaluation import evaluate_once
from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE, safe_divide, sum_or_zero
from clickledger.operators.facts import quantize_cost, quantize_revenue
from clickledger.operators.filters import exclude_campaigns, prefilter_by_date
from clickledger.operators.prepare import (
    drop_earliest_date,
    earliest_crm_date,
    has_missing_counts,
    has_missing_key,
    paid_cost,
    filter_paid_rows,
    sum_spend,
    normalize_campaign,
)
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import (
    CRM,
    DIRECT,
    FEEDS,
    GA,
    KEYS,
    Feed,
    Feeds,
    read_feeds,
    read_input,
)

REVISED_MEASURES = ("clicks", "cost", "goals", "revenue")


def summarize_drop_reasons(feeds: Feeds, settings: Settings) -> DataFrame:
    """Count raw rows and sum amounts by feed and ``fate`` ("kept" or the first drop reason)."""
    crm_min_date = earliest_crm_date(feeds.crm).scalar()

    def with_drop_reason(feed: Feed, raw_df: DataFrame) -> DataFrame:
        normalized_df = evaluate_once(
            raw_df, {"day": feed.day(), "name": normalize_campaign(feed, settings)}
        )
        reason = _drop_reason(feed, crm_min_date, settings)
        return normalized_df.select(
            reason.alias("fate"), F.col(feed.amount).alias("amount")
        )

    return (
        feeds.stack(with_drop_reason)
        .groupBy("feed", "fate")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("amount").cast(TOTAL_RAW_MONEY_TYPE).alias("amount"),
        )
    )


def count_duplicate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a spend feed's total and duplicate rows per load date.

    The earliest loaded copy of a row is the original, so a date's duplicates are its rows minus
    its originals. Finding the originals takes one aggregation, which combines duplicates map-side
    before the shuffle.
    """
    dedup_columns = [name for name in feed.columns if name != "loaded_at"]
    deduplicated_df = raw_df.groupBy(*dedup_columns).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    sign = F.col("sign")
    return (
        raw_df.withColumn("sign", F.lit(1))
        .unionByName(deduplicated_df.withColumn("sign", F.lit(-1)))
        .groupBy(
            F.lit(feed.name).alias("feed"),
            F.col("loaded_at").cast("date").alias("load_date"),
        )
        .agg(
            F.count_if(sign > 0).alias("row_count"),
            F.sum(sign).alias("repeat_rows"),
            sum_or_zero(sign * F.col("click_count")).alias("repeat_clicks"),
            sum_or_zero(sign * F.col(feed.amount))
            .cast(TOTAL_RAW_MONEY_TYPE)
            .alias("repeat_cost"),
        )
    )


def compute_daily_coverage(feeds: Feeds, settings: Settings) -> DataFrame:
    """Return row count, late row count and max delay per feed and date, including empty dates."""
    stat_date = F.col("stat_date")
    loaded_at = F.col("loaded_at")
    arrivals_df = _get_row_arrivals(feeds, settings.history_start, settings.yesterday)
    daily_stats_df = arrivals_df.groupBy("feed", "stat_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late_arrival(stat_date, loaded_at, settings.report_hour)).alias(
            "late_rows"
        ),
        F.max(F.datediff(loaded_at.cast("date"), stat_date)).alias("max_delay_days"),
    )
    day_count = (settings.as_of - settings.history_start).days
    date_spine_df = feeds.direct.sparkSession.range(day_count, numPartitions=1).select(
        F.explode(F.lit([feed.name for feed in FEEDS])).alias("feed"),
        F.date_add(F.lit(settings.history_start), F.col("id").cast("int")).alias(
            "stat_date"
        ),
    )
    return date_spine_df.join(daily_stats_df, ["feed", "stat_date"], "left").fillna(
        0, ["row_count", "late_rows"]
    )


def compute_arrival_curve(feeds: Feeds, settings: Settings) -> DataFrame:
    """Return row counts, amounts and cumulative arrival shares by feed and missed report count.

    Uses the full history. Recent dates are still missing their late-arriving rows, so naive shares
    would be too high. As in chain-ladder reserving, each delay's increment is measured only against
    the dates old enough to observe it, and the share is the product of those factors.
    """
    arrivals_df = _get_row_arrivals(feeds, settings.history_start, settings.yesterday)
    missed_reports = count_missed_reports(
        F.col("stat_date"), F.col("loaded_at"), settings.report_hour
    )
    max_observed_delay = F.max("delay").over(Window.partitionBy("feed", "stat_date"))
    max_observable_delay = F.greatest(
        F.datediff(F.lit(settings.yesterday), "stat_date"), max_observed_delay
    )
    share_columns = {"row_count": "row_share", "amount": "amount_share"}
    # Rows enter the running total at their own delay and leave it after the max observable delay.
    sign = F.col("sign")
    curve_df = (
        arrivals_df.groupBy("feed", "stat_date", missed_reports.alias("delay"))
        .agg(F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount"))
        .withColumn("unseen", max_observable_delay + 1)
        .selectExpr("*", "stack(2, delay, 1, unseen, -1) AS (reports_missed, sign)")
        .groupBy("feed", "reports_missed")
        .agg(
            *(
                F.sum(F.when(sign > 0, F.col(name))).alias(name)
                for name in share_columns
            ),
            *(F.sum(sign * F.col(name)).alias(f"net_{name}") for name in share_columns),
        )
    )
    cumulative_window = Window.partitionBy("feed").orderBy("reports_missed")
    longer_delays_window = Window.partitionBy("feed").orderBy(F.desc("reports_missed"))
    longer_delays_window = longer_delays_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name, share_name in share_columns.items():
        prior_share = 1 - safe_divide(
            name, F.sum(f"net_{name}").over(cumulative_window)
        )
        curve_df = curve_df.withColumn(share_name, prior_share).withColumn(
            share_name,
            F.coalesce(F.product(share_name).over(longer_delays_window), F.lit(1.0)),
        )
    amount = F.col("amount").cast(TOTAL_RAW_MONEY_TYPE).alias("amount")
    return curve_df.where(F.col("row_count") > 0).select(
        "feed", "reports_missed", "row_count", amount, *share_columns.values()
    )


def compute_revisions(feeds: Feeds, settings: Settings) -> DataFrame:
    """Return each completed day's measures as first reported the next morning and as of now.

    Each spend feed is scanned and shuffled once, using conditional aggregation for on-time rows.
    """

    def get_version_filters(feed: Feed) -> dict[str, Column]:
        is_late = is_late_arrival(feed.day(), F.col("loaded_at"), settings.report_hour)
        return {"first_": ~is_late, "": F.lit(True)}

    def aggregate_spend(feed: Feed, raw_df: DataFrame) -> DataFrame:
        aggregations = {}
        for prefix, condition in get_version_filters(feed).items():
            amount = sum_or_zero(F.when(condition, F.col(feed.amount)))
            aggregations[f"{prefix}clicks"] = sum_or_zero(
                F.when(condition, F.col("click_count"))
            )
            aggregations[f"{prefix}cost"] = quantize_cost(
                paid_cost(feed, amount, settings)
            )
        paid_df = filter_paid_rows(raw_df, feed, settings, settings.history_start)
        return sum_spend(paid_df, feed, aggregations, settings)

    def prepare_outcomes(raw_df: DataFrame) -> DataFrame:
        columns = {
            "stat_date": CRM.day(),
            "campaign": normalize_campaign(CRM, settings),
        }
        revenue = quantize_revenue(F.col("revenue_amount"), settings)
        for prefix, condition in get_version_filters(CRM).items():
            columns[f"{prefix}goals"] = F.when(condition, F.col("goal_count"))
            columns[f"{prefix}revenue"] = F.when(condition, revenue)
        return drop_earliest_date(
            evaluate_once(raw_df.where(~has_missing_counts()), columns), raw_df
        )

    combined_df = feeds.stack(
        lambda feed, raw_df: (
            prepare_outcomes(raw_df) if feed is CRM else aggregate_spend(feed, raw_df)
        )
    )
    in_report_range = F.col("stat_date").between(
        settings.history_start, settings.yesterday
    )
    measures = [*(f"first_{name}" for name in REVISED_MEASURES), *REVISED_MEASURES]
    facts_df = (
        exclude_campaigns(combined_df, settings)
        .where(in_report_range)
        .fillna(0, measures)
    )
    change_conditions = (
        F.col(name) != F.col(f"first_{name}") for name in REVISED_MEASURES
    )
    daily_df = sum_by(facts_df, "stat_date", measures=measures)
    return daily_df.withColumn("revised", reduce(operator.or_, change_conditions))


def feed_row_accounting(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile raw row counts and amounts: kept for reporting, or dropped and by which rule."""
    return summarize_drop_reasons(read_feeds(spark, input_dir), settings)


def repeated_row_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much spend is overcounted because of redelivered duplicate rows."""
    direct_df, ga_df = (
        count_duplicate_rows(read_input(spark, input_dir, feed), feed)
        for feed in (DIRECT, GA)
    )
    return direct_df.unionByName(ga_df)


def feed_coverage_calendar(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the dates on which a feed is missing or arrived too late for the morning report."""
    return compute_daily_coverage(read_feeds(spark, input_dir), settings)


def late_arrival_curve(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate, per feed, how many daily reports it takes for a date's data to be complete."""
    return compute_arrival_curve(read_feeds(spark, input_dir), settings)


def daily_report_revisions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each day's first reported measures with their values after late-arriving rows."""
    return compute_revisions(read_feeds(spark, input_dir), settings)


def _get_row_arrivals(feeds: Feeds, first_day: date, last_day: date) -> DataFrame:
    """Return the feed, date, load time and amount of each raw row in the inclusive date range."""

    def select_arrivals(feed: Feed, raw_df: DataFrame) -> DataFrame:
        filtered_df = prefilter_by_date(raw_df, feed, first_day)
        return evaluate_once(filtered_df, {"stat_date": feed.day()}).select(
            "stat_date", "loaded_at", F.col(feed.amount).alias("amount")
        )

    return feeds.stack(select_arrivals).where(
        F.col("stat_date").between(first_day, last_day)
    )


def _drop_reason(feed: Feed, crm_min_date: Column, settings: Settings) -> Column:
    day = F.col("day")
    needs_dimensions = feed is not CRM and not settings.corrected
    rules = {}
    if feed is GA:
        rules["unpaid"] = (
            ~F.col("source_medium").contains(settings.paid_medium).eqNullSafe(True)
        )
    rules["null_key"] = has_missing_key(
        KEYS if needs_dimensions else ("stat_date", "campaign")
    )
    rules["bad_date"] = day.isNull()
    if feed is CRM:
        rules["null_count"] = has_missing_counts()
        rules["earliest_date"] = day == crm_min_date
    rules["blocked"] = is_blocked(F.col("name"), settings)
    rules["today"] = day == settings.as_of
    if settings.corrected:
        rules["future"] = day > settings.as_of
    rules["before_history"] = day < settings.history_start
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in rules.items()),
        F.lit("kept"),
    )
