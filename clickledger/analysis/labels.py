"""Product label history and rule-based relabelling."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.operators.large_groups import salt_bucket, salted_left_join
from clickledger.operators.prepare import MISSING_LABEL
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import CAMPAIGN_RULES, read_input
from clickledger.sources.tables import materialize

# Length of the rule term prefix used as the join key between campaign names and rules.
ANCHOR_LENGTH = 3


def label_periods(facts: DataFrame) -> DataFrame:
    """Return each campaign's label validity periods; a day's label is its highest-cost product."""
    labelled = facts.where(F.col("product") != MISSING_LABEL)
    daily_window = Window.partitionBy("campaign", "stat_date").orderBy(
        F.desc("cost"), "product"
    )
    campaign_window = Window.partitionBy("campaign").orderBy("stat_date")
    is_unchanged = F.lag("product").over(campaign_window) == F.col("product")
    periods = (
        sum_by(labelled, "campaign", "stat_date", "product", measures=["cost"])
        .withColumn("cost_rank", F.row_number().over(daily_window))
        .where(F.col("cost_rank") == 1)
        .withColumn("changed", F.when(is_unchanged, 0).otherwise(1))
        .withColumn("run_no", F.sum("changed").over(campaign_window))
        .groupBy("campaign", "run_no", "product")
        .agg(F.min("stat_date").alias("valid_from"), F.count("*").alias("days_seen"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("campaign").orderBy("run_no")
    )
    return periods.select(
        "campaign", "valid_from", valid_to.alias("valid_to"), "product", "days_seen"
    )


def match_highest_priority_rules(campaigns: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the top-priority rule for each matched ``campaign``: block rules first, then by id.

    Testing every name against every rule would be a cross join. A name can contain a term only
    if one of its n-grams equals the term's prefix, which allows an equi-join that scales to a
    rule table of any size. The join is salted to handle skew from common n-grams.
    """
    rule_kind = F.col("rule_kind")
    is_valid = (rule_kind == "block") | (
        (rule_kind == "label") & F.col("product").isNotNull()
    )
    terms = rules.where(is_valid & (F.col("term") != "")).select(
        "rule_id",
        (rule_kind == "block").alias("blocked"),
        F.col("product").alias("label"),
        F.lower("term").alias("term"),
        F.left(F.lower("term"), F.lit(ANCHOR_LENGTH)).alias("anchor"),
    )
    priority_window = Window.partitionBy("campaign").orderBy(
        F.desc("blocked"), "rule_id"
    )
    names = campaigns.select("campaign").distinct()
    ngrams = names.withColumn("anchor", F.explode(_short_substrings(F.col("campaign"))))
    return (
        salted_left_join(
            ngrams.where(_anchor_prefilter(terms)),
            terms,
            ["anchor"],
            spread_by="campaign",
        )
        .where(F.col("campaign").contains(F.col("term")))
        .withColumn("precedence", F.row_number().over(priority_window))
        .where(F.col("precedence") == 1)
        .select("campaign", "rule_id", "blocked", "label")
    )


def apply_rules(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return cost per campaign and product, with the block flag and new label set by the rules."""
    costs = materialize(sum_by(facts, "campaign", "product", measures=["cost"]))
    blocked = F.coalesce("blocked", F.lit(False))
    return costs.join(
        match_highest_priority_rules(costs, rules), "campaign", "left"
    ).select(
        "campaign",
        "product",
        blocked.alias("blocked"),
        "rule_id",
        F.when(~blocked, F.coalesce("label", "product")).alias("new_product"),
        "cost",
    )


def product_label_history(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each campaign's product label history, e.g. to see how long it ran unclassified."""
    return label_periods(read_facts(spark, input_dir, settings))


def rule_based_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Block and relabel campaigns using the rule table instead of the terms in the settings."""
    facts = read_facts(
        spark, input_dir, replace(settings, blocked_terms=(), product_overrides=())
    )
    return apply_rules(facts, read_input(spark, input_dir, CAMPAIGN_RULES))


def _anchor_prefilter(terms: DataFrame) -> Column:
    """Return a predicate that checks whether ``anchor`` shares a hash bucket with a term's anchor.

    It drops most n-grams before the shuffle and has no false negatives. The number of collected
    buckets stays small regardless of the number of rules.
    """
    term_buckets = terms.select(salt_bucket("anchor")).distinct().collect()
    return salt_bucket("anchor").isin([bucket_id for (bucket_id,) in term_buckets])


def _short_substrings(text: Column) -> Column:
    ngrams_by_length = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, ANCHOR_LENGTH + 1)
    )
    return F.array_distinct(F.concat(*ngrams_by_length))
