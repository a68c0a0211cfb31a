"""Decompose week-over-week changes in each product's cost per goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import sum_or_zero
from clickledger.operators.large_groups import salted_left_join
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize

PRODUCT_WEEK_KEYS = ("product", "week_start")


def cost_per_goal_drivers(facts: DataFrame) -> DataFrame:
    """Attribute each product's change in cost per goal between calendar weeks to its campaigns.

    A campaign contributes its excess cost: spend above its goals valued at the product's previous
    cost per goal. ``price_effect`` is the part due to cost per click and ``conversion_effect`` the
    part due to conversion rate; each requires clicks in both weeks. ``mix_effect`` is the residual:
    traffic that started, stopped or shifted. A product's ``total_effect`` values sum to its change.
    A week is included only if the product has goals in both that week and the previous one.
    """
    measures = ("cost", "clicks", "goals")
    agg_exprs = [
        sum_or_zero(F.when(F.col("weeks_ago") == weeks_ago, F.col(name))).alias(
            prefix + name
        )
        for weeks_ago, prefix in enumerate(("", "old_"))
        for name in measures
    ]
    # Explode each fact into its own week and the next week's baseline to pair them in one shuffle.
    week_start = F.date_add(F.trunc("stat_date", "week"), 7 * F.col("weeks_ago"))
    campaigns = materialize(
        facts.withColumn("weeks_ago", F.explode(F.lit([0, 1])))
        .groupBy("product", week_start.alias("week_start"), "campaign")
        .agg(*agg_exprs)
    )
    product_totals = campaigns.groupBy(*PRODUCT_WEEK_KEYS).agg(
        *(
            F.sum(name).alias(f"all_{name}")
            for name in ("goals", "old_goals", "old_cost")
        )
    )

    cost, clicks, goals = (F.col(name).cast("double") for name in measures)
    prev_cost, prev_clicks, prev_goals = (
        F.col(f"old_{name}").cast("double") for name in measures
    )
    total_goals = F.col("all_goals")
    prev_total_goals = F.col("all_old_goals")
    prev_cost_per_goal = F.col("all_old_cost").cast("double") / prev_total_goals
    has_clicks_both_weeks = (clicks > 0) & (prev_clicks > 0)
    price_variance = cost - clicks * prev_cost / prev_clicks
    goal_shortfall = clicks * prev_goals / prev_clicks - goals
    price_effect = F.when(
        has_clicks_both_weeks, price_variance / total_goals
    ).otherwise(0.0)
    conversion_effect = F.when(
        has_clicks_both_weeks, prev_cost_per_goal * goal_shortfall / total_goals
    ).otherwise(0.0)
    excess = cost - prev_cost_per_goal * goals
    prev_excess = prev_cost - prev_cost_per_goal * prev_goals
    total_effect = excess / total_goals - prev_excess / prev_total_goals
    return (
        salted_left_join(
            campaigns, product_totals, PRODUCT_WEEK_KEYS, spread_by="campaign"
        )
        .where((total_goals > 0) & (prev_total_goals > 0))
        .select(
            *PRODUCT_WEEK_KEYS,
            "campaign",
            price_effect.alias("price_effect"),
            conversion_effect.alias("conversion_effect"),
            (total_effect - price_effect - conversion_effect).alias("mix_effect"),
            total_effect.alias("total_effect"),
        )
    )


def cpo_change_drivers(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down weekly changes in product cost per goal by campaign, price, conversion and mix."""
    return cost_per_goal_drivers(read_facts(spark, input_dir, settings))
