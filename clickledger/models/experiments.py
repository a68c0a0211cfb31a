"""Geo holdout experiments: measure a channel's return by pausing it in randomly chosen markets.

The control markets give the revenue growth from before the pause to during it, and each channel's
spend per unit of pre-pause revenue. Applying these to the paused markets gives a counterfactual,
and the differences from the actual values are the lost revenue and the withheld spend.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.money import sum_or_zero
from clickledger.sources.feeds import read_input
from clickledger.sources.markets import (
    CHANNEL_KEYS,
    MARKETS,
    weekly_revenue,
    weekly_spend,
)
from clickledger.sources.tables import materialize

PAUSE_START = date(2020, 10, 5)
# The normal quantile for a two-sided 95% interval.
CRITICAL_VALUE_95 = 1.96


def estimate_pause_effects(
    markets: DataFrame, spend: DataFrame, revenue: DataFrame, pause_start: date
) -> DataFrame:
    """Return each paused channel's market count, withheld spend, lost revenue and return on spend.

    ``return_low`` and ``return_high`` bound a 95% confidence interval based on the variance of
    control market growth. Markets without pre-pause revenue cannot be compared and are excluded.
    Estimates are null if there are too few controls, and returns are null if no spend was withheld.
    """
    is_pause_period = F.col("week_start") >= pause_start
    pre_revenue = F.col("before")
    pause_revenue = F.col("during")
    outcomes = materialize(
        revenue.groupBy("market_id")
        .agg(
            sum_or_zero(F.when(~is_pause_period, F.col("revenue")))
            .cast("double")
            .alias("before"),
            sum_or_zero(F.when(is_pause_period, F.col("revenue")))
            .cast("double")
            .alias("during"),
        )
        .where(pre_revenue > 0)
        .join(
            markets.withColumn("paused_source", F.lower("paused_source")), "market_id"
        )
    )
    control_stats = outcomes.where("is_control").agg(
        F.sum(pre_revenue),
        F.sum(pause_revenue) / F.sum(pre_revenue),
        F.stddev(pause_revenue / pre_revenue),
        F.sum(pre_revenue**2) / F.sum(pre_revenue) ** 2,
    )
    control_pre_revenue, growth, growth_stddev, concentration = (
        F.lit(value).cast("double") for value in control_stats.first()
    )

    paused_channel = (
        F.col("paused_source").alias("traffic_source"),
        F.col("paused_placement").alias("placement"),
    )
    is_paused = ~F.col("is_control") & (
        F.struct(*paused_channel) == F.struct(*CHANNEL_KEYS)
    )
    costs = (
        spend.where(is_pause_period)
        .join(outcomes, "market_id")
        .groupBy(*CHANNEL_KEYS)
        .agg(
            _sum_cost_where(F.col("is_control")).alias("usual"),
            _sum_cost_where(is_paused).alias("left"),
        )
    )
    withheld_cost = F.coalesce(
        "usual", F.lit(0.0)
    ) * pre_revenue / control_pre_revenue - F.coalesce("left", F.lit(0.0))
    lost_revenue = growth * pre_revenue - pause_revenue
    margin = (
        CRITICAL_VALUE_95
        * growth_stddev
        * F.sqrt(F.col("squares") + concentration * pre_revenue**2)
    )
    loss_estimates = {
        "return_on_spend": lost_revenue,
        "return_low": lost_revenue - margin,
        "return_high": lost_revenue + margin,
    }
    return (
        outcomes.where(~F.col("is_control"))
        .groupBy(*paused_channel)
        .agg(
            F.count("*").alias("paused_markets"),
            F.sum(pre_revenue).alias("before"),
            F.sum(pause_revenue).alias("during"),
            F.sum(pre_revenue**2).alias("squares"),
        )
        .dropna(subset=[*CHANNEL_KEYS])
        .join(costs, [*CHANNEL_KEYS], "left")
        .select(
            *CHANNEL_KEYS,
            "paused_markets",
            withheld_cost.alias("withheld_cost"),
            lost_revenue.alias("lost_revenue"),
            *(
                F.when(withheld_cost > 0, loss / withheld_cost).alias(name)
                for name, loss in loss_estimates.items()
            ),
        )
    )


def holdout_lift(
    spark: SparkSession, input_dir: str, pause_start: date = PAUSE_START
) -> DataFrame:
    """Measure each channel's return from the revenue lost in the markets that paused it."""
    markets = read_input(spark, input_dir, MARKETS)
    spend = weekly_spend(spark, input_dir)
    revenue = weekly_revenue(spark, input_dir)
    return estimate_pause_effects(markets, spend, revenue, pause_start)


def _sum_cost_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("cost"))).cast("double")
