"""Campaign rankings by cost, per product and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import safe_divide
from clickledger.operators.facts import MEASURES
from clickledger.operators.large_groups import with_running_totals
from clickledger.operators.summaries import sum_by, with_ratios
from clickledger.settings import DEFAULT_SETTINGS, Settings


def get_top_campaigns(
    facts: DataFrame, settings: Settings, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` campaigns by cost for each product and month.

    Spark applies the rank limit in each task before the shuffle, so a product with most of the
    campaigns does not cause skew.
    """
    month_cols = F.year("stat_date").alias("year"), F.month("stat_date").alias("month")
    rank_window = Window.partitionBy("year", "month", "product").orderBy(
        *_cost_desc_order()
    )
    top_campaigns = (
        sum_by(facts, *month_cols, "product", "campaign")
        .withColumn("cost_rank", F.row_number().over(rank_window))
        .where(F.col("cost_rank") <= top_n)
        .select("year", "month", "product", "cost_rank", "campaign", *MEASURES)
    )
    return with_ratios(top_campaigns, settings)


def compute_cost_concentration(facts: DataFrame) -> DataFrame:
    """Rank campaigns with positive cost and compute their cumulative share of cost and goals."""
    campaigns = sum_by(facts, "campaign", measures=["cost", "goals"]).where(
        F.col("cost") > 0
    )
    measures = {"campaigns": F.lit(1), "cost": F.col("cost"), "goals": F.col("goals")}
    return with_running_totals(campaigns, [], _cost_desc_order(), measures).select(
        "campaign",
        F.col("running_campaigns").alias("cost_rank"),
        "cost",
        "goals",
        safe_divide("running_cost", "total_cost").alias("cumulative_cost_share"),
        safe_divide("running_goals", "total_goals").alias("cumulative_goal_share"),
    )


def top_campaigns_per_product(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the top five campaigns by cost for each product and month, with their ratios."""
    return get_top_campaigns(read_facts(spark, input_dir, settings), settings)


def campaign_cost_concentration(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all campaigns by cost and report their cumulative share of spend and goals."""
    return compute_cost_concentration(read_facts(spark, input_dir, settings))


def _cost_desc_order() -> list[Column]:
    return [F.desc("cost"), F.asc("campaign")]
