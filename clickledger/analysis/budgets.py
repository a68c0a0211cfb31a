"""Reallocate each product's budget across its campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import safe_divide
from clickledger.operators.large_groups import with_running_totals
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize


def reallocate_budget(facts: DataFrame, max_growth: int = 2) -> DataFrame:
    """Allocate each product's cost by goals, capping a campaign at ``max_growth`` times its cost.

    Iteratively redistributing the excess converges to a single rate per goal for all uncapped
    campaigns, and the capped ones are those with the lowest cost per goal. Capping any set of
    campaigns and allocating the rest gives a lower bound on that rate, so it equals the maximum
    over capping the 0, 1, 2, ... cheapest campaigns. This needs only one running total.
    """
    campaigns = materialize(
        sum_by(facts, "product", "campaign", measures=["cost", "goals"]).where(
            (F.col("cost") > 0) & (F.col("goals") > 0)
        )
    )
    cost, goals = F.col("cost"), F.col("goals")
    cheapest_first = [safe_divide(cost, goals), F.col("campaign")]
    remaining_budget = F.col("total_cost") - max_growth * (F.col("running_cost") - cost)
    remaining_goals = F.col("total_goals") - (F.col("running_goals") - goals)
    # Materialize so Spark has size statistics and can broadcast the rates or split a skewed product.
    rates = materialize(
        with_running_totals(
            campaigns, ["product"], cheapest_first, {"cost": cost, "goals": goals}
        )
        .groupBy("product")
        .agg(F.max(safe_divide(remaining_budget, remaining_goals)).alias("rate"))
    )
    proposed_cost = F.least((max_growth * cost).cast("double"), F.col("rate") * goals)
    return campaigns.join(rates, "product").select(
        *campaigns.columns, proposed_cost.alias("proposed_cost")
    )


def budget_reallocation(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reallocate each product's month-to-date spend across its campaigns, weighted by goals."""
    return reallocate_budget(
        read_facts(spark, input_dir, settings.starting(settings.month_start))
    )
