"""Per-product response curves of goals against spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings


def response_curves(facts: DataFrame, min_observations: int = 10) -> DataFrame:
    """Fit ``goals = base_goals * cost ** elasticity`` per product using log-log least squares.

    Each observation is a campaign-week with positive cost and goals. An elasticity below 1 means
    diminishing returns. Products with too few observations or constant cost or goals are excluded.
    """
    weekly_totals = sum_by(
        facts,
        "product",
        "campaign",
        F.trunc("stat_date", "week"),
        measures=["cost", "goals"],
    ).where((F.col("cost") > 0) & (F.col("goals") > 0))
    log_goals = F.log("goals")
    log_cost = F.log("cost")
    has_variance = (F.min("cost") < F.max("cost")) & (F.min("goals") < F.max("goals"))
    return (
        weekly_totals.groupBy("product")
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope(log_goals, log_cost).alias("elasticity"),
            F.exp(F.regr_intercept(log_goals, log_cost)).alias("base_goals"),
            F.when(has_variance, F.regr_r2(log_goals, log_cost)).alias("r_squared"),
        )
        .where(
            (F.col("observations") >= min_observations) & F.col("r_squared").isNotNull()
        )
    )


def spend_response_curves(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the facts and fit each product's curve of goals against weekly campaign spend."""
    return response_curves(read_facts(spark, input_dir, settings))
