"""K-means segmentation of campaigns by spend, cost per click and conversion rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import safe_divide
from clickledger.operators.summaries import sum_by
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize

PROFILE_COLUMNS = ("log_cost", "log_cpc", "log_cr")

# K-means stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def build_campaign_profiles(facts: DataFrame) -> DataFrame:
    """Compute log-scaled spend, CPC and conversion rate for each campaign with paid clicks."""
    clicks = F.col("clicks")
    cost = F.col("cost")
    goals = F.col("goals")
    return (
        sum_by(facts, "campaign", measures=["clicks", "cost", "goals"])
        .where((cost > 0) & (clicks > 0) & (goals >= 0))
        .select(
            "campaign",
            F.log(cost).alias("log_cost"),
            F.log(safe_divide(cost, clicks)).alias("log_cpc"),
            F.log(safe_divide(goals + 1, clicks)).alias("log_cr"),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a ``segment`` by running k-means on standardized features.

    K-means finds only a local optimum, so the lowest-cost model of ``num_runs`` fits is used.
    ``profiles`` is scanned several times, so it should be cheap to read.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors_df = profiles.withColumn(
        "profile", array_to_vector(F.array(*PROFILE_COLUMNS))
    )
    scaler = StandardScaler(withMean=True, inputCol="profile", outputCol="features")
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    # The default block solver fails when initialization yields fewer than k centroids.
    k_means = partial(
        KMeans,
        k=num_segments,
        solver="row",
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    fit_tasks = [partial(k_means(seed=seed).fit, scaled_df) for seed in range(num_runs)]
    models = run_concurrently(profiles.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles.columns, "segment")


def campaign_segments(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster campaigns into five segments by spend, cost per click and conversion rate."""
    return assign_segments(
        materialize(build_campaign_profiles(read_facts(spark, input_dir, settings)))
    )
