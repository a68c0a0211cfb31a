"""Predict a campaign's goal conversions from its clicks.

This is a multiplicative Poisson model: the overall conversion rate times one multiplier per
factor. Factors are fitted from coarsest to finest, each to the residual of the previous ones, and
a gamma prior shrinks the multipliers of sparse levels toward 1. Every step is a grouped sum and a
join, so the number of campaigns is not limited by the size of a feature vector. The prior strength
is tuned on a chronological validation split of the training period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.campaigns import OFFER_POSITION, split_campaign_name
from clickledger.functions.money import safe_divide
from clickledger.operators.filters import filter_until
from clickledger.operators.large_groups import salt_bucket
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize

CELL_KEYS = ("campaign", "device", "placement", "product")
# A coarse level, such as a device, covers many cells, so "slice" salts the join to limit skew.
LEVEL_KEYS = ("prior", "level", "slice")

# Candidate prior strengths. A level's own rate gets 50% weight at this many expected goals.
PRIORS = (1.0, 4.0, 16.0, 64.0, 256.0)
MIDDLE_PRIOR = PRIORS[len(PRIORS) // 2]


def expected_goals(
    training: DataFrame, scoring: DataFrame, priors: Sequence[float] = (MIDDLE_PRIOR,)
) -> DataFrame:
    """Return the scoring cells with ``baseline_goals`` and ``expected_goals``, once per ``prior``.

    Cells have ``CELL_KEYS``, ``clicks`` and, for training, ``goals``. Both inputs are read once
    per factor, so they should be cheap to read.
    """
    overall_rate = (
        training.agg(safe_divide(F.sum("goals"), F.sum("clicks"))).first()[0] or 0.0
    )
    initial_estimates = dict.fromkeys(
        ("baseline_goals", "expected_goals"), F.col("clicks") * overall_rate
    )
    training, scoring = (
        cells.withColumns(initial_estimates).withColumn(
            "prior", F.explode(F.lit(list(priors)))
        )
        for cells in (training, scoring)
    )

    scored = scoring
    for factor in _factor_columns():
        multipliers = materialize(_fit_multipliers(training, scoring, factor))
        training = _apply_multipliers(training, factor, multipliers)
        scored = _apply_multipliers(scored, factor, multipliers)
    return scored


def choose_prior(training: DataFrame, validation: DataFrame) -> float:
    """Return the prior strength with the lowest absolute error on the validation cells."""
    error = F.round(F.sum(F.abs(F.col("expected_goals") - F.col("goals"))), 6).alias(
        "error"
    )
    errors = expected_goals(training, validation, PRIORS).groupBy("prior").agg(error)
    best = errors.orderBy("error", F.abs(F.col("prior") - MIDDLE_PRIOR)).first()
    return best.prior if best else MIDDLE_PRIOR


def conversion_model(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare goals in the current and previous month with predictions from earlier history."""
    facts = filter_until(read_facts(spark, input_dir, settings), settings.yesterday)
    period = (
        F.when(F.col("stat_date") >= settings.months_back(1), "scored")
        .when(F.col("stat_date") >= settings.months_back(3), "later")
        .otherwise("earlier")
    )
    measures = ["clicks", "goals"]
    period_totals = materialize(
        sum_by(facts, *CELL_KEYS, period.alias("period"), measures=measures)
    )

    def select_valid_cells(df: DataFrame) -> DataFrame:
        return df.where((F.col("clicks") > 0) & (F.col("goals") >= 0)).drop("period")

    training, validation, scoring = (
        period_totals.where(F.col("period") == name)
        for name in ("earlier", "later", "scored")
    )
    full_training = materialize(
        select_valid_cells(
            sum_by(training.union(validation), *CELL_KEYS, measures=measures)
        )
    )
    prior = choose_prior(select_valid_cells(training), select_valid_cells(validation))
    return expected_goals(full_training, select_valid_cells(scoring), [prior]).drop(
        "prior"
    )


def _factor_columns() -> list[Column]:
    offer = F.get(split_campaign_name(F.col("campaign")), OFFER_POSITION)
    return [F.struct("device", "placement"), F.col("product"), offer, F.col("campaign")]


def _with_level(cells: DataFrame, factor: Column) -> DataFrame:
    return cells.withColumns({"level": factor, "slice": salt_bucket("campaign")})


def _fit_multipliers(
    training: DataFrame, scoring: DataFrame, factor: Column
) -> DataFrame:
    """Fit each level's ``multiplier``, repeated per used salt bucket; null for unseen levels."""
    level_window = Window.partitionBy("prior", "level")
    observed, expected = (
        F.sum(F.sum(name)).over(level_window) + F.col("prior")
        for name in ("goals", "expected_goals")
    )
    return (
        _with_level(training, factor)
        .unionByName(
            _with_level(scoring, factor).select(*LEVEL_KEYS), allowMissingColumns=True
        )
        .groupBy(*LEVEL_KEYS)
        .agg((observed / expected).alias("multiplier"))
    )


def _apply_multipliers(
    cells: DataFrame, factor: Column, multipliers: DataFrame
) -> DataFrame:
    adjusted_goals = F.col("expected_goals") * F.coalesce("multiplier", F.lit(1.0))
    return (
        _with_level(cells, factor)
        .join(multipliers, list(LEVEL_KEYS), "left")
        .withColumn("expected_goals", adjusted_goals)
        .select(*cells.columns)
    )
