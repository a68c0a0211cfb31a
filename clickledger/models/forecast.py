"""Forecast each product's daily cost.

A forecast is the product's recent level times a weekday factor. The level is an exponentially
weighted mean, adjusted for weekday seasonality. The weekday factors are shared by all products,
since a single product's data is too noisy to estimate them. The full history is used, and the
half-life of the weights is selected by backtesting on dates before the forecast origin.
"""

from __future__ import annotations

import calendar
import itertools
import statistics
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import sum_or_zero
from clickledger.operators.filters import filter_until
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize

BACKTEST_DAYS = 14
BASELINE_DAYS = 28
HALF_LIVES_DAYS = (3, 7, 14, 28, 56)
# Start of each validation forecast used to select the half-life, in days before the origin.
VALIDATION_OFFSETS_DAYS = tuple(range(BACKTEST_DAYS, 9 * BACKTEST_DAYS, BACKTEST_DAYS))


def forecast_costs(daily_costs: DataFrame, origin: date, end_date: date) -> DataFrame:
    """Forecast each product's daily cost after ``origin`` through ``end_date``, without lookahead.

    ``daily_costs`` has one row per ``product`` and ``stat_date`` and is read several times. Missing
    days count as zero cost. ``baseline_cost`` is the unweighted mean of the last four weeks.
    """
    history = filter_until(daily_costs, origin).select("product", "stat_date", "cost")
    # Collects at most one row per day. Exclude refunds, which do not reflect weekly seasonality.
    spend_by_date = history.where(F.col("cost") > 0).groupBy("stat_date")
    daily_totals = dict(spend_by_date.agg(F.sum("cost").cast("double")).collect())

    validation_runs = itertools.product(
        (origin - timedelta(days=offset) for offset in VALIDATION_OFFSETS_DAYS),
        HALF_LIVES_DAYS,
    )
    errors = (
        _with_actuals(
            _build_forecasts(history, daily_totals, validation_runs, BACKTEST_DAYS),
            history,
        )
        .groupBy("half_life")
        .agg(
            F.round(
                F.sum(F.abs(F.col("forecast_cost") - F.col("actual_cost"))), 2
            ).alias("error")
        )
    )
    best = errors.orderBy("error", "half_life").first()
    half_life = best.half_life if best else statistics.median(HALF_LIVES_DAYS)
    horizon_days = (end_date - origin).days
    return _build_forecasts(
        history, daily_totals, [(origin, half_life)], horizon_days
    ).drop("half_life")


def month_end_cost_forecast(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each product's daily cost to the month's end, and backtest on the last two weeks."""
    facts = filter_until(read_facts(spark, input_dir, settings), settings.yesterday)
    daily_costs = materialize(sum_by(facts, "product", "stat_date", measures=["cost"]))
    today = settings.as_of
    yesterday = settings.yesterday
    month_end = today.replace(day=calendar.monthrange(today.year, today.month)[1])

    forecast = forecast_costs(daily_costs, yesterday, month_end)
    backtest = forecast_costs(
        daily_costs, yesterday - timedelta(days=BACKTEST_DAYS), yesterday
    )
    return _with_actuals(backtest, daily_costs).unionByName(
        forecast, allowMissingColumns=True
    )


def _build_forecasts(
    daily_costs: DataFrame,
    daily_totals: dict[date, float],
    runs: Iterable[tuple[date, int]],
    horizon_days: int,
) -> DataFrame:
    """Forecast ``horizon_days`` days per product for each (origin, half-life) pair in ``runs``."""

    def build_run_struct(origin: date, half_life: int) -> Column:
        history_days = (origin - min([origin, *daily_totals])).days + 1
        history = [
            daily_totals.get(origin - timedelta(days=age), 0.0)
            for age in range(history_days)
        ]
        factors = _weekday_factors(history)
        exposure = sum(
            _decay_weight(age, half_life) * factors[age % 7]
            for age in range(history_days)
        )
        fields = {
            "origin_date": origin,
            "half_life": half_life,
            "factors": factors,
            "exposure": exposure,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    age = F.datediff("run.origin_date", "stat_date")
    cost = F.col("cost")
    days_ahead = F.col("ahead")
    weighted_cost = F.sum(
        _decay_weight(age, F.col("run.half_life")) * cost.cast("double")
    )
    level = F.greatest(F.try_divide("weighted", "run.exposure"), F.lit(0.0))
    return (
        daily_costs.withColumn(
            "run", F.explode(F.array(*itertools.starmap(build_run_struct, runs)))
        )
        .where(age >= 0)
        .groupBy("run", "product")
        .agg(
            weighted_cost.alias("weighted"),
            sum_or_zero(F.when(age < BASELINE_DAYS, cost)).alias("recent"),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .select(
            "run.half_life",
            "run.origin_date",
            "product",
            F.date_add("run.origin_date", days_ahead).alias("forecast_date"),
            (level * F.get("run.factors", F.pmod(-days_ahead, F.lit(7)))).alias(
                "forecast_cost"
            ),
            (F.col("recent").cast("double") / BASELINE_DAYS).alias("baseline_cost"),
        )
    )


def _with_actuals(forecasts: DataFrame, daily_costs: DataFrame) -> DataFrame:
    actuals = daily_costs.withColumnRenamed("stat_date", "forecast_date")
    return forecasts.join(actuals, ["product", "forecast_date"], "left").select(
        *forecasts.columns, F.coalesce("cost", F.lit(0)).alias("actual_cost")
    )


def _decay_weight(age: int | Column, half_life: int | Column) -> float | Column:
    """Return the exponential decay weight for data ``age`` days old, as a number or a column."""
    return 0.5 ** (age / half_life)


def _weekday_factors(history: list[float]) -> list[float]:
    """Return relative costs of the weekdays 0 to 6 days back, from newest-first daily totals."""
    if len(history) < 7:
        return [1.0] * 7
    means = [max(statistics.fmean(history[offset::7]), 0.0) for offset in range(7)]
    return (
        [mean / statistics.fmean(means) for mean in means] if any(means) else [1.0] * 7
    )
