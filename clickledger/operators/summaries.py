"""Aggregations of the five measures by arbitrary keys, with derived ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clickledger.functions.display import DAY_SUFFIX, PERIOD_SUFFIX
from clickledger.functions.money import TOTAL_MONEY_TYPE
from clickledger.functions.ratios import RATIOS, ratio_columns
from clickledger.operators.facts import MEASURES
from clickledger.settings import Settings

# Comparisons include sales, revenue and cost per revenue for the period only.
DAY_METRICS = ("clicks", "cost", "goals", "cpc", "cr", "cpo", "cps")
DAY_COLUMNS = tuple(name + DAY_SUFFIX for name in DAY_METRICS)
PERIOD_COLUMNS = tuple(name + PERIOD_SUFFIX for name in (*MEASURES, *RATIOS))


def measure_sums(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    only: Column | None = None,
    suffix: str = "",
) -> list[Column]:
    """Build sum expressions for ``measures``, optionally restricted to rows matching ``only``."""
    agg_exprs = []
    for name in measures:
        sum_expr = F.sum(name if only is None else F.when(only, F.col(name)))
        if isinstance(facts.schema[name].dataType, DecimalType):
            sum_expr = sum_expr.cast(TOTAL_MONEY_TYPE)
        agg_exprs.append(sum_expr.alias(name + suffix))
    return agg_exprs


def sum_by(
    facts: DataFrame, *keys: Column | str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum ``measures`` by ``keys``. The measures are additive, so the result can be rolled up."""
    return facts.groupBy(*keys).agg(*measure_sums(facts, measures))


def with_ratios(totals: DataFrame, settings: Settings) -> DataFrame:
    """Add the five ratio columns to aggregated measures."""
    return totals.withColumns(ratio_columns(settings.corrected))


def summarize(
    facts: DataFrame, keys: Sequence[Column | str], settings: Settings
) -> DataFrame:
    """Sum the five measures by ``keys`` and add the five ratio columns."""
    return with_ratios(sum_by(facts, *keys), settings)


def compare_periods(
    period_facts: DataFrame,
    keys: Sequence[str],
    is_report_day: Column,
    settings: Settings,
) -> DataFrame:
    """Compare one day's metrics with those of a period that contains it.

    Because the day is within the period, a conditional aggregation is equivalent to an outer join
    of two reports but needs only one scan and shuffle. Keys with no rows matching
    ``is_report_day`` have nulls in the day columns.
    """
    totals = period_facts.groupBy(*keys).agg(
        *measure_sums(period_facts, only=is_report_day, suffix=DAY_SUFFIX),
        *measure_sums(period_facts, suffix=PERIOD_SUFFIX),
    )
    ratios = ratio_columns(settings.corrected, DAY_SUFFIX)
    ratios |= ratio_columns(settings.corrected, PERIOD_SUFFIX)
    return totals.withColumns(ratios).select(*keys, *DAY_COLUMNS, *PERIOD_COLUMNS)
