"""The five ratio metrics included in every report.

Each is a ratio of sums, computed exactly and then truncated toward zero. Null sums, which
indicate a period without facts, produce null ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.money import (
    TOTAL_MONEY_TYPE,
    from_hundredths,
    truncating_divide,
)

RATIOS = ("cpc", "cr", "cpo", "cps", "vps")

# The standard cost per click divides by clicks + 1 / CLICK_FRACTIONS to avoid division by zero.
CLICK_FRACTIONS = 100_000_000


def cost_per_click(cost: Column, clicks: Column, corrected: bool = False) -> Column:
    """Return the cost per click, to two decimal places.

    The standard rule adds an epsilon to the divisor, so 100 over 50 clicks gives 1.99 and zero
    clicks give a very large value. The corrected rule omits it and returns null for zero clicks.
    """
    if corrected:
        return from_hundredths(
            truncating_divide(cost * 100, F.when(clicks != 0, clicks))
        )
    scaled_clicks = _as_decimal(clicks) * CLICK_FRACTIONS + 1
    return from_hundredths(
        truncating_divide(cost * (100 * CLICK_FRACTIONS), scaled_clicks)
    )


def conversion_rate(goals: Column, clicks: Column) -> Column:
    """Return goals per 100 clicks, to two decimal places, or 0 if there are no clicks."""
    hundredths = truncating_divide(_as_decimal(goals) * 10_000, clicks)
    return from_hundredths(F.when(clicks == 0, 0).otherwise(hundredths))


def cost_per_goal(cost: Column, goals: Column) -> Column:
    """Return the cost per goal as an integer, or the total cost if there are no goals."""
    return F.call_function("div", cost.cast("bigint"), _replace_zero(goals, 1))


def cost_per_sale(
    cost: Column, transactions: Column, corrected: bool = False
) -> Column:
    """Return the cost per sale, to two decimal places.

    With no sales, the standard rule returns cost / 100 and the corrected rule the total cost.
    """
    divisor = _replace_zero(transactions, 1 if corrected else 100)
    return from_hundredths(truncating_divide(cost * 100, divisor))


def cost_per_revenue(cost: Column, revenue: Column) -> Column:
    """Return the cost per 1,000 of revenue, to two decimal places, or 0 if revenue is zero."""
    hundredths = truncating_divide(
        cost * 10_000_000, revenue.cast(TOTAL_MONEY_TYPE) * 100
    )
    return from_hundredths(F.when(revenue == 0, 0).otherwise(hundredths))


def ratio_columns(corrected: bool = False, suffix: str = "") -> dict[str, Column]:
    """Build all five ratio expressions; ``suffix`` applies to input and output column names."""
    clicks, cost, goals, transactions, revenue = (
        F.col(name + suffix)
        for name in ("clicks", "cost", "goals", "transactions", "revenue")
    )
    return {
        f"cpc{suffix}": cost_per_click(cost, clicks, corrected),
        f"cr{suffix}": conversion_rate(goals, clicks),
        f"cpo{suffix}": cost_per_goal(cost, goals),
        f"cps{suffix}": cost_per_sale(cost, transactions, corrected),
        f"vps{suffix}": cost_per_revenue(cost, revenue),
    }


def _as_decimal(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _replace_zero(count: Column, fallback: int) -> Column:
    return F.when(count == 0, fallback).otherwise(count)
