"""Exact fixed-point arithmetic.

Monetary amounts are never floats: a distributed float sum depends on row order, and truncating
it would turn that rounding error into whole cents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_MONEY_TYPE = "decimal(18,2)"
TOTAL_MONEY_TYPE = "decimal(38,2)"
RAW_MONEY_TYPE = "decimal(18,6)"
TOTAL_RAW_MONEY_TYPE = "decimal(38,6)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def truncate(amount: Column, places: int) -> Column:
    """Truncate a decimal toward zero to ``places`` decimal places."""
    scale = F.lit(places)
    return F.when(amount >= 0, F.floor(amount, scale)).otherwise(F.ceil(amount, scale))


def gross_cost(net_cost: Column, markups: Iterable[Decimal]) -> Column:
    """Multiply net cost by every markup and truncate to cents."""
    markup = F.lit(math.prod(markups, start=Decimal(1)))
    # Spark rounds a product whose precision would exceed 38 digits, which could add a cent.
    return truncate(net_cost.cast("decimal(22,6)") * markup, 2).cast(ROW_MONEY_TYPE)


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integral values, truncating toward zero. ``dividend`` must be a decimal column.

    Integer division is several times faster than decimal division but overflows silently,
    so it is used for values that fit in 64 bits, with decimal division as the fallback.
    """
    bigint_quotient = F.call_function(
        "div", dividend.try_cast("bigint"), divisor.try_cast("bigint")
    )
    return F.coalesce(bigint_quotient, (dividend - dividend % divisor) / divisor)


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return (hundredths * F.lit(Decimal("0.01"))).cast(TOTAL_MONEY_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two exact numbers as doubles, without rounding; return null if ``divisor`` is 0."""
    dividend, divisor = (
        F.col(value) if isinstance(value, str) else value
        for value in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
