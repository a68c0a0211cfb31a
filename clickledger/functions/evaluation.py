"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Predicate pushdown inlines a column's expression into every condition that references it, and
    can move it below an aggregate, where it runs per raw row rather than per group. Generator
    output is never inlined, so a single-row generator serves as an optimization barrier.
    Filters on the other columns are still pushed down.
    """
    computed = F.struct(*(expr.alias(f"_{name}") for name, expr in columns.items()))
    source_columns = {name: name for name in rows.columns} | {
        name: f"_{name}" for name in columns
    }
    return rows.select("*", F.inline(F.array(computed))).selectExpr(
        *(f"`{source}` AS `{name}`" for name, source in source_columns.items())
    )
