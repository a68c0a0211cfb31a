"""Skew-resistant window calculations and joins for groups that are too large for one task.

A window processes each group in a single task. These functions split groups by salting or range
partitioning, combine one partial aggregate per bucket, and join the result back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.sources.tables import materialize

NUM_SALT_BUCKETS = 4_096


def salt_bucket(column: Column | str) -> Column:
    """Compute a row's salt bucket by hashing ``column``, which should vary within groups."""
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALT_BUCKETS))


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``input_col`` among rows with the same non-null ``keys``.

    ``df`` is scanned twice, so it should be cheap to read.
    """
    salted_df = df.withColumn("_slice", salt_bucket(input_col))
    minima_df = (
        salted_df.groupBy(*keys, "_slice")
        .agg(F.min(input_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(minima_df, [*keys, "_slice"]).select(*df.columns, output_col)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join a potentially skewed ``df`` to ``lookup_df``, which has few rows per join key.

    Rows are salted by a hash of ``spread_by``, and lookup rows are replicated to each of their
    key's salt buckets. ``df`` is scanned twice, so it should be cheap to read.

    Merge hints prevent a broadcast: Spark estimates exploded data at the size of its source
    table, and would collect all of it in one process.
    """
    salted_df = df.withColumn("_slice", salt_bucket(spread_by))
    replicated_df = (
        salted_df.select(*keys, "_slice")
        .distinct()
        .hint("merge")
        .join(lookup_df, list(keys))
    )
    return (
        salted_df.hint("merge")
        .join(replicated_df, [*keys, "_slice"], "left")
        .drop("_slice")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each of the non-null ``amounts``.

    The running total covers a group's rows up to and including the current row. ``order_by`` must
    have no ties. If ``keys`` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partition ids.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(running_totals)
        .select(*df.columns, *running_totals, *(f"total_{name}" for name in amounts))
    )
