"""Allocate outcomes with a missing device, source, placement or product by click share."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import TOTAL_RAW_MONEY_TYPE, truncating_divide
from clickledger.operators.prepare import MISSING_LABEL
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIMENSIONS, KEYS
from clickledger.sources.tables import materialize

OUTCOME_MEASURES = ("goals", "transactions", "revenue")
CAMPAIGN_DAY_KEYS = ("stat_date", "campaign")

# Outcomes are allocated in integer multiples of this unit to avoid rounding errors.
SHARE_UNIT = Decimal("0.000001")
_UNITS_TYPE = "decimal(26,0)"


def allocate_outcomes(facts: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Reallocate outcomes with a missing dimension to complete cells and sum them by ``KEYS``.

    A cell is a combination of the four dimensions. An incomplete cell's outcomes are allocated to
    the campaign's complete cells that match its known dimensions, weighted by their clicks in the
    ``lookback_days`` ending on its date. Shares are truncated to six decimals and the remainder
    goes to the cell with the most clicks, so a campaign's daily totals stay exact. Outcomes with
    no matching cell are left unchanged. Rows without any outcome are dropped.
    """
    cells = materialize(sum_by(facts, *KEYS, measures=["clicks", *OUTCOME_MEASURES]))
    in_units = {
        name: (F.col(name) / F.lit(SHARE_UNIT)).cast(_UNITS_TYPE)
        for name in OUTCOME_MEASURES
    }
    outcomes = cells.where(_has_outcomes()).withColumns(in_units).drop("clicks")
    incomplete = outcomes.where(_missing_dimensions_mask() != 0)
    adjustments = _build_adjustments(
        _find_candidate_cells(
            incomplete, cells.where(_missing_dimensions_mask() == 0), lookback_days
        )
    )

    def sum_and_rescale(name: str) -> Column:
        units = F.sum(name).cast("decimal(30,0)")
        return (units * F.lit(SHARE_UNIT)).cast(TOTAL_RAW_MONEY_TYPE).alias(name)

    totals = (
        outcomes.unionByName(adjustments)
        .groupBy(*KEYS)
        .agg(*map(sum_and_rescale, OUTCOME_MEASURES))
    )
    return totals.where(_has_outcomes())


def unlabelled_outcome_allocation(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate outcomes with a missing dimension by their campaign's trailing seven-day clicks."""
    return allocate_outcomes(read_facts(spark, input_dir, settings))


def _find_candidate_cells(
    incomplete: DataFrame, complete: DataFrame, lookback_days: int
) -> DataFrame:
    """Join each incomplete row to every matching complete ``cell`` and that cell's ``clicks``.

    To avoid a cross join, each complete cell is masked with every missing-dimension pattern in its
    campaign (at most 15 a day). Each masked row then equi-joins to at most one incomplete row.
    """
    lookback_dates = F.sequence(F.date_sub("stat_date", lookback_days - 1), "stat_date")
    required_masks = (
        incomplete.select(*CAMPAIGN_DAY_KEYS, _missing_dimensions_mask().alias("gaps"))
        .distinct()
        .withColumn("click_date", F.explode(lookback_dates))
    )
    masked_dimensions = {
        name: F.when(F.getbit("gaps", F.lit(bit)) == 1, MISSING_LABEL).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(DIMENSIONS)
    }
    return (
        complete.where(F.col("clicks") != 0)
        .withColumnRenamed("stat_date", "click_date")
        .join(required_masks, ["click_date", "campaign"])
        .withColumns({"cell": F.struct(*DIMENSIONS), **masked_dimensions})
        .groupBy(*KEYS, "cell")
        .agg(F.sum("clicks").alias("clicks"))
        .where(F.col("clicks") > 0)
        .join(incomplete, list(KEYS))
    )


def _build_adjustments(candidates: DataFrame) -> DataFrame:
    """Build a credit row for each candidate and an offsetting debit for the incomplete cell."""
    source_window = Window.partitionBy(*KEYS)
    is_first = F.col("rank") == 1
    shares, debits = {}, []
    for name in OUTCOME_MEASURES:
        base_share = truncating_divide(
            F.col(name) * F.col("clicks"), F.col("all_clicks")
        ).cast(_UNITS_TYPE)
        remainder = F.col(name) - F.sum(base_share).over(source_window)
        shares[f"{name}_share"] = base_share + F.when(is_first, remainder).otherwise(0)
        debits.append(F.when(is_first, -F.col(name)).otherwise(0))
    entries = F.array(
        _adjustment_struct(
            [F.col("cell")[name] for name in DIMENSIONS], list(map(F.col, shares))
        ),
        _adjustment_struct(list(map(F.col, DIMENSIONS)), debits),
    )
    return (
        candidates.withColumn(
            "rank", F.row_number().over(source_window.orderBy(F.desc("clicks"), "cell"))
        )
        .withColumn("all_clicks", F.sum("clicks").over(source_window))
        .withColumns(shares)
        .select(*CAMPAIGN_DAY_KEYS, F.inline(entries))
    )


def _missing_dimensions_mask() -> Column:
    """Return a bitmask with one bit set for each missing dimension."""
    return sum(
        (F.col(name) == MISSING_LABEL).cast("int") * 2**bit
        for bit, name in enumerate(DIMENSIONS)
    )


def _has_outcomes() -> Column:
    return F.greatest(*map(F.abs, OUTCOME_MEASURES)) > 0


def _adjustment_struct(cell: list[Column], amounts: list[Column]) -> Column:
    values = [*cell, *(amount.cast(_UNITS_TYPE) for amount in amounts)]
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(values, (*DIMENSIONS, *OUTCOME_MEASURES))
        )
    )
