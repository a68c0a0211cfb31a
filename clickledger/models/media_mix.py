"""Media mix model: estimate each channel's incremental revenue, regardless of CRM attribution.

A channel is a lower-cased traffic source and a placement, and each has its own effect in the
``spend_response`` model. Like any observational model, it is confounded when spend follows
demand; ``experiments`` measures the same returns without that risk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.models.spend_response import ResponseFit, fit_response
from clickledger.operators.filters import filter_until
from clickledger.operators.summaries import sum_by
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.markets import CHANNEL_KEYS, weekly_revenue, weekly_spend
from clickledger.sources.tables import materialize

# Gram matrices grow quadratically with the number of channels, so the job fails above this limit.
MAX_CHANNELS = 1_000

_ESTIMATE_COLUMNS = (
    "return_on_spend",
    "return_low",
    "return_high",
    "marginal_return",
    "decay",
    "saturation",
    "holdout_r_squared",
)


def attribute_revenue(facts: DataFrame) -> DataFrame:
    """Return one row per paid channel with its tracked and estimated incremental revenue.

    Each product is a daily series, modelled with a trend and yearly and weekly seasonality. See
    ``estimate_channel_returns`` for the other columns.
    """
    keys = (
        F.col("product").alias("series"),
        F.unix_date("stat_date").alias("period"),
        F.lower("traffic_source").alias("traffic_source"),
        "placement",
    )
    cells = sum_by(facts, *keys, measures=["cost", "revenue"])
    return estimate_channel_returns(cells, _daily_calendar_terms).withColumnRenamed(
        "revenue", "tracked_revenue"
    )


def estimate_channel_returns(
    cells: DataFrame, calendar_terms: Callable[[int], np.ndarray]
) -> DataFrame:
    """Estimate paid channel returns from ``cost`` and ``revenue`` per ``series`` and ``period``.

    ``return_on_spend`` is incremental revenue per unit of cost, ``return_low`` and ``return_high``
    bound its 95% interval, and ``marginal_return`` is the return on the next unit. An interval that
    includes 0 means the effect is not statistically significant. ``decay``, ``saturation`` and
    ``holdout_r_squared`` describe the whole model and are defined in ``spend_response``.
    """
    spark = cells.sparkSession
    cells = materialize(cells)
    paid_channels = sum_by(cells, *CHANNEL_KEYS, measures=["cost", "revenue"]).where(
        F.col("cost") > 0
    )
    channel_table = (
        paid_channels.orderBy(*CHANNEL_KEYS).limit(MAX_CHANNELS + 1).toArrow()
    )
    if len(channel_table) > MAX_CHANNELS:
        raise ValueError(
            f"over {MAX_CHANNELS} channels have cost; group the sources first"
        )

    estimates = [[]] * len(_ESTIMATE_COLUMNS)
    if len(channel_table):
        channel_ids = channel_table.select(CHANNEL_KEYS).append_column(
            "channel", [np.arange(len(channel_table))]
        )
        first_period, last_period = cells.agg(F.min("period"), F.max("period")).first()
        indexed_cells = cells.join(
            F.broadcast(spark.createDataFrame(channel_ids)), [*CHANNEL_KEYS], "left"
        )
        panel = _aggregate_unpaid_cells(
            indexed_cells.withColumn("period", F.col("period") - first_period)
        )
        estimates = _get_estimate_values(
            fit_response(
                panel,
                len(channel_table),
                calendar_terms(last_period - first_period + 1),
            )
        )
    for name, values in zip(_ESTIMATE_COLUMNS, estimates, strict=True):
        channel_table = channel_table.append_column(
            name, pa.array(values, pa.float64())
        )
    attributed_revenue = (F.col("cost") * F.col("return_on_spend")).alias(
        "attributed_revenue"
    )
    return spark.createDataFrame(channel_table).select(
        *paid_channels.columns, attributed_revenue, *_ESTIMATE_COLUMNS
    )


def media_mix_attribution(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the incremental revenue of each source and placement, with an interval."""
    return attribute_revenue(
        filter_until(read_facts(spark, input_dir, settings), settings.yesterday)
    )


def regional_media_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each channel's return from differences in weekly spend and revenue across markets.

    Week fixed effects keep changes common to all markets from being attributed to spend.
    """
    week = F.floor(F.unix_date("week_start") / 7)
    keys = F.col("market_id").alias("series"), week.alias("period")
    cells = weekly_spend(spark, input_dir, keys).unionByName(
        weekly_revenue(spark, input_dir, keys), allowMissingColumns=True
    )
    returns = estimate_channel_returns(
        cells, lambda num_weeks: np.eye(num_weeks)[:, 1:]
    )
    return returns.drop("revenue")


def _aggregate_unpaid_cells(cells: DataFrame) -> DataFrame:
    """Sum cells with a null ``channel`` by series and period. Paid cells skip the shuffle."""
    is_paid = F.col("channel").isNotNull()
    keys = "series", "period", "channel"
    unpaid_totals = sum_by(cells.where(~is_paid), *keys, measures=["cost", "revenue"])
    columns = (F.col(name).cast(dtype) for name, dtype in unpaid_totals.dtypes)
    return cells.where(is_paid).select(*columns).unionByName(unpaid_totals)


def _daily_calendar_terms(days: int) -> np.ndarray:
    years = np.arange(days) / 365.25
    weekday_dummies = np.eye(7)[np.arange(days) % 7, 1:]
    return np.column_stack(
        [years, np.sin(math.tau * years), np.cos(math.tau * years), weekday_dummies]
    )


def _get_estimate_values(fit: ResponseFit) -> list:
    """Return one list or array of per-channel values for each column in ``_ESTIMATE_COLUMNS``."""
    *channel_estimates, shape, r_squared = fit
    return [
        *channel_estimates,
        *([value] * len(fit.low) for value in (*shape, r_squared)),
    ]
