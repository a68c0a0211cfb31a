"""Regional market inputs: weekly spend and revenue, and the channel paused in each market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.money import RAW_MONEY_TYPE, sum_or_zero
from clickledger.sources.feeds import InputTable, read_input

CHANNEL_KEYS = ("traffic_source", "placement")

_MARKET_WEEK_TYPES = {"market_id": "bigint", "week_start": "date"}
_MARKET_WEEK_KEYS = tuple(_MARKET_WEEK_TYPES)

MARKETS = InputTable(
    "markets",
    {
        "market_id": "bigint",
        "is_control": "boolean",
        "paused_source": "string",
        "paused_placement": "string",
    },
)
MARKET_SPEND = InputTable(
    "market_spend",
    {
        "spend_id": "bigint",
        **_MARKET_WEEK_TYPES,
        **dict.fromkeys(CHANNEL_KEYS, "string"),
        "cost_amount": RAW_MONEY_TYPE,
    },
)
MARKET_REVENUE = InputTable(
    "market_revenue",
    {"revenue_id": "bigint", **_MARKET_WEEK_TYPES, "revenue_amount": RAW_MONEY_TYPE},
)


def weekly_spend(
    spark: SparkSession,
    input_dir: str,
    market_week_keys: Sequence[Column | str] = _MARKET_WEEK_KEYS,
) -> DataFrame:
    """Sum ``cost`` by market, week and channel, dropping duplicates and null channel keys."""
    spend_df = (
        read_input(spark, input_dir, MARKET_SPEND)
        .dropna(subset=[*CHANNEL_KEYS])
        .distinct()
    )
    channel_cols = F.lower("traffic_source").alias("traffic_source"), "placement"
    return spend_df.groupBy(*market_week_keys, *channel_cols).agg(
        sum_or_zero("cost_amount").alias("cost")
    )


def weekly_revenue(
    spark: SparkSession,
    input_dir: str,
    market_week_keys: Sequence[Column | str] = _MARKET_WEEK_KEYS,
) -> DataFrame:
    """Sum ``revenue`` by market and week after deduplicating rows."""
    revenue_df = read_input(spark, input_dir, MARKET_REVENUE).distinct()
    return revenue_df.groupBy(*market_week_keys).agg(
        sum_or_zero("revenue_amount").alias("revenue")
    )
