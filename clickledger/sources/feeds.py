"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.dates import parse_date, strip_midnight
from clickledger.functions.money import RAW_MONEY_TYPE
from clickledger.session import run_concurrently

DIMENSIONS = ("device", "traffic_source", "placement", "product")
KEYS = ("stat_date", "campaign", *DIMENSIONS)

_KEY_TYPES = dict.fromkeys(KEYS, "string")
_ARRIVAL_TYPES = {"loaded_at": "timestamp_ntz"}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


@dataclass(frozen=True, eq=False)
class InputTable:
    """A Parquet file or directory named ``<table>.parquet`` and its required columns."""

    table: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, input_dir: str) -> str:
        """Return the table's path under ``input_dir``."""
        return f"{input_dir}/{self.table}.parquet"


@dataclass(frozen=True, eq=False)
class Feed(InputTable):
    """A table of raw spend or outcome rows, with its short name and monetary amount column."""

    name: str
    amount: str
    dates_have_midnight: bool = False

    def date_text(self) -> Column:
        """Return the ``stat_date`` string, stripping the midnight suffix if this feed adds one."""
        stat_date = F.col("stat_date")
        return strip_midnight(stat_date) if self.dates_have_midnight else stat_date

    def day(self) -> Column:
        """Parse ``stat_date`` as a date, returning null if it is missing or invalid."""
        return parse_date(self.date_text())


DIRECT = Feed(
    table="direct_spend",
    name="direct",
    amount="cost_amount",
    columns={
        **_KEY_TYPES,
        "impression_count": "bigint",
        "click_count": "bigint",
        "cost_amount": RAW_MONEY_TYPE,
        **_ARRIVAL_TYPES,
    },
)
GA = Feed(
    table="ga_spend",
    name="ga",
    amount="net_cost",
    dates_have_midnight=True,
    columns={
        **_KEY_TYPES,
        "source_medium": "string",
        "impression_count": "bigint",
        "click_count": "bigint",
        "net_cost": RAW_MONEY_TYPE,
        **_ARRIVAL_TYPES,
    },
)
CRM = Feed(
    table="crm_outcomes",
    name="crm",
    amount="revenue_amount",
    columns={
        **_KEY_TYPES,
        "goal_count": "bigint",
        "transaction_count": "bigint",
        "revenue_amount": RAW_MONEY_TYPE,
        **_ARRIVAL_TYPES,
    },
)
FEEDS = (DIRECT, GA, CRM)

RESTATEMENTS = InputTable(
    "direct_restatements",
    {"restatement_id": "bigint", **DIRECT.columns, "withdrawn": "boolean"},
)
DELIVERIES = InputTable(
    "feed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "file_bytes": "binary",
        **_ARRIVAL_TYPES,
    },
)
CAMPAIGN_RULES = InputTable(
    "campaign_rules",
    {"rule_id": "bigint", "rule_kind": "string", "term": "string", "product": "string"},
)


class Feeds(NamedTuple):
    """Raw DataFrames for the three feeds."""

    direct: DataFrame
    ga: DataFrame
    crm: DataFrame

    def items(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Iterate over (feed definition, DataFrame) pairs."""
        return zip(FEEDS, self, strict=True)

    def map(self, transform: Callable[[Feed, DataFrame], DataFrame]) -> Feeds:
        """Apply ``transform`` to each feed."""
        return Feeds(*(transform(feed, df) for feed, df in self.items()))

    def stack(self, transform: Callable[[Feed, DataFrame], DataFrame]) -> DataFrame:
        """Transform and union the feeds, adding a ``feed`` column; missing columns are null."""
        transformed_dfs = (
            transform(feed, df).select(F.lit(feed.name).alias("feed"), "*")
            for feed, df in self.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), transformed_dfs
        )


def conform_columns(df: DataFrame, table: InputTable) -> DataFrame:
    """Cast the table's required columns to their declared types and drop all other columns."""
    missing_cols = [name for name in table.columns if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{table.table} lacks the columns: {', '.join(missing_cols)}"
        )
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return df.selectExpr(*cast_exprs)


def read_input(spark: SparkSession, input_dir: str, table: InputTable) -> DataFrame:
    """Read an input table, failing fast if a required column is missing."""
    return conform_columns(spark.read.parquet(table.path(input_dir)), table)


def read_feeds(spark: SparkSession, input_dir: str) -> Feeds:
    """Read and validate all three feeds, listing their files concurrently."""
    readers = [partial(read_input, spark, input_dir, feed) for feed in FEEDS]
    return Feeds(*run_concurrently(spark, readers))
