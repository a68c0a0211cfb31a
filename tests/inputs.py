"""Builders for small test input tables. All campaigns, products and amounts are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.sources import feeds, markets
from clickledger.sources.feeds import Feeds, InputTable

TABLES = {
    "direct": feeds.DIRECT,
    "ga": feeds.GA,
    "crm": feeds.CRM,
    "restatements": feeds.RESTATEMENTS,
    "files": feeds.DELIVERIES,
    "rules": feeds.CAMPAIGN_RULES,
    "markets": markets.MARKETS,
    "market_spend": markets.MARKET_SPEND,
    "market_revenue": markets.MARKET_REVENUE,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "timestamp_ntz": pa.timestamp("us"),
}

_FACTS = InputTable(
    "facts",
    {
        **dict.fromkeys(feeds.KEYS, "string"),
        "stat_date": "date",
        "cost": "decimal(18,2)",
        **dict.fromkeys(("clicks", "goals", "transactions", "revenue"), "bigint"),
    },
)

_ROW_DEFAULTS = {
    "stat_date": "2021-03-17",
    "campaign": "yd_north_card_search_hot_1",
    "device": "mobile",
    "traffic_source": "yandex",
    "placement": "поиск",
    "product": "Карта",
    "loaded_at": datetime(2021, 3, 18, 3),
}


def direct_row(cost: str | None = "10", **overrides: object) -> dict:
    measures = {
        "impression_count": 100,
        "click_count": 5,
        "cost_amount": _parse_amount(cost),
    }
    return _ROW_DEFAULTS | measures | overrides


def ga_row(cost: str | None = "10", **overrides: object) -> dict:
    channel = {"traffic_source": "google", "source_medium": "google / cpc"}
    measures = {
        "impression_count": 100,
        "click_count": 5,
        "net_cost": _parse_amount(cost),
    }
    return _ROW_DEFAULTS | channel | measures | overrides


def crm_row(revenue: str | None = "0", **overrides: object) -> dict:
    measures = {
        "goal_count": 1,
        "transaction_count": 0,
        "revenue_amount": _parse_amount(revenue),
    }
    return _ROW_DEFAULTS | measures | overrides


def file_row(file_id: int, feed: str, content: bytes, **overrides: object) -> dict:
    row = {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{file_id}.csv",
        "file_bytes": content,
    }
    return row | {"loaded_at": _ROW_DEFAULTS["loaded_at"]} | overrides


def fact_row(cost: object = 0, **overrides: object) -> dict:
    measures = dict.fromkeys(("clicks", "goals", "transactions", "revenue"), 0)
    cost_field = {"cost": Decimal(str(cost)).quantize(Decimal("0.01"))}
    return (
        _ROW_DEFAULTS
        | {"stat_date": date(2021, 3, 17)}
        | measures
        | cost_field
        | overrides
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_df(
    spark: SparkSession, table: InputTable, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(table, rows), table.schema)


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_input_df(spark, _FACTS, rows)


def make_feeds(spark: SparkSession, direct=(), ga=(), crm=()) -> Feeds:
    rows_by_feed = zip(feeds.FEEDS, (direct, ga, crm), strict=True)
    return Feeds(
        *(make_input_df(spark, feed, feed_rows) for feed, feed_rows in rows_by_feed)
    )


def write_inputs(input_dir: Path, **rows: Iterable[dict]) -> str:
    """Add one file to each input table in ``input_dir``; unspecified tables get an empty file."""
    for name, table in TABLES.items():
        table_dir = Path(table.path(str(input_dir)))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
        # Write to a hidden file and rename it so that a running stream never sees a partial file.
        temp_path = file_path.with_name(f".{file_path.name}")
        pq.write_table(_arrow_table(table, rows.get(name, ())), temp_path)
        temp_path.rename(file_path)
    return str(input_dir)


def _arrow_table(table: InputTable, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def _parse_amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)
