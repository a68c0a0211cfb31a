"""Read and write CSV exports: semicolon-delimited, windows-1251 encoded, with a header row."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickledger.functions.display import split_side
from clickledger.functions.encodings import (
    WINDOWS_1251,
    allow_windows_1251,
    has_non_windows_1251_chars,
)

logger = logging.getLogger(__name__)

# Maps column names to export headers; unlisted columns keep their names.
FEED_HEADERS = {
    "stat_date": "Date",
    "campaign": "CampaignName",
    "device": "Device",
    "traffic_source": "источник",
    "placement": "поиск/сеть",
    "product": "продукт",
    "impressions": "Impressions",
    "clicks": "Clicks",
    "cost": "Cost",
    "goals": "goal",
    "revenue": "transaction_revenue",
}
REPORT_HEADERS = {**FEED_HEADERS, "placement": "пс"}

_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": WINDOWS_1251,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel cannot
# occur in windows-1251, so only unquoted empty fields are read as null.
_UNUSED_SENTINEL = "\N{SYMBOL FOR NULL}"


def get_display_headers(
    columns: Iterable[str], headers: Mapping[str, str]
) -> list[str]:
    """Map column names to display headers, preserving comparison suffixes."""
    return [
        headers.get(name, name) + suffix for name, suffix in map(split_side, columns)
    ]


def write_csv(rows: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Overwrite the CSV export at ``path``.

    Each task writes one file with its own header, and file names sort in row order.
    Characters that windows-1251 cannot encode are written as '?'.
    """
    allow_windows_1251(rows.sparkSession)
    export_df = rows.toDF(*get_display_headers(rows.columns, headers))
    export_df.write.mode("overwrite").options(**_DIALECT).csv(path)
    logger.info("exported %s", path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV export with the names and types in ``schema``, validating each file's header."""
    allow_windows_1251(spark)
    display_headers = get_display_headers(schema.names, headers)
    csv_schema = StructType(
        list(map(StructField, display_headers, (field.dataType for field in schema)))
    )
    reader = spark.read.schema(csv_schema).options(
        **_DIALECT, nullValue=_UNUSED_SENTINEL
    )
    df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.toDF(*schema.names)


def unencodable_rows(rows: DataFrame) -> DataFrame:
    """Return rows containing characters that windows-1251 cannot encode."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.where(has_non_windows_1251_chars(F.concat_ws("", *string_cols)))
