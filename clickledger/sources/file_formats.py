"""Encodings and header mappings for each feed's CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.encodings import UTF_8, WINDOWS_1251
from clickledger.sources.feeds import CRM, DIMENSIONS, DIRECT, GA, KEYS, Feed

# Lines from all formats are parsed together into this common set of columns.
TEXT_COLUMNS = (*KEYS, "source_medium")
COUNT_COLUMNS = ("first_count", "second_count")
NUMBER_COLUMNS = (*COUNT_COLUMNS, "amount")
LINE_COLUMNS = (*TEXT_COLUMNS, *NUMBER_COLUMNS)


@dataclass(frozen=True, eq=False)
class FileFormat:
    """CSV format specification for one feed.

    Attributes:
        feed: The feed that the files belong to.
        encoding: Character encoding of the files.
        headers: Maps column names to CSV headers: the string columns, two counts and an amount.
            Columns may appear in any order in a file.
        optional: Columns that a file may omit.
        needs_counts: Whether to reject lines that are missing either count.
    """

    feed: Feed
    encoding: str
    headers: Mapping[str, str]
    optional: tuple[str, ...] = ()
    needs_counts: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from the ``LINE_COLUMNS`` present in this feed to their feed-specific names."""
        text_mapping = {name: name for name in self.headers if name in TEXT_COLUMNS}
        numeric_cols = [name for name in self.headers if name not in TEXT_COLUMNS]
        return text_mapping | dict(zip(NUMBER_COLUMNS, numeric_cols, strict=True))

    @property
    def required_headers(self) -> list[str]:
        """The headers that a file must contain to pass validation."""
        return [
            header for name, header in self.headers.items() if name not in self.optional
        ]


# CSV headers for the key columns in delivered files.
_KEY_HEADERS = {
    "stat_date": "Date",
    "campaign": "CampaignName",
    "device": "Device",
    "traffic_source": "источник",
    "placement": "поиск/сеть",
    "product": "продукт",
}
DIRECT_FILES = FileFormat(
    DIRECT,
    WINDOWS_1251,
    {**_KEY_HEADERS, "impressions": "Impressions", "clicks": "Clicks", "cost": "Cost"},
)
GA_FILES = FileFormat(
    GA,
    UTF_8,
    {
        **_KEY_HEADERS,
        "source_medium": "SourceMedium",
        "impressions": "gaimpressions",
        "clicks": "gaClicks",
        "net_cost": "gaCost",
    },
)
CRM_FILES = FileFormat(
    CRM,
    WINDOWS_1251,
    {
        **_KEY_HEADERS,
        "goals": "goal",
        "transactions": "transactions",
        "revenue": "transaction_revenue",
    },
    optional=DIMENSIONS,
    needs_counts=True,
)
FILE_FORMATS = (DIRECT_FILES, GA_FILES, CRM_FILES)

# Maps the files' numeric columns to their names in the feed tables.
FEED_TABLE_NAMES = {
    "impressions": "impression_count",
    "clicks": "click_count",
    "cost": "cost_amount",
    "goals": "goal_count",
    "transactions": "transaction_count",
    "revenue": "revenue_amount",
}


def by_format(build_expr: Callable[[FileFormat], Column]) -> Column:
    """Build a CASE on ``feed`` that applies ``build_expr`` per format; null for unknown feeds."""
    first_format, *other_formats = FILE_FORMATS
    feed = F.col("feed")
    case_expr = F.when(feed == first_format.feed.name, build_expr(first_format))
    for file_format in other_formats:
        case_expr = case_expr.when(
            feed == file_format.feed.name, build_expr(file_format)
        )
    return case_expr
