"""Number and HTML formatting for the published reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places shown for each measure and ratio.
DISPLAY_DECIMALS = {
    "clicks": 0,
    "cost": 2,
    "goals": 0,
    "transactions": 0,
    "revenue": 0,
    "cpc": 2,
    "cr": 2,
    "cpo": 0,
    "cps": 0,
    "vps": 0,
}

# Column suffixes of the two sides of a comparison: the day, and the period ending on that day.
DAY_SUFFIX = "_x"
PERIOD_SUFFIX = "_y"


def split_side(column: str) -> tuple[str, str]:
    """Split a column name into its base name and comparison suffix (empty if it has none)."""
    for suffix in (DAY_SUFFIX, PERIOD_SUFFIX):
        if column.endswith(suffix):
            return column.removesuffix(suffix), suffix
    return column, ""


def format_report_column(column: str, floor_cps: bool = False) -> Column:
    """Format a report column as a string, preserving nulls.

    Measures and ratios get thousands separators and are rounded half to even, except that
    revenue, and with ``floor_cps`` the cost per sale, are floored. Keys are only cast to string.
    """
    base_name, _ = split_side(column)
    if base_name not in DISPLAY_DECIMALS:
        return F.col(column).cast("string")
    is_floored = base_name == "revenue" or (base_name == "cps" and floor_cps)
    value = f"floor({column})" if is_floored else column
    places = DISPLAY_DECIMALS[base_name]
    # Most values need neither a separator nor a sign, and a cast is much cheaper than formatting.
    return F.expr(
        f"CASE WHEN {value} >= 0 AND {value} <= 999 THEN CAST(bround({value}, {places}) AS STRING) "
        f"ELSE format_number({value}, {places}) END"
    )


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_html_row(cells: Column, tag: str) -> Column:
    """Render an array of strings as an HTML table row; nulls become empty cells."""
    joined = F.array_join(F.transform(cells, escape_html), f"</{tag}><{tag}>", "")
    return F.concat(F.lit(f"<tr><{tag}>"), joined, F.lit(f"</{tag}></tr>"))
