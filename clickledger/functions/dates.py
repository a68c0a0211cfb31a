"""Parse feed dates and derive the calendar parts that reports group by."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed date format: four-digit year, month and day, separated by "-", with optional zero padding.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# The time of day that GA appends to its dates.
MIDNIGHT = " 00:00:00"

CALENDAR_COLUMNS = ("year", "month", "day", "week", "dayweek")


def strip_midnight(date_str: Column) -> Column:
    """Remove every midnight suffix from a date string."""
    return F.replace(date_str, F.lit(MIDNIGHT))


def parse_date(date_str: Column) -> Column:
    """Strictly parse a year-month-day string; return null if it is not a valid date."""
    return F.when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date"))


def may_be_on_or_after(
    date_str: Column, day: date, with_midnight: bool = False
) -> Column:
    """Build a predicate on the raw string that matches ``day`` or later in any accepted format.

    Unlike a filter on the parsed date, it can be pushed down to skip Parquet row groups. Omitting
    zero padding only makes a string sort later. A midnight suffix makes it sort earlier only when
    embedded in the date itself, so those variants are matched by prefix.
    """
    iso_date = day.isoformat()
    predicates = [date_str >= iso_date]
    if with_midnight:
        predicates += [
            date_str.startswith(iso_date[:length] + MIDNIGHT)
            for length in range(len(iso_date))
        ]
    return reduce(operator.or_, predicates)


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Build an IN predicate for ``days``, as SQL so hundreds of dates need only one JVM call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({literals})") if days else F.lit(False)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the calendar year, month, day, ISO week and weekday (Monday is 0)."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "dayweek": F.weekday(day),
    }


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def count_missed_reports(day: Column, loaded_at: Column, report_hour: int) -> Column:
    """Count the morning reports covering ``day`` that were published before the row was loaded."""
    before_cutoff = F.hour(loaded_at) < report_hour
    missed_reports = F.datediff(loaded_at.cast("date"), day) - before_cutoff.cast("int")
    return F.greatest(missed_reports, F.lit(0))


def is_late_arrival(day: Column, loaded_at: Column, report_hour: int) -> Column:
    """Return whether a row dated ``day`` missed the next morning's report; false for null dates."""
    return count_missed_reports(day, loaded_at, report_hour) > 0
