"""Split delivered CSV lines into fields and parse them into typed values.

Spark's CSV reader applies one schema by position to all files and silently coerces or rounds
malformed values. Column order varies between deliveries and malformed values must be rejected
with a reason, so lines are split with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.money import RAW_MONEY_TYPE

SEPARATOR = ";"
QUOTE = '"'

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")

# A quoted field with its inner quotes doubled, or a field that does not begin with a quote.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^;]*+);'

# Digits with an optional minus sign and decimal point, within the scale of the target type.
_COUNT_PATTERN = r"\A-?(?=\.?[0-9])[0-9]*+(?:\.0*+)?\z"
_AMOUNT_PATTERN = r"\A-?(?=\.?[0-9])[0-9]*+(?:\.[0-9]{0,6}+0*+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if a quoted field is not closed properly."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(~line.contains(QUOTE), F.split(line, SEPARATOR)).when(
        F.array_join(fields, SEPARATOR) == line, F.transform(fields, _unquote)
    )


def null_if_missing(text: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return F.when(~F.array_contains(F.lit(list(NULL_MARKERS)), text), text)


def parse_count(text: Column) -> Column:
    """Parse an integer such as "3" or "3.0"; return null for anything else."""
    return F.when(
        text.rlike(_COUNT_PATTERN), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount that fits ``RAW_MONEY_TYPE`` without rounding; otherwise return null."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(RAW_MONEY_TYPE))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(field.startswith(QUOTE), unquoted).otherwise(field)
