"""Helpers for the encodings of input and output files: UTF-8 and windows-1251."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WINDOWS_1251 = "windows-1251"
UTF_8 = "utf-8"

_UPPER_BYTES = bytes(range(0x80, 0x100))
_UNASSIGNED_BYTE = b"\x98"


def allow_windows_1251(spark: SparkSession) -> None:
    """Enable all Java charsets for the session; by default Spark accepts only a few."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def decode(content: Column, encoding: str) -> Column:
    """Decode a binary column, replacing invalid bytes with U+FFFD."""
    if encoding == UTF_8:
        return F.make_valid_utf8(content.cast("string"))
    if encoding != WINDOWS_1251:
        raise ValueError(f"unsupported encoding: {encoding}")
    # Spark's decoder fails on the one unassigned byte, so content with it is mapped byte by byte.
    translated = F.translate(
        F.decode(content, "iso-8859-1"),
        _UPPER_BYTES.decode("iso-8859-1"),
        _UPPER_BYTES.decode(WINDOWS_1251, errors="replace"),
    )
    has_unassigned_byte = F.contains(content, F.lit(_UNASSIGNED_BYTE))
    return F.when(has_unassigned_byte, translated).otherwise(
        F.decode(content, WINDOWS_1251)
    )


def has_non_windows_1251_chars(text: Column) -> Column:
    """Return whether the text contains a character that windows-1251 cannot encode."""
    extra_chars = _UPPER_BYTES[:0x40].decode(WINDOWS_1251, errors="ignore")
    # Java scans a long character class linearly, so the common ranges are tried first.
    return ~text.rlike(rf"\A(?:[\x00-\x7F]++|[А-я]++|[{extra_chars}])*+\z")
