"""Parse and validate the lines of delivered files."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.csv_fields import (
    null_if_missing,
    parse_amount,
    parse_count,
    split_fields,
)
from clickledger.functions.dates import parse_date
from clickledger.operators.large_groups import with_group_minimum
from clickledger.sources.delivery_lines import FILE_IDENTITY, FILE_STATUS_OK
from clickledger.sources.feeds import Feeds
from clickledger.sources.file_formats import (
    COUNT_COLUMNS,
    FEED_TABLE_NAMES,
    FILE_FORMATS,
    LINE_COLUMNS,
    NUMBER_COLUMNS,
    FileFormat,
    by_format,
)

ACCEPTED = "accepted"
LINE_STATUSES = (ACCEPTED, "bad_shape", "bad_date", "bad_number")

# The ``destination`` of headers and rejected lines. Accepted lines use their feed name.
NO_FEED = "none"

# Deliveries that match on these keys are duplicates of the same file.
FILE_DEDUP_KEYS = ("feed", "file_name", "content_hash")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and record its validation status in ``verdict``.

    A header line's verdict is the status of its file. ``raw_text`` is kept for rejected lines and
    files, and ``date_text`` holds the original date string.
    """
    fields, cells = F.col("fields"), F.col("cells")
    raw_values = {name: cells[position] for position, name in enumerate(LINE_COLUMNS)}
    parsed_df = (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumn(
            "cells",
            F.transform("positions", lambda n: null_if_missing(F.get(fields, n - 1))),
        )
        .withColumns(
            raw_values
            | {name: parse_count(raw_values[name]) for name in COUNT_COLUMNS}
            | {
                "amount": parse_amount(raw_values["amount"]),
                "date_text": raw_values["stat_date"],
            }
        )
        .withColumn(
            "stat_date",
            parse_date(by_format(lambda file_format: file_format.feed.date_text())),
        )
    )

    needs_counts = by_format(lambda file_format: F.lit(file_format.needs_counts))
    numeric_errors = [
        F.col(name).isNull() & raw_values[name].isNotNull() for name in NUMBER_COLUMNS
    ]
    numeric_errors += [F.col(name).isNull() & needs_counts for name in COUNT_COLUMNS]
    verdict = (
        F.when(F.col("file_status").isNotNull(), F.col("file_status"))
        .when(~F.array_size(fields).eqNullSafe(F.col("width")), "bad_shape")
        .when(F.col("stat_date").isNull(), "bad_date")
        .when(reduce(operator.or_, numeric_errors), "bad_number")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("verdict", verdict).select(
        *FILE_IDENTITY,
        "line_no",
        "verdict",
        F.when(_is_rejected(), F.col("line")).alias("raw_text"),
        F.when(F.col("verdict") == ACCEPTED, F.col("feed"))
        .otherwise(NO_FEED)
        .alias("destination"),
        "date_text",
        *LINE_COLUMNS,
    )


def accepted_lines(validated_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return one feed's accepted, typed rows with their source file ids."""
    matches_feed = F.col("destination") == file_format.feed.name
    column_map = file_format.columns
    return (
        validated_df.where(matches_feed)
        .select("file_id", *column_map)
        .toDF("file_id", *column_map.values())
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected line or file, with the rejection reason."""
    return validated_df.where(
        (F.col("destination") == NO_FEED) & _is_rejected()
    ).select(*FILE_IDENTITY, "line_no", F.col("verdict").alias("reason"), "raw_text")


def to_feeds(validated_df: DataFrame) -> Feeds:
    """Convert accepted lines to the raw feed schemas, with unparsed dates and no load timestamps."""
    raw_dates_df = validated_df.withColumn("stat_date", F.col("date_text"))
    return Feeds(
        *(
            accepted_lines(raw_dates_df, file_format).withColumnsRenamed(
                FEED_TABLE_NAMES
            )
            for file_format in FILE_FORMATS
        )
    )


def summarize_file_statuses(validated_df: DataFrame) -> DataFrame:
    """Return each file's status and its line counts by verdict."""
    verdict = F.col("verdict")
    counts = validated_df.groupBy("file_id", "verdict").count()
    return counts.groupBy("file_id").agg(
        F.max(F.when(~verdict.isin(*LINE_STATUSES), verdict)).alias("status"),
        *(
            F.sum(F.when(verdict == status, F.col("count")).otherwise(0)).alias(
                f"{status}_lines"
            )
            for status in LINE_STATUSES
        ),
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with a hash to avoid shuffling content when comparing files."""
    return files.select(*FILE_IDENTITY, F.sha2("file_bytes", 256).alias("content_hash"))


def flag_duplicate_files(file_fingerprints: DataFrame) -> DataFrame:
    """Set ``repeat_of`` to the lowest matching file id for duplicates, and to null otherwise."""
    files = with_group_minimum(
        file_fingerprints, FILE_DEDUP_KEYS, "file_id", "first_id"
    )
    return files.select(
        "file_id", "feed", F.nullif("first_id", "file_id").alias("repeat_of")
    )


def _is_rejected() -> Column:
    return ~F.col("verdict").isin(ACCEPTED, FILE_STATUS_OK)
