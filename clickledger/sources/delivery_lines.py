"""Split delivered CSV files into numbered lines annotated with their file's header metadata.

Files are read either from table rows or from a directory. Both readers return one row per
non-empty line, with these columns:

- ``file_id``, ``feed``, ``file_name``: the source file;
- ``line_no``, ``line``: the 1-based line number and the line's text;
- ``file_status``: the file's validation status, set on the header row only. An invalid file
  produces only this row;
- ``width``, ``positions``: the header's field count, and the 1-based position of each of
  ``LINE_COLUMNS`` in the header, or 0 if it is absent.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.csv_fields import split_fields
from clickledger.functions.encodings import UTF_8, allow_windows_1251, decode
from clickledger.functions.evaluation import evaluate_once
from clickledger.sources.file_formats import LINE_COLUMNS, FileFormat, by_format
from clickledger.sources.folders import copy_file, list_files, new_scratch_folder
from clickledger.sources.tables import materialize

FILE_STATUS_OK = "ok"
FILE_IDENTITY = ("file_id", "feed", "file_name")

# Lines are repartitioned in chunks of this size, so one huge file cannot cause a straggler task.
LINES_PER_CHUNK = 1_000

# File names that Spark treats as Parquet summary files: they are listed but not read.
_SUMMARY_FILE = re.compile(r"/_[^/=]*$")


def extract_table_lines(files_df: DataFrame) -> DataFrame:
    """Extract lines from the raw file contents in the binary ``file_bytes`` column."""
    allow_windows_1251(files_df.sparkSession)
    # Splitting on a single character is about twice as fast as splitting on a regex.
    lines = F.split(
        F.replace(by_format(_decode_file_content), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    with_headers_df = _parse_headers(
        evaluate_once(files_df, {"lines": lines})
        .withColumn("header", F.get(F.array_remove("lines", ""), 0))
        .withColumn("header_no", F.array_position("lines", F.col("header")))
    )
    last_index = F.when(F.col("status") == FILE_STATUS_OK, F.array_size("lines") - 1)
    chunk_offsets = F.sequence(F.lit(0), last_index, F.lit(LINES_PER_CHUNK))
    numbered_df = (
        with_headers_df.withColumn("run_start", F.explode_outer(chunk_offsets))
        .withColumn("run", F.slice("lines", F.col("run_start") + 1, LINES_PER_CHUNK))
        .repartition("file_id", "run_start")
        .select("*", F.posexplode_outer("run").alias("index", "line"))
        .withColumn(
            "line_no", F.coalesce(F.col("run_start") + F.col("index") + 1, "header_no")
        )
        .withColumn("line", F.coalesce("line", "header"))
    )
    return _filter_relevant_lines(numbered_df)


def read_folder_lines(
    spark: SparkSession, path: str, file_format: FileFormat
) -> DataFrame:
    """Read lines from a file or directory, in parallel blocks to support files of any size.

    All files are included, even hidden or empty ones. ``file_name`` is the file's URI and
    ``file_id`` is the hash of that URI.
    """
    allow_windows_1251(spark)
    decoded_line = decode(F.col("value").cast("binary"), file_format.encoding)
    # Row ids are consecutive within a block, but are stable only once materialized.
    lines_df = materialize(
        _read_raw_lines(spark, path).select(
            "file_name",
            "block",
            F.monotonically_increasing_id().alias("row_id"),
            F.regexp_replace(decoded_line, r"\r\z", "").alias("line"),
        )
    )
    blocks_df = _describe_blocks(lines_df).withColumns(
        {"file_id": F.xxhash64("file_name"), "feed": F.lit(file_format.feed.name)}
    )
    # Materialize so Spark knows the size and, if small, broadcasts it instead of shuffling lines.
    block_metadata_df = materialize(_parse_headers(blocks_df))
    numbered_df = lines_df.join(block_metadata_df, ["file_name", "block"]).withColumn(
        "line_no", F.col("row_id") + F.col("id_to_line_no")
    )
    return _filter_relevant_lines(numbered_df)


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``block`` and the undecoded ``value`` for each line of every file.

    Spark's readers skip names starting with "_" or ".", so those files are read from copies in the
    shared directory. Files that may yield no rows (empty or BOM-only) get an empty line appended.
    """

    def read_text(source_path: str, file_name_col: str) -> DataFrame:
        return spark.read.text(
            source_path, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col(file_name_col).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            "value",
        )

    lines_df, files = read_text(path, "_metadata.file_path"), list(
        list_files(spark, path)
    )
    visible_paths = {
        _uri_to_path(uri)
        for uri in lines_df.inputFiles()
        if not _SUMMARY_FILE.search(uri)
    }
    if hidden_files := [
        file
        for file in files
        if file.size and _uri_to_path(file.uri) not in visible_paths
    ]:
        staging_dir = new_scratch_folder(spark)
        for index, file in enumerate(hidden_files):
            copy_file(spark, file.location, f"{staging_dir}/{index}")
        staged_df = read_text(staging_dir, "_metadata.file_name")
        original_uri = F.get(
            F.lit([file.uri for file in hidden_files]), F.col("file_name").cast("int")
        )
        lines_df = lines_df.union(staged_df.withColumn("file_name", original_uri))
    if possibly_empty_uris := [
        file.uri for file in files if file.size <= len(BOM_UTF8)
    ]:
        placeholder_df = spark.createDataFrame(
            pa.table({"file_name": possibly_empty_uris})
        )
        lines_df = lines_df.union(
            placeholder_df.select("file_name", F.lit(len(BOM_UTF8)), F.lit(""))
        )
    return lines_df


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _decode_file_content(file_format: FileFormat) -> Column:
    content = F.col("file_bytes")
    if file_format.encoding == UTF_8:
        without_bom = F.substr(content, F.lit(len(BOM_UTF8) + 1))
        content = F.when(F.startswith(content, F.lit(BOM_UTF8)), without_bom).otherwise(
            content
        )
    return decode(content, file_format.encoding)


def _describe_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute each block's offset from row id to line number, and attach its file's header."""
    non_empty_row_id = F.when(F.col("line") != "", F.col("row_id"))
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("line_count"),
        F.min("row_id").alias("first_id"),
        F.min(non_empty_row_id).alias("first_filled_id"),
        F.min_by("line", non_empty_row_id).alias("first_filled_line"),
    )
    file_window = Window.partitionBy("file_name")
    preceding_line_count = F.sum("line_count").over(
        file_window.orderBy("block")
    ) - F.col("line_count")
    first_non_empty_line_no = F.col("first_filled_id") + F.col("id_to_line_no")
    return blocks_df.withColumn(
        "id_to_line_no", preceding_line_count + 1 - F.col("first_id")
    ).select(
        "file_name",
        "block",
        "id_to_line_no",
        F.min_by("first_filled_line", first_non_empty_line_no)
        .over(file_window)
        .alias("header"),
        F.min(first_non_empty_line_no).over(file_window).alias("header_no"),
    )


def _parse_headers(df: DataFrame) -> DataFrame:
    """Add ``status``, ``width`` and ``positions`` to rows that have a ``feed`` and a ``header``."""
    header_fields = F.col("titles")
    expected_headers = by_format(
        lambda fmt: F.lit([fmt.headers.get(fmt.columns.get(c)) for c in LINE_COLUMNS])
    )
    required_headers = by_format(lambda fmt: F.lit(fmt.required_headers))
    status = (
        F.when(required_headers.isNull(), "unknown_feed")
        .when(F.col("header").isNull(), "empty")
        .when(
            header_fields.isNull()
            | (F.size(F.array_except(required_headers, header_fields)) > 0),
            "bad_header",
        )
        .otherwise(FILE_STATUS_OK)
    )
    positions = F.transform(
        expected_headers,
        lambda header: F.coalesce(
            F.array_position(header_fields, header), F.lit(0)
        ).cast("int"),
    )
    parsed_df = evaluate_once(df, {"titles": split_fields(F.col("header"))})
    return evaluate_once(
        parsed_df,
        {
            "status": status,
            "width": F.array_size(header_fields),
            "positions": positions,
        },
    )


def _filter_relevant_lines(numbered_df: DataFrame) -> DataFrame:
    """Keep one status row per file, plus the non-empty lines of valid files."""
    first_line_no = F.lit(1)
    is_header = F.coalesce("line_no", first_line_no) == F.coalesce(
        "header_no", first_line_no
    )
    has_header = F.col("header").isNotNull()
    has_data = (F.col("status") == FILE_STATUS_OK) & (F.col("line") != "")
    return numbered_df.where(is_header | has_data).select(
        *FILE_IDENTITY,
        *(F.when(has_header, F.col(name)).alias(name) for name in ("line_no", "line")),
        F.when(is_header, F.col("status")).alias("file_status"),
        "width",
        "positions",
    )
