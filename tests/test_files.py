"""Tests for feed file ingestion and report exports. All malformed files are synthetic."""

from __future__ import annotations

import csv
from datetime import date, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from clickledger import Settings
from clickledger.operators import reports
from clickledger.operators.deliveries import validate_lines
from clickledger.operators.digest import SECTIONS
from clickledger.plans import deliveries
from clickledger.plans.digest import digest_html
from clickledger.plans.publishing import publish_report
from clickledger.sources.csv_export import read_csv, write_csv
from clickledger.sources.delivery_lines import read_folder_lines, extract_table_lines
from clickledger.sources.feeds import DELIVERIES
from clickledger.sources.file_formats import FILE_FORMATS
from tests.comparison import assert_same_frames
from tests.inputs import (
    direct_row,
    fact_row,
    make_facts_df,
    file_row,
    make_input_df,
    make_df,
    write_inputs,
)
from tests.odd_inputs import generate_edge_case_tables

CRM_HEADER = "goal;Note;CampaignName;transaction_revenue;Date;transactions"
CRM_LINES = {
    '3.0;x;"Весна; ""1""";NA;2021-3-5;0': "accepted",
    "1;x;short": "bad_shape",
    '1;x;"open;1;2021-03-05;0': "bad_shape",
    CRM_HEADER: "bad_date",
    "1;x;a;1;2021-03-05 00:00:00;0": "bad_date",
    "2.5;x;a;1;2021-03-05;0": "bad_number",
    "1;x;a;1;2021-03-05;": "bad_number",
}
CRM_FILE = "\r\n".join(["", CRM_HEADER, *CRM_LINES, ""]).encode("cp1251")


def test_maps_columns_by_name_and_quarantines_invalid_lines(spark, tmp_path, output):
    files = [
        file_row(1, "crm", CRM_FILE),
        file_row(2, "crm", b"Date;goal\n2021-03-05;1"),
    ]
    valid_df = deliveries.read_crm_files(
        spark, write_inputs(tmp_path, files=files), output.root
    )
    assert valid_df.collect() == [
        (1, date(2021, 3, 5), 'Весна; "1"', *[None] * 4, 3, 0, None)
    ]

    quarantined_df = spark.read.parquet(output.quarantine("crm_lines"))
    invalid_lines = [
        (1, line_no, *line) for line_no, line in enumerate(CRM_LINES.items(), start=3)
    ][1:]
    assert sorted(
        quarantined_df.select("file_id", "line_no", "raw_text", "reason").collect()
    ) == [
        *invalid_lines,
        (2, 1, "Date;goal", "bad_header"),
    ]


def test_reports_validation_status_for_every_file(spark, tmp_path):
    files = [
        file_row(5, "crm", CRM_FILE, file_name="same.csv"),
        file_row(3, "crm", CRM_FILE, file_name="same.csv"),
        file_row(6, "crm", CRM_HEADER.encode(), file_name="same.csv"),
        file_row(7, "CRM", CRM_FILE, file_name="same.csv"),
        file_row(8, "ga", b"\xef\xbb\xbf\n\r\n"),
        file_row(9, "direct", CRM_FILE),
    ]
    validation_df = deliveries.feed_file_validation(
        spark, write_inputs(tmp_path, files=files)
    )
    assert sorted(validation_df.collect()) == [
        (3, "crm", "ok", 1, 2, 2, 2, None),
        (5, "crm", "ok", 1, 2, 2, 2, 3),
        (6, "crm", "ok", 0, 0, 0, 0, None),
        (7, "CRM", "unknown_feed", 0, 0, 0, 0, None),
        (8, "ga", "empty", 0, 0, 0, 0, None),
        (9, "direct", "bad_header", 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("file_format", FILE_FORMATS, ids=lambda fmt: fmt.feed.name)
def test_folder_read_with_small_splits_matches_table_read(
    spark, configure, tmp_path, file_format
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = [
        file | {"file_name": f"{prefix}{file['file_id']}.csv"}
        for file, prefix in zip(
            generate_edge_case_tables()["files"], cycle(["", "_", "", ".", "_metadata"])
        )
        if file["feed"] == file_format.feed.name
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["file_bytes"])

    def validate_and_normalize(lines_df):
        validated_df = validate_lines(lines_df).drop("file_id")
        return validated_df.withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )

    assert_same_frames(
        validate_and_normalize(read_folder_lines(spark, str(tmp_path), file_format)),
        validate_and_normalize(
            extract_table_lines(make_input_df(spark, DELIVERIES, files))
        ),
    )


def test_every_file_in_folder_is_read_or_quarantined(spark, tmp_path, output):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_old/d.csv",
        "_x=1.csv",
        "_март [1].csv",
        "e f%20.csv",
    ]
    for name, content in (dict.fromkeys(names, CRM_FILE) | {"empty.csv": b""}).items():
        file = tmp_path / "input" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    rows = deliveries.read_crm_files(
        spark, str(tmp_path / "input"), output.root
    ).collect()
    assert len({row.file_id for row in rows}) == len(rows) == len(names)
    quarantined_df = spark.read.parquet(output.quarantine("crm_lines"))
    (empty_file_row,) = quarantined_df.where("reason = 'empty'").collect()
    assert empty_file_row.file_name.endswith("/input/empty.csv")


@pytest.mark.parametrize("name", ["outcomes.csv", "_outcomes.csv"])
def test_reader_accepts_single_file_path(spark, tmp_path, name):
    file = tmp_path / name
    file.write_bytes(CRM_FILE)
    assert [
        row.goals for row in deliveries.read_crm_files(spark, str(file)).collect()
    ] == [3]


def test_large_file_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = "\n".join([CRM_HEADER, *["1;x;a;1;2021-03-05;0"] * 40_000]).encode()
    lines_df = extract_table_lines(
        make_input_df(spark, DELIVERIES, [file_row(1, "crm", content)])
    )
    partition_sizes = [
        row["count"]
        for row in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_001
    assert max(partition_sizes) < 40_000 / 3


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = ["", None, " ", " a ", "a;b", '"', '""', 'a"b', "\\", '\\"', "#"]
    texts += ["a\nb", "a\r\nb", "\r"]
    texts += ["\t", "\0", "a\0", "null", "ЁёЯ№«»", "first", "x" * 100_000]
    df = make_df(
        spark, "first string, last string", [(a, b) for a in texts for b in texts]
    )
    write_csv(df, str(tmp_path / "export"), {})
    assert_same_frames(read_csv(spark, str(tmp_path / "export"), df.schema, {}), df)


def test_export_replaces_unencodable_characters_and_records_affected_rows(
    spark, output
):
    facts_df = make_facts_df(
        spark, [fact_row(1, campaign="5₽🌱é"), fact_row(2, campaign="ёлка")]
    )
    publish_report(reports.DETAIL, facts_df, output, Settings())
    (file,) = Path(output.csv("detail_report")).glob("*.csv")
    assert ";5???;" in file.read_text("cp1251")
    unencodable_df = spark.read.parquet(output.unencodable("detail_report"))
    assert unencodable_df.select("campaign", "cost").collect() == [
        ("5₽🌱é", Decimal(1))
    ]


def test_html_digest_matches_digest_table(spark, odd_input, output):
    digest_html(spark, odd_input, output.root)
    files = sorted(Path(output.html("digest_table")).glob("*.txt"))
    page = b"".join(file.read_bytes() for file in files).decode().replace("\r", "&#13;")
    assert "&lt;b&gt;&amp;" in page

    parsed_rows = []
    for table in ElementTree.fromstring(f"<body>{page}</body>"):
        caption, header, *rows = table
        assert all(len(row) == len(header) for row in rows)
        parsed_rows += [
            (caption.text, [cell.text or "" for cell in row]) for row in rows
        ]
    stored_rows = sorted(spark.read.parquet(output.table("digest_table")).collect())
    assert parsed_rows == [
        (row.title, [cell or "" for cell in row.cells]) for row in stored_rows
    ]


def test_html_digest_includes_empty_sections(spark, tmp_path):
    lines = sorted(
        digest_html(spark, write_inputs(tmp_path, direct=[direct_row()])).collect()
    )
    page = ElementTree.fromstring(
        f"<body>{''.join(line.html for line in lines)}</body>"
    )
    assert [table[0].text for table in page] == [section.title for section in SECTIONS]
    assert [len(table.findall("tr")) for table in page] == [2, 2, 1, 2, 2, 2, 2, 1, 2]


def test_export_is_globally_sorted_across_part_files(spark, configure, output):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [date(2021, 1, 1) + timedelta(days=n) for n in range(60)]
    facts_df = make_facts_df(spark, [fact_row(stat_date=day) for day in days])
    publish_report(reports.DETAIL, facts_df, output, Settings())
    files = sorted(Path(output.csv("detail_report")).glob("*.csv"))
    exported_dates = [
        record["Date"]
        for file in files
        for record in csv.DictReader(
            file.read_text("cp1251").splitlines(), delimiter=";"
        )
    ]
    assert len(files) > 1
    assert exported_dates == [str(day) for day in reversed(days)]
