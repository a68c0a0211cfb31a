"""Tests for the command-line interface."""

from __future__ import annotations

import re
from datetime import date

import pytest

from clickledger import cli
from clickledger.jobs import JOBS
from tests.inputs import direct_row, ga_row, write_inputs


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_that_writes_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_report", "--input", "somewhere"])
    assert "--output" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options", [[], ["--direct", "a"], ["--input", "a", "--crm", "b"]]
)
def test_report_requires_either_input_dir_or_all_feed_paths(capsys, options):
    with pytest.raises(SystemExit):
        cli.main(["kpi_cube", *options])
    assert "either --input" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("text", "options", "expected"),
    [
        ("as_of = 2020-05-01", ["--as-of", "2020-06-01"], date(2020, 6, 1)),
        ("as_of = 2020-05-01", [], date(2020, 5, 1)),
        ("", [], None),
    ],
)
def test_as_of_precedence_is_cli_then_settings_file_then_today(
    tmp_path, text, options, expected
):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(text)
    argv = [
        "kpi_cube",
        "--input",
        "somewhere",
        "--settings",
        str(settings_file),
        *options,
    ]
    settings = cli._get_job_options(cli.build_parser().parse_args(argv))["settings"]
    assert settings.as_of == (expected or date.today())


def test_options_are_passed_to_job(spark, tmp_path, output, capsys, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    days = ["2022-05-30", "2022-05-31", "2022-06-01", "2022-06-02"]
    input_dir = write_inputs(
        tmp_path / "input", direct=[direct_row(stat_date=day) for day in days]
    )
    save_path = str(tmp_path / "saved")
    settings_args = [
        "--as-of",
        "2022-06-01",
        "--history-start",
        "2022-05-31",
        "--corrected",
    ]

    path_args = ["--input", input_dir, "--output", output.root, "--save", save_path]
    cli.main(["daily_report", *path_args, *settings_args])

    assert "2022-05-31" in capsys.readouterr().out
    for path in (save_path, output.table("daily_report")):
        (row,) = spark.read.parquet(path).collect()
        assert (row.stat_date, row.cpc) == (date(2022, 5, 31), 2)


def test_settings_file_configures_job(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    input_dir = write_inputs(tmp_path / "input", ga=[ga_row("100")])
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(
        'markups = [1.15]\nproduct_overrides = [["card", "Пластик"]]', "utf-8"
    )

    settings_args = ["--as-of", "2021-03-18", "--settings", str(settings_file)]
    cli.main(["top_campaigns_per_product", "--input", input_dir, *settings_args])

    assert re.search(r"Пластик.*115\.00", capsys.readouterr().out)
