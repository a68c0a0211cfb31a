"""End-to-end tests of the daily run (CSV in, CSV out), using hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from clickledger import FeedPaths, Settings, cli
from clickledger.plans import publishing
from clickledger.plans.deliveries import files_daily_refresh, files_to_facts
from clickledger.plans.refresh import daily_refresh
from clickledger.plans.reports import weekly_report
from clickledger.sources.folders import OutputFolder
from tests.faults import stopping_after

SETTINGS = Settings(as_of=date(2020, 4, 10))

# Synthetic feed files. Rows with the amount 777.00 must be excluded from every report.
DIRECT_FILE = """\
Date;CampaignName;Device;источник;поиск/сеть;продукт;Impressions;Clicks;Cost
2020-04-09;Ya_msk_credit_search_hot;DESKTOP;yandex;поиск;Кредит;600;30;60.00
2020-04-09;Ya_msk_credit_search_hot;DESKTOP;yandex;поиск;Кредит;400;20;40.00
2020-04-09;ya_msk_brand_search_main;MOBILE;yandex;поиск;Брендовые;100;10;25.50
2020-04-09;ya_misc;MOBILE;yandex;сеть;НД;50;0;5.00
2020-04-03;ya_spb_koronavirus_net_info;DESKTOP;yandex;сеть;Кредит;900;7;1250.75
2020-04-02;ya_spb_card_net_cold;DESKTOP;yandex;сеть;Карта;80;4;10.00
2020-03-31;ya_spb_card_net_cold;DESKTOP;yandex;сеть;Карта;60;3;8.00
2020-02-29;ya_spb_card_net_cold;DESKTOP;yandex;сеть;Карта;10;1;777.00
2020-04-10;ya_spb_card_net_cold;DESKTOP;yandex;сеть;Карта;10;1;777.00
2020-04-09;ya_msk_РКО_search_hot;DESKTOP;yandex;поиск;Кредит;10;1;777.00
2020-04-09;ya_msk_Stream_net_hot;DESKTOP;yandex;сеть;Кредит;10;1;777.00
2020-04-09;ya_spb_card_net_cold;;yandex;сеть;Карта;10;1;777.00
"""
GA_FILE = """\
Date;CampaignName;Device;источник;поиск/сеть;продукт;SourceMedium;gaimpressions;gaClicks;gaCost
2020-04-09 00:00:00;G_msk_card-Flayt;Mobile;google;поиск;Карта;google / cpc;300;12;100.19
2020-04-09 00:00:00;g_msk_card;mobile;google;поиск;Карта;google / organic;10;1;777.00
2020-04-09 00:00:00;g_msk_workout;mobile;google;поиск;Карта;google / cpc;10;1;777.00
"""
CRM_FILE = """\
Date;CampaignName;Device;источник;поиск/сеть;продукт;goal;transactions;transaction_revenue
2020-04-01;ya_msk_credit_search_hot;desktop;yandex;поиск;Кредит;7;7;777.00
2020-04-09;YA_msk_credit_search_hot;desktop;yandex;поиск;Кредит;3;1;1000.90
2020-04-09;g_msk_card;mobile;google;поиск;Карта;2;0;0
2020-04-09;offline;;;;;1;1;500.50
"""
FIGURES = "Clicks;Cost;goal;transactions;transaction_revenue;cpc;cr;cpo;cps;vps"


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("deliveries")
    for feed, text, encoding in (
        ("direct", DIRECT_FILE, "cp1251"),
        ("ga", GA_FILE, "utf-8-sig"),
        ("crm", CRM_FILE, "cp1251"),
    ):
        (input_dir / feed).mkdir()
        (input_dir / feed / "export.csv").write_text(text, encoding=encoding)
    return str(input_dir)


@pytest.fixture(scope="module")
def published(tmp_path_factory) -> OutputFolder:
    return OutputFolder(str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="module", autouse=True)
def summary(spark, deliveries, published) -> dict:
    return run_daily_job(spark, deliveries, published)


def run_daily_job(spark, input_dir, output):
    rows = files_daily_refresh(spark, input_dir, output.root, SETTINGS).collect()
    return {name: (count, cost) for name, count, cost in rows}


def read_export_lines(output, name):
    (file,) = Path(output.csv(name)).glob("*.csv")
    return file.read_text(encoding="cp1251").splitlines()


def test_daily_report(published):
    assert read_export_lines(published, "daily_report") == [
        f"Date;dayweek;{FIGURES}",
        "2020-04-09;3;72;262.75;6;2;1,500;3.64;8.33;43;131;175",
        "2020-04-03;4;7;1,250.75;0;0;0;178.67;0.00;1,250;12;0",
        "2020-04-02;3;4;10.00;0;0;0;2.49;0.00;10;0;0",
        "2020-03-31;1;3;8.00;0;0;0;2.66;0.00;8;0;0",
    ]


def test_source_month_to_date_report(published):
    assert read_export_lines(published, "source_mtd_report") == [
        f"источник;{FIGURES}",
        "yandex;71;1,391.25;3;1;1,000;19.59;4.22;463;1,391;1,391",
        "google;12;132.25;2;0;0;11.02;16.66;66;1;0",
        "0;0;0.00;1;1;500;0.00;0.00;0;0;0",
    ]


def test_unclassified_campaigns(published):
    assert read_export_lines(published, "unclassified_yesterday") == [
        f"источник;CampaignName;{FIGURES}",
        "yandex;ya_misc;0;5.00;0;0;0;500000000.00;0.00;5;0;0",
    ]


def test_campaign_comparison_leaves_missing_day_metrics_empty(published):
    header, *records = read_export_lines(published, "campaign_day_vs_7d")
    period_header = ";".join(f"{name}_y" for name in FIGURES.split(";"))
    assert (
        header
        == f"источник;CampaignName;Clicks_x;Cost_x;goal_x;cpc_x;cr_x;cpo_x;cps_x;{period_header}"
    )
    assert [record.split(";")[1] for record in records[:3]] == [
        "offline",
        "g_msk_card",
        "ya_msk_credit_search_hot",
    ]
    assert records[3:] == [
        "yandex;ya_spb_koronavirus_net_info;;;;;;;;7;1,250.75;0;0;0;178.67;0.00;1,250;12;0"
    ]


def test_detail_report_combines_spend_and_outcomes(published):
    header, latest_record, *_ = read_export_lines(published, "detail_report")
    key_header = (
        "Date;year;month;week;day;dayweek;CampaignName;Device;источник;пс;продукт"
    )
    assert header == f"{key_header};{FIGURES}"
    assert latest_record.startswith(
        "2020-04-09;2020;4;15;15;3;g_msk_card;mobile;google;поиск;Карта;"
    )
    assert latest_record.endswith(";12;132.25;2;0;0;11.02;16.66;66;1;0")


def test_fact_export_preserves_old_dates_and_original_products(published):
    contents = [
        file.read_text("cp1251")
        for file in Path(published.csv("fact_export")).glob("*.csv")
    ]
    assert all(
        text.startswith("Date;CampaignName;Device;источник;поиск/сеть;")
        for text in contents
    )
    assert "2020-02-29;ya_spb_card_net_cold;" in "".join(contents)
    assert "koronavirus_net_info;desktop;yandex;сеть;Кредит;900;7;1250.75;" in "".join(
        contents
    )


def test_digest_has_nine_sections_of_formatted_text(spark, published):
    rows = spark.read.parquet(published.table("digest_table")).collect()
    cells = {(row.section_no, row.row_no): row.cells for row in rows}
    assert {section_no for section_no, _ in cells} == set(range(1, 10))
    assert (
        ";".join(cells[8, 1]) == "yandex;ya_misc;0;5.00;0;0;0;500,000,000.00;0.00;5;0;0"
    )
    assert cells[7, 6][:3] == [None, "коронавирус", None]


def test_summary_totals_reconcile(summary):
    full_history_reports = (
        "daily_report",
        "weekly_report",
        "monthly_report",
        "detail_report",
    )
    assert len(summary) == 12
    assert {summary[name][1] for name in full_history_reports} == {Decimal("1531.50")}
    assert summary["source_mtd_report"] == (3, Decimal("1523.50"))
    assert summary["product_day_vs_mtd"] == (6, Decimal("1523.50"))
    assert summary["fact_export"] == (11, Decimal("2308.50"))
    assert summary["digest_table"][1] is None


def test_single_report_runs_from_feed_files_or_stored_facts(
    spark, deliveries, published, tmp_path, output, monkeypatch
):
    paths = FeedPaths(*(str(tmp_path / f"{feed}.csv") for feed in FeedPaths._fields))
    options = ["--output", output.root, "--as-of", str(SETTINGS.as_of)]
    for feed, path in paths._asdict().items():
        Path(path).write_bytes(Path(deliveries, feed, "export.csv").read_bytes())
        options += [f"--{feed}", path]
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    cli.main(["weekly_report", *options])
    assert read_export_lines(output, "weekly_report") == read_export_lines(
        published, "weekly_report"
    )

    facts_output = OutputFolder(str(tmp_path / "stored"))
    files_to_facts(spark, paths, facts_output.root, Settings(as_of=date(2020, 4, 11)))
    files_to_facts(spark, paths, facts_output.root, SETTINGS)
    weekly_report(spark, facts_output.root, facts_output.root, SETTINGS)
    assert read_export_lines(facts_output, "weekly_report") == read_export_lines(
        published, "weekly_report"
    )


def test_run_is_not_marked_complete_when_quarantine_fails(spark, small_tables, output):
    with stopping_after(publishing, "quarantine_feed_rows"):
        daily_refresh(spark, small_tables, output.root)
    assert spark.read.parquet(output.table("run_summary")).isEmpty()


def test_summary_row_counts_match_exported_files(published, summary):
    for name in summary.keys() - {"digest_table"}:
        contents = [
            file.read_text("cp1251") for file in Path(published.csv(name)).glob("*.csv")
        ]
        assert sum(len(text.splitlines()) - 1 for text in contents) == summary[name][0]


def test_rerun_overwrites_partial_outputs(spark, deliveries, published, summary):
    original_lines = read_export_lines(published, "daily_report")
    with stopping_after(publishing, "store_fact_export"):
        run_daily_job(spark, deliveries, published)
    assert spark.read.parquet(published.table("run_summary")).isEmpty()
    # Simulate a truncated part file left by an interrupted write.
    Path(published.csv("daily_report"), "part-99999.csv").write_text(
        "Date;dayweek\n2019-01-0"
    )
    assert run_daily_job(spark, deliveries, published) == summary
    assert read_export_lines(published, "daily_report") == original_lines
