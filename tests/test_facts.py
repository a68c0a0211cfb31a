"""Unit tests for the rules that transform raw feed rows into facts."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from clickledger import Settings
from clickledger.operators import reports
from clickledger.operators.facts import facts_from_feeds
from clickledger.plans.facts import build_facts
from clickledger.plans.refresh import daily_refresh
from clickledger.sources.feeds import GA, MissingColumnsError
from tests.inputs import (
    crm_row,
    direct_row,
    fact_row,
    make_facts_df,
    make_feeds,
    make_input_df,
    ga_row,
    write_inputs,
)

STANDARD = Settings()
CORRECTED = Settings(corrected=True)
FIRST_CRM_DAY = crm_row(stat_date="2020-03-04")


def values(spark, column, settings=STANDARD, **rows):
    facts_df = facts_from_feeds(make_feeds(spark, **rows), settings)
    return sorted(row[0] for row in facts_df.select(column).collect())


def test_ga_markup_is_applied_after_aggregation(spark):
    assert values(spark, "cost", ga=[ga_row("0.02"), ga_row("0.02")]) == [
        Decimal("0.05")
    ]


def test_keys_are_normalized_after_aggregation_unless_corrected(spark):
    ga = [ga_row("0.02", campaign="Card-Flayt"), ga_row("0.02", campaign="card")]
    assert values(spark, "cost", ga=ga) == [Decimal("0.02"), Decimal("0.02")]
    assert values(spark, "cost", CORRECTED, ga=ga) == [Decimal("0.05")]


def test_paid_medium_filter_is_case_sensitive_and_allows_suffixes(spark):
    mediums = [
        "google / cpc",
        "google / cpc_video",
        "Google / CPC",
        "google / organic",
        None,
    ]
    ga = [ga_row(source_medium=medium, campaign=str(medium)) for medium in mediums]
    assert values(spark, "campaign", ga=ga) == ["google / cpc", "google / cpc_video"]


def test_null_dimension_drops_spend_but_not_outcomes_unless_corrected(spark):
    rows = {
        "direct": [direct_row(device=None)],
        "crm": [FIRST_CRM_DAY, crm_row(device=None)],
    }
    assert values(spark, "feed", **rows) == ["crm"]
    assert values(spark, "device", CORRECTED, **rows) == ["0", "0"]


def test_earliest_crm_date_is_minimum_parsed_date_across_all_rows(spark):
    crm = [
        crm_row(stat_date="2020-9-30", goal_count=None, campaign=None),
        crm_row(stat_date="2020-10-01"),
        crm_row(stat_date="2019-02-30"),
    ]
    assert values(spark, "stat_date", crm=crm) == [date(2020, 10, 1)]
    assert values(spark, "stat_date", crm=crm[1:]) == []


def test_revenue_is_truncated_to_whole_units_per_row_unless_corrected(spark):
    crm = [FIRST_CRM_DAY, crm_row("-10.909"), crm_row("0.99"), crm_row(None)]
    assert values(spark, "revenue", crm=crm) == [-10, 0, 0]
    assert values(spark, "revenue", CORRECTED, crm=crm) == [
        Decimal("-10.90"),
        0,
        Decimal("0.99"),
    ]


def test_rows_after_as_of_date_are_retained_unless_corrected(spark):
    days = ["2020-02-29", "2020-3-1", "2021-03-18", "2021-03-19"]
    direct = [direct_row(stat_date=day) for day in days]
    assert values(spark, "stat_date", direct=direct) == [
        date(2020, 3, 1),
        date(2021, 3, 19),
    ]
    assert values(spark, "stat_date", CORRECTED, direct=direct) == [date(2020, 3, 1)]


def test_markups_blocked_terms_and_product_overrides_are_configurable(spark):
    settings = Settings(
        markups=(Decimal("1.5"),),
        blocked_terms=("LOAN",),
        product_overrides=(("gold", "Премиум"), ("card", "Карты")),
    )
    ga = [ga_row(campaign=name) for name in ("rko_card", "gold_card", "big_loan")]
    assert values(spark, "product", settings, ga=ga) == ["Карты", "Премиум"]
    assert values(spark, "cost", settings, ga=ga) == [15, 15]


@pytest.mark.parametrize(
    "wrong",
    [
        {"trailing_days": 0},
        {"report_hour": 24},
        {"blocked_terms": ("",)},
        {"blocked_terms": "rko"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_month_to_date_covers_previous_month_on_first_of_month():
    settings = Settings(as_of=date(2021, 2, 1))
    assert settings.month_start == date(2021, 1, 1)
    assert settings.months_back(2) == date(2020, 11, 1)


def test_weekly_report_groups_by_calendar_year_unless_corrected(spark):
    days = [date(2024, 1, 1), date(2024, 12, 30)]
    facts_df = make_facts_df(spark, [fact_row(1, stat_date=day) for day in days])
    assert [row[:2] for row in reports.weekly(facts_df, STANDARD).collect()] == [
        (2024, 1)
    ]
    assert {row[:2] for row in reports.weekly(facts_df, CORRECTED).collect()} == {
        (2024, 1),
        (2025, 1),
    }


def test_detail_day_column_holds_week_number_unless_corrected(spark):
    facts_df = make_facts_df(spark, [fact_row(stat_date=date(2021, 3, 17))])
    assert reports.detail(facts_df, STANDARD).first().day == 11
    assert reports.detail(facts_df, CORRECTED).first().day == 17


def test_invalid_rows_are_quarantined_with_raw_row_and_reason(spark, tmp_path, output):
    input_dir = write_inputs(
        tmp_path / "input",
        direct=[direct_row(), direct_row("7.5", stat_date="2021-03-17 00:00:00")],
        ga=[ga_row(stat_date="2021-03-17 00:00:00"), ga_row(stat_date=None)],
        crm=[FIRST_CRM_DAY, crm_row(transaction_count=None)],
    )
    assert build_facts(spark, input_dir, output.root).count() == 2
    quarantined_df = spark.read.parquet(output.quarantine("feed_rows"))
    rejected_by_feed = {row.feed: row for row in quarantined_df.collect()}
    reasons = {feed: row.reason for feed, row in rejected_by_feed.items()}
    assert reasons == {"direct": "bad_date", "ga": "null_date", "crm": "null_count"}
    assert json.loads(rejected_by_feed["direct"].raw_row)["cost_amount"] == 7.5


def test_missing_column_fails_run_before_writing_output(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path / "input")
    missing_column_df = make_input_df(spark, GA, [ga_row()]).drop("net_cost")
    missing_column_df.write.mode("overwrite").parquet(GA.path(input_dir))
    with pytest.raises(
        MissingColumnsError, match="ga_spend lacks the columns: net_cost"
    ):
        daily_refresh(spark, input_dir, output.root)
    assert not Path(output.root).exists()
