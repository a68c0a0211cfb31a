"""Boundary-case tests for the audits, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from clickledger import Settings
from clickledger.audits import campaigns, corrections, feeds
from clickledger.operators.facts import facts_from_feeds
from clickledger.sources.feeds import DIRECT
from tests.inputs import crm_row, direct_row, make_feeds, make_input_df, ga_row

SETTINGS = Settings()
YESTERDAY = date(2021, 3, 17)
JUST_IN_TIME = datetime(2021, 3, 18, 8, 59, 59, 999_999)
JUST_LATE = datetime(2021, 3, 18, 9)
CRM_FIRST_DAY = crm_row(stat_date="2020-01-01")


def test_row_is_assigned_first_matching_drop_reason(spark):
    direct = [
        direct_row("1"),
        direct_row("2", device=None, stat_date="junk"),
        direct_row("3", stat_date="2021-02-30", campaign="rko"),
        direct_row("4", campaign="WoRKOut", stat_date="2021-03-18"),
        direct_row("5", stat_date="2021-3-18"),
        direct_row("6", stat_date="2020-02-29"),
        direct_row(None, stat_date="2020-03-01"),
    ]
    ga = [ga_row("7", source_medium=None, campaign=None)]
    crm = [
        crm_row("8", stat_date="2020-01-01", goal_count=None),
        CRM_FIRST_DAY,
        crm_row("9", device=None),
    ]
    assert sorted(
        feeds.summarize_drop_reasons(
            make_feeds(spark, direct, ga, crm), SETTINGS
        ).collect()
    ) == [
        ("crm", "earliest_date", 1, 0),
        ("crm", "kept", 1, 9),
        ("crm", "null_count", 1, 8),
        ("direct", "bad_date", 1, 3),
        ("direct", "before_history", 1, 6),
        ("direct", "blocked", 1, 4),
        ("direct", "kept", 2, 1),
        ("direct", "null_key", 1, 2),
        ("direct", "today", 1, 5),
        ("ga", "unpaid", 1, 7),
    ]


def test_all_copies_except_one_from_earliest_load_count_as_duplicates(spark):
    row = direct_row("2", device=None)
    next_day = {"loaded_at": datetime(2021, 3, 19)}
    rows = [row, row, row | next_day, row | next_day | {"campaign": "other"}]
    assert sorted(
        feeds.count_duplicate_rows(make_input_df(spark, DIRECT, rows), DIRECT).collect()
    ) == [
        ("direct", date(2021, 3, 18), 2, 1, 5, 2),
        ("direct", date(2021, 3, 19), 2, 1, 5, 2),
    ]


def test_row_loaded_exactly_at_report_hour_is_late(spark):
    direct = [direct_row(loaded_at=JUST_IN_TIME), direct_row(loaded_at=JUST_LATE)]
    early_ga = [ga_row(stat_date="2021-3-17 00:00:00", loaded_at=datetime(2021, 3, 16))]
    coverage_df = feeds.compute_daily_coverage(
        make_feeds(spark, direct, early_ga), SETTINGS.starting(YESTERDAY)
    )
    assert sorted(coverage_df.collect()) == [
        ("crm", YESTERDAY, 0, 0, None),
        ("direct", YESTERDAY, 2, 1, 1),
        ("ga", YESTERDAY, 1, 0, -1),
    ]


def test_revisions_truncate_on_time_and_overall_totals_separately(spark):
    ga = [ga_row("0.02", loaded_at=JUST_IN_TIME), ga_row("0.02", loaded_at=JUST_LATE)]
    direct = [direct_row(stat_date="2021-03-15", loaded_at=datetime(2021, 3, 16))]
    crm = [CRM_FIRST_DAY, crm_row("7.9"), crm_row("1", stat_date="2021-03-16")]
    assert sorted(
        feeds.compute_revisions(make_feeds(spark, direct, ga, crm), SETTINGS).collect()
    ) == [
        (date(2021, 3, 15), 5, 10, 0, 0, 5, 10, 0, 0, False),
        (date(2021, 3, 16), 0, 0, 0, 0, 0, 0, 1, 1, True),
        (YESTERDAY, 5, Decimal("0.02"), 1, 7, 10, Decimal("0.05"), 1, 7, True),
    ]


def test_right_censored_day_is_counted_without_biasing_arrival_curve(spark):
    older_rows = [
        direct_row(cost, stat_date="2021-03-01", loaded_at=datetime(2021, 3, day))
        for cost, day in (("1", 2), ("1", 2), ("2", 3), ("4", 6))
    ]
    curve_df = feeds.compute_arrival_curve(
        make_feeds(spark, older_rows + [direct_row("1")] * 96), SETTINGS
    )
    assert sorted(curve_df.drop("feed").collect()) == [
        (0, 98, 98, pytest.approx(0.5), pytest.approx(0.25)),
        (1, 1, 2, pytest.approx(0.75), pytest.approx(0.5)),
        (4, 1, 4, 1, 1),
    ]


def test_arrival_curve_row_counts_match_coverage_calendar(spark, small_tables):
    curve_counts, calendar_counts = (
        dict(job(spark, small_tables).groupBy("feed").sum("row_count").collect())
        for job in (feeds.late_arrival_curve, feeds.feed_coverage_calendar)
    )
    assert curve_counts == calendar_counts


def test_blocked_campaigns_are_listed_once_per_term(spark):
    direct = [
        direct_row("1.009", campaign="WORKOUT_stream", stat_date=day)
        for day in ("2019-1-1", "2021-03-17")
    ]
    ga = [ga_row(campaign="r-flaytko"), ga_row()]
    crm = [CRM_FIRST_DAY, crm_row(campaign="RKO")]
    blocked_df = campaigns.find_blocked_campaigns(
        make_feeds(spark, direct, ga, crm), SETTINGS
    )
    assert sorted(blocked_df.collect()) == [
        ("rko", "rko", True, YESTERDAY, YESTERDAY, Decimal("13.20"), 1),
        ("workout_stream", "rko", False, date(2019, 1, 1), YESTERDAY, 2, 0),
        ("workout_stream", "stream", True, date(2019, 1, 1), YESTERDAY, 2, 0),
    ]


def test_unmatched_campaigns_are_detected_by_row_presence_not_amounts(spark):
    direct = [direct_row("0", campaign="both"), direct_row("3", campaign="spend")]
    crm = [
        CRM_FIRST_DAY,
        crm_row(campaign="BOTH", goal_count=0),
        crm_row("4", campaign="outcome"),
    ]
    facts_df = facts_from_feeds(make_feeds(spark, direct, crm=crm), SETTINGS)
    assert sorted(campaigns.find_unmatched_campaigns(facts_df).collect()) == [
        ("yandex", "outcome", "outcomes_only", 1, YESTERDAY, YESTERDAY, 0, 1, 4),
        ("yandex", "spend", "spend_only", 1, YESTERDAY, YESTERDAY, 3, 0, 0),
    ]


def test_each_correction_changes_totals(spark):
    direct = [
        *(direct_row("0.005", traffic_source="merged", campaign=name) for name in "aA"),
        direct_row("2", traffic_source=None),
        direct_row("3", traffic_source="unblocked", campaign="workout"),
        direct_row("4", traffic_source="future", stat_date="2021-03-19"),
        direct_row("5", traffic_source="blocked either way", campaign="a_rko"),
    ]
    crm = [CRM_FIRST_DAY, crm_row("1.999", traffic_source="cents")]
    impact_df = corrections.compute_correction_impact(
        make_feeds(spark, direct, crm=crm), SETTINGS
    )
    assert sorted(row[2:] for row in impact_df.collect()) == [
        ("0", 0, 0, 0, 0, 5, 2, 0, 0),
        ("cents", 0, 0, 1, 1, 0, 0, 0, Decimal("0.99")),
        ("future", 5, 4, 0, 0, -5, -4, 0, 0),
        ("merged", 10, 0, 0, 0, 0, Decimal("0.01"), 0, 0),
        ("unblocked", 0, 0, 0, 0, 5, 3, 0, 0),
    ]
