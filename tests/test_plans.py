"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from clickledger import Settings
from clickledger.analysis import labels, rankings
from clickledger.audits.campaigns import blocked_campaign_audit
from clickledger.audits.corrections import correction_impact
from clickledger.audits.feeds import daily_report_revisions
from clickledger.facts import read_facts
from clickledger.models.conversions import conversion_model
from clickledger.models.products import predict_campaign_product
from clickledger.operators import reports
from clickledger.plans import publishing
from clickledger.plans.publishing import store_fact_export
from clickledger.plans.refresh import report_facts
from clickledger.sources.feeds import CAMPAIGN_RULES, read_input
from clickledger.sources.tables import materialize
from tests.comparison import assert_same_frames

SETTINGS = Settings()
ALL_REPORTS = reports.OVERVIEW_REPORTS + reports.CAMPAIGN_REPORTS


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def facts(spark, small_tables):
    return read_facts(spark, small_tables, SETTINGS)


@pytest.mark.parametrize("report", ALL_REPORTS, ids=lambda report: report.name)
def test_report_shuffles_once_per_spend_feed_and_once_to_aggregate(
    plan_of, facts, report
):
    plan = plan_of(report.build(facts, SETTINGS))
    assert plan.count("Exchange hashpartitioning") == 3
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SortMergeJoin|SortAggregate", plan
    )


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_tables, plan_of
):
    recent_df = read_facts(spark, small_tables, SETTINGS.starting(SETTINGS.month_start))
    plan = plan_of(reports.sources_month_to_date(recent_df, SETTINGS))
    assert plan.count("GreaterThanOrEqual(stat_date,2021-03-01)") == 3
    assert not re.search("loaded_at|impression_count", plan)


def test_dates_are_parsed_once_per_scan(plan_of, facts):
    plan_lines = plan_of(reports.daily(facts, SETTINGS)).splitlines()
    # Skip final aggregates: they print the expression, but only the partial aggregate evaluates it.
    filtered_plan = "".join(
        line for line in plan_lines if "functions=[min(" not in line
    )
    assert filtered_plan.count("RLIKE") == filtered_plan.count("FileScan") == 4


def test_rank_limit_is_applied_before_shuffle(plan_of, facts):
    plan = plan_of(rankings.get_top_campaigns(facts, SETTINGS))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_rule_matching_avoids_cross_join_when_broadcast_is_disabled(
    spark, small_tables, plan_of, facts, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        labels.apply_rules(facts, read_input(spark, small_tables, CAMPAIGN_RULES))
    )
    assert not re.search("Broadcast|Cartesian|NestedLoop", plan)
    assert re.search(r"Join \[anchor#\d+, _slice#\d+L\].*Contains\(campaign", plan)


def test_campaign_substrings_are_filtered_and_never_broadcast(
    spark, small_tables, plan_of, facts
):
    campaigns_df = materialize(facts.select("campaign"))
    plan = plan_of(
        labels.match_highest_priority_rules(
            campaigns_df, read_input(spark, small_tables, CAMPAIGN_RULES)
        )
    )
    assert "Broadcast" not in plan
    assert (
        len(re.findall(r"Filter .*xxhash64\(anchor.*\n.*Generate explode", plan)) == 2
    )


@pytest.mark.parametrize(
    "report", [reports.CAMPAIGNS, reports.UNCLASSIFIED], ids=["week", "day"]
)
def test_daily_run_prunes_partitions_for_recent_reports(plan_of, facts, output, report):
    exported_df = store_fact_export(facts, output, SETTINGS)
    plan = plan_of(report.build(report_facts(report, exported_df, SETTINGS), SETTINGS))
    assert re.search(r"PartitionFilters: \[[^]]*is_recent#\d+ = 1", plan)


def test_detail_report_is_aggregated_and_sorted_in_one_shuffle(plan_of, facts):
    materialized_df = materialize(facts)
    detail_df = reports.sorted_detail(materialized_df, SETTINGS)
    report_plan, outcomes_plan = plan_of(detail_df).split("Union")
    assert re.findall(r"Exchange (\w+)", report_plan) == ["rangepartitioning"]
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_sum", outcomes_plan)
    expected_df = reports.detail(materialized_df, SETTINGS).orderBy(
        *reports.DETAIL.order(SETTINGS)
    )
    assert detail_df.dtypes == expected_df.dtypes
    assert detail_df.collect() == expected_df.collect()


def test_detail_export_avoids_extra_shuffle(plan_of, facts, output, monkeypatch):
    plans = []
    monkeypatch.setattr(
        publishing, "write_csv", lambda df, *_: plans.append(plan_of(df))
    )
    publishing.publish_report(reports.DETAIL, facts, output, SETTINGS)
    (plan,) = plans
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert not reports.sorted_detail(facts, SETTINGS).storageLevel.useDisk


def test_blocklist_filter_is_applied_directly_after_each_spend_scan(
    spark, small_tables, plan_of
):
    plan = plan_of(blocked_campaign_audit(spark, small_tables))
    for table in ("direct_spend", "ga_spend"):
        assert re.search(rf"Filter .*Contains\(.*, rko\).*\n.*FileScan .*{table}", plan)


@pytest.mark.parametrize("audit", [daily_report_revisions, correction_impact])
def test_version_comparison_audit_scans_each_spend_feed_once(
    spark, small_tables, plan_of, audit
):
    plan = plan_of(audit(spark, small_tables))
    assert plan.count("direct_spend") == plan.count("ga_spend") == 1


def test_campaign_token_join_is_salted(spark, small_tables, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(predict_campaign_product(spark, small_tables))
    (join_keys,) = re.findall(r"Join \[([^]]*)\].*LeftOuter", plan)
    assert re.fullmatch(r"word#\d+, _slice#\d+L", join_keys)


def test_conversion_model_joins_are_salted(spark, small_tables, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joins = re.findall(
        r"Join \[([^]]*)\]", plan_of(conversion_model(spark, small_tables))
    )
    assert len(joins) == 4
    assert all(
        re.fullmatch(r".*level#\d+, slice#\d+L", join_keys) for join_keys in joins
    )


def test_report_is_independent_of_input_partitioning(facts):
    repartitioned_report_df = reports.detail(facts.repartition(13), SETTINGS)
    assert_same_frames(repartitioned_report_df, reports.detail(facts, SETTINGS))
