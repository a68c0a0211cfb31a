"""Boundary-case tests for the analyses, using hand-calculated expected values."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest

from clickledger import Settings
from clickledger.analysis import aliases, allocation, breakdowns, drivers, labels
from clickledger.facts import read_facts
from clickledger.models.response_curves import response_curves
from clickledger.sources.feeds import CAMPAIGN_RULES
from tests.inputs import (
    crm_row,
    direct_row,
    fact_row,
    make_facts_df,
    make_input_df,
    write_inputs,
)


def march_date(day):
    """Return a date in March 2021 (day 1 is a Monday); out-of-range days roll into other months."""
    return date(2021, 3, 1) + timedelta(days=day - 1)


def fact_on_day(day, cost=0, **overrides):
    return fact_row(cost, stat_date=march_date(day), **{"campaign": "a"} | overrides)


def collect_analysis(analysis, spark, facts, *args):
    return sorted(analysis(make_facts_df(spark, facts), *args).collect())


def test_label_periods_span_gaps_and_break_ties_by_lowest_code_point(spark):
    facts = [
        fact_on_day(1, 5, product="B"),
        fact_on_day(1, 5, product="a"),
        fact_on_day(9, product="B"),
        fact_on_day(10, 9, product="0"),
    ]
    facts += [
        fact_on_day(11, 1, product="B"),
        fact_on_day(11, 2, product="a"),
        fact_on_day(12, product="B"),
    ]
    assert collect_analysis(labels.label_periods, spark, facts) == [
        ("a", march_date(1), march_date(11), "B", 2),
        ("a", march_date(11), march_date(12), "a", 1),
        ("a", march_date(12), None, "B", 1),
    ]


def test_apply_rules_prioritizes_block_rules_then_lowest_rule_id(spark):
    rules = [
        (1, "label", "", "X"),
        (2, "label", "card", None),
        (3, "label", "CARD", "Y"),
    ]
    rules += [
        (4, "label", "c", "Z"),
        (5, "block", "d.x", None),
        (6, "Block", "plain", None),
    ]
    rules_df = make_input_df(
        spark,
        CAMPAIGN_RULES,
        [dict(zip(CAMPAIGN_RULES.columns, rule)) for rule in rules],
    )
    facts = [
        fact_on_day(1, 2, campaign=name, product="P")
        for name in ("card.x", "card_x", "plain")
    ]
    assert collect_analysis(labels.apply_rules, spark, facts, rules_df) == [
        ("card.x", "P", True, 5, None, 2),
        ("card_x", "P", False, 3, "Y", 2),
        ("plain", "P", False, None, "P", 2),
    ]


def test_apply_rules_keeps_product_when_no_rule_is_valid(spark):
    rules_df = make_input_df(
        spark, CAMPAIGN_RULES, [dict(zip(CAMPAIGN_RULES.columns, (1, "off", "a", "X")))]
    )
    facts = [fact_on_day(1, 2, campaign="card", product="P")]
    assert collect_analysis(labels.apply_rules, spark, facts, rules_df) == [
        ("card", "P", False, None, "P", 2)
    ]


def test_impression_rates_include_old_dates_and_are_null_without_impressions(
    spark, tmp_path
):
    direct = [
        direct_row("1.009"),
        direct_row("2.009", campaign="b", impression_count=300),
    ]
    direct += [
        direct_row(stat_date="2019-01-01", impression_count=None),
        direct_row(campaign="rko"),
    ]
    report_df = breakdowns.direct_impression_report(
        spark, write_inputs(tmp_path, direct=direct)
    )
    assert sorted(report_df.drop("device", "placement").collect()) == [
        (2019, 1, 0, 5, 10, None, None),
        (2021, 3, 400, 10, 3, 2.5, 7.5),
    ]


def test_cube_recomputes_ratios_at_every_grouping_level(spark):
    facts_df = make_facts_df(
        spark,
        [
            fact_on_day(1, 10, goals=1, device="x"),
            fact_on_day(2, 20, goals=4, device="y"),
        ],
    )
    cube_rows = (
        breakdowns.compute_subtotals(facts_df, Settings())
        .select("device", "cost", "cpo")
        .collect()
    )
    assert Counter(cube_rows) == {
        ("x", 10, 10): 16,
        ("y", 20, 5): 16,
        (None, 30, 6): 16,
    }


def test_response_curve_requires_ten_weeks_and_nonzero_variance(spark):
    facts = [
        fact_on_day(7 * n, n * n, goals=3 * n, product="root") for n in range(1, 11)
    ]
    facts += [fact_on_day(7 * n, n, goals=n, product="nine weeks") for n in range(10)]
    facts += [fact_on_day(7 * n, n, goals=2, product="flat") for n in range(1, 11)]
    (curve,) = collect_analysis(response_curves, spark, facts)
    assert curve == ("root", 10, pytest.approx(0.5), pytest.approx(3), pytest.approx(1))


def test_misspelled_campaign_goals_are_attributed_to_canonical_campaign(
    spark, tmp_path
):
    canonical_name = "yd_north_card_search_hot_1"
    crm = [
        crm_row(stat_date="2020-01-01"),
        crm_row(),
        crm_row(campaign=canonical_name.replace("card", "crd")),
    ]
    report_df = aliases.merged_campaign_report(
        spark, write_inputs(tmp_path, direct=[direct_row()], crm=crm)
    )
    metrics_df = report_df.select(
        "canonical_campaign", "group_size", "recovered_goals", "goals", "cpo"
    )
    assert metrics_df.collect() == [(canonical_name, 2, 1, 2, 5)]


class TestCostPerGoalDrivers:
    def test_computes_price_conversion_and_mix_effects(self, spark):
        facts = [
            fact_on_day(7, 100, clicks=100, goals=5),
            fact_on_day(7, 100, goals=15, campaign="stopped"),
        ]
        facts += [
            fact_on_day(8, 300, clicks=200, goals=8),
            fact_on_day(14, 20, clicks=9, goals=2, campaign="new"),
        ]
        facts += [fact_on_day(15, 99, clicks=9)]
        assert collect_analysis(drivers.cost_per_goal_drivers, spark, facts) == [
            ("Карта", march_date(8), "a", 10, 2, 7.5, 19.5),
            ("Карта", march_date(8), "new", 0, 0, 0, 0),
            ("Карта", march_date(8), "stopped", 0, 0, 2.5, 2.5),
        ]

    @pytest.mark.parametrize("tables", ["small_tables", "odd_input"])
    def test_effects_sum_to_weekly_cpo_change(self, spark, request, tables):
        input_dir = request.getfixturevalue(tables)
        costs, goals = defaultdict(Fraction), Counter()
        for row in read_facts(spark, input_dir, Settings()).collect():
            key = row.product, row.stat_date.toordinal() - row.stat_date.weekday()
            costs[key] += Fraction(row.cost)
            goals[key] += row.goals
        weekly_cpo = {
            key: costs[key] / count for key, count in goals.items() if count > 0
        }
        expected_changes = {
            (product, date.fromordinal(week_start)): float(
                cpo - weekly_cpo[product, week_start - 7]
            )
            for (product, week_start), cpo in weekly_cpo.items()
            if (product, week_start - 7) in weekly_cpo
        }
        grouped_effects = drivers.cpo_change_drivers(spark, input_dir).groupBy(
            *drivers.PRODUCT_WEEK_KEYS
        )
        totals = {
            row[:2]: row[2] for row in grouped_effects.sum("total_effect").collect()
        }
        assert expected_changes
        assert totals == pytest.approx(expected_changes, abs=1e-6, rel=1e-12)


def test_allocates_outcomes_by_recent_clicks_with_remainder_to_first_tied_device(spark):
    facts = [
        fact_on_day(8, device="0", goals=1, revenue=-1),
        *(
            fact_on_day(day, device=name, clicks=4)
            for day, name in ((2, "c"), (8, "b"), (5, "a"))
        ),
        fact_on_day(1, device="too old", clicks=50),
        fact_on_day(9, device="too new", clicks=50),
        fact_on_day(8, device="other product", product="Вклад", clicks=50),
        *(
            fact_on_day(day, device="corrected away", clicks=clicks)
            for day, clicks in ((3, 9), (4, -9))
        ),
        fact_on_day(8, device="b", goals=2),
        fact_on_day(8, device="0", placement="nowhere", transactions=1),
    ]
    result = collect_analysis(allocation.allocate_outcomes, spark, facts)
    assert [(row.device, *map(str, row[-3:])) for row in result] == [
        ("0", "0.000000", "1.000000", "0.000000"),
        ("a", "0.333334", "0.000000", "-0.333334"),
        ("b", "2.333333", "0.000000", "-0.333333"),
        ("c", "0.333333", "0.000000", "-0.333333"),
    ]
