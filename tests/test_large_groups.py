"""Tests for skew-handling operators against local brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickledger.analysis.aliases import group_campaign_aliases
from clickledger.analysis.budgets import reallocate_budget
from clickledger.operators.components import connected_components
from clickledger.operators.large_groups import with_group_minimum, with_running_totals
from tests.inputs import fact_row, make_facts_df, make_df


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so small inputs run as they would at scale."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def brute_force_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(spark, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["", None]), n, rng.randrange(-5, 9))
        for n in range(2000)
    ]
    df = make_df(spark, "key string, n bigint, amount bigint", rows)
    result = with_running_totals(
        df, keys, [F.desc("n")], {"amount": F.col("amount")}
    ).collect()

    totals, running_totals = defaultdict(int), {}
    for key, n, amount in reversed(rows):
        totals[key if keys else ()] += amount
        running_totals[n] = totals[key if keys else ()]
    assert {row.n: row.running_amount for row in result} == running_totals
    assert all(row.total_amount == totals[row.key if keys else ()] for row in result)


def test_group_minimum_does_not_drop_or_duplicate_rows(spark):
    rows = [("hot", n) for n in range(5, 6000)] + [
        ("cold", 9),
        ("cold", 9),
        ("alone", 1),
    ]
    df = make_df(spark, "key string, n bigint", rows)
    min_by_key = {"hot": 5, "cold": 9, "alone": 1}
    result = with_group_minimum(df, ["key"], "n", "least").collect()
    assert sorted(result) == sorted((key, n, min_by_key[key]) for key, n in rows)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 1200)
    edges = list(itertools.pairwise(nodes[:300])) + [
        (nodes[300], leaf) for leaf in nodes[300:700]
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(300)]
    roots = connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    components = brute_force_components(nodes, edges)
    assert sorted(roots) == sorted(
        (n, min(components[n])) for n in nodes if n != min(components[n])
    )


def test_alias_groups_match_pairwise_comparison(spark):
    def is_alias_pair(a, b):
        if [c for c in a if c in "12"] != [c for c in b if c in "12"]:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        longer, shorter = sorted((a, b), key=len, reverse=True)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    names = {"".join(rng.choices("abя 🌱\n12", k=rng.randrange(7))) for _ in range(400)}
    names |= {
        "",
        "я" * 5000 + "ab",
        "я" * 5000 + "b",
        "я" * 5000 + "ba",
        "я" * 4990 + "ab",
    }
    costs = {name: rng.randrange(-1, 3) for name in sorted(names)}
    pairs = itertools.combinations(names, 2)
    edges = [
        (a, b) for a, b in pairs if abs(len(a) - len(b)) < 2 and is_alias_pair(a, b)
    ]
    groups = brute_force_components(names, edges)

    facts_df = make_facts_df(
        spark, [fact_row(cost, campaign=name) for name, cost in costs.items()]
    )
    assert sorted(row[:3] for row in group_campaign_aliases(facts_df).collect()) == [
        (
            name,
            min(groups[name], key=lambda member: (-costs[member], member)),
            len(groups[name]),
        )
        for name in costs
    ]


def test_budget_reallocation_matches_iterative_redistribution(spark):
    def allocate_iteratively(campaigns):
        allocations, uncapped = {}, dict(campaigns)
        while True:
            budget = sum(cost for cost, _ in campaigns.values()) - sum(
                allocations.values()
            )
            rate = Fraction(budget, sum(goals for _, goals in uncapped.values()))
            capped = [
                name
                for name, (cost, goals) in uncapped.items()
                if rate * goals > 2 * cost
            ]
            if not capped:
                return allocations | {
                    name: rate * goals for name, (_, goals) in uncapped.items()
                }
            allocations |= {name: 2 * uncapped.pop(name)[0] for name in capped}

    rng = random.Random(4)
    campaigns_by_product = {
        product: {
            f"{product}{n}": (2 ** rng.randrange(12), rng.randrange(1, 9))
            for n in range(size)
        }
        for product, size in (("hot", 600), ("pair", 2), ("alone", 1))
    }
    rows = [
        fact_row(cost, product=product, campaign=name, goals=goals)
        for product, campaigns in campaigns_by_product.items()
        for name, (cost, goals) in campaigns.items()
    ]
    ineligible_rows = [
        fact_row(5, product="hot", campaign="no goals"),
        fact_row(-5, product="hot", goals=3),
    ]
    result = reallocate_budget(make_facts_df(spark, rows + ineligible_rows)).collect()
    expected = {
        name: float(x)
        for group in campaigns_by_product.values()
        for name, x in allocate_iteratively(group).items()
    }
    assert {row.campaign: row.proposed_cost for row in result} == pytest.approx(
        expected
    )
