"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from clickledger import expected_sql
from clickledger.analysis import estimates
from tests.comparison import connect_duckdb


@pytest.fixture(params=["odd_input", "large_tables"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_campaign_counts_are_within_five_percent(spark, input_dir):
    exact = connect_duckdb(input_dir).sql(f"""
        SELECT date_trunc('month', stat_date)::DATE AS month_start, traffic_source,
               count(*), count(DISTINCT campaign)
        FROM ({expected_sql.load("facts")})
        GROUP BY CUBE (month_start, traffic_source)""")
    expected = {(month, source): counts for month, source, *counts in exact.fetchall()}
    rows = estimates.approx_active_campaigns(spark, input_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        row_count, campaign_count = expected[row.month_start, row.traffic_source]
        assert row.fact_rows == row_count
        assert abs(row.campaigns - campaign_count) <= max(2, 0.05 * campaign_count)


def test_cpc_quantile_rank_error_is_within_half_a_percent(spark, input_dir):
    exact = connect_duckdb(input_dir).sql("""
        SELECT product, placement, list_sort(list(cost_amount::DOUBLE / click_count))
        FROM direct_spend
        WHERE click_count > 0 AND cost_amount IS NOT NULL AND product || placement IS NOT NULL
        GROUP BY ALL""")
    expected = {
        (product, placement): cpcs for product, placement, cpcs in exact.fetchall()
    }
    rows = estimates.approx_cpc_quantiles(spark, input_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        cpcs = expected[row.product, row.placement]
        count = len(cpcs)
        assert row.row_count == count
        for name, quantile in estimates.QUANTILES.items():
            low = cpcs[max(math.floor((quantile - 0.005) * count), 1) - 1]
            high = cpcs[min(math.ceil((quantile + 0.005) * count) + 1, count) - 1]
            assert low - 1e-9 * abs(low) <= row[name] <= high + 1e-9 * abs(high)
