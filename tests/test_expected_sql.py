"""Tests that jobs match their reference SQL, where one exists, and handle empty input."""

from __future__ import annotations

import pytest

from clickledger import expected_sql
from clickledger.jobs import JOBS
from tests.comparison import assert_matches_sql
from tests.faults import simulate_executor_loss
from tests.inputs import write_inputs

EXACT_JOBS = [name for name in JOBS if name in expected_sql.names()]
OTHER_JOBS = [name for name in JOBS if name not in (*EXACT_JOBS, "digest_html")]


@pytest.fixture(scope="module")
def empty_input(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, name, empty_input
):
    assert JOBS[name](spark, empty_input).collect() == []


def test_html_digest_has_nine_empty_tables_for_empty_input(spark, empty_input):
    lines = (
        JOBS["digest_html"](spark, empty_input)
        .select("section_no", "line_no")
        .collect()
    )
    assert sorted(lines) == [
        (section, line) for section in range(1, 10) for line in (0, 1)
    ]


@pytest.mark.parametrize(
    "name",
    ["campaign_cost_concentration", "campaign_alias_groups", "feed_file_validation"],
)
def test_results_built_on_intermediate_tables_survive_executor_loss(
    spark, name, odd_input
):
    result_df = JOBS[name](spark, odd_input)
    assert_matches_sql(result_df, name, odd_input)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, name, odd_input)
