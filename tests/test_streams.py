"""Test that streaming matches batch results regardless of order, batch boundaries or restarts."""

from __future__ import annotations

import random
import time
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from clickledger import Settings
from clickledger.sources.tables import PartitionedTable
from clickledger.streaming.alerts import stream_unclassified_alerts
from clickledger.streaming.daily import stream_daily_report
from clickledger.streaming.live_tables import (
    stream_campaign_day_upsert,
    stream_load_monitor,
)
from tests.inputs import crm_row, direct_row, file_row, ga_row, write_inputs


def test_stream_fails_on_new_file_with_missing_column_and_resumes_after_repair(
    spark, tmp_path, output
):
    input_dir = write_inputs(tmp_path / "input", direct=[direct_row("1")])
    stream_campaign_day_upsert(spark, input_dir, output.root)
    (valid_file,) = tmp_path.glob("input/direct_spend.parquet/*")
    arrow_table = pq.read_table(valid_file)
    new_file = valid_file.with_name("z.parquet")
    pq.write_table(arrow_table.drop_columns("cost_amount"), new_file)
    with pytest.raises(Exception, match="z.parquet lacks the column cost_amount"):
        stream_campaign_day_upsert(spark, input_dir, output.root)
    pq.write_table(arrow_table, new_file)
    assert stream_campaign_day_upsert(spark, input_dir, output.root).first().cost == 2


@pytest.mark.parametrize("job", [stream_daily_report, stream_unclassified_alerts])
def test_single_row_batch_reads_one_partition_per_table(spark, tmp_path, output, job):
    def ingest_days(days):
        direct = [
            direct_row(campaign=str(n), product="НД", stat_date=f"2021-3-{n}")
            for n in days
        ]
        files = [file_row(n, "crm", b"%d" % n) for n in days]
        job(
            spark,
            write_inputs(tmp_path / "input", direct=direct, files=files),
            output.root,
        )

    ingest_days(range(1, 10))
    real_read = PartitionedTable.read
    with patch.object(
        PartitionedTable, "read", autospec=True, side_effect=real_read
    ) as read_spy:
        ingest_days([10])
    *batch_read_calls, _ = read_spy.call_args_list
    assert batch_read_calls
    assert all(len(call.args[1]) == 1 for call in batch_read_calls)


def test_late_rows_update_aggregates_and_earliest_crm_date(spark, tmp_path, output):
    def ingest_and_report(**rows):
        df = stream_daily_report(
            spark, write_inputs(tmp_path / "input", **rows), output.root
        )
        return {str(row.stat_date): (str(row.cost), row.goals) for row in df.collect()}

    first = ingest_and_report(
        ga=[ga_row("0.02")], crm=[crm_row(stat_date="2021-01-05")]
    )
    assert first == {"2021-03-17": ("0.02", 0)}
    second = ingest_and_report(
        ga=[ga_row("0.02")], crm=[crm_row(stat_date="2020-06-01")]
    )
    assert second == {"2021-03-17": ("0.05", 0), "2021-01-05": ("0.00", 1)}
    third = ingest_and_report(crm=[crm_row()])
    assert third == {"2021-03-17": ("0.05", 1), "2021-01-05": ("0.00", 1)}


def test_alert_depends_only_on_rows_loaded_on_or_before_its_date(
    spark, tmp_path, output
):
    def ingest_and_get_alerts(cost, month, day):
        row = direct_row(cost, product="НД", loaded_at=datetime(2021, month, day, 12))
        input_dir = write_inputs(tmp_path / "input", direct=[row])
        alerts_df = stream_unclassified_alerts(spark, input_dir, output.root)
        return alerts_df.drop("campaign").collect()

    assert ingest_and_get_alerts("1000", 3, 5) == [(date(2021, 3, 5), 1000)]
    assert ingest_and_get_alerts("-900", 3, 6) == [(date(2021, 3, 5), 1000)]
    assert ingest_and_get_alerts("-1", 3, 5) == []
    assert ingest_and_get_alerts("1500", 2, 1) == [(date(2021, 2, 1), 1500)]


def test_streaming_report_respects_reporting_date(spark, tmp_path, output):
    direct = [direct_row(stat_date=day) for day in ("2021-03-18", "2021-03-19")]
    input_dir = write_inputs(tmp_path / "input", direct=direct)
    for as_of_day, expected_day in ((18, 19), (19, 18)):
        settings = Settings(as_of=date(2021, 3, as_of_day))
        report_df = stream_daily_report(spark, input_dir, output.root, settings)
        assert [row.stat_date.day for row in report_df.collect()] == [expected_day]


@pytest.mark.parametrize("job", [stream_daily_report, stream_unclassified_alerts])
def test_stream_rejects_restart_with_changed_rules(spark, tmp_path, output, job):
    input_dir = write_inputs(tmp_path / "input")
    job(spark, input_dir, output.root)
    with pytest.raises(ValueError, match="other rules"):
        job(spark, input_dir, output.root, Settings(corrected=True))
