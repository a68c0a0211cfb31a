"""Tests for partitioned tables, incremental fact refreshes, restatements and backfills."""

from __future__ import annotations

import os
import random
import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from clickledger import Settings
from clickledger.facts import StaleFactsError, read_facts
from clickledger.operators.facts import build_fact_table, facts_from_feeds
from clickledger.plans.backfill import campaign_7d_backfill, product_mtd_backfill
from clickledger.plans.incremental import refresh_facts, update_stored_facts
from clickledger.plans.restatements import (
    BASE_SPEND,
    merge_restatements,
    restated_daily_report,
    restatement_upsert,
    store_spend,
)
from clickledger.sources import tables
from clickledger.sources.feeds import DIRECT, RESTATEMENTS, read_feeds, read_input
from clickledger.sources.folders import shared_folder
from clickledger.sources.tables import PartitionedTable, materialize
from clickledger.streaming.runner import batch_table
from tests.comparison import assert_matches_sql, assert_same_frames
from tests.faults import stopping_after
from tests.inputs import (
    crm_row,
    direct_row,
    make_input_df,
    ga_row,
    make_df,
    write_inputs,
)
from tests.odd_inputs import generate_edge_case_tables

MONDAY = date(2021, 3, 1)
TUESDAY = date(2021, 3, 2)


def files_by_partition(path):
    return {
        partition_dir.name.split("=")[1]: {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in Path(path).glob("*=*")
    }


def changed_partitions(before, path):
    return {
        day
        for day, files in files_by_partition(path).items()
        if files != before.get(day)
    }


class TestSharedFolder:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestPartitionedTable:
    @staticmethod
    def rows(spark, *rows):
        return make_df(spark, "day date, key string, value bigint", rows)

    @pytest.fixture
    def table(self, spark, tmp_path):
        df = self.rows(spark, (MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "c", 3))
        table = PartitionedTable(spark, str(tmp_path / "table"), df.schema, "day")
        table.overwrite(df)
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, table):
        before = files_by_partition(table.path)
        table.upsert(self.rows(spark, (MONDAY, "a", 10), (MONDAY, "z", 20)), ["key"])
        stored_values = dict(
            spark.read.parquet(table.path).select("key", "value").collect()
        )
        assert stored_values == {"a": 10, "b": 2, "c": 3, "z": 20}
        assert changed_partitions(before, table.path) == {str(MONDAY)}

    def test_replace_with_no_rows_clears_partition(self, spark, table):
        table.replace([MONDAY], self.rows(spark))
        assert table.read().collect() == [(TUESDAY, "c", 3)]

    def test_recovers_partition_lost_during_swap(self, spark, table):
        with stopping_after(PartitionedTable, "_note_pending"):
            table.upsert(self.rows(spark, (MONDAY, "a", 10)), ["key"])
        shutil.rmtree(Path(table.path, f"day={MONDAY}"))

        table.upsert(self.rows(spark, (TUESDAY, "c", 30)), ["key"])
        assert dict(table.read().select("key", "value").collect()) == {
            "a": 10,
            "b": 2,
            "c": 30,
        }

    def test_append_is_idempotent_and_compacts_small_files(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(tables, "MAX_SMALL_FILES", 3)
        table = batch_table(self.rows(spark), str(tmp_path / "table"), "day")
        for batch_id in (0, 1, 1, 2, 3, 4):
            table.append_batch(
                self.rows(spark, (MONDAY, "a", batch_id)), batch_id, [MONDAY]
            )
        assert sorted(row.value for row in table.read().collect()) == [0, 1, 2, 3, 4]
        assert len(table.read().inputFiles()) <= 3


class TestIncrementalFacts:
    EARLY, LATE = datetime(2021, 3, 11, 8), datetime(2021, 3, 12, 8)
    FIRST_ROWS = {
        "direct": [
            direct_row(
                stat_date=f"2021-03-{day:02}", loaded_at=datetime(2021, 3, 11, 8)
            )
            for day in (1, 2, 11, 12, 13, 14)
        ],
        "ga": [ga_row("0.02", stat_date="2021-03-02", loaded_at=EARLY)],
        "crm": [crm_row(stat_date="2021-03-05", loaded_at=EARLY)],
    }
    LATER_ROWS = {
        "ga": [ga_row("0.02", stat_date="2021-03-02", loaded_at=LATE)],
        "crm": [crm_row(stat_date="2020-02-01", loaded_at=LATE)],
    }

    @pytest.fixture
    def refresh(self, spark, tmp_path, output):
        """Return a helper that appends input rows and refreshes the fact table.

        The helper checks the result against a full rebuild and returns the changed partitions.
        """

        def append_and_refresh(rows_by_feed, settings=Settings()):
            feeds = read_feeds(spark, write_inputs(tmp_path / "input", **rows_by_feed))
            before = files_by_partition(output.table("facts"))
            table = refresh_facts(feeds, output, settings)
            assert_same_frames(
                table.read(), build_fact_table(facts_from_feeds(feeds, settings))
            )
            return changed_partitions(before, table.path)

        return append_and_refresh

    def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(self, refresh):
        refresh(self.FIRST_ROWS, Settings(as_of=date(2021, 3, 11)))
        later_settings = Settings(as_of=date(2021, 3, 13))
        changed_dates = refresh(self.LATER_ROWS, later_settings)
        assert changed_dates == {"2021-03-02", "2021-03-05", "2021-03-11", "2021-03-13"}
        assert refresh({}, later_settings) == set()

    def test_ingests_new_files_with_equal_or_earlier_load_timestamps(self, refresh):
        refresh(self.FIRST_ROWS)
        same_time_row = direct_row(stat_date="2021-03-01", loaded_at=self.EARLY)
        earlier_row = direct_row(stat_date="2021-03-12", loaded_at=datetime(2020, 1, 1))
        assert refresh({"direct": [same_time_row, earlier_row]}) == {
            "2021-03-01",
            "2021-03-12",
        }

    def test_replaced_file_refreshes_old_and_new_partitions(self, refresh, tmp_path):
        refresh(self.FIRST_ROWS)
        write_inputs(tmp_path / "other", ga=[ga_row(stat_date="2021-03-03")])
        (old_file,), (new_file,) = (
            tmp_path.glob(f"{name}/ga_spend.parquet/*") for name in ("input", "other")
        )
        old_file.write_bytes(new_file.read_bytes())
        assert refresh({}) == {"2021-03-02", "2021-03-03"}

    def test_skips_processed_files_for_unaffected_dates(
        self, spark, refresh, tmp_path, output
    ):
        refresh({"direct": [direct_row("1", stat_date="2021-03-01")]})
        (processed_file,) = tmp_path.glob("input/direct_spend.parquet/*")
        # Corrupt the data so reading the rows would fail, but preserve the footer, size and mtime.
        file_stat = processed_file.stat()
        processed_file.write_bytes(
            b"PAR1" + bytes(200) + processed_file.read_bytes()[204:]
        )
        os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        input_dir = write_inputs(tmp_path / "input", direct=[direct_row("2")])
        facts_df = update_stored_facts(spark, input_dir, output.root)
        assert sorted(row.cost for row in facts_df.collect()) == [1, 2]

    @pytest.mark.parametrize("corrected", [False, True])
    def test_interrupted_refresh_recovers_on_later_reporting_date(
        self, refresh, corrected
    ):
        settings = Settings(as_of=date(2021, 3, 11), corrected=corrected)
        refresh(self.FIRST_ROWS, settings)
        with stopping_after(PartitionedTable, "replace"):
            refresh(self.LATER_ROWS, replace(settings, as_of=date(2021, 3, 12)))
        refresh({}, replace(settings, as_of=date(2021, 3, 14)))

    def test_changed_rules_rebuild_the_table(self, refresh):
        refresh(self.FIRST_ROWS)
        refresh(self.LATER_ROWS, Settings(product_overrides=(("card", "Карты"),)))


@pytest.fixture(scope="module")
def stored(spark, odd_input, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stored"))
    update_stored_facts(spark, odd_input, output_dir)
    return output_dir


class TestReadingStoredFacts:

    def test_start_date_prunes_partitions(self, spark, stored, capsys):
        read_facts(spark, stored, Settings().starting(date(2021, 3, 17))).explain()
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2021-03-17", capsys.readouterr().out
        )

    @pytest.mark.parametrize(
        "other",
        [{"as_of": MONDAY}, {"corrected": True}, {"history_start": date(2020, 1, 1)}],
    )
    def test_rejects_facts_built_with_different_settings(self, spark, stored, other):
        with pytest.raises(StaleFactsError):
            read_facts(spark, stored, Settings(**other))

    def test_rejects_partially_refreshed_facts(self, spark, tmp_path, output):
        input_dir = write_inputs(tmp_path / "input", direct=[direct_row()])
        with stopping_after(PartitionedTable, "overwrite"):
            update_stored_facts(spark, input_dir, output.root)
        with pytest.raises(StaleFactsError, match="not finished"):
            read_facts(spark, output.root, Settings())


def test_restatement_merge_tolerates_replays_reordering_and_failures(
    spark, odd_input, output
):
    store_spend(read_input(spark, odd_input, DIRECT), output)
    rows = generate_edge_case_tables()["restatements"]
    random.Random(3).shuffle(rows)
    first, second, third = (
        make_input_df(spark, RESTATEMENTS, rows[start::3]) for start in range(3)
    )

    merge_restatements(first, output)
    with stopping_after(PartitionedTable, "_write"):
        merge_restatements(second, output)
    for batch_df in (third, second, first):
        spend_df = merge_restatements(batch_df, output)
    assert_matches_sql(spend_df, "restatement_upsert", odd_input)


def restatement_row(restatement_id, campaign, cost, withdrawn=None):
    return direct_row(
        cost, campaign=campaign, restatement_id=restatement_id, withdrawn=withdrawn
    )


def test_upsert_merges_new_restatements_and_preserves_earlier_ones(
    spark, tmp_path, output
):
    def upsert_and_get_costs(subdir, **rows):
        spend_df = restatement_upsert(
            spark, write_inputs(tmp_path / subdir, **rows), output.root
        )
        return dict(spend_df.select("campaign", "cost").collect())

    direct = [direct_row(campaign=name) for name in "abc"]
    first = [restatement_row(5, "a", "1"), restatement_row(6, "b", "1", withdrawn=True)]
    assert upsert_and_get_costs("monday", direct=direct, restatements=first) == {
        "a": 1,
        "c": 10,
    }
    base_files = set(Path(output.table(BASE_SPEND)).iterdir())
    second = [restatement_row(4, "b", "2"), restatement_row(7, "d", "3")]
    assert upsert_and_get_costs("tuesday", restatements=second) == {
        "a": 1,
        "c": 10,
        "d": 3,
    }
    assert set(Path(output.table(BASE_SPEND)).iterdir()) == base_files
    assert upsert_and_get_costs("monday", direct=direct) == {"a": 1, "c": 20, "d": 3}


def test_restated_report_breaks_ties_by_highest_id_without_storing_spend(
    spark, tmp_path, output
):
    direct = [direct_row(campaign=name) for name in "aabc"]
    restatements = [
        restatement_row(2, "a", "1.509"),
        restatement_row(1, "a", "7"),
        restatement_row(3, "b", "7", True),
    ]
    input_dir = write_inputs(
        tmp_path / "input", direct=direct, restatements=restatements
    )
    (report_row,) = restated_daily_report(spark, input_dir, output.root).collect()
    assert (report_row.clicks, report_row.cost) == (10, 11.5)
    assert [table.name for table in Path(output.table("")).iterdir()] == [
        "restated_daily_report"
    ]


@pytest.mark.parametrize("backfill", [campaign_7d_backfill, product_mtd_backfill])
def test_backfill_overwrites_range_and_preserves_earlier_dates(
    spark, tmp_path, output, backfill
):
    def run_backfill(subdir, rows, first_day=None):
        input_dir = write_inputs(tmp_path / subdir, direct=rows)
        history_df = backfill(spark, input_dir, output.root, first_day=first_day)
        return {row.report_day.day: row.cost_y for row in history_df.collect()}

    assert run_backfill("a", [direct_row("1", stat_date="2021-03-14")]) == {
        14: 1,
        15: 1,
        16: 1,
        17: 1,
    }
    restated_rows = [direct_row("2", stat_date="2021-03-14")]
    assert run_backfill("b", restated_rows, date(2021, 3, 16)) == {
        14: 1,
        15: 1,
        16: 2,
        17: 2,
    }
    assert run_backfill("c", [], date(2021, 3, 17)) == {14: 1, 15: 1, 16: 2}
