"""What bounds the rows that one task sorts, groups or holds, however large the tables are."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from eventide.operators.range_counts import trailing_counts
from eventide.plans import feed_reports
from eventide.sources.tables import EVENT_FEEDS, INPUT_TABLE
from eventide.streaming.runner import open_state_partitions, session_conf
from tests.helpers import ts, write_tables

MB = 1024 * 1024
NOON = ts("2026-03-02 12:00:00")


@pytest.fixture
def folder(spark):
    return write_tables(spark, {INPUT_TABLE: [(1, NOON)], **{name: [(0, 1, NOON, "error")] for name in EVENT_FEEDS}})


def settings_of_writes(spark, monkeypatch, setting: str) -> list[str | None]:
    """Values of ``setting`` during all Parquet writes from now on."""
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        seen.append(spark.conf.get(setting, None))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def test_validated_rows_are_written_without_a_sort(spark, folder, monkeypatch):
    seen = settings_of_writes(spark, monkeypatch, "spark.sql.maxConcurrentOutputFileWriters")
    assert feed_reports.validate_event_rows(spark, folder).count() == 2
    assert seen == ["2"]


@pytest.mark.parametrize("report", [feed_reports.batch_window_counts, feed_reports.distinct_ids_per_window])
def test_events_are_grouped_in_small_splits(spark, folder, monkeypatch, report):
    seen = settings_of_writes(spark, monkeypatch, "spark.sql.files.maxPartitionBytes")
    assert report(spark, folder).count() > 0
    assert seen == [str(16 * MB)]


def test_state_partitions_follow_what_the_watermark_leaves_open():
    day = open_state_partitions(400 * MB, 1440, 60, 660)
    assert day == 14
    assert open_state_partitions(10 * 400 * MB, 10 * 1440, 60, 660) == day
    assert open_state_partitions(400 * MB, 60, 60, 660) == 100


def test_marks_of_trailing_counts_are_shuffled_once(spark, folder):
    rows = spark.read.parquet(f"{folder}/error_events.parquet").select("id", "event_time")
    with session_conf(spark, spark__sql__adaptive__enabled="false"):
        plan = trailing_counts(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange.*hashpartitioning\(k#\d+L?, b#\d+L?", plan)
