"""Cases that once gave wrong results: new files, empty quarantine, absent tables, lost partitions."""

import os

import pyspark.sql.functions as F
from pyspark.sql import SparkSession
from eventide.plans import feed_reports, lateness_reports
from eventide.sources import files
from eventide.sources.tables import EVENT_FEEDS
from eventide.streaming.upsert import read_results, upsert_window_counts
from tests.helpers import ts

SCHEMA = "batch_no bigint, id bigint, event_time timestamp, event_type string"


def write_feeds(spark: SparkSession, folder: str, ticks: range) -> None:
    for name in EVENT_FEEDS:
        kind = "login" if "login" in name else "error"
        rows = [(t, i, ts("2026-03-02 08:00:00"), kind) for t in ticks for i in range(3)]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_appended_ticks_are_reported(spark):
    folder = files.new_work_dir(spark, "feeds")
    write_feeds(spark, folder, range(2))
    assert lateness_reports.lateness_report(spark, folder).count() == 2
    write_feeds(spark.newSession(), folder, range(2, 4))
    assert lateness_reports.lateness_report(spark, folder).count() == 4


def test_quarantine_without_bad_rows_is_empty(spark):
    folder = files.new_work_dir(spark, "feeds")
    write_feeds(spark, folder, range(1))
    assert feed_reports.validate_event_rows(spark, folder).count() == 0


def test_replay_restores_a_lost_partition(spark):
    work = files.new_work_dir(spark, "upsert")
    table, staging = f"{work}/table", f"{work}/staging"

    def times(n: int):
        return spark.createDataFrame([(1, ts("2026-03-02 08:00:00"))] * n, "id bigint, event_time timestamp")

    upsert_window_counts(times(5), 0, table, staging)
    upsert_window_counts(times(2), 1, table, staging)
    (minute,) = [r[0] for r in spark.read.parquet(table).select("window_minute").distinct().collect()]
    # As a crash between deleting the old partition and moving in the new one would leave the table.
    local = files.local_path(table)
    os.rename(f"{local}/window_minute={minute}", f"{files.local_path(work)}/lost")
    upsert_window_counts(times(2), 1, table, staging)
    assert read_results(spark, table).agg(F.sum("n_events")).first()[0] == 7
