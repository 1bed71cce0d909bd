"""Batch jobs that validate and profile the event feeds and the input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import feeds as ops
from eventide.operators.sessions import sessions
from eventide.sources import files
from eventide.sources.tables import DEMO_TABLES, EVENT_FEEDS, INPUT_TABLE, read_feeds, read_table
from eventide.streaming.runner import session_conf

#: Stored or shuffled bytes that one task groups: about four million events, whose groups it holds in memory.
GROUPED_BYTES = 16 * 1024 * 1024


def _grouped(groups: DataFrame, label: str) -> DataFrame:
    """Groups of events, written once by tasks whose memory does not grow with the tables.

    Events take few bytes in a file and many in memory, so the usual sizes of
    splits and shuffle partitions would give a task tens of millions of groups.
    """
    sizes = {"spark__sql__files__maxPartitionBytes": GROUPED_BYTES, "spark__sql__adaptive__advisoryPartitionSizeInBytes": GROUPED_BYTES}
    with session_conf(groups.sparkSession, **sizes):
        return files.written(groups, label)


def _all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, id, event_time)`` over the input table and the four feeds."""
    out = read_table(spark, folder, INPUT_TABLE).select(
        F.lit(INPUT_TABLE).alias("table_name"), F.col("id").cast("bigint").alias("id"), "event_time"
    )
    for name in EVENT_FEEDS:
        out = out.unionByName(
            read_table(spark, folder, name).select(F.lit(name).alias("table_name"), "id", "event_time")
        )
    return out


def validate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the four feeds into a clean table and a quarantine table; return the quarantine.

    One pass writes both, partitioned by ``outcome``: ``outcome=clean`` holds
    usable rows with ``event_type`` normalised, ``outcome=quarantine`` the
    rejected rows as stored with their reason. Together they hold every
    input row exactly once. Both are registered as catalog tables
    (``clean_events``, ``quarantined_events``) in a database of the run.
    """
    from eventide.plans.table_jobs import new_database

    out = f"{files.new_work_dir(spark, 'validated_feeds')}/feeds"
    rows = ops.validated(read_feeds(spark, folder))
    # With a writer for each outcome open, no task has to sort its rows by outcome.
    with session_conf(spark, spark__sql__maxConcurrentOutputFileWriters=2):
        rows.write.partitionBy("outcome").parquet(out)
    stored = rows.drop("outcome").schema
    db = new_database(spark, "validated")
    for outcome, table in (("clean", "clean_events"), ("quarantine", "quarantined_events")):
        spark.catalog.createTable(f"{db}.{table}", path=f"{out}/outcome={outcome}", source="parquet", schema=stored)
    quarantine = spark.table(f"{db}.quarantined_events")
    return quarantine.select("table_name", "batch_no", "id", "event_time", "event_type", "reason")


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored spelling of ``event_type`` per feed, its count and normal form."""
    return ops.type_variants(read_feeds(spark, folder))


def late_batch_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and tick: event-time range and whether the tick was written a day behind."""
    return ops.batch_profile(read_feeds(spark, folder).select("table_name", "batch_no", "event_time"))


def late_share_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: late ticks and rows against the designed five in 101."""
    return ops.late_share(late_batch_detection(spark, folder))


def batch_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recount of all four feeds per minute window, id and normalised event type."""
    from eventide.functions.event_types import with_normalized_type
    from eventide.functions.windows import window_start

    rows = read_feeds(spark, folder).where(F.col("event_time").isNotNull())
    rows = with_normalized_type(rows)
    keys = (window_start("event_time").alias("window_start"), "id", F.col("normalized").alias("event_type"))
    return _grouped(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events")), "window_counts")


def per_minute_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per minute of event time in each of the five tables."""
    return ops.rows_per_window(_all_tables(spark, folder))


def distinct_ids_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active ids per minute window in each table."""
    return _grouped(ops.distinct_ids_per_window(_all_tables(spark, folder)), "distinct_ids")


def approx_distinct_ids_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct active ids per minute window in each table."""
    return ops.approx_ids_per_window(_all_tables(spark, folder))


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids holding at least one percent of a table's rows."""
    return ops.hot_keys(_all_tables(spark, folder).select("table_name", "id"))


def duplicate_row_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows, repeats and the most copies of one row."""
    out = None
    for name in DEMO_TABLES:
        part = ops.duplicate_census(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def producer_tick_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks the producer skipped in each feed."""
    return ops.tick_gaps(read_feeds(spark, folder).select("table_name", "batch_no"))


#: Trigger intervals to compare, in seconds.
TRIGGER_INTERVALS = [1, 5, 10, 30, 60, 300]


def trigger_interval_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per trigger interval: empty triggers and waiting time that the arrivals of ``input_table`` would cause."""
    return ops.trigger_costs(read_table(spark, folder, INPUT_TABLE), TRIGGER_INTERVALS)


def login_error_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's logins and errors, from all four feeds, in sessions that end after ten quiet minutes."""
    usable = ops.validated(read_feeds(spark, folder)).where("outcome = 'clean'")
    kinds = {"n_logins": F.col("event_type") == "login", "n_errors": F.col("event_type") == "error"}
    return sessions(usable, kinds)


# Reference SQL (DuckDB, tables registered as views under their names).

_ALL_TABLES_SQL = """
WITH t AS (
  SELECT 'input_table' AS table_name, CAST(id AS BIGINT) AS id, timezone('UTC', event_time) AS event_time FROM input_table
  UNION ALL SELECT 'login_events', id, timezone('UTC', event_time) FROM login_events
  UNION ALL SELECT 'error_events', id, timezone('UTC', event_time) FROM error_events
  UNION ALL SELECT 'late_login_events', id, timezone('UTC', event_time) FROM late_login_events
  UNION ALL SELECT 'late_error_events', id, timezone('UTC', event_time) FROM late_error_events)
"""

_FEEDS_SQL = """
WITH f AS (
  SELECT 'login_events' AS table_name, batch_no, id, timezone('UTC', event_time) AS event_time, event_type FROM login_events
  UNION ALL SELECT 'error_events', batch_no, id, timezone('UTC', event_time), event_type FROM error_events
  UNION ALL SELECT 'late_login_events', batch_no, id, timezone('UTC', event_time), event_type FROM late_login_events
  UNION ALL SELECT 'late_error_events', batch_no, id, timezone('UTC', event_time), event_type FROM late_error_events)
"""

ROWS_PER_MINUTE_SQL = _ALL_TABLES_SQL + """
SELECT table_name, date_trunc('minute', event_time) AS window_start, count(*) AS n_rows
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""

DISTINCT_IDS_PER_MINUTE_SQL = _ALL_TABLES_SQL + """
SELECT table_name, date_trunc('minute', event_time) AS window_start, count(DISTINCT id) AS n_ids
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""

HOT_KEYS_SQL = _ALL_TABLES_SQL + """
, per AS (SELECT table_name, id, count(*) AS n_rows FROM t WHERE id IS NOT NULL GROUP BY ALL),
tot AS (SELECT table_name, count(*) AS n FROM t WHERE id IS NOT NULL GROUP BY ALL)
SELECT per.table_name, per.id, per.n_rows, per.n_rows / tot.n AS share
FROM per JOIN tot USING (table_name) WHERE per.n_rows >= 0.01 * tot.n
"""

BATCH_PROFILE_SQL = _FEEDS_SQL + """
, per AS (
  SELECT table_name, batch_no, count(*) AS n_rows, min(event_time) AS min_event_time, max(event_time) AS max_event_time
  FROM f GROUP BY ALL)
SELECT *, CASE WHEN max_event_time IS NULL THEN NULL
               ELSE max_event_time < max(max_event_time) OVER (PARTITION BY table_name) - INTERVAL 12 HOUR END AS late
FROM per
"""

LATE_SHARE_SQL = "WITH p AS (" + BATCH_PROFILE_SQL + """)
SELECT table_name, count(*) AS n_batches, count(*) FILTER (WHERE late) AS n_late_batches,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_rows) FILTER (WHERE late), 0) AS BIGINT) AS n_late_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_batch_share
FROM p GROUP BY table_name
"""

TICK_GAPS_SQL = _FEEDS_SQL + """
, span AS (SELECT table_name, min(batch_no) AS lo, max(batch_no) AS hi FROM f GROUP BY ALL),
expected AS (SELECT table_name, unnest(range(lo, hi + 1)) AS batch_no FROM span)
SELECT table_name, batch_no FROM expected
EXCEPT SELECT table_name, batch_no FROM f
"""

def _census_sql(table: str, cols: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, "
        f"CAST(sum(c) - count(*) AS BIGINT) AS n_repeats, max(c) AS max_copies "
        f"FROM (SELECT count(*) AS c FROM {table} GROUP BY {cols})"
    )


DUPLICATE_CENSUS_SQL = "\nUNION ALL\n".join(
    [_census_sql("input_table", "id, event_time")]
    + [_census_sql(t, "batch_no, id, event_time, event_type") for t in EVENT_FEEDS]
)


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: median, 99th percentile and greatest lag behind the arrival tick's newest event.

    ``n_beyond_delay`` counts rows more than ten minutes behind, the rows a
    ten-minute watermark is at risk of dropping. Evidence for choosing the
    watermark delay.
    """
    return ops.arrival_lag(read_feeds(spark, folder).select("table_name", "batch_no", "event_time"))


#: Reference SQL: triggers of every interval over the arrivals of ``input_table``, empty ones included.
TRIGGER_COSTS_SQL = """
WITH a AS (SELECT epoch_us(event_time) AS us FROM input_table WHERE event_time IS NOT NULL),
t AS (SELECT i AS d, us, CAST(floor(us / (i * 1000000.0)) AS BIGINT) + 1 AS k
      FROM a, (VALUES (1), (5), (10), (30), (60), (300)) v(i)),
r AS (SELECT d, k, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT d, max(k) - min(k) + 1 AS n_triggers, max(k) - min(k) + 1 - count(*) AS n_empty, max(n) AS max_rows
      FROM r GROUP BY d),
w AS (SELECT d, avg((k * d * 1000000 - us) / 1e6) AS wait FROM t GROUP BY d)
SELECT d AS interval_seconds, n_triggers, n_empty, n_empty / n_triggers AS empty_share, max_rows,
       wait AS avg_wait_seconds
FROM s JOIN w USING (d)
"""
