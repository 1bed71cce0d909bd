"""Reports on the flagship append-mode count over the error feeds.

The flagship streams ``error_events`` and ``late_error_events`` together, one
arrival tick (``batch_no``) per micro-batch, under a 10-minute watermark, and
counts events per id and one-minute window in append mode. These jobs
explain that stream from the data: what it emits, what it drops as late,
what it still holds at the end and how its state grows. They are batch jobs
over the whole tables; see :mod:`eventide.operators.lateness` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness as L
from eventide.sources import files
from eventide.sources.tables import (
    ERROR_EVENTS,
    LATE_ERROR_EVENTS,
    LATE_LOGIN_EVENTS,
    LOGIN_EVENTS,
    read_feeds,
)

DELAY = "10 minutes"
WIDTH = "1 minute"


def _tagged(spark: SparkSession, folder: str, feeds=(ERROR_EVENTS, LATE_ERROR_EVENTS), first_input_only=False):
    rows = read_feeds(spark, folder, feeds).select("table_name", "batch_no", "id", "event_time")
    inputs = [F.col("table_name") == feeds[0]] if first_input_only else None
    marks = files.written(L.tick_marks(rows, delay=DELAY, inputs=inputs), "ticks")
    return L.tag_rows(rows, marks, width=WIDTH), marks


def union_append_model(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised counts of the flagship, derived from the data (no stream)."""
    tagged, _ = _tagged(spark, folder)
    return L.emitted_counts(tagged)


def first_input_append_model(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised counts when only ``error_events`` carries the watermark."""
    tagged, _ = _tagged(spark, folder, first_input_only=True)
    return L.emitted_counts(tagged)


def login_append_model(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised counts of the flagship rules over the two login feeds."""
    tagged, _ = _tagged(spark, folder, feeds=(LOGIN_EVENTS, LATE_LOGIN_EVENTS))
    return L.emitted_counts(tagged)


def lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival tick of the error feeds: watermark in force, rows read, rows dropped."""
    tagged, marks = _tagged(spark, folder)
    return L.lateness_per_tick(tagged, marks)


def state_growth_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Window-and-id rows in append-mode state after each tick; levels off."""
    tagged, marks = _tagged(spark, folder)
    return L.append_state_growth(tagged, marks)


def complete_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Window-and-id rows in complete-mode state after each tick; never falls."""
    tagged, marks = _tagged(spark, folder)
    return L.complete_state_growth(tagged, marks)


def append_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose finalised count differs from the full count, and why."""
    tagged, _ = _tagged(spark, folder)
    per = L.loss_per_window(tagged)
    return per.where(F.col("n_emitted") != F.col("n_all")).select(
        "window_start", "id", "n_all", "n_emitted", "n_dropped", "n_open"
    )


def append_accounting_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row proving every input row is emitted, open, dropped or untimed."""
    tagged, _ = _tagged(spark, folder)
    return L.accounting(tagged)


def open_state_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per window still open at the end: distinct ids (null is one) and events."""
    tagged, _ = _tagged(spark, folder)
    per_key = L.open_counts(tagged)
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_events").cast("bigint").alias("n_events")
    )


def watermark_placement_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose counts differ between a watermark after the union and on the first input.

    Both watermarks follow from one summary per tick and feed; each row then
    gets its fate under both, and one aggregation counts them side by side.
    """
    rows = read_feeds(spark, folder, (ERROR_EVENTS, LATE_ERROR_EVENTS)).select("table_name", "batch_no", "id", "event_time")
    newest = rows.groupBy("table_name", "batch_no").agg(F.max("event_time").alias("event_time"))
    newest = files.written(newest, "newest")
    union = files.written(L.tick_marks(newest, delay=DELAY), "ticks")
    first = files.written(L.tick_marks(newest, delay=DELAY, inputs=[F.col("table_name") == ERROR_EVENTS]), "ticks")
    fates = L.tag_rows(rows, union, width=WIDTH).select("batch_no", "id", "event_time", F.col("emitted").alias("in_union"))
    counts = L.tag_rows(fates, first, width=WIDTH).where("in_union or emitted").groupBy("window_start", "id").agg(
        F.count_if("in_union").alias("n_union"), F.count_if("emitted").alias("n_first_input")
    )
    return counts.where("n_union != n_first_input")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the same per-tick rules directly; the tests compare the jobs with it.

def _rules_sql(on_time: str, late: str, first_input_only: bool = False) -> str:
    mover = f"CASE WHEN src = '{on_time}' THEN event_time END" if first_input_only else "event_time"
    return f"""
WITH feed AS (
  SELECT '{on_time}' AS src, batch_no, id, timezone('UTC', event_time) AS event_time FROM {on_time}
  UNION ALL
  SELECT '{late}' AS src, batch_no, id, timezone('UTC', event_time) AS event_time FROM {late}),
peaks AS (
  SELECT batch_no, count(*) AS n_rows, max({mover}) AS mx FROM feed GROUP BY batch_no),
running AS (
  SELECT batch_no, n_rows,
         max(date_trunc('millisecond', mx) - INTERVAL 10 MINUTE)
           OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
  FROM peaks),
marks AS (
  SELECT batch_no, n_rows, mark,
         lag(mark, 1) OVER (ORDER BY batch_no) AS watermark,
         lag(mark, 2) OVER (ORDER BY batch_no) AS drop_cutoff,
         max(mark) OVER () AS final_mark
  FROM running),
tagged AS (
  SELECT f.*, m.watermark, m.drop_cutoff, m.final_mark,
         date_trunc('minute', f.event_time) AS window_start,
         date_trunc('minute', f.event_time) + INTERVAL 1 MINUTE AS window_end,
         f.event_time IS NOT NULL
           AND coalesce(date_trunc('minute', f.event_time) + INTERVAL 1 MINUTE <= m.drop_cutoff, false) AS dropped
  FROM feed f JOIN marks m USING (batch_no)),
fates AS (
  SELECT *, event_time IS NOT NULL AND NOT dropped AND coalesce(window_end <= final_mark, false) AS emitted,
         event_time IS NOT NULL AND NOT dropped AND NOT coalesce(window_end <= final_mark, false) AS open
  FROM tagged)
"""


UNION_RULES_SQL = _rules_sql("error_events", "late_error_events")
FIRST_INPUT_RULES_SQL = _rules_sql("error_events", "late_error_events", first_input_only=True)
LOGIN_RULES_SQL = _rules_sql("login_events", "late_login_events")

EMITTED_COUNTS_SQL = UNION_RULES_SQL + """
SELECT window_start, id, count(*) AS n_events FROM fates WHERE emitted GROUP BY window_start, id
"""

FIRST_INPUT_EMITTED_COUNTS_SQL = FIRST_INPUT_RULES_SQL + """
SELECT window_start, id, count(*) AS n_events FROM fates WHERE emitted GROUP BY window_start, id
"""

LOGIN_EMITTED_COUNTS_SQL = LOGIN_RULES_SQL + """
SELECT window_start, id, count(*) AS n_events FROM fates WHERE emitted GROUP BY window_start, id
"""

LATENESS_PER_TICK_SQL = UNION_RULES_SQL + """
SELECT batch_no, any_value(watermark) AS watermark, count(*) AS n_rows,
       count(*) FILTER (WHERE dropped) AS n_dropped
FROM fates GROUP BY batch_no
"""

APPEND_STATE_ROWS_SQL = UNION_RULES_SQL + """
SELECT m.batch_no, count(DISTINCT CASE WHEN t.batch_no IS NOT NULL THEN (t.window_start, t.id) END) AS state_rows
FROM marks m LEFT JOIN tagged t
  ON t.batch_no <= m.batch_no AND t.event_time IS NOT NULL AND NOT t.dropped
 AND (m.watermark IS NULL OR t.window_end > m.watermark)
GROUP BY m.batch_no
"""

COMPLETE_STATE_ROWS_SQL = UNION_RULES_SQL + """
SELECT m.batch_no, count(DISTINCT CASE WHEN t.batch_no IS NOT NULL THEN (t.window_start, t.id) END) AS state_rows
FROM marks m LEFT JOIN tagged t ON t.batch_no <= m.batch_no AND t.event_time IS NOT NULL
GROUP BY m.batch_no
"""

LOSS_AUDIT_SQL = UNION_RULES_SQL + """
SELECT window_start, id, count(*) AS n_all,
       count(*) FILTER (WHERE emitted) AS n_emitted,
       count(*) FILTER (WHERE dropped) AS n_dropped,
       count(*) FILTER (WHERE open) AS n_open
FROM fates WHERE event_time IS NOT NULL
GROUP BY window_start, id
HAVING count(*) FILTER (WHERE emitted) <> count(*)
"""

ACCOUNTING_SQL = UNION_RULES_SQL + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS n_null_time,
       count(*) FILTER (WHERE emitted) AS n_emitted,
       count(*) FILTER (WHERE open) AS n_open,
       count(*) FILTER (WHERE dropped) AS n_dropped
FROM fates
"""

OPEN_STATE_PER_WINDOW_SQL = UNION_RULES_SQL + """
SELECT window_start, count(DISTINCT (id, 0)) AS n_keys, count(*) AS n_events
FROM fates WHERE open GROUP BY window_start
"""

WATERMARK_PLACEMENT_DIFF_SQL = """
WITH a AS (""" + EMITTED_COUNTS_SQL + """),
b AS (""" + FIRST_INPUT_EMITTED_COUNTS_SQL + """)
SELECT coalesce(a.window_start, b.window_start) AS window_start,
       CASE WHEN a.window_start IS NOT NULL THEN a.id ELSE b.id END AS id,
       coalesce(a.n_events, 0) AS n_union, coalesce(b.n_events, 0) AS n_first_input
FROM a FULL OUTER JOIN b ON a.window_start = b.window_start AND a.id IS NOT DISTINCT FROM b.id
WHERE coalesce(a.n_events, 0) <> coalesce(b.n_events, 0)
"""


def clean_feed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised counts per window, id and normalised type over the validated four feeds.

    The batch statement of what :func:`eventide.plans.stream_jobs.clean_feed_window_counts`
    emits: only accepted rows exist for the stream, so they alone move the
    watermark.
    """
    from eventide.operators.feeds import validated
    from eventide.sources.tables import EVENT_FEEDS

    good = validated(read_feeds(spark, folder, EVENT_FEEDS)).where(F.col("outcome") == "clean")
    rows = good.select("batch_no", "id", "event_time", "event_type")
    marks = files.written(L.tick_marks(rows, delay=DELAY), "ticks")
    tagged = L.tag_rows(rows, marks, width=WIDTH)
    return L.emitted_counts(tagged, keys=("id", "event_type"))


#: Candidate watermark delays for the trade-off report.
CANDIDATE_DELAYS = ["1 minute", "2 minutes", "5 minutes", "10 minutes", "20 minutes", "30 minutes"]


def watermark_delay_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the flagship would drop, emit and leave open under several watermark delays.

    Helps choose the delay: the rows dropped at 10 minutes against what a
    shorter or longer delay would drop or hold back.
    """
    rows = read_feeds(spark, folder, (ERROR_EVENTS, LATE_ERROR_EVENTS))
    return L.delay_tradeoff(files.written(L.tick_windows(rows, width=WIDTH), "tick-windows"), CANDIDATE_DELAYS, width=WIDTH)


DELAY_TRADEOFF_SQL = """
WITH feed AS (
  SELECT batch_no, id, timezone('UTC', event_time) AS event_time FROM error_events
  UNION ALL SELECT batch_no, id, timezone('UTC', event_time) FROM late_error_events),
delays AS (SELECT unnest([1, 2, 5, 10, 20, 30]) AS delay_minutes),
peaks AS (SELECT batch_no, max(event_time) AS mx FROM feed GROUP BY batch_no),
running AS (
  SELECT d.delay_minutes, p.batch_no,
         max(date_trunc('millisecond', p.mx) - to_minutes(d.delay_minutes))
           OVER (PARTITION BY d.delay_minutes ORDER BY p.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
  FROM peaks p, delays d),
marks AS (
  SELECT delay_minutes, batch_no, lag(mark, 2) OVER (PARTITION BY delay_minutes ORDER BY batch_no) AS drop_cutoff,
         max(mark) OVER (PARTITION BY delay_minutes) AS final_mark
  FROM running),
tagged AS (
  SELECT m.delay_minutes, f.event_time,
         date_trunc('minute', f.event_time) + INTERVAL 1 MINUTE AS window_end, m.drop_cutoff, m.final_mark
  FROM feed f JOIN marks m USING (batch_no))
SELECT CAST(delay_minutes AS BIGINT) AS delay_minutes, count(*) AS n_rows,
       count(*) FILTER (WHERE event_time IS NOT NULL AND coalesce(window_end <= drop_cutoff, false)) AS n_dropped,
       count(*) FILTER (WHERE event_time IS NOT NULL AND NOT coalesce(window_end <= drop_cutoff, false)
                        AND coalesce(window_end <= final_mark, false)) AS n_emitted,
       count(*) FILTER (WHERE event_time IS NOT NULL AND NOT coalesce(window_end <= drop_cutoff, false)
                        AND NOT coalesce(window_end <= final_mark, false)) AS n_open
FROM tagged GROUP BY delay_minutes
"""
