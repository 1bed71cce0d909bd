"""Monitoring reports over the logged progress of many streaming queries.

Each report reads the raw log, parses it (see :mod:`eventide.sources.progress`)
and aggregates per query, run or batch. All aggregates are combinable
(count, sum, min/max, ``min_by``/``max_by``, co-moments, quantile sketches),
so they are computed partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.windows import duration_us, window_start
from eventide.sources import files
from eventide.sources import progress as P
from eventide.sources.tables import PROGRESS_LOG, read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_progress(read_table(spark, folder, PROGRESS_LOG))


def ingest_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw log into a typed table and a quarantine of broken lines.

    Writes ``parsed`` (one row per run and batch) and ``quarantine`` under a
    fresh work folder, registers them as the tables ``progress`` and
    ``progress_quarantine`` of a database of the run, and returns the parsed
    table as written.
    """
    from eventide.plans.table_jobs import new_database

    out = files.new_work_dir(spark, "progress")
    classified = P.classify_lines(read_table(spark, folder, PROGRESS_LOG))
    # Parsed once; both tables are split from the typed rows, which need no raw text unless rejected.
    line = F.when(F.col("reason").isNotNull(), F.col("line"))
    classified = files.written(classified.withColumn("line", line), "classified")
    P.rejected_lines(classified).write.parquet(f"{out}/quarantine")
    P.dedupe_batches(classified).write.parquet(f"{out}/parsed")
    db = new_database(spark, "progress")
    spark.catalog.createTable(f"{db}.progress_quarantine", path=f"{out}/quarantine", source="parquet")
    spark.catalog.createTable(f"{db}.progress", path=f"{out}/parsed", source="parquet")
    return spark.table(f"{db}.progress")


def progress_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the ingest rejects: null, not a JSON object, or lacking id, runId or batchId."""
    return P.rejected_lines(P.classify_lines(read_table(spark, folder, PROGRESS_LOG)))


def throughput_report(spark: SparkSession, folder: str, period: str = "1 minute") -> DataFrame:
    """Rows, input and processing rate and batch duration per query and minute."""
    rows = _parsed(spark, folder)
    seconds = duration_us(period) / 1_000_000
    per = rows.groupBy("query_id", window_start("trigger_time", period).alias("period_start")).agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("num_input_rows").cast("bigint").alias("input_rows"),
        F.sum("batch_duration_ms").alias("_dur"),
        F.avg("batch_duration_ms").alias("avg_batch_duration_ms"),
    )
    return per.select(
        "query_id",
        "name",
        "period_start",
        "n_batches",
        "input_rows",
        (F.col("input_rows") / F.lit(seconds)).alias("input_rows_per_second"),
        F.when(F.col("_dur") != 0, F.col("input_rows") / (F.col("_dur") / F.lit(1000.0))).alias(
            "processed_rows_per_second"
        ),
        "avg_batch_duration_ms",
    )


def state_report_per_batch(spark: SparkSession, folder: str, span: int = 10_000) -> DataFrame:
    """State rows and memory per stateful query, run and batch, with growth.

    Growth needs the same run's previous batch. Batches are cut into spans
    of ``span`` batch ids: within a span the previous row comes from a window
    over (run, span); for a span's first row it is the last row of the
    nearest earlier span, from a small per-span summary. So no run's whole
    history is sorted in one task.
    """
    rows = _parsed(spark, folder).where(F.col("state_rows").isNotNull())
    rows = rows.withColumn("_span", F.floor(F.col("batch_id") / F.lit(span)))
    within = F.lag("state_rows").over(Window.partitionBy("run_id", "_span").orderBy("batch_id"))
    last = rows.groupBy(F.col("run_id").alias("_run"), F.col("_span").alias("_s")).agg(
        F.max_by("state_rows", "batch_id").alias("_last")
    )
    before = last.select(
        "_run", "_s", F.lag("_last").over(Window.partitionBy("_run").orderBy("_s")).alias("_prev_span_last")
    )
    joined = rows.withColumn("_within", within).join(
        before, (F.col("run_id").eqNullSafe(F.col("_run"))) & (F.col("_span") == F.col("_s")), "left"
    )
    prev = F.coalesce("_within", "_prev_span_last")
    return joined.select(
        "query_id",
        "run_id",
        "batch_id",
        "state_rows",
        "state_memory_bytes",
        (F.col("state_rows") - prev).alias("growth"),
    )


def state_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of state rows over batches per stateful query (OLS slope on batch id)."""
    rows = _parsed(spark, folder).where(F.col("state_rows").isNotNull())
    order = F.struct("batch_id", "trigger_time")
    per = rows.groupBy("query_id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("n_batches"),
        F.min_by("state_rows", order).alias("first_rows"),
        F.max_by("state_rows", order).alias("last_rows"),
        F.max("state_rows").alias("max_rows"),
        F.covar_pop(F.col("batch_id").cast("double"), F.col("state_rows").cast("double")).alias("_cov"),
        F.var_pop(F.col("batch_id").cast("double")).alias("_var"),
        F.countDistinct("batch_id").alias("_nx"),
    )
    return per.select(
        "query_id",
        "name",
        "n_batches",
        "first_rows",
        "last_rows",
        "max_rows",
        F.when(F.col("_nx") >= 2, F.col("_cov") / F.col("_var")).alias("slope"),
    )


def growing_resources_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every figure a query reports, its mean over early and late batches, and the growth between them.

    Batches up to the middle of a query's batch ids are early. Means ignore
    batches without the figure; growth is null where there is nothing to compare.
    """
    classified = P.classify_lines(read_table(spark, folder, PROGRESS_LOG))
    lines = P.dedupe_batches(classified, ("query_id", "batch_id", "line_id", "line"))
    lines = files.written(lines, "kept_lines")
    middle = lines.groupBy(F.col("query_id").alias("_query")).agg(
        ((F.min("batch_id") + F.max("batch_id")) / 2).alias("middle")
    )
    per_line = P.resource_figures(lines).groupBy("query_id", "batch_id", "line_id", "metric").agg(F.sum("value").alias("value"))
    early = F.col("batch_id") <= F.col("middle")
    means = (
        per_line.join(middle, F.col("query_id") == F.col("_query"))
        .groupBy("query_id", "metric")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.avg(F.when(early, F.col("value"))).alias("early_mean"),
            F.avg(F.when(~early, F.col("value"))).alias("late_mean"),
        )
    )
    growth = F.when(F.col("early_mean") != 0, F.col("late_mean") / F.col("early_mean"))
    return means.withColumn("growth", growth)


def watermark_timeline(spark: SparkSession, folder: str, span: str = "1 hour") -> DataFrame:
    """Watermark per query batch, flagging any step backwards.

    The greatest earlier watermark of a query is taken in two levels: a
    running maximum within each ``span`` of trigger time, and a prefix
    maximum over the query's earlier spans (one row per span), so a query
    with a long history is not sorted in one task.
    """
    rows = _parsed(spark, folder).where(F.col("watermark").isNotNull())
    rows = rows.withColumn("_span", window_start("trigger_time", span))
    within = F.max("watermark").over(
        Window.partitionBy("query_id", "_span")
        .orderBy("trigger_time", "batch_id", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_span = rows.groupBy(F.col("query_id").alias("_q"), F.col("_span").alias("_s")).agg(
        F.max("watermark").alias("_m")
    )
    earlier_spans = per_span.select(
        "_q",
        "_s",
        F.max("_m")
        .over(Window.partitionBy("_q").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    joined = rows.withColumn("_within", within).join(
        earlier_spans, F.col("query_id").eqNullSafe(F.col("_q")) & F.col("_span").eqNullSafe(F.col("_s")), "left"
    )
    earlier = F.greatest("_within", "_before")
    return joined.select(
        "query_id",
        "run_id",
        "batch_id",
        "trigger_time",
        "watermark",
        F.coalesce(F.col("watermark") < earlier, F.lit(False)).alias("moved_back"),
    )


def dropped_rows_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each stateful query reported dropping behind its watermark."""
    rows = _parsed(spark, folder).where(F.col("rows_dropped").isNotNull())
    return rows.groupBy("query_id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("rows_dropped").cast("bigint").alias("rows_dropped"),
        F.count(F.when(F.col("rows_dropped") > 0, 1)).alias("batches_with_drops"),
    )


def query_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per query, their time span, and batch ids run by more than one run."""
    rows = _parsed(spark, folder)
    per = rows.groupBy("query_id").agg(
        F.max("name").alias("name"),
        F.countDistinct("run_id").alias("n_runs"),
        F.min("trigger_time").alias("first_trigger"),
        F.max("trigger_time").alias("last_trigger"),
        F.max("batch_id").alias("max_batch_id"),
    )
    repeated = (
        rows.groupBy("query_id", "batch_id")
        .agg(F.countDistinct("run_id").alias("_runs"))
        .where(F.col("_runs") >= 2)
        .groupBy(F.col("query_id").alias("_q"))
        .agg(F.count(F.lit(1)).alias("repeated_batch_ids"))
    )
    return per.join(repeated, per["query_id"].eqNullSafe(repeated["_q"]), "left").select(
        "query_id",
        "name",
        "n_runs",
        "first_trigger",
        "last_trigger",
        "max_batch_id",
        F.coalesce("repeated_batch_ids", F.lit(0)).cast("bigint").alias("repeated_batch_ids"),
    )


def empty_batch_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each query's batches that found no new rows."""
    rows = _parsed(spark, folder)
    per = rows.groupBy("query_id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("n_batches"),
        F.count(F.when(F.col("num_input_rows") == 0, 1)).alias("n_empty"),
    )
    return per.withColumn("empty_share", F.col("n_empty") / F.col("n_batches"))


def processing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, milliseconds from the newest event time seen to the trigger."""
    rows = _parsed(spark, folder).where(F.col("event_time_max").isNotNull())
    lag_us = F.unix_micros("trigger_time") - F.unix_micros("event_time_max")
    return rows.select(
        "query_id", "run_id", "batch_id", F.floor(lag_us / F.lit(1000)).cast("bigint").alias("lag_ms")
    )


def falling_behind_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose input arrived faster than the query processed it."""
    rows = _parsed(spark, folder)
    return rows.where(
        F.col("input_rows_per_second").isNotNull()
        & F.col("processed_rows_per_second").isNotNull()
        & (F.col("input_rows_per_second") > F.col("processed_rows_per_second"))
    ).select(
        "query_id", "run_id", "batch_id", "trigger_time", "input_rows_per_second", "processed_rows_per_second"
    )


def approx_batch_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile batch duration per query.

    ``percentile_approx`` keeps a mergeable quantile sketch per query; with
    accuracy 10,000 the rank error is at most n/10,000, exact below 100 rows.
    """
    rows = _parsed(spark, folder)
    per = rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.percentile_approx("batch_duration_ms", [0.5, 0.95, 0.99], 10000).alias("_q"),
    )
    return per.select(
        "query_id",
        "n_batches",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def latest_query_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest run, batch, input, watermark and state of every streaming query."""
    rows = _parsed(spark, folder)
    order = F.struct("trigger_time", "batch_id", "run_id")
    latest = F.struct("name", "run_id", "batch_id", "trigger_time", "num_input_rows", "watermark", "state_rows")
    per = rows.groupBy("query_id").agg(
        F.max_by(latest, order).alias("_l"),
        F.countDistinct("run_id").alias("n_runs"),
    )
    return per.select(
        "query_id",
        F.col("_l.name").alias("name"),
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.batch_id").alias("batch_id"),
        F.col("_l.trigger_time").alias("trigger_time"),
        F.col("_l.num_input_rows").alias("num_input_rows"),
        F.col("_l.watermark").alias("watermark"),
        F.col("_l.state_rows").alias("state_rows"),
        "n_runs",
    )


# Reference SQL (DuckDB, the log registered as view ``progress_log``).

PARSED_PROGRESS_SQL = """
WITH l AS (
  SELECT line_id, logged_at, line,
         CASE WHEN line IS NULL THEN 'null'
              WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(line, '$.id') <> 'VARCHAR', true)
                OR coalesce(json_type(line, '$.runId') <> 'VARCHAR', true)
                OR coalesce(json_type(line, '$.batchId') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'missing_field'
         END AS reason
  FROM progress_log),
v AS (
  SELECT line_id, line->>'$.id' AS query_id, line->>'$.runId' AS run_id, line->>'$.name' AS name,
         CAST(line->>'$.timestamp' AS TIMESTAMPTZ) AS trigger_time,
         CAST(line->>'$.batchId' AS BIGINT) AS batch_id,
         CAST(line->>'$.batchDuration' AS BIGINT) AS batch_duration_ms,
         CAST(line->>'$.numInputRows' AS BIGINT) AS num_input_rows,
         CAST(line->>'$.inputRowsPerSecond' AS DOUBLE) AS input_rows_per_second,
         CAST(line->>'$.processedRowsPerSecond' AS DOUBLE) AS processed_rows_per_second,
         CAST(line->>'$.eventTime.max' AS TIMESTAMPTZ) AS event_time_max,
         CAST(line->>'$.eventTime.watermark' AS TIMESTAMPTZ) AS watermark,
         CASE WHEN json_array_length(line, '$.stateOperators') > 0 THEN
           (SELECT sum(coalesce(CAST(o->>'$.numRowsTotal' AS BIGINT), 0)) FROM unnest(CAST(line->'$.stateOperators' AS JSON[])) AS u(o)) END AS state_rows,
         CASE WHEN json_array_length(line, '$.stateOperators') > 0 THEN
           (SELECT sum(coalesce(CAST(o->>'$.memoryUsedBytes' AS BIGINT), 0)) FROM unnest(CAST(line->'$.stateOperators' AS JSON[])) AS u(o)) END AS state_memory_bytes,
         CASE WHEN json_array_length(line, '$.stateOperators') > 0 THEN
           (SELECT sum(coalesce(CAST(o->>'$.numRowsDroppedByWatermark' AS BIGINT), 0)) FROM unnest(CAST(line->'$.stateOperators' AS JSON[])) AS u(o)) END AS rows_dropped
  FROM l WHERE reason IS NULL),
parsed AS (
  SELECT query_id, run_id, name, timezone('UTC', trigger_time) AS trigger_time, batch_id, batch_duration_ms,
         num_input_rows, input_rows_per_second, processed_rows_per_second,
         timezone('UTC', event_time_max) AS event_time_max, timezone('UTC', watermark) AS watermark,
         CAST(state_rows AS BIGINT) AS state_rows, CAST(state_memory_bytes AS BIGINT) AS state_memory_bytes,
         CAST(rows_dropped AS BIGINT) AS rows_dropped, line_id
  FROM v QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY line_id) = 1)
"""

INGEST_SQL = PARSED_PROGRESS_SQL + "SELECT * FROM parsed"

LINE_ERRORS_SQL = PARSED_PROGRESS_SQL.split("v AS (")[0].rstrip().rstrip(",") + """
SELECT line_id, timezone('UTC', logged_at) AS logged_at, reason, CAST(length(line) AS INTEGER) AS n_chars
FROM l WHERE reason IS NOT NULL
"""

THROUGHPUT_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, max(name) AS name, date_trunc('minute', trigger_time) AS period_start, count(*) AS n_batches,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows, sum(num_input_rows) / 60.0 AS input_rows_per_second,
       CASE WHEN sum(batch_duration_ms) <> 0 THEN sum(num_input_rows) / (sum(batch_duration_ms) / 1000.0) END AS processed_rows_per_second,
       avg(batch_duration_ms) AS avg_batch_duration_ms
FROM parsed GROUP BY query_id, period_start
"""

STATE_REPORT_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, run_id, batch_id, state_rows, state_memory_bytes,
       state_rows - lag(state_rows) OVER (PARTITION BY run_id ORDER BY batch_id) AS growth
FROM parsed WHERE state_rows IS NOT NULL
"""

STATE_LEAK_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, max(name) AS name, count(*) AS n_batches,
       arg_min(state_rows, (batch_id, trigger_time)) AS first_rows,
       arg_max(state_rows, (batch_id, trigger_time)) AS last_rows,
       max(state_rows) AS max_rows,
       CASE WHEN count(DISTINCT batch_id) >= 2 THEN regr_slope(state_rows, batch_id) END AS slope
FROM parsed WHERE state_rows IS NOT NULL GROUP BY query_id
"""

WATERMARK_TIMELINE_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, run_id, batch_id, trigger_time, watermark,
       coalesce(watermark < max(watermark) OVER (PARTITION BY query_id ORDER BY trigger_time, batch_id, run_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS moved_back
FROM parsed WHERE watermark IS NOT NULL
"""

DROPPED_ROWS_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, max(name) AS name, count(*) AS n_batches, CAST(sum(rows_dropped) AS BIGINT) AS rows_dropped,
       count(*) FILTER (WHERE rows_dropped > 0) AS batches_with_drops
FROM parsed WHERE rows_dropped IS NOT NULL GROUP BY query_id
"""

RESTARTS_SQL = PARSED_PROGRESS_SQL + """
, rep AS (SELECT query_id, count(*) AS repeated_batch_ids FROM
            (SELECT query_id, batch_id FROM parsed GROUP BY ALL HAVING count(DISTINCT run_id) >= 2) GROUP BY query_id)
SELECT p.query_id, max(name) AS name, count(DISTINCT run_id) AS n_runs, min(trigger_time) AS first_trigger,
       max(trigger_time) AS last_trigger, max(batch_id) AS max_batch_id,
       CAST(coalesce(any_value(rep.repeated_batch_ids), 0) AS BIGINT) AS repeated_batch_ids
FROM parsed p LEFT JOIN rep USING (query_id) GROUP BY p.query_id
"""

EMPTY_SHARE_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, max(name) AS name, count(*) AS n_batches, count(*) FILTER (WHERE num_input_rows = 0) AS n_empty,
       count(*) FILTER (WHERE num_input_rows = 0) / count(*) AS empty_share
FROM parsed GROUP BY query_id
"""

PROCESSING_LAG_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, run_id, batch_id,
       CAST(floor((epoch_us(trigger_time) - epoch_us(event_time_max)) / 1000) AS BIGINT) AS lag_ms
FROM parsed WHERE event_time_max IS NOT NULL
"""

FALLING_BEHIND_SQL = PARSED_PROGRESS_SQL + """
SELECT query_id, run_id, batch_id, trigger_time, input_rows_per_second, processed_rows_per_second
FROM parsed WHERE input_rows_per_second > processed_rows_per_second
"""

LATEST_STATUS_SQL = PARSED_PROGRESS_SQL + """
, latest AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY trigger_time DESC, batch_id DESC, run_id DESC) = 1),
runs AS (SELECT query_id, count(DISTINCT run_id) AS n_runs FROM parsed GROUP BY query_id)
SELECT query_id, name, run_id, batch_id, trigger_time, num_input_rows, watermark, state_rows, n_runs
FROM latest JOIN runs USING (query_id)
"""
