"""Parsing logged ``StreamingQueryProgress`` events.

A poller logs each progress event of a streaming query as one compact JSON
line. Lines are parsed once into Spark's VARIANT type (JVM-side, no Python),
checked for the fields every report needs, and typed with a fixed schema.
Repeated logging of one batch (same run and batch id) is collapsed to the
line logged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STATE_OPS = "array<struct<numRowsTotal:bigint,memoryUsedBytes:bigint,numRowsDroppedByWatermark:bigint>>"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

PARSED_COLUMNS = (
    "query_id",
    "run_id",
    "name",
    "trigger_time",
    "batch_id",
    "batch_duration_ms",
    "num_input_rows",
    "input_rows_per_second",
    "processed_rows_per_second",
    "event_time_max",
    "watermark",
    "state_rows",
    "state_memory_bytes",
    "rows_dropped",
    "line_id",
)


def _kind(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _sum_of(ops: Column, field: str) -> Column:
    total = F.aggregate(ops, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[field], F.lit(0).cast("bigint")))
    return F.when(ops.isNotNull() & (F.size(ops) > 0), total)


def _spread(lines: DataFrame) -> DataFrame:
    """Spread a log stored in few files over all cores before parsing.

    Parsing dominates the cost; a log already split into at least as many
    partitions as the cluster has cores is left as it is.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every logged line with ``reason`` (null when usable) and its typed fields.

    Reasons, first that applies: ``null`` (no line), ``not_json`` (does not
    parse as a JSON object), ``missing_field`` (no string ``id``, no string
    ``runId`` or no integer ``batchId``).
    """
    v = F.col("_v")
    parsed = _spread(lines).withColumn("_v", F.try_parse_json("line"))
    has_fields = (
        F.coalesce(_kind(v, "$.id") == "STRING", F.lit(False))
        & F.coalesce(_kind(v, "$.runId") == "STRING", F.lit(False))
        & F.coalesce(_kind(v, "$.batchId").isin(*_INTEGER_TYPES), F.lit(False))
    )
    # Only a line that lacks a field needs the (costlier) check that it is an
    # object at all; CASE evaluates its branches in order.
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(has_fields, F.lit(None).cast("string"))
        .when(~is_object, F.lit("not_json"))
        .otherwise(F.lit("missing_field"))
    )
    ops = _get(v, "$.stateOperators", _STATE_OPS)
    return parsed.select(
        "line_id",
        "logged_at",
        "line",
        reason.alias("reason"),
        _get(v, "$.id", "string").alias("query_id"),
        _get(v, "$.runId", "string").alias("run_id"),
        _get(v, "$.name", "string").alias("name"),
        F.try_to_timestamp(_get(v, "$.timestamp", "string")).alias("trigger_time"),
        _get(v, "$.batchId", "bigint").alias("batch_id"),
        _get(v, "$.batchDuration", "bigint").alias("batch_duration_ms"),
        _get(v, "$.numInputRows", "bigint").alias("num_input_rows"),
        _get(v, "$.inputRowsPerSecond", "double").alias("input_rows_per_second"),
        _get(v, "$.processedRowsPerSecond", "double").alias("processed_rows_per_second"),
        F.try_to_timestamp(_get(v, "$.eventTime.max", "string")).alias("event_time_max"),
        F.try_to_timestamp(_get(v, "$.eventTime.watermark", "string")).alias("watermark"),
        _sum_of(ops, "numRowsTotal").alias("state_rows"),
        _sum_of(ops, "memoryUsedBytes").alias("state_memory_bytes"),
        _sum_of(ops, "numRowsDroppedByWatermark").alias("rows_dropped"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: unusable lines with their reason and length."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "logged_at", "reason", F.length("line").cast("int").alias("n_chars")
    )


def dedupe_batches(classified: DataFrame, columns: tuple[str, ...] = PARSED_COLUMNS) -> DataFrame:
    """One row of ``columns`` per (run, batch) among usable lines, from the earliest line_id.

    ``min_by`` is an ordinary aggregate, so repeats are combined map-side
    before the shuffle on ``(run_id, batch_id)``. Unusable lines take part
    with a null ordering (ignored by ``min_by``) and their groups are dropped
    after the aggregation, so no filter on parsed fields is pushed below the
    spread of the parsing work.
    """
    usable = F.col("reason").isNull()
    payload = F.struct(*[F.col(c) for c in columns])
    first = classified.groupBy("run_id", "batch_id").agg(
        F.min_by(payload, F.when(usable, F.col("line_id"))).alias("_p"),
        F.max(usable.cast("int")).alias("_usable"),
    )
    return first.where(F.col("_usable") == 1).select(*[F.col(f"_p.{c}").alias(c) for c in columns])


def parse_progress(lines: DataFrame) -> DataFrame:
    """Typed, deduplicated progress rows (without writing anything)."""
    return dedupe_batches(classify_lines(lines))


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")


def _figures(members: Column, prefix: str) -> Column:
    """The numbers among the members of a JSON object, as ``(metric, value)`` named after them."""
    numbers = F.filter(F.map_entries(members), lambda m: F.coalesce(_is_number(m["value"]), F.lit(False)))
    named = F.transform(
        numbers,
        lambda m: F.struct(
            F.concat(F.lit(prefix), m["key"]).alias("metric"), F.try_variant_get(m["value"], "$", "double").alias("value")
        ),
    )
    return F.coalesce(named, F.array().cast("array<struct<metric:string,value:double>>"))


def resource_figures(lines: DataFrame) -> DataFrame:
    """Every resource figure in logged progress: ``(..., metric, value)`` for each row of ``lines``.

    Figures are the batch duration, the members of ``durationMs``, and those of
    the state operators and of their custom metrics, whatever their names; one
    operator after the other, so a metric can occur more than once per line.
    """
    members = "map<string,variant>"
    v = F.col("_v")
    duration = F.create_map(F.lit("batchDuration"), _get(v, "$.batchDuration", "variant"))
    phases = _get(v, "$.durationMs", members)
    operators = F.coalesce(_get(v, "$.stateOperators", "array<variant>"), F.array().cast("array<variant>"))
    per_operator = F.flatten(
        F.transform(
            operators,
            lambda o: F.concat(
                _figures(_get(o, "$", members), "stateOperators."),
                _figures(_get(o, "$.customMetrics", members), "stateOperators.customMetrics."),
            ),
        )
    )
    figures = F.concat(_figures(duration, ""), _figures(phases, "durationMs."), per_operator)
    others = [c for c in lines.columns if c != "line"]
    return lines.withColumn("_v", F.try_parse_json("line")).select(*others, F.inline(figures))
