"""A durable per-window, per-key count table kept current by a stream.

Each micro-batch counts its rows per window and key and merges the counts
into a Parquet results table partitioned by window minute. Only the minute
partitions the batch touched are rewritten, using Spark's dynamic partition
overwrite, so the cost of a batch follows the windows it touches, not the
size of the table.

Every stored row remembers the last micro-batch that changed it. When a
micro-batch is replayed after a failure, keys it already merged are left
alone, so no row is counted twice even if the earlier attempt committed
only some partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.windows import duration_us, window_start
from eventide.sources import files

RESULT_SCHEMA = "window_start timestamp, id bigint, n_events bigint, last_batch_id bigint, window_minute bigint"


def _read_results(spark: SparkSession, table_dir: str) -> DataFrame:
    if not files.exists(spark, table_dir):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(table_dir)


def upsert_window_counts(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    staging_dir: str,
    time_col: str = "event_time",
    key: str = "id",
    width: str = "1 minute",
) -> None:
    """Merge one micro-batch's counts into the results table at ``table_dir``.

    The merged partitions are first written aside, then moved into the table.
    A replayed micro-batch takes the finished ones from there: the table may
    have lost a partition that the failed attempt was about to replace.
    """
    spark = batch.sparkSession
    stage = f"{staging_dir.rstrip('/')}/batch={batch_id}"
    if not files.exists(spark, f"{stage}/_SUCCESS"):
        counts = batch.where(F.col(time_col).isNotNull()).groupBy(
            window_start(time_col, width).alias("window_start"), F.col(key).alias("id")
        )
        minute = F.floor(F.unix_micros("window_start") / F.lit(duration_us(width))).cast("bigint")
        delta = counts.agg(F.count(F.lit(1)).alias("n_new")).withColumn("window_minute", minute)
        _merged(delta, batch_id, table_dir).write.mode("overwrite").parquet(stage)
    (
        spark.read.schema(RESULT_SCHEMA).parquet(stage)
        .hint("rebalance", "window_minute")  # splits a minute with many ids over several tasks and files
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_minute")
        .parquet(table_dir)
    )


def _merged(delta: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """All rows of the minutes that ``delta`` touches, with its counts added once."""
    touched = delta.select("window_minute").distinct()
    current = _read_results(delta.sparkSession, table_dir).join(touched, "window_minute", "left_semi")
    merged = current.alias("c").join(
        delta.alias("d"),
        (F.col("c.window_minute") == F.col("d.window_minute")) & F.col("c.id").eqNullSafe(F.col("d.id")),
        "full_outer",
    )
    already = F.coalesce(F.col("c.last_batch_id") >= F.lit(batch_id), F.lit(False))
    new_total = F.coalesce(F.col("c.n_events"), F.lit(0)) + F.when(already, F.lit(0)).otherwise(
        F.coalesce(F.col("d.n_new"), F.lit(0))
    )
    changed = F.col("d.n_new").isNotNull() & ~already
    return merged.select(
        F.coalesce(F.col("c.window_start"), F.col("d.window_start")).alias("window_start"),
        F.when(F.col("c.window_minute").isNotNull(), F.col("c.id")).otherwise(F.col("d.id")).alias("id"),
        new_total.cast("bigint").alias("n_events"),
        F.when(changed, F.lit(batch_id)).otherwise(F.col("c.last_batch_id")).cast("bigint").alias("last_batch_id"),
        F.coalesce(F.col("c.window_minute"), F.col("d.window_minute")).alias("window_minute"),
    )


def start_upsert_stream(stream: DataFrame, table_dir: str, staging_dir: str, checkpoint: str, **kwargs):
    """Start a stream whose every micro-batch is merged into the results table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_window_counts(batch, batch_id, table_dir, staging_dir, **kwargs)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """The results table as ``(window_start, id, n_events)``."""
    return _read_results(spark, table_dir).select("window_start", "id", "n_events")
