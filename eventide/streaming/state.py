"""Reading what a stateful streaming query holds in its state store.

The ``statestore`` data source reads the state of a query's checkpoint as a
table, distributed over its state partitions, for the latest committed
micro-batch or a chosen one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def window_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """``(window_start, id, n_events)`` held by a window-count query after ``batch_id``."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)
    return state.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.id").alias("id"),
        F.col("value.count").alias("n_events"),
    )


def state_per_window(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Per window still in state: distinct keys (a null id is one key) and events."""
    per_key = window_state(spark, checkpoint, batch_id)
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_events").cast("bigint").alias("n_events")
    )
