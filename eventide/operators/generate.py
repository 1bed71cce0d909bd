"""Generating and reshaping event rows in bulk.

The original producer appended a few hundred rows every few seconds from a
driver loop. Here a whole feed is built or altered by one Spark job: ids come
from a repeatable hash of the seed, feed name and row number, ticks from the
row number, and late ticks are chosen by a hash of the tick number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import md5_bucket
from eventide.functions.windows import duration_us, shift


def late_tick(seed: int, feed: str, tick_col: str = "batch_no", modulus: int = 101, above: int = 95):
    """True for ticks written late: ``md5("seed:feed:tick")[:8] % modulus > above`` (5 in 101)."""
    return md5_bucket(seed, feed, F.col(tick_col), modulus) > F.lit(above)


def inject_late_batches(
    df: DataFrame,
    seed: int = 42,
    feed: str = "error",
    by: str = "1 day",
    tick_col: str = "batch_no",
    time_col: str = "event_time",
) -> DataFrame:
    """Back-date every row of the chosen ticks by ``by``; other rows pass unchanged.

    A narrow, per-row projection: no row is added, removed or moved between
    partitions, and only ``time_col`` changes.
    """
    moved = F.when(late_tick(seed, feed, tick_col), shift(time_col, f"-{by}")).otherwise(F.col(time_col))
    return df.select(*[moved.alias(c) if c == time_col else F.col(c) for c in df.columns])


def generate_events(
    spark: SparkSession,
    ticks: int | None,
    start: str,
    event_type: str,
    rows_per_tick: int = 200,
    n_ids: int = 100,
    tick: str = "5 seconds",
    seed: int = 42,
    feed: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """A whole feed in one job: ``(batch_no, id, event_time, event_type)``.

    Row ``n`` belongs to tick ``n div rows_per_tick``, gets the tick's time
    ``start + tick * batch_no`` and an id ``md5(seed:feed:n) % n_ids``; the
    feed is named after its event type by default. ``n_rows`` gives the size
    instead of ``ticks``; the last tick may then be short. ``spark.range``
    splits the rows across tasks, so the size is unbounded by any single task.
    """
    n = F.col("id")
    batch = F.floor(n / F.lit(rows_per_tick)).cast("bigint")
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    return spark.range(ticks * rows_per_tick if n_rows is None else n_rows).select(
        batch.alias("batch_no"),
        md5_bucket(seed, feed or event_type, n, n_ids).cast("bigint").alias("id"),
        F.timestamp_micros(start_us + batch * F.lit(duration_us(tick))).alias("event_time"),
        F.lit(event_type).alias("event_type"),
    )
