"""Sessions of activity: unbroken runs of one key's events without a long gap.

All events of a key in one epoch-aligned bucket as wide as the gap are less
than a gap apart, so they belong to one session. Counting them per bucket is
an ordinary aggregation, combined before the shuffle however busy a key is;
only the buckets, one row per key and gap of time, are then sorted to join
those that touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.windows import duration_us, window_start


def sessions(events: DataFrame, measures: dict[str, Column], key: str = "id", time_col: str = "event_time", gap: str = "10 minutes") -> DataFrame:
    """``(key, session_start, session_end, *measures)``, one row per key and session.

    An event opens a session when it comes ``gap`` or more after its key's
    previous one. ``measures`` maps column names to conditions whose rows are
    counted. Rows without a time are left out; a null key is a key of its own.
    """
    counted = [F.count_if(condition).alias(name) for name, condition in measures.items()]
    buckets = events.where(F.col(time_col).isNotNull()).groupBy(key, window_start(time_col, gap).alias("_bucket")).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *counted
    )
    in_order = Window.partitionBy(key).orderBy("_bucket")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    opens = F.when(pause < F.lit(duration_us(gap)), 0).otherwise(1)
    numbered = buckets.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    return (
        numbered.groupBy(key, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            *[F.sum(name).cast("bigint").alias(name) for name in measures],
        )
        .drop("_session")
    )
