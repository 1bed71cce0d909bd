"""Counting, for each probe event, the same key's events in a time range before it.

For every error event the job needs the number of login events of the same
id in ``[t - range, t]``. Pairing each error with each login of its id would
emit a number of pairs quadratic in the busiest id. Instead the count is a
difference of two running totals, ``logins(id, <= t) - logins(id, < t - range)``,
and running totals are taken in two levels so a hot id is never one task:

1. Within a time bucket: a running count over the bucket's logins and probe
   points, ordered by time (window partitioned by id and bucket).
2. Across buckets: per id, the logins of all earlier buckets, a running sum
   over the per-(id, bucket) login counts, a table with at most one row per
   id and bucket.

Logins of one id and time are counted before they are shuffled, and duplicate
probes (identical id and time) are counted once and joined back, where Spark
splits a partition that many of them share. Buckets of one second bound what
any task sorts to the distinct times of one id in one second, while the
per-id prefix table stays at most one row per second of history with data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.windows import duration_us

_BEFORE, _LOGIN, _AT = -1, 0, 1


def trailing_counts(
    probes: DataFrame,
    events: DataFrame,
    key: str = "id",
    time_col: str = "event_time",
    span: str = "10 minutes",
    bucket: str = "1 second",
    count_col: str = "n_logins",
) -> DataFrame:
    """``probes`` rows (with non-null key and time) plus ``count_col``: events in ``[t - span, t]``."""
    span_us, bucket_us = duration_us(span), duration_us(bucket)
    p = probes.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    keys = p.select(F.col(key).alias("k"), F.unix_micros(time_col).alias("t")).distinct()
    ends = F.array(
        F.struct((F.col("t") - F.lit(span_us)).alias("at"), F.lit(_BEFORE).alias("kind")),
        F.struct(F.col("t").alias("at"), F.lit(_AT).alias("kind")),
    )
    points = keys.select("k", F.inline(ends)).withColumn("n", F.lit(0).cast("bigint"))
    timed = events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    per_time = timed.groupBy(F.col(key).alias("k"), F.unix_micros(time_col).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    ev = per_time.select("k", "at", F.lit(_LOGIN).alias("kind"), "n")
    marks = points.unionByName(ev).withColumn("b", F.floor(F.col("at") / F.lit(bucket_us)).cast("bigint"))
    # Holds for every mark. Said here, it holds in both uses of them below, and Spark shuffles them once for both.
    marks = marks.where(F.col("k").isNotNull() & F.col("b").isNotNull())

    in_bucket = Window.partitionBy("k", "b").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = marks.withColumn("within", F.sum("n").over(in_bucket))

    # The last running count is the bucket's total; taken from there, the marks are shuffled once.
    per_bucket = running.groupBy("k", "b").agg(F.max("within").alias("n"))
    earlier = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("k", "b", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    probe_time = F.when(F.col("kind") == _BEFORE, F.col("at") + F.lit(span_us)).otherwise(F.col("at"))
    totals = (
        running.where(F.col("kind") != _LOGIN)
        .join(prefix, ["k", "b"])
        .select("k", probe_time.alias("t"), "kind", (F.col("before") + F.col("within")).alias("total"))
    )
    per_key = totals.groupBy("k", "t").agg(
        (F.sum(F.when(F.col("kind") == _AT, F.col("total"))) - F.sum(F.when(F.col("kind") == _BEFORE, F.col("total"))))
        .cast("bigint")
        .alias(count_col)
    )
    joined = p.withColumn("_t", F.unix_micros(time_col)).join(
        per_key, (F.col(key) == F.col("k")) & (F.col("_t") == F.col("t"))
    )
    return joined.drop("k", "t", "_t")
