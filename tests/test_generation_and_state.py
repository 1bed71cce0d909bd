"""Bulk generation, late-tick injection, table creation and state read-back."""

import hashlib

import pytest
from pyspark.sql import functions as F
from eventide.operators.generate import generate_events, inject_late_batches


def test_generated_ids_repeat_across_engines(spark):
    df = generate_events(spark, ticks=10, start="2026-03-02 08:00:00", event_type="login")
    rows = df.orderBy("batch_no").collect()
    assert len(rows) == 2000
    assert {r.batch_no for r in rows} == set(range(10))
    by_n = df.withColumn("n", F.monotonically_increasing_id())
    assert by_n.where("id < 0 or id > 99").count() == 0
    got = sorted(r.id for r in spark.range(2000).select(
        (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit("42"), F.lit("login"), F.col("id").cast("string"))), 1, 8), 16, 10).cast("bigint") % 100).alias("id")
    ).collect())
    want = sorted(int(hashlib.md5(f"42:login:{n}".encode()).hexdigest()[:8], 16) % 100 for n in range(2000))
    assert got == want == sorted(r.id for r in rows)
    times = df.groupBy("batch_no").agg(F.countDistinct("event_time").alias("k")).collect()
    assert all(r.k == 1 for r in times)


def test_inject_late_batches_moves_whole_ticks(spark):
    base = generate_events(spark, ticks=300, start="2026-03-02 08:00:00", event_type="error", rows_per_tick=3)
    moved = inject_late_batches(base, seed=42, feed="error")
    joined = base.withColumn("k", F.monotonically_increasing_id()).join(
        moved.withColumn("k", F.monotonically_increasing_id()).withColumnRenamed("event_time", "t2"), ["k", "batch_no", "id", "event_type"]
    )
    per_tick = joined.groupBy("batch_no").agg(
        F.countDistinct((F.unix_micros("event_time") - F.unix_micros("t2"))).alias("shifts"),
        F.max(F.unix_micros("event_time") - F.unix_micros("t2")).alias("shift"),
    ).collect()
    assert all(r.shifts == 1 for r in per_tick)
    late = {r.batch_no for r in per_tick if r.shift == 86_400_000_000}
    want = {b for b in range(300) if int(hashlib.md5(f"42:error:{b}".encode()).hexdigest()[:8], 16) % 101 > 95}
    assert late == want
    assert all(r.shift in (0, 86_400_000_000) for r in per_tick)
