import hashlib

import pytest
from pyspark.sql import functions as F
from eventide.functions.hashing import md5_bucket
from eventide.functions.windows import duration_us, shift, truncate_ms, window_start
from tests.helpers import ts


def test_duration_parsing():
    assert duration_us("1 minute") == 60_000_000
    assert duration_us("10 minutes") == 600_000_000
    assert duration_us("1 day") == 86_400_000_000
    assert duration_us("5 seconds") == 5_000_000
    with pytest.raises(ValueError):
        duration_us("soon")


def test_window_start_matches_spark_window(spark):
    rows = [
        (ts("2026-03-02 08:00:00"),),
        (ts("2026-03-02 08:00:59.999999"),),
        (ts("2026-03-02 08:01:00"),),
        (ts("1969-12-31 23:59:30"),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(window_start("t").alias("a"), F.window("t", "1 minute").start.alias("b")).collect()
    for a, b in got:
        assert a == b


def test_shift_and_truncate(spark):
    df = spark.createDataFrame([(ts("2026-03-02 08:00:00.123456"),)], "t timestamp")
    r = df.select(shift("t", "-1 day").alias("s"), truncate_ms("t").alias("m")).first()
    assert r.s.replace(tzinfo=None) == ts("2026-03-01 08:00:00.123456").replace(tzinfo=None)
    assert r.m.microsecond == 123000


def test_md5_bucket_matches_python(spark):
    df = spark.range(50).select(F.col("id"), md5_bucket(42, "error", F.col("id"), 101).alias("b"))
    for row in df.collect():
        digest = hashlib.md5(f"42:error:{row.id}".encode()).hexdigest()
        assert row.b == int(digest[:8], 16) % 101
