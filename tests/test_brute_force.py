"""Queries without reference SQL, checked against brute-force Python over the same rows."""

import json
import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.range_counts import trailing_counts
from eventide.operators.sessions import sessions
from eventide.plans import feed_reports as FR
from eventide.plans import progress_reports as PR
from eventide.sources import files
from eventide.sources.tables import EVENT_FEEDS, FEED_EVENT_TYPE
from eventide.streaming.upsert import read_results, upsert_window_counts
from tests.helpers import ts


def _norm(v):
    return None if v is None else unicodedata.normalize("NFKC", v).strip().lower()


def _feed_rows(folder):
    for name in EVENT_FEEDS:
        for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            yield name, r


def _expected_reason(name, r):
    if r["id"] is None:
        return "null_id"
    if r["event_time"] is None:
        return "null_event_time"
    if r["event_type"] is None:
        return "null_event_type"
    if _norm(r["event_type"]) != FEED_EVENT_TYPE[name]:
        return "bad_event_type"
    return None


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_validate_event_rows(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = Counter()
    for name, r in _feed_rows(folder):
        reason = _expected_reason(name, r)
        if reason:
            want[(name, r["batch_no"], r["id"], r["event_type"], reason)] += 1
    got = Counter(
        (r.table_name, r.batch_no, r.id, r.event_type, r.reason)
        for r in FR.validate_event_rows(spark, folder).collect()
    )
    assert got == want


def test_event_type_variants(spark, odd):
    want = Counter((name, r["event_type"]) for name, r in _feed_rows(odd))
    rows = FR.event_type_variants(spark, odd).collect()
    assert {(r.table_name, r.event_type): r.n_rows for r in rows} == dict(want)
    for r in rows:
        assert r.normalized == _norm(r.event_type)
        assert r.is_canonical == (r.normalized == FEED_EVENT_TYPE[r.table_name])


def test_batch_window_counts(spark, odd):
    want = Counter()
    for _, r in _feed_rows(odd):
        if r["event_time"] is None:
            continue
        start = r["event_time"].replace(second=0, microsecond=0)
        want[(start.replace(tzinfo=None), r["id"], _norm(r["event_type"]))] += 1
    got = {
        (r.window_start.replace(tzinfo=None), r.id, r.event_type): r.n_events
        for r in FR.batch_window_counts(spark, odd).collect()
    }
    assert got == dict(want)


def test_approx_distinct_ids_within_bounds(spark, odd):
    exact = {(r.table_name, r.window_start): r.n_ids for r in FR.distinct_ids_per_window(spark, odd).collect()}
    approx = {(r.table_name, r.window_start): r.n_ids_est for r in FR.approx_distinct_ids_per_window(spark, odd).collect()}
    assert set(exact) == set(approx)
    within_10 = 0
    for k, n in exact.items():
        e = approx[k]
        if n == 0:
            assert e == 0
        assert abs(e - n) <= 0.25 * n
        within_10 += abs(e - n) <= 0.10 * n
    assert within_10 >= 0.95 * len(exact)


def test_quantile_ranks(spark, sf001):
    durations = defaultdict(list)
    for r in PR._parsed(spark, sf001).collect():
        if r.batch_duration_ms is not None:
            durations[r.query_id].append(r.batch_duration_ms)
    for r in PR.approx_batch_duration_quantiles(spark, sf001).collect():
        values = sorted(durations[r.query_id])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = 0 if n < 100 else 0.01 * n
            assert any(abs(rank - target) <= slack for rank in ranks), (r.query_id, q, v)


def test_trailing_counts_brute_force(spark):
    # Made-up rows for the test: a hot id, repeats, nulls and exact range edges.
    base = ts("2026-03-02 08:00:00")
    minute = 60_000_000
    errors, logins = [], []
    for i in range(40):
        errors.append((7, i * 37 * 1_000_000))
        errors.append((i % 3, i * 53 * 1_000_000))
    errors += [(7, 600_000_000), (7, 600_000_000), (None, 10), (5, None)]
    for i in range(200):
        logins.append((7, i * 13 * 1_000_000))
        logins.append((i % 4, i * 29 * 1_000_000))
    logins += [(7, 0), (7, 0), (None, 5), (7, None), (7, 600_000_000 - 10 * minute)]

    base_us = int(base.timestamp()) * 1_000_000

    def frame(rows):
        return spark.createDataFrame(rows, "id bigint, us bigint").select(
            "id", F.timestamp_micros(F.lit(base_us) + F.col("us")).alias("event_time")
        )

    got = Counter((r.id, r.event_time, r.n_logins) for r in trailing_counts(frame(errors), frame(logins)).collect())
    want = Counter()
    for k, t in errors:
        if k is None or t is None:
            continue
        n = sum(1 for lk, lt in logins if lk == k and lt is not None and t - 10 * minute <= lt <= t)
        want[(k, t, n)] += 1
    got_us = Counter()
    for (k, t, n), c in got.items():
        delta = t - base.replace(tzinfo=None) if t.tzinfo is None else t - base
        got_us[(k, delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds, n)] += c
    assert got_us == want


def test_upsert_replay_does_not_double_count(spark):
    base = files.new_work_dir(spark, "upsert_test")
    table, staging = f"{base}/results", f"{base}/staging"
    batch0 = spark.createDataFrame(
        [(1, ts("2026-03-02 08:00:10")), (1, ts("2026-03-02 08:00:20")), (None, ts("2026-03-02 08:01:00")), (2, None)],
        "id bigint, event_time timestamp",
    )
    batch1 = spark.createDataFrame(
        [(1, ts("2026-03-02 08:00:30")), (3, ts("2026-03-01 08:00:00"))], "id bigint, event_time timestamp"
    )
    upsert_window_counts(batch0, 0, table, staging)
    upsert_window_counts(batch1, 1, table, staging)
    upsert_window_counts(batch1, 1, table, staging)
    got = {(r.window_start.replace(tzinfo=None), r.id): r.n_events for r in read_results(spark, table).collect()}
    assert got == {
        (ts("2026-03-02 08:00:00").replace(tzinfo=None), 1): 3,
        (ts("2026-03-02 08:01:00").replace(tzinfo=None), None): 1,
        (ts("2026-03-01 08:00:00").replace(tzinfo=None), 3): 1,
    }


def test_arrival_lag_profile(spark, odd):
    newest, rows = {}, []
    for name, r in _feed_rows(odd):
        if r["event_time"] is None:
            continue
        key = (name, r["batch_no"])
        newest[key] = max(newest.get(key, r["event_time"]), r["event_time"])
        rows.append((name, r["batch_no"], r["event_time"]))
    lags = defaultdict(list)
    for name, b, t in rows:
        d = newest[(name, b)] - t
        lags[name].append((d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000)
    for r in FR.arrival_lag_profile(spark, odd).collect():
        values = sorted(lags[r.table_name])
        n = len(values)
        assert r.n_rows == n
        assert r.max_lag_ms == values[-1]
        assert r.n_beyond_delay == sum(v > 600_000 for v in values)
        for q, v in ((0.5, r.p50_lag_ms), (0.99, r.p99_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - math.ceil(q * n)) <= 0.0001 * n + 1 for rank in ranks)


def test_upsert_stream_over_several_micro_batches(spark):
    from eventide.streaming import runner
    from eventide.streaming.upsert import start_upsert_stream

    base = files.new_work_dir(spark, "upsert_stream")
    source = f"{base}/source"
    # Three arrivals made up for the test, written one after another: the last
    # brings rows for a window that earlier batches already counted, and a
    # day-late row.
    arrivals = [
        [(1, ts("2026-03-02 08:00:10")), (2, ts("2026-03-02 08:00:20")), (None, ts("2026-03-02 08:01:00"))],
        [(1, ts("2026-03-02 08:01:10")), (1, ts("2026-03-02 08:01:10")), (3, None)],
        [(1, ts("2026-03-02 08:00:50")), (2, ts("2026-03-01 08:00:00"))],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, "id bigint, event_time timestamp").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("id bigint, event_time timestamp").option("maxFilesPerTrigger", 1).parquet(source)
    q = start_upsert_stream(stream, f"{base}/results", f"{base}/staging", f"{base}/checkpoint")
    runner.run_to_end(q, 600)
    assert len(q.recentProgress) >= 3
    want = Counter()
    for rows in arrivals:
        for id_, t in rows:
            if t is not None:
                want[(t.replace(second=0, tzinfo=None), id_)] += 1
    got = {(r.window_start.replace(tzinfo=None), r.id): r.n_events for r in read_results(spark, f"{base}/results").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_sessions_of_every_id(spark, request, scale):
    folder = request.getfixturevalue(scale)
    times = defaultdict(list)
    for name, r in _feed_rows(folder):
        if _expected_reason(name, r) is None:
            times[r["id"]].append((r["event_time"], _norm(r["event_type"])))
    want = []
    for id_, found in times.items():
        runs = []
        for t, kind in sorted(found):
            if not runs or t - runs[-1][-1][0] >= timedelta(minutes=10):
                runs.append([])
            runs[-1].append((t, kind))
        for run in runs:
            kinds = Counter(kind for _, kind in run)
            want.append((id_, run[0][0].timestamp(), run[-1][0].timestamp(), kinds["login"], kinds["error"]))
    got = [
        (r.id, r.session_start.timestamp(), r.session_end.timestamp(), r.n_logins, r.n_errors)
        for r in FR.login_error_sessions(spark, folder).collect()
    ]
    assert sorted(got) == sorted(want)


def test_session_ends_after_exactly_ten_quiet_minutes(spark):
    rows = [(1, ts(f"2026-03-02 {t}")) for t in ("08:09:59", "08:10:00", "08:19:59.999999", "08:29:59.999999", "08:30:00")]
    rows += [(None, ts("2026-03-02 08:00:00")), (2, None)]
    got = sessions(spark.createDataFrame(rows, "id bigint, event_time timestamp"), {"n": F.lit(True)}).collect()
    assert Counter((r.id, r.n) for r in got) == {(1, 3): 1, (1, 2): 1, (None, 1): 1}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_growth_of_every_reported_figure(spark, request, scale):
    folder = request.getfixturevalue(scale)
    kept = {(r.run_id, r.batch_id): r.line_id for r in PR.ingest_progress_log(spark, folder).collect()}
    lines = {r["line_id"]: r["line"] for r in pq.read_table(f"{folder}/progress_log.parquet").to_pylist()}
    batches, figures = defaultdict(list), defaultdict(list)

    def numbers(members, prefix):
        for name, value in members.items() if isinstance(members, dict) else ():
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                yield prefix + name, value

    for (_, batch), line_id in kept.items():
        event = json.loads(lines[line_id])
        total = Counter()
        for name, value in [*numbers({"batchDuration": event.get("batchDuration")}, ""), *numbers(event.get("durationMs"), "durationMs.")]:
            total[name] += value
        for operator in event.get("stateOperators") or []:
            for name, value in numbers(operator, "stateOperators."):
                total[name] += value
            for name, value in numbers(operator.get("customMetrics"), "stateOperators.customMetrics."):
                total[name] += value
        batches[event["id"]].append(batch)
        for name, value in total.items():
            figures[event["id"], name].append((batch, value))
    want = {}
    for (query, name), found in figures.items():
        middle = (min(batches[query]) + max(batches[query])) / 2
        halves = [[v for b, v in found if (b <= middle) == early] for early in (True, False)]
        early, late = (sum(h) / len(h) if h else None for h in halves)
        want[query, name] = (len(found), early, late, late / early if early and late is not None else None)
    got = {(r.query_id, r.metric): tuple(r)[2:] for r in PR.growing_resources_report(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key
