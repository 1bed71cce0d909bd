"""Window edges, late rows and watermark placement on hand-sized feeds.

Each case is checked twice: by the per-tick rules computed as a batch job,
and by a real stream that replays the feeds one tick per micro-batch.
"""

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness as L
from eventide.sources.tables import read_feeds
from tests.helpers import ts, write_tables

LATE = "2024-01-01 12:00:00"


def _day(t):
    return ts(f"2024-01-02 {t}")


def _rows(spec):
    out = []
    for batch_no, id_, when in spec:
        out.append((batch_no, id_, ts(LATE) if when == "late" else _day(when), "error"))
    return out


# Rows made up for the test: ticks, ids and times chosen to sit on window edges.
EDGES = [
    (0, 1, "12:00:00"), (0, 1, "12:00:59"), (0, 2, "12:01:00"),
    (1, 1, "12:20:00"), (1, 3, "late"),
    (2, 1, "12:00:30"), (2, 4, "late"), (2, 4, "late"), (2, 2, "12:21:00"),
    (3, 1, "12:00:45"), (3, 2, "12:15:00"), (3, 5, "12:31:00"),
]

EXPECTED_APPEND = {
    (ts(LATE), 3): 1,
    (_day("12:00:00"), 1): 3,
    (_day("12:01:00"), 2): 1,
    (_day("12:15:00"), 2): 1,
    (_day("12:20:00"), 1): 1,
}

EXPECTED_COMPLETE = {
    **EXPECTED_APPEND,
    (ts(LATE), 4): 2,
    (_day("12:00:00"), 1): 4,
    (_day("12:21:00"), 2): 1,
    (_day("12:31:00"), 5): 1,
}


def _as_counts(df):
    return {(r.window_start.replace(tzinfo=None), r.id): r.n_events for r in df.collect()}


def _naive(d):
    return {(k[0].replace(tzinfo=None), k[1]): v for k, v in d.items()}


@pytest.fixture(scope="module")
def edges_folder(spark):
    rows = _rows(EDGES)
    # Split the rows over the two feeds so every tick is shared between them.
    on_time = [r for i, r in enumerate(rows) if i % 2 == 0]
    late = [r for i, r in enumerate(rows) if i % 2 == 1]
    return write_tables(spark, {"error_events": on_time, "late_error_events": late})


def test_model_window_edges(spark, edges_folder):
    rows = read_feeds(spark, edges_folder, ("error_events", "late_error_events"))
    marks = L.tick_marks(rows)
    tagged = L.tag_rows(rows, marks)
    assert _as_counts(L.emitted_counts(tagged)) == _naive(EXPECTED_APPEND)
    complete = tagged.where("has_time").groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("n_events"))
    assert _as_counts(complete) == _naive(EXPECTED_COMPLETE)
    marks_by_tick = {r.tick: r for r in marks.collect()}
    assert marks_by_tick[0].watermark is None
    assert marks_by_tick[1].watermark.replace(tzinfo=None) == _day("11:51:00").replace(tzinfo=None)
    assert marks_by_tick[3].watermark.replace(tzinfo=None) == _day("12:11:00").replace(tzinfo=None)
    acct = L.accounting(tagged).first()
    assert acct.n_rows == acct.n_null_time + acct.n_emitted + acct.n_open + acct.n_dropped


# Made up for the test: one feed runs an hour ahead of the other.
TWO_SPEEDS = {
    "error_events": [(0, 1, ts("2024-01-02 12:00:00"), "error"), (1, 1, ts("2024-01-02 13:00:00"), "error")],
    "late_error_events": [(0, 2, ts("2024-01-02 12:00:00"), "error"), (1, 2, ts("2024-01-02 12:20:00"), "error")],
}
