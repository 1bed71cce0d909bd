"""Classification of logged progress lines, including broken ones."""

import json

from eventide.sources.progress import classify_lines, dedupe_batches
from tests.helpers import ts

# Made-up progress events for the test, in the shape Spark logs them.
GOOD = {
    "id": "q-1",
    "runId": "r-1",
    "name": None,
    "timestamp": "2026-03-02T08:00:05.123Z",
    "batchId": 3,
    "batchDuration": 250,
    "numInputRows": 40,
    "inputRowsPerSecond": 8.0,
    "processedRowsPerSecond": 160.0,
    "eventTime": {"max": "2026-03-02T08:00:04.000Z", "watermark": "2026-03-02T07:50:04.000Z"},
    "stateOperators": [
        {"numRowsTotal": 10, "memoryUsedBytes": 100, "numRowsDroppedByWatermark": 1, "customMetrics": {}},
        {"numRowsTotal": 5, "memoryUsedBytes": 50, "numRowsDroppedByWatermark": 0},
    ],
}


def _lines(spark, lines):
    rows = [(i, ts("2026-03-02 08:00:06"), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, logged_at timestamp, line string")


def test_reasons(spark):
    no_run = dict(GOOD)
    del no_run["runId"]
    numeric_id = dict(GOOD, id=17)
    text_batch = dict(GOOD, batchId="3")
    lines = [
        json.dumps(GOOD),
        None,
        json.dumps(GOOD)[:40],
        "[1, 2]",
        json.dumps(no_run),
        json.dumps(numeric_id),
        json.dumps(text_batch),
    ]
    got = {r.line_id: r.reason for r in classify_lines(_lines(spark, lines)).collect()}
    assert got == {0: None, 1: "null", 2: "not_json", 3: "not_json", 4: "missing_field", 5: "missing_field", 6: "missing_field"}


def test_fields_and_repeats(spark):
    stateless = {k: v for k, v in GOOD.items() if k not in ("stateOperators", "inputRowsPerSecond")}
    stateless = dict(stateless, batchId=4, eventTime={})
    lines = [json.dumps(GOOD), json.dumps(GOOD), json.dumps(stateless)]
    rows = {r.batch_id: r for r in dedupe_batches(classify_lines(_lines(spark, lines))).collect()}
    assert set(rows) == {3, 4}
    r = rows[3]
    assert r.line_id == 0
    assert (r.state_rows, r.state_memory_bytes, r.rows_dropped) == (15, 150, 1)
    assert r.trigger_time.replace(tzinfo=None) == ts("2026-03-02 08:00:05.123000").replace(tzinfo=None)
    assert r.watermark is not None and r.name is None
    s = rows[4]
    assert s.state_rows is None and s.input_rows_per_second is None and s.watermark is None
