"""Batch reports compared row for row with reference SQL run by DuckDB.

Each case runs on the smallest scale and on the copy with nulls, repeated
rows and repeated keys.
"""

import pytest
from eventide.plans import progress_reports as PR
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_short_spans_give_the_same_reports(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(PR.state_report_per_batch(spark, folder, span=3), folder, PR.STATE_REPORT_SQL)
    assert_same(PR.watermark_timeline(spark, folder, span="1 minute"), folder, PR.WATERMARK_TIMELINE_SQL)
