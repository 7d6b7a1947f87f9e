"""Event-time jobs against DuckDB and against the hand-worked late-data
example (3 s windows, 10 s delay, 2 s lateness)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidepool.operators import lateness
from tidepool.plans import ticks

CASES = [
    (ticks.watermark_trace, ticks.WATERMARK_TRACE_SQL),
    (ticks.event_time_window_summary, ticks.EVENT_TIME_WINDOW_SUMMARY_SQL),
    (ticks.late_window_firings, ticks.LATE_WINDOW_FIRINGS_SQL),
    (ticks.late_rows_side_output, ticks.LATE_ROWS_SIDE_OUTPUT_SQL),
    (ticks.tick_window_average, ticks.TICK_WINDOW_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_worked_example(spark):
    rows = [(0, 1000), (1, 2000), (2, 13000), (3, 1500), (4, 15000), (5, 500), (6, 16000), (7, 700)]
    df = spark.createDataFrame([(s, "k", ms) for s, ms in rows], "seq long, key string, event_ms long")
    c = lateness.classify(df, "seq", "event_ms", 3000, 10000, 2000, buckets=3)
    got = {r["seq"]: r["lateness_class"] for r in c.collect()}
    assert [got[i] for i in range(8)] == ["on_time"] * 3 + ["late_allowed", "on_time", "too_late",
                                                             "on_time", "too_late"]
    fires = lateness.late_firings(c, ["key"], "seq", "event_ms")["firings"]
    got_fires = sorted((int(r["window_start"].timestamp() * 1000), r["row_count"]) for r in fires.collect())
    assert got_fires == [(0, 2), (0, 3), (12000, 1), (15000, 2)]
