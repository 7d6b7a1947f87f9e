"""Property tests: the ordered operators against record-at-a-time models on
small random inputs (few keys, duplicates, negatives, nulls)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import lateness
from tidepool.operators.enrich import enrich_latest

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 9)), min_size=1, max_size=40)


def _frame(spark, rows):
    # seq is the position; gaps in seq are made by doubling it.
    data = [(i * 2, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k long, v long"), data


@SETTINGS
@given(ms=st.lists(st.integers(0, 40_000), min_size=1, max_size=30), buckets=st.integers(1, 4))
def test_lateness_classes(spark, ms, buckets):
    df = spark.createDataFrame([(i, "k", m) for i, m in enumerate(ms)], "seq long, key string, event_ms long")
    got = {r["seq"]: r["lateness_class"] for r in
           lateness.classify(df, "seq", "event_ms", 3000, 10000, 2000, buckets=buckets).collect()}
    top = None
    for i, m in enumerate(ms):
        wm = (0 if top is None else top) - 10000
        last = m - m % 3000 + 2999
        want = "on_time" if wm < last else "late_allowed" if wm < last + 2000 else "too_late"
        assert got[i] == want
        top = m if top is None else max(top, m)


@SETTINGS
@given(events=st.lists(st.tuples(st.booleans(), st.integers(0, 2), st.integers(0, 5)), min_size=1, max_size=30),
       buckets=st.integers(1, 4))
def test_enrich_latest(spark, events, buckets):
    facts = [(i, f"u{k}", x) for i, (is_dim, k, x) in enumerate(events) if not is_dim]
    dims = [(i, f"u{k}", f"job{x}") for i, (is_dim, k, x) in enumerate(events) if is_dim]
    fdf = spark.createDataFrame(facts, "seq long, name string, amount int")
    ddf = spark.createDataFrame(dims, "seq long, name string, job string")
    got = sorted(tuple(r) for r in enrich_latest(fdf, ddf, ["name"], "seq", ["job"], buckets=buckets).collect())
    current, want = {}, []
    for i, (is_dim, k, x) in enumerate(events):
        if is_dim:
            current[f"u{k}"] = f"job{x}"
        elif f"u{k}" in current:
            want.append((i, f"u{k}", x, current[f"u{k}"]))
    assert got == sorted(want)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 400)), min_size=1, max_size=40),
       bucket=st.integers(5, 60))
def test_sessionize(spark, times, bucket):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidepool.operators.sessions import sessionize

    base = dt.datetime(2026, 3, 2)
    rows = [(f"ip{k}", base + dt.timedelta(seconds=s), 1) for k, s in times]
    df = spark.createDataFrame(rows, "ip string, t timestamp, n long")
    got = sorted(tuple(r) for r in sessionize(df, ["ip"], "t", 30, {"total": F.col("n")}, "requests",
                                              bucket_seconds=bucket).collect())
    want = []
    for ip in sorted({k for k, _, _ in rows}):
        ts = sorted(t for k, t, _ in rows if k == ip)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 30:
                want.append((ip, start, last + dt.timedelta(seconds=30), n, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((ip, start, last + dt.timedelta(seconds=30), n, n))
    assert got == sorted(want)
