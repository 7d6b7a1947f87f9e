"""Table functions called from SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

from tidepool.operators.table_functions import register_table_functions


def test_hours_of_a_span(spark):
    register_table_functions(spark)
    start = datetime(2026, 3, 2, 10, 50)
    spans = spark.createDataFrame([("a", start, start + timedelta(minutes=75)), ("b", start, start), ("c", None, start)],
                                  "ip string, first_at timestamp, last_at timestamp")
    rows = spark.sql("SELECT ip, hour, seconds FROM {spans}, LATERAL hours_between(first_at, last_at)", spans=spans).collect()
    ten = datetime(2026, 3, 2, 10)
    assert sorted(map(tuple, rows)) == [("a", ten, 600.0), ("a", ten + timedelta(hours=1), 3600.0),
                                        ("a", ten + timedelta(hours=2), 300.0), ("b", ten, 0.0)]


def test_a_pause_of_the_limit_stays_inside_a_visit(spark):
    register_table_functions(spark)
    start = datetime(2026, 3, 2)
    minutes = spark.createDataFrame(
        [(ip, start + timedelta(seconds=s), start + timedelta(seconds=s), 1, 5, f"d{s}", f"d{s}")
         for ip in ("a", None) for s in (0, 60, 121)],
        "ip string, first_at timestamp, last_at timestamp, requests long, traffic long, entry string, exit string")
    rows = spark.sql("SELECT * FROM merge_visits(TABLE(SELECT * FROM {minutes}) PARTITION BY ip ORDER BY (first_at), 60)",
                     minutes=minutes).collect()
    visits = [(r["ip"], r["requests"], r["traffic"], r["entry"], r["exit"]) for r in rows]
    assert sorted(visits, key=str) == sorted(
        [(ip, *rest) for ip in ("a", None) for rest in ((2, 10, "d0", "d60"), (1, 5, "d121", "d121"))], key=str)
