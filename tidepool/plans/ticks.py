"""Event-time jobs over the ``key,epochMillis`` socket feed (``tick_lines``).

The feed is out of order (mostly by up to 10 s, sometimes by minutes) and
dirty.  Invalid lines are excluded; the watermark, window and lateness rules
are those of :mod:`tidepool.operators.lateness` with 3 s windows, 10 s of
disorder and 2 s of allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_tick_line
from tidepool.operators import lateness
from tidepool.operators.prefix import order_bounds
from tidepool.plans.sql_snippets import SIGNED_INT_RE, jvm_split_sql
from tidepool.session import ensure_utc, work_dir
from tidepool.sources.tables import read_table

WINDOW_MS = 3000
DELAY_MS = 10000
LATENESS_MS = 2000

_PARSED_TICKS_SQL = f"""
  SELECT seq, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS ms
  FROM (SELECT seq, {jvm_split_sql('line', ',')} AS f FROM tick_lines)
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '{SIGNED_INT_RE}') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

PULSE_SQL = _PARSED_TICKS_SQL.replace("tick_lines", "pulse_lines")

_CLASSIFIED_SQL = f"""
  SELECT *, ws + {WINDOW_MS} AS we,
         CASE WHEN wm < ws + {WINDOW_MS} - 1 THEN 'on_time'
              WHEN wm < ws + {WINDOW_MS} - 1 + {LATENESS_MS} THEN 'late_allowed'
              ELSE 'too_late' END AS klass
  FROM (SELECT *, coalesce(max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  - {DELAY_MS} AS wm,
               ms - ((ms % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS} AS ws
        FROM ({_PARSED_TICKS_SQL}))
"""

WATERMARK_TRACE_SQL = f"""
SELECT seq, key, ms AS event_ms, greatest(max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) AS max_ms,
       greatest(max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) - {DELAY_MS} AS watermark_ms
FROM ({_PARSED_TICKS_SQL})
"""

EVENT_TIME_WINDOW_SUMMARY_SQL = f"""
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*)::BIGINT AS row_count, make_timestamp(min(ms) * 1000) AS earliest,
       make_timestamp(max(ms) * 1000) AS latest
FROM ({_CLASSIFIED_SQL}) WHERE klass = 'on_time' GROUP BY key, ws, we
"""

LATE_WINDOW_FIRINGS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
o AS (SELECT key, ws, we, count(*) AS n, min(ms) AS lo, max(ms) AS hi FROM c WHERE klass = 'on_time'
      GROUP BY key, ws, we),
l AS (SELECT key, ws, we, count(*) OVER w AS n, min(ms) OVER w AS lo, max(ms) OVER w AS hi
      FROM c WHERE klass = 'late_allowed'
      WINDOW w AS (PARTITION BY key, ws ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       n::BIGINT AS row_count, make_timestamp(lo * 1000) AS earliest, make_timestamp(hi * 1000) AS latest FROM o
UNION ALL
SELECT l.key, make_timestamp(l.ws * 1000), make_timestamp(l.we * 1000), (coalesce(o.n, 0) + l.n)::BIGINT,
       make_timestamp(least(coalesce(o.lo, l.lo), l.lo) * 1000),
       make_timestamp(greatest(coalesce(o.hi, l.hi), l.hi) * 1000)
FROM l LEFT JOIN o ON l.key = o.key AND l.ws = o.ws
"""

LATE_ROWS_SIDE_OUTPUT_SQL = f"""
SELECT seq, key, ms AS event_ms FROM ({_CLASSIFIED_SQL}) WHERE klass = 'too_late'
"""


def parsed_ticks(lines: DataFrame) -> DataFrame:
    """Valid tick lines as (seq, key, event_ms)."""
    parsed = lines.select("seq", parse_tick_line("line").alias("t"))
    return parsed.where(F.col("t.reason").isNull()).select("seq", "t.key", "t.event_ms")


def _ticks(spark: SparkSession, root: str, feed: str = "tick_lines") -> DataFrame:
    ensure_utc(spark)
    return parsed_ticks(read_table(spark, root, feed).select("seq", "line"))


def _bounds(spark: SparkSession, root: str, feed: str = "tick_lines"):
    # The raw feed's seq values give the ranges of the valid rows; reading one column of
    # the table is cheaper than parsing every line once more to find it.
    return order_bounds(read_table(spark, root, feed), "seq")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return lateness.classify(_ticks(spark, root), "seq", "event_ms", WINDOW_MS, DELAY_MS, LATENESS_MS,
                             bounds=_bounds(spark, root))


def watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per valid tick: event time, largest event time so far (at least 0) and
    the bounded-disorder watermark."""
    traced = lateness.running_max_trace(_ticks(spark, root), "seq", "event_ms", DELAY_MS,
                                        bounds=_bounds(spark, root))
    return traced.select("seq", "key", "event_ms", "max_ms", "watermark_ms")


def event_time_window_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per key and 3 s window: count, earliest and latest event time of the
    on-time rows (no allowed lateness)."""
    classified = lateness.classify(_ticks(spark, root), "seq", "event_ms", WINDOW_MS, DELAY_MS, 0,
                                   bounds=_bounds(spark, root))
    return lateness.window_summary(classified, ["key"], "event_ms")


def late_window_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Firings of windows with 2 s allowed lateness, and the late side output."""
    outs = lateness.late_firings(_classified(spark, root), ["key"], "seq", "event_ms")
    outs["late"] = outs["late"].select("seq", "key", "event_ms")
    return outs


def late_window_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every firing of the 3 s windows with 10 s disorder and 2 s lateness;
    the too-late rows are written to their own output folder as the job runs.

    The classified rows are written once to a fresh folder under the
    checkpoint root and both outputs are read from there, so the parse and
    the watermark scan run once (and a lost executor does not repeat them).
    """
    base = work_dir(spark, "late-ticks")
    _classified(spark, root).write.mode("errorifexists").parquet(f"{base}/classified")
    classified = spark.read.parquet(f"{base}/classified")
    outs = lateness.late_firings(classified, ["key"], "seq", "event_ms")
    outs["late"].select("seq", "key", "event_ms").write.mode("errorifexists").parquet(f"{base}/late")
    return outs["firings"]


def late_rows_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Rows that missed their window's allowed lateness."""
    return late_window_outputs(spark, root)["late"]


TICK_WINDOW_AVERAGE_SQL = f"""
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*)::BIGINT AS tick_count, avg(gap)::DOUBLE AS avg_gap_ms
FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY key, ws ORDER BY ms) AS gap
      FROM ({_CLASSIFIED_SQL.replace("tick_lines", "pulse_lines")}) WHERE klass = 'on_time')
GROUP BY key, ws, we
"""


def tick_window_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean gap between a sensor's ticks in each 3 s window of the dense pulse
    feed (null for a single tick); rows whose window had closed are dropped.

    Gaps between neighbours add up to the last time minus the first, so a
    count, a minimum and a maximum give the mean without sorting.
    """
    classified = lateness.classify(_ticks(spark, root, "pulse_lines"), "seq", "event_ms", WINDOW_MS, DELAY_MS,
                                   bounds=_bounds(spark, root, "pulse_lines"))
    windows = classified.where(F.col("lateness_class") == lateness.ON_TIME).groupBy(
        "key", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("tick_count"), (F.max("event_ms") - F.min("event_ms")).alias("_span"))
    return windows.select(
        "key", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"), "tick_count",
        F.when(F.col("tick_count") > 1, F.col("_span") / (F.col("tick_count") - 1)).alias("avg_gap_ms"))
