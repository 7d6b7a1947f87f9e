"""Spark's own windowed aggregation on streams, for everyday use.

These use ``withWatermark``: Spark judges lateness by the watermark of the
previous micro-batch, so a row may be admitted that the per-record rule of
:mod:`tidepool.operators.lateness` would drop.  Use those operators (batch, or
per micro-batch with a carried maximum as in the minute-traffic job) where
exact per-record answers matter; use these where Spark's rule is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time_windows(stream: DataFrame, keys: Sequence[str], time: str, size: str, delay: str,
                       aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Tumbling (or sliding) event-time windows per key with a bounded-disorder
    watermark; emits ``window_start``, ``window_end``, keys and ``aggs``.
    Append mode emits each window once, after the watermark passes its end."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    out = stream.withWatermark(time, delay).groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_w")])


def processing_time_windows(stream: DataFrame, keys: Sequence[str], size: str,
                            aggs: Sequence[Column]) -> DataFrame:
    """Tumbling windows of the query's own clock (fixed per micro-batch)."""
    clocked = stream.withColumn("_clock", F.current_timestamp())
    return event_time_windows(clocked, keys, "_clock", size, "0 seconds", aggs)


def session_windows(stream: DataFrame, keys: Sequence[str], time: str, gap: str, delay: str,
                    aggs: Sequence[Column]) -> DataFrame:
    """Session windows per key closed by ``gap`` without events (events
    exactly ``gap`` apart merge), with a watermark bounding open sessions."""
    out = stream.withWatermark(time, delay).groupBy(*keys, F.session_window(time, gap).alias("_s")).agg(*aggs)
    return out.select(*keys, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"),
                      *[c for c in out.columns if c not in (*keys, "_s")])
