"""Event-time windows with a bounded-disorder watermark, allowed lateness and
a side output for rows that missed it.

The watermark is defined per record in arrival order, over all keys:

    M         = largest event time among earlier rows (0 if none)
    watermark = M - delay
    last      = window end - 1 ms

and each row is ``on_time`` (watermark < last), ``late_allowed``
(last <= watermark < last + lateness) or ``too_late``.  This is the limit in
which the watermark advances after every record, so results do not depend on
how fast input arrives.  Spark's own ``withWatermark`` judges rows by the
previous micro-batch's watermark instead, which admits some rows this rule
drops; use :func:`classify` where exact answers matter.

The running maximum over all keys is a two-level prefix scan, never a single
task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.prefix import running

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Epoch-aligned tumbling window start (floor semantics for negatives)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def running_max_trace(df: DataFrame, seq: str, event_ms: str, delay_ms: int,
                      floor: int = 0, buckets: int | None = None, bounds=None) -> DataFrame:
    """Add ``max_ms`` (largest event time up to and including the row, at
    least ``floor``) and ``watermark_ms = max_ms - delay_ms``."""
    traced = running(df, seq, {"_mx": ("max", F.col(event_ms))}, buckets=buckets, bounds=bounds)
    return (traced.withColumn("max_ms", F.greatest(F.col("_mx"), F.lit(floor)).cast("long"))
            .withColumn("watermark_ms", F.col("max_ms") - F.lit(delay_ms)).drop("_mx"))


def classify(df: DataFrame, seq: str, event_ms: str, size_ms: int, delay_ms: int,
             lateness_ms: int = 0, buckets: int | None = None, bounds=None) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms``, ``window_end_ms`` and
    ``lateness_class`` to every row."""
    prior = running(df, seq, {"_prior": ("max", F.col(event_ms))}, inclusive=False, buckets=buckets,
                    bounds=bounds)
    ms = F.col(event_ms)
    out = (prior.withColumn("watermark_ms", F.coalesce(F.col("_prior"), F.lit(0)).cast("long") - F.lit(delay_ms))
           .withColumn("window_start_ms", window_start_ms(ms, size_ms))
           .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
           .drop("_prior"))
    last = F.col("window_end_ms") - 1
    wm = F.col("watermark_ms")
    klass = (F.when(wm < last, F.lit(ON_TIME))
             .when(wm < last + F.lit(lateness_ms), F.lit(LATE_ALLOWED))
             .otherwise(F.lit(TOO_LATE)))
    return out.withColumn("lateness_class", klass)


def _window_cols(ms_start: str = "window_start_ms", ms_end: str = "window_end_ms") -> list[Column]:
    return [F.timestamp_millis(F.col(ms_start)).alias("window_start"),
            F.timestamp_millis(F.col(ms_end)).alias("window_end")]


def window_summary(classified: DataFrame, keys: Sequence[str], event_ms: str) -> DataFrame:
    """Per key and window over on-time rows: count and earliest and latest
    event time (rows whose window had closed are dropped)."""
    on = classified.where(F.col("lateness_class") == ON_TIME)
    agg = on.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(event_ms).alias("_lo"), F.max(event_ms).alias("_hi"))
    return agg.select(*keys, *_window_cols(), "row_count",
                      F.timestamp_millis("_lo").alias("earliest"), F.timestamp_millis("_hi").alias("latest"))


def late_firings(classified: DataFrame, keys: Sequence[str], seq: str, event_ms: str) -> dict[str, DataFrame]:
    """Every firing of the windows with allowed lateness, plus the late side
    output.

    ``firings``: one row per firing.  A window fires once with all its on-time
    rows (if any), then again for each late-allowed row in arrival order, each
    time covering every row accepted so far.  ``late``: the too-late rows.
    """
    keys = list(keys)
    wkeys = keys + ["window_start_ms", "window_end_ms"]
    on = (classified.where(F.col("lateness_class") == ON_TIME).groupBy(*wkeys)
          .agg(F.count(F.lit(1)).alias("_n"), F.min(event_ms).alias("_lo"), F.max(event_ms).alias("_hi")))
    on_firings = on.select(*keys, *_window_cols(), F.col("_n").alias("row_count"),
                           F.timestamp_millis("_lo").alias("earliest"), F.timestamp_millis("_hi").alias("latest"))
    w = Window.partitionBy(*wkeys).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = (classified.where(F.col("lateness_class") == LATE_ALLOWED)
            .select(*wkeys, F.count(F.lit(1)).over(w).alias("_ln"), F.min(event_ms).over(w).alias("_llo"),
                    F.max(event_ms).over(w).alias("_lhi")))
    merged = late.join(on, on=wkeys, how="left")
    late_firing_rows = merged.select(
        *keys, *_window_cols(), (F.coalesce("_n", F.lit(0)) + F.col("_ln")).alias("row_count"),
        F.timestamp_millis(F.least("_lo", "_llo")).alias("earliest"),
        F.timestamp_millis(F.greatest("_hi", "_lhi")).alias("latest"))
    too_late = classified.where(F.col("lateness_class") == TOO_LATE)
    return {"firings": on_firings.unionByName(late_firing_rows), "late": too_late}
