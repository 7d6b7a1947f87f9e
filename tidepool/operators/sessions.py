"""Session windows that stay parallel when one key is hot.

Spark's ``session_window`` sorts all of a key's events in one task.  Here
sessions are built in two passes:

1. per (key, time bucket) -- so a hot key is spread over its buckets -- the
   events become local sessions: (first event, last event, aggregates);
2. per key, the local sessions are merged again with a gap that depends on
   each one's length (a session window of ``[first, last + gap)``), which
   joins sessions split by a bucket boundary.  This pass sees a few rows per
   bucket, not the events.

Events exactly ``gap`` apart stay in one session, as with ``session_window``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sessionize(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int,
               sums: dict[str, Column], count: str = "requests", bucket_seconds: int = 3600,
               partitions: int | None = None) -> DataFrame:
    """One row per session: keys, ``session_start`` (first event),
    ``session_end`` (last event + gap), ``count`` events and the ``sums``
    (output name -> column to add up).

    Where most keys have few events, the merge holds about as many rows as
    ``df``.  ``partitions`` deals them to so many tasks, whose memory then
    depends on that number; without it, Spark joins small partitions into large
    ones, by their compressed size.
    """
    keys = list(keys)
    gap = f"{gap_seconds} seconds"
    bucket = F.floor(F.unix_seconds(F.col(time)) / bucket_seconds).alias("_tb")
    local = df.groupBy(*keys, bucket, F.session_window(time, gap).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    local = local.select(*keys, F.col("_s.start").alias("_first"),
                         (F.col("_s.end") - F.make_interval(secs=F.lit(gap_seconds))).alias("_last"),
                         "_n", *[f"_{n}" for n in sums])
    if partitions:
        local = local.repartition(partitions, *keys)
    length = F.unix_micros("_last") - F.unix_micros("_first")
    reach = F.make_interval(secs=((length + F.lit(gap_seconds * 1_000_000)) / F.lit(1_000_000)).cast("decimal(18,6)"))
    merged = local.groupBy(*keys, F.session_window("_first", reach).alias("_m")).agg(
        F.sum("_n").alias(count), *[F.sum(f"_{n}").alias(n) for n in sums])
    return merged.select(*keys, F.col("_m.start").alias("session_start"), F.col("_m.end").alias("session_end"),
                         count, *sums.keys())
