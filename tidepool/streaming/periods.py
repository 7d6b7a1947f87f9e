"""Activity periods kept right while late events extend and join them.

Each micro-batch sends out the periods that are new or changed and withdraws
those that they replace.  Adding up this feed gives the periods that stand, for
any cut of the input into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.streaming.keyed import KeyedTable

_HOUR_MS = 3_600_000


def joined_periods(periods: DataFrame, keys: Sequence[str], gap_ms: int, *sums: str) -> DataFrame:
    """Join periods (``start_ms``, ``end_ms``) of a key that are at most
    ``gap_ms`` apart, and add up ``sums``."""
    in_order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_ms") - reached <= gap_ms, 0).otherwise(1)
    numbered = periods.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_period").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        *[F.sum(name).alias(name) for name in sums]).drop("_period")


def standing(feed: DataFrame) -> DataFrame:
    """The periods left after all additions (``change`` 1) and withdrawals (-1)."""
    same = [name for name in feed.columns if name not in ("change", "batch")]
    return feed.groupBy(*same).agg(F.sum("change").cast("int").alias("change")).where("change != 0")


class PeriodBatches:
    """Turn micro-batches of events (``key``, ``event_ms``) into the feed of
    ``key``, ``start_ms``, ``end_ms``, ``ticks`` and ``change`` in ``folder``."""

    def __init__(self, folder: str, gap_ms: int):
        self.gap_ms = gap_ms
        self.feed = KeyedTable(folder, standing)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.col("event_ms") / _HOUR_MS).alias("hour")  # spreads a busy key over tasks
        events = batch.groupBy("key", hour, F.col("event_ms").alias("start_ms"), F.col("event_ms").alias("end_ms")).agg(
            F.count("*").alias("ticks"))
        new = joined_periods(joined_periods(events, ["key", "hour"], self.gap_ms, "ticks").drop("hour"), ["key"], self.gap_ms, "ticks")
        changes = new.withColumn("change", F.lit(1))
        earlier = self.feed.before(batch.sparkSession, batch_id)
        if earlier is not None:
            known = earlier.join(new.select("key").distinct(), "key", "left_semi")
            both = new.withColumns({"fresh": F.lit(1), "old": F.lit(0)}).unionByName(
                known.drop("change").withColumns({"fresh": F.lit(0), "old": F.lit(1)}))
            changed = joined_periods(both, ["key"], self.gap_ms, "ticks", "fresh", "old").where("fresh > 0")
            spans = changed.where("old > 0").select("key", F.col("start_ms").alias("from_ms"), F.col("end_ms").alias("to_ms"))
            replaced = known.join(spans, "key").where("start_ms >= from_ms and end_ms <= to_ms").drop("from_ms", "to_ms")
            changes = changed.drop("fresh", "old").withColumn("change", F.lit(1)).unionByName(
                replaced.withColumn("change", F.lit(-1)))
        self.feed.put(changes, batch_id)
