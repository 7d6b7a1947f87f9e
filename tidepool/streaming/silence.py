"""Alerts for keys that fall silent, sent by timers of a stream.

A key is silent after a sign of life if the next one comes more than a limit
later, or never.  That is certain once the watermark reaches the limit's end,
so a timer waits for it; no further row of the key is needed.

Spark's watermarks and timers count milliseconds.  The stream's clock therefore
runs a thousand times as fast, and microseconds count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.operators.prefix import running
from tidepool.streaming.batches import CarryStore, write_batch_once


class OnTimeBatches:
    """Write the on-time rows of each micro-batch to ``folder/rows``.

    A row's watermark is the largest ``time`` (microseconds) of all rows before
    it in ``seq`` order, less ``delay``; rows at or before it are late.  Adds
    ``newest``, the largest time up to the row, which is never late itself.
    """

    def __init__(self, folder: str, seq: str, time: str, delay: int):
        self.folder, self.seq, self.time, self.delay = folder, seq, time, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = CarryStore(batch.sparkSession, f"{self.folder}/carry")
        carried = (store.get_before(batch_id) or {}).get("newest")
        batch = batch.persist()
        try:
            traced = running(batch, self.seq, {"newest": ("max", F.col(self.time))}, inclusive=False)
            before = F.greatest("newest", F.lit(carried).cast("long"))
            on_time = traced.withColumn("newest", before).where(
                F.col("newest").isNull() | (F.col(self.time) > F.col("newest") - self.delay))
            write_batch_once(on_time.withColumn("newest", F.greatest("newest", self.time)), f"{self.folder}/rows", batch_id)
            newest = batch.agg(F.max(self.time)).first()[0]
            store.put(batch_id, {"newest": max((x for x in (carried, newest) if x is not None), default=None)})
        finally:
            batch.unpersist()


class SilenceProcessor(StatefulProcessor):
    """Keeps a key's times that may still begin a silence, and those above the
    watermark, which rows that are still to come can fall between."""

    def __init__(self, key: str, time: str, limit: int):
        self.key, self.time, self.limit = key, time, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.times = handle.getListState("times", StructType([StructField("time", LongType())]))

    def _known(self) -> list[int]:
        return [int(row[0]) for row in self.times.get()] if self.times.exists() else []

    def _alone(self, times: list[int], i: int) -> bool:
        return i + 1 == len(times) or times[i + 1] - times[i] > self.limit

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = {int(time) for part in rows for time in part[self.time]}
        times = sorted(new.union(self._known()))
        passed = timerValues.getCurrentWatermarkInMs()
        waiting = set(self.handle.listTimers())
        open_until = [time + self.limit if self._alone(times, i) else time for i, time in enumerate(times)]
        for time, due in zip(times, open_until, strict=True):
            if due > max(time, passed) and due not in waiting:
                self.handle.registerTimer(due)
        self.times.put([(time,) for time, due in zip(times, open_until, strict=True)
                        if due > passed or due in waiting])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        since = expiredTimerInfo.getExpiryTimeInMs() - self.limit
        times = self._known()
        at = bisect_right(times, since) - 1
        if at >= 0 and times[at] == since and self._alone(times, at):
            yield pd.DataFrame({self.key: [key[0]], "silent_since": [since]})

    def close(self) -> None:
        pass


def silences(rows: DataFrame, key: str, time: str, limit: int, delay: int) -> DataFrame:
    """``key`` and ``silent_since`` (microseconds) for each silence of more than
    ``limit``, from a stream of the rows that :class:`OnTimeBatches` wrote."""
    clock = F.timestamp_millis("newest")  # microseconds stand where the engine expects milliseconds
    schema = StructType([StructField(key, rows.schema[key].dataType), StructField("silent_since", LongType())])
    return (rows.select(key, time, clock.alias("clock")).withWatermark("clock", f"{delay} milliseconds").select(key, time)
            .groupBy(key).transformWithStateInPandas(SilenceProcessor(key, time, limit), schema, "Append", "EventTime"))
