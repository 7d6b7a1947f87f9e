"""Dropping redelivered messages from a stream, keeping each payload's first
delivery (its smallest message id).

A streaming aggregation keyed by the payload text keeps, in the state store,
the smallest and largest message id seen per payload.  In update mode every
micro-batch emits the payloads it touched; the ones first seen in this batch
are exactly those whose smallest id is above the high-water mark of all
earlier batches (ids rise from batch to batch).  The mark is carried per
batch id (:class:`tidepool.streaming.batches.CarryStore`), so a retried or
resumed batch makes the same decision.  The aggregation is partial before its
shuffle, so a payload redelivered many times in one batch is combined
map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.streaming.batches import CarryStore


def first_delivery_aggregate(stream: DataFrame, payload: str = "line", msg_id: str = "msg_id",
                             carry_along: Sequence[str] = ("received_at",)) -> DataFrame:
    """Per payload: smallest id, largest id (``_last_id``) and the
    ``carry_along`` columns of the smallest-id delivery."""
    return stream.groupBy(payload).agg(
        F.min(msg_id).alias(msg_id), F.max(msg_id).alias("_last_id"),
        *[F.min_by(c, msg_id).alias(c) for c in carry_along])


class FirstDeliveryBatches:
    """``foreachBatch`` handler over :func:`first_delivery_aggregate` in
    update mode.  Calls ``on_new(new_rows, batch_id, previous_record)`` with
    the first deliveries of the batch; the dict it returns is stored with the
    batch's high-water mark and handed to the next batch."""

    def __init__(self, carry_folder: str, on_new: Callable[[DataFrame, int, dict | None], dict | None],
                 msg_id: str = "msg_id"):
        self.carry_folder = carry_folder
        self.on_new = on_new
        self.msg_id = msg_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = CarryStore(batch.sparkSession, self.carry_folder)
        previous = store.get_before(batch_id)
        mark = previous["high_water"] if previous else None
        batch = batch.persist()
        try:
            new = batch if mark is None else batch.where(F.col(self.msg_id) > F.lit(mark))
            extra = self.on_new(new.drop("_last_id"), batch_id, previous) or {}
            top = batch.agg(F.max("_last_id")).first()[0]
            high = mark if top is None else (top if mark is None else max(mark, top))
            store.put(batch_id, {**(previous or {}), **extra, "high_water": high})
        finally:
            batch.unpersist()
