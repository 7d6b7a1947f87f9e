"""Count windows on streams, with the same answers as the batch form in
:mod:`tidepool.operators.sequences` (running aggregates are in
:mod:`tidepool.streaming.keyed`).

Spark gives no order inside a group and rejects analytic windows on streams,
so each processor gathers a key's rows of the micro-batch, sorts them by
``seq`` and continues from the state saved by earlier batches.  ``seq`` must
rise from one micro-batch to the next (see :mod:`tidepool.streaming.replay`).
State lives in the query's checkpoint (RocksDB state store), so a stopped
query restarted on the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CountWindowProcessor(StatefulProcessor):
    """Emits (key, first_seq, last_seq, sum) for every ``size`` rows of a key,
    carrying an incomplete group over to later batches."""

    def __init__(self, key: str, seq: str, value: str, size: int):
        self.key, self.seq, self.value, self.size = key, seq, value, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState(
            "pending", StructType([StructField("seq", LongType()), StructField("v", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.seq, kind="stable")
        carried = list(self.pending.get()) if self.pending.exists() else []
        items = [(int(s), int(v)) for s, v in carried] + list(
            zip(batch[self.seq].astype("int64"), batch[self.value].astype("int64")))
        full = len(items) - len(items) % self.size
        groups = [items[i:i + self.size] for i in range(0, full, self.size)]
        rest = items[full:]
        self.pending.clear()
        if rest:
            self.pending.put(rest)
        if groups:
            yield pd.DataFrame({
                self.key: [key[0]] * len(groups),
                "first_seq": [g[0][0] for g in groups],
                "last_seq": [g[-1][0] for g in groups],
                "v_sum": [sum(v for _, v in g) for g in groups],
            })

    def close(self) -> None:
        pass


def stream_count_window_sum(df: DataFrame, key: str, seq: str, value: str, size: int = 2) -> DataFrame:
    """Streaming count windows per key; an incomplete group waits for more rows."""
    key_type = df.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("first_seq", LongType()),
                         StructField("last_seq", LongType()), StructField("v_sum", LongType())])
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=CountWindowProcessor(key, seq, value, size), outputStructType=schema,
        outputMode="Append", timeMode="None")
