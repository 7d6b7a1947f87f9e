"""A source for folders of numbered text files that keep growing.

File ``N`` holds shard ``N``.  Only line feeds end lines, and a line counts
once its line feed is there.  As a stream the source keeps a position for each
file, so a restarted query goes on behind the last line it took in.  Files may
appear at any time; one that is missing is empty.

    spark.dataSource.register(GrowingShards)
    spark.readStream.format("growing-shards").load(folder)
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tidepool.operators.prefix import running
from tidepool.streaming.batches import write_batch_once
from tidepool.streaming.keyed import RunningAggregates
from tidepool.streaming.replay import run_to_end

SPLIT_BYTES = 64 << 20
_BUFFER = 1 << 20


@dataclass
class Stretch(InputPartition):
    """Lines of a shard that begin from ``first`` on and before ``last``; its
    new lines begin at ``start``."""

    shard: int
    start: int
    first: int
    last: int


def _lines_end(store: fs.FileSystem, info: fs.FileInfo, block: int = 1 << 16) -> int:
    """The position behind the last line feed of a file."""
    with store.open_input_file(info.path) as file:
        end = file.size()
        while end:
            first = max(0, end - block)
            found = file.read_at(end - first, first).rfind(b"\n")
            if found >= 0:
                return first + found + 1
            end = first
    return 0


class _Shards:
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.split = int(options.get("splitbytes", SPLIT_BYTES))

    def ends(self) -> dict[str, int]:
        store, path = fs.FileSystem.from_uri(self.folder)
        files = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return {str(int(info.base_name)): _lines_end(store, info) for info in files
                if info.base_name.isdecimal() and info.type == fs.FileType.File}

    def stretches(self, starts: dict[str, int], ends: dict[str, int]) -> list[Stretch]:
        return [Stretch(int(shard), starts.get(shard, 0), first, min(first + self.split, end))
                for shard, end in ends.items() for first in range(starts.get(shard, 0), end, self.split)]

    def lines(self, part: Stretch) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(self.folder)
        names = [info.path for info in store.get_file_info(fs.FileSelector(path))
                 if info.base_name.isdecimal() and int(info.base_name) == part.shard]
        with store.open_input_file(names[0]) as source:
            file = io.BufferedReader(source, _BUFFER)
            at = part.first
            if at > part.start:  # the line that the byte before belongs to is another stretch's
                file.seek(at - 1)
                at += len(file.readline()) - 1
            else:
                file.seek(at)
            while at < part.last:
                places, lines, size = [], [], 0
                while at < part.last and size < _BUFFER:
                    line = file.readline()
                    places.append(at)
                    lines.append(line[:-1].decode("utf-8", "replace"))
                    at, size = at + len(line), size + len(line)
                yield pa.RecordBatch.from_arrays([pa.array([part.shard] * len(lines), pa.int32()), pa.array(places, pa.int64()),
                                                  pa.array(lines, pa.string())], ["shard", "position", "line"])


class _BatchReader(DataSourceReader):
    def __init__(self, shards: _Shards):
        self.shards = shards

    def partitions(self) -> list[Stretch]:
        return self.shards.stretches({}, self.shards.ends()) or [Stretch(0, 0, 0, 0)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        return self.shards.lines(partition) if partition.last else iter(())


class _StreamReader(DataSourceStreamReader):
    def __init__(self, shards: _Shards):
        self.shards = shards

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.shards.ends()

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return self.shards.stretches(start, end)

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        return self.shards.lines(partition)


class GrowingShards(DataSource):
    """``shard``, ``position`` (of the line's first byte) and ``line``."""

    @classmethod
    def name(cls) -> str:
        return "growing-shards"

    def schema(self) -> str:
        return "shard int, position long, line string"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(_Shards(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(_Shards(self.options))


def read_shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``shard``, ``line_no`` (from 1) and ``line`` of all finished lines."""
    spark.dataSource.register(GrowingShards)
    lines = spark.read.format("growing-shards").load(folder)
    return running(lines, "position", {"line_no": ("count", F.lit(1))}, keys=["shard"]).select("shard", "line_no", "line")


def take_in_new_lines(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append the lines that are new since the last call to the table in
    ``target`` and return that table, as from :func:`read_shard_lines`."""
    spark.dataSource.register(GrowingShards)
    numbers = RunningAggregates(f"{target}/numbers", ["shard"], "position", {"line_no": ("count", F.lit(1))})

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_once(numbers.add(batch, batch_id).select("shard", "line_no", "line"), f"{target}/lines", batch_id)
        finally:
            batch.unpersist()

    run_to_end(spark.readStream.format("growing-shards").load(folder).writeStream.foreachBatch(sink)
               .option("checkpointLocation", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/lines").select("shard", "line_no", "line")
