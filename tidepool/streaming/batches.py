"""Exactly-once building blocks for ``foreachBatch`` jobs.

* :func:`write_batch_once` writes a micro-batch's output under
  ``folder/batch=<id>``; a batch retried after a restart finds its committed
  output and skips, or replaces its own uncommitted attempt.
* :class:`CarryStore` keeps a small per-batch record (a running maximum, a
  high-water mark) as a JSON file per batch id.  Batch ``n`` reads the record
  of the latest batch before ``n`` and writes its own, so a retried batch
  sees exactly what it saw the first time.

Both use the Hadoop file system API, so the folders may live on any file
system the cluster mounts; only tiny metadata files are written from the
Spark driver, never data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the micro-batches that :func:`write_batch_once` left in ``folder``."""
    fs, p = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]


def write_batch_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                     partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of ``folder`` exactly once."""
    spark = df.sparkSession
    target = f"{folder}/batch={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


class CarryStore:
    """Per-batch JSON records under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _ids(self) -> list[int]:
        fs, p = _fs(self.spark, self.folder)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch-") and name.endswith(".json"):
                out.append(int(name[len("batch-"):-len(".json")]))
        return out

    def get_before(self, batch_id: int) -> dict | None:
        """The record of the latest batch before ``batch_id`` (None if none)."""
        earlier = [i for i in self._ids() if i < batch_id]
        if not earlier:
            return None
        fs, p = _fs(self.spark, f"{self.folder}/batch-{max(earlier)}.json")
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def put(self, batch_id: int, record: dict) -> None:
        """Write (or rewrite, on a retry) the record of ``batch_id``."""
        fs, p = _fs(self.spark, f"{self.folder}/batch-{batch_id}.json")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
