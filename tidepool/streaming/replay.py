"""Replaying a finite table as a stream in arrival order.

The table is range partitioned on ``seq`` into ``chunks x files_per_batch``
ranges, written in parallel as Parquet, one file per range.  File
modification times are then set to rise with the range index (a metadata
call per file, no data moves through the driver), so Spark's file stream
source, which takes the oldest files first, delivers the ranges in ``seq``
order: with ``maxFilesPerTrigger = files_per_batch`` each micro-batch reads
``files_per_batch`` consecutive ranges in parallel, and ``seq`` rises from
batch to batch.

``write_chunks`` can be called again with later rows into the same folder to
model input that keeps arriving (for instance after a stop).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _hadoop_files(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.listStatus(path)
    files = [s.getPath() for s in statuses if s.isFile() and s.getPath().getName().endswith(".parquet")]
    return fs, files


def write_chunks(df: DataFrame, seq: str, folder: str, chunks: int, start_ms: int | None = None,
                 files_per_batch: int | None = None) -> int:
    """Write ``df`` under ``folder`` as about ``chunks`` micro-batches of
    ``files_per_batch`` files (default: one per core) of contiguous ``seq``
    ranges with rising modification times; returns the last time used."""
    spark = df.sparkSession
    per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    staging = f"{folder}/_staging-{int(time.time() * 1000)}"
    df.repartitionByRange(chunks * per_batch, seq).sortWithinPartitions(seq).write.parquet(staging)
    fs, files = _hadoop_files(spark, staging)
    files.sort(key=lambda p: p.getName())
    base = start_ms if start_ms is not None else int(time.time() * 1000)
    jvm = spark.sparkContext._jvm
    t = base
    # One distinct, rising time per file: any oldest-first selection of files
    # then follows seq order, even where a range came out empty.
    for i, src in enumerate(files):
        dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/{src.getName()}")
        fs.rename(src, dst)
        t = base + 1000 * (i + 1)
        fs.setTimes(dst, t, -1)
    return t


def replay_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The replay folder as a streaming frame, oldest file first,
    ``files_per_batch`` files (default: one per core) per micro-batch."""
    per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch)
            .option("pathGlobFilter", "*.parquet").parquet(folder))


def run_to_end(writer):
    """Start a stream writer with an available-now trigger, wait for it to
    drain the input, and return the finished query (raises on failure)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
