"""Streaming and generated sources: literal rows, sequences, text folders,
sockets and a counter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A table from literal rows (scalars, tuples or records) with a fixed
    schema; nothing is inferred."""
    rows = [r if isinstance(r, (tuple, list, dict)) else (r,) for r in rows]
    return spark.createDataFrame(rows, schema)


def from_mapping(spark: SparkSession, mapping: Mapping, key_type: str, value_type: str) -> DataFrame:
    """One row (key, value) per entry of a mapping."""
    return spark.createDataFrame(list(mapping.items()), f"key {key_type}, value {value_type}")


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Longs from ``first`` to ``last``, both included, generated in parallel."""
    return spark.range(first, last + 1, numPartitions=partitions).withColumnRenamed("id", "value")


def text_stream(spark: SparkSession, folder: str, line_sep: str = "\n", files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder`` as a stream (run with an
    available-now trigger for a bounded folder)."""
    reader = spark.readStream.option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(F.col("value").alias("line"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket (for trials only: the socket
    source keeps no offsets, so it cannot replay after a failure)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))


def counter_stream(spark: SparkSession, rows_per_second: int = 1, copies: int = 1) -> DataFrame:
    """1, 2, 3, ... at ``rows_per_second``; with ``copies > 1`` every copy
    (as a parallel source task would) emits the whole sequence, tagged by
    ``copy``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    counted = rate.select((F.col("value") + 1).alias("value"))
    if copies > 1:
        counted = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    return counted
