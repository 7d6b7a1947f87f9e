"""Gapless numbers inside groups, however large one group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir


def write_parts(df: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared work folder with the number of the task that
    wrote them (``_part``), which from then on is a fixed property of a row."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.withColumn("_part", F.spark_partition_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def number_rows(parts: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0 without gaps.

    ``parts`` comes from :func:`write_parts`.  A group is numbered in pieces,
    one for each writing task, and each piece starts after the rows of earlier
    pieces.  No task gathers a whole group.  Keys must not be null.
    """
    piece = [*keys, "_part"]
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(*piece).agg(F.count("*").alias("_rows")).select(
        *piece, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*piece).orderBy(*order)) - 1
    return parts.join(before, piece).withColumn(name, F.col("_before") + inside).drop("_part", "_before")


def write_rows(df: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared work folder as ``row``, a unique number that
    from then on belongs to the row, and ``doc``, a struct of all columns."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
