"""Routing records to several outputs, and partition-level operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_outputs(df: DataFrame, routes: Mapping[str, tuple[Column, Sequence[Column]]]) -> dict[str, DataFrame]:
    """One DataFrame per named route: rows satisfying the route's condition,
    projected to the route's own columns (so outputs may differ in type).
    Routes may overlap.  On a stream, call this inside ``foreachBatch`` on a
    persisted batch so the input is read once for all routes."""
    return {name: df.where(cond).select(*cols) for name, (cond, cols) in routes.items()}


def label_and_select(df: DataFrame, labels: Column, wanted: str, out: str = "labels") -> DataFrame:
    """Give each row a list of labels, then keep the rows carrying ``wanted``."""
    return df.withColumn(out, labels).where(F.array_contains(F.col(out), wanted))


def tag_partition(df: DataFrame, out: str = "partition") -> DataFrame:
    """Attach the index of the partition (task) that handled each row."""
    return df.withColumn(out, F.spark_partition_id())


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin redistribution: near-even partition sizes whatever the key skew."""
    return df.repartition(partitions)


def partition_by_hash(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """All rows with equal keys in one partition."""
    return df.repartition(partitions, *keys)


def partition_by_range(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Partitions holding disjoint, ordered key ranges (sampled bounds)."""
    return df.repartitionByRange(partitions, *keys)
