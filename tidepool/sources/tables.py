"""Loading the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, key: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Make sure CPU-heavy work on ``df`` has enough tasks.

    A scan of one large Parquet row group is a single task.  When the scan
    has fewer partitions than the cluster has cores, rows are hash
    partitioned on ``key`` (a unique column, so no skew and a deterministic
    layout on retry) before parsing; otherwise -- the usual case for a large
    table -- nothing changes and no shuffle is added.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, key) if key else df.repartition(want)


def read_table(spark: SparkSession, root: str, name: str, spread_by: str | None = None) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Parquet keeps column pruning and filter pushdown: callers select and filter
    on the returned frame and Catalyst pushes both into the scan.  With
    ``spread_by`` the rows are spread over the cluster's cores when the scan
    alone would give fewer tasks (see :func:`spread`).
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread_by:
        df = spread(df, spread_by)
    return df
