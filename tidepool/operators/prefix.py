"""Running (prefix) aggregates over an arrival order without a single-task window.

A running maximum of all rows in ``seq`` order, or a running sum of one hot
key, is naturally written as ``agg(...).over(Window.orderBy(seq))``.  Spark
runs such a window in one task: fine for a sample, fatal for a table where one
key holds a third of the rows.  This module computes the same values in two
levels:

1. Rows are cut into ``buckets`` contiguous ranges of the order column, at its
   quantiles, so that gaps and far values leave the ranges alike in size.  Each
   ``(keys, bucket)`` group gets a partial aggregate (a small table: keys x
   buckets rows, with map-side partial aggregation).
2. An exclusive running aggregate over that small table gives, for every
   bucket, the contribution of all earlier buckets of the same key.
3. A window partitioned by ``(keys, bucket)`` finishes the job inside each
   bucket, and the two parts are combined.

Every stage is partitioned; the only un-keyed window runs on at most
``buckets`` rows and is broadcast back with that proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir

_AGGS = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "count": F.count,
    "xor": F.bit_xor,
}


def default_buckets(df: DataFrame) -> int:
    """Enough order ranges to keep every task busy (4 per core of the cluster)."""
    return max(8, 4 * df.sparkSession.sparkContext.defaultParallelism)


def combine(how: str, earlier: Column, inner: Column) -> Column:
    if how in ("sum", "count"):
        if how == "count":
            return F.coalesce(earlier, F.lit(0)) + F.coalesce(inner, F.lit(0))
        return F.when(earlier.isNull(), inner).when(inner.isNull(), earlier).otherwise(earlier + inner)
    if how == "xor":
        return F.coalesce(earlier, F.lit(0)).bitwiseXOR(F.coalesce(inner, F.lit(0)))
    if how == "max":
        return F.greatest(earlier, inner)
    return F.least(earlier, inner)


def order_bounds(df: DataFrame, order: str, buckets: int | None = None) -> list[float]:
    """Values of ``order`` that cut the rows into ranges of about equal size,
    wherever the values lie (at most ``buckets`` numbers reach the driver).

    Call it on the cheapest frame that holds the rows -- typically the raw
    table's order column -- and pass the result to :func:`running`, so an
    expensive upstream (a parse, a dedupe shuffle) is not computed once more
    just to size the ranges.
    """
    n = buckets or default_buckets(df)
    if n < 2:
        return []
    cuts = df.agg(F.percentile_approx(order, [i / n for i in range(1, n)], max(10_000, 20 * n))).first()[0]
    return sorted(set(map(float, cuts or [])))


def add_bucket(df: DataFrame, order: str, buckets: int | None = None,
               name: str = "_bucket", bounds: Sequence[float] | None = None) -> DataFrame:
    """Tag rows with the number of their contiguous range of ``order``.

    ``bounds`` are the values at which ranges begin; when omitted they are
    computed from ``df``.  Any bounds give right results; good ones give ranges
    of like size.
    """
    cuts = order_bounds(df, order, buckets) if bounds is None else bounds
    if not cuts:
        return df.withColumn(name, F.lit(0).cast("long"))
    ranges = Bucketizer(splits=[-inf, *cuts, inf], inputCol=order, outputCol=name, handleInvalid="keep")
    return ranges.transform(df).withColumn(name, F.when(F.col(order).isNotNull(), F.col(name).cast("long")))


def join_by_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join that adds the other columns of ``other`` to the rows with the
    same keys.  Null keys form a group like any other, so they match too."""
    known = other.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(known, same, "left").drop(*[f"_of_{k}" for k in keys])


def running(df: DataFrame, order: str, aggs: dict[str, tuple[str, Column]],
            keys: Sequence[str] = (), inclusive: bool = True,
            buckets: int | None = None, bucket_col: str | None = None,
            bounds: Sequence[float] | None = None) -> DataFrame:
    """Add running aggregates in ``order`` per ``keys`` (all rows when empty).

    ``aggs`` maps an output column to ``(how, expression)`` with ``how`` one
    of ``sum``, ``max``, ``min``, ``count`` or ``xor``.  With ``inclusive`` the current
    row is part of its own aggregate; otherwise only strictly earlier rows
    are (null, or 0 for counts, when there are none).

    ``bucket_col`` names an existing column of contiguous, increasing order
    ranges (for instance the partition index after ``repartitionByRange``)
    to use instead of numeric ranges of ``order``; ``bounds`` are known values at
    which ranges begin (see :func:`order_bounds`).
    """
    keys = list(keys)
    if bucket_col is not None:
        bucketed = df.withColumn("_bucket", F.col(bucket_col).cast("long"))
    else:
        bucketed = add_bucket(df, order, buckets, bounds=bounds)
    part_cols = keys + ["_bucket"]

    partial = bucketed.groupBy(*part_cols).agg(
        *[_AGGS[how](expr).alias(f"_p_{name}") for name, (how, expr) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = partial.select(
        *part_cols,
        *[(F.sum if how in ("sum", "count") else _AGGS[how])(F.col(f"_p_{name}")).over(before)
          .alias(f"_e_{name}") for name, (how, _) in aggs.items()])
    if not keys:
        # At most `buckets` rows: a proven bound, so replicate it.
        earlier = F.broadcast(earlier)
    joined = join_by_keys(bucketed, earlier, part_cols)

    frame_end = Window.currentRow if inclusive else -1
    inner_w = Window.partitionBy(*part_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    out = joined
    for name, (how, expr) in aggs.items():
        out = out.withColumn(name, combine(how, F.col(f"_e_{name}"), _AGGS[how](expr).over(inner_w)))
    return out.drop(*[f"_e_{name}" for name in aggs], "_bucket")


def ordered_positions(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's 0-based position in the order of the given columns.

    Rows are range partitioned and written to the shared work folder with the
    number of their range.  Counts and rows both read that table, so they agree
    on the ranges however large it is.
    """
    path = work_dir(df.sparkSession, "ordered")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return rows.join(earlier, "_range").withColumn(name, F.col("_before") + inside).drop("_range", "_before")
