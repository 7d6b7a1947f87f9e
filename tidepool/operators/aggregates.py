"""Grouped aggregates, whole-row extremes, first-n and top-n per key.

Everything here is a ``groupBy`` aggregate (partial before the shuffle) or a
ranking window that Spark turns into a window group limit (applied before the
shuffle too), so a hot key never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.routing import tag_partition


def group_max(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Keys and the maximum only: the other fields of a maximum row are not
    defined by a plain maximum, so they are not reported."""
    return df.groupBy(*keys).agg(F.max(value).alias(out or f"max_{value}"))


def extreme_row(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                order: Sequence[Column]) -> DataFrame:
    """The whole row (``fields``) with the smallest ``order`` tuple per key.

    ``min_by`` over structs is a mergeable aggregate, so it runs partially on
    each map task.  Ties not broken by ``order`` go to an arbitrary row.
    """
    packed = F.struct(*[F.col(f) for f in fields])
    picked = df.groupBy(*keys).agg(F.min_by(packed, F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{f}").alias(f) for f in fields])


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per key by ``order`` with their 1-based rank.

    Identical rows occupy separate ranks.  The ``row_number() <= n`` filter is
    planned as a window group limit, applied per map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def first_n_per_key(df: DataFrame, keys: Sequence[str], seq: str, n: int) -> DataFrame:
    """The ``n`` earliest rows per key in arrival order ``seq``."""
    return top_n(df, keys, [F.col(seq)], n, rank="_rn").drop("_rn")


def first_n(df: DataFrame, seq: str, n: int) -> DataFrame:
    """The ``n`` earliest rows in arrival order: a top-k (each task keeps its
    own ``n`` best, then one merge), never a full sort."""
    return df.orderBy(seq).limit(n)


def group_partial_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per key within each input partition (partial results by
    design: one row per partition and key)."""
    return tag_partition(df).groupBy("partition", *keys).count()


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str, fields: Sequence[str]) -> DataFrame:
    """Latest ``fields`` (and ``seq``) per key by arrival order ``seq``, as
    one mergeable ``max_by`` aggregate."""
    cols = list(fields) + [seq]
    packed = F.struct(*[F.col(f) for f in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, F.col(seq)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{f}").alias(f) for f in cols]))
