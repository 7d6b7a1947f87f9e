"""Enriching facts from a dimension that changes while the facts arrive.

Both inputs share one arrival order ``seq``.  Each fact takes the dimension
row with the same key and the largest smaller ``seq`` (last write wins); facts
with none are dropped and never retried.  This is an as-of join on ``seq``.

The batch form unions both sides and carries the latest dimension row forward
as a running maximum of ``struct(seq, row)`` per key, using the two-level
prefix scan so a hot key is still spread over tasks.  The whole dimension row
travels as one struct, so a null field is never filled from an older version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.prefix import running


def enrich_latest(facts: DataFrame, dims: DataFrame, keys: Sequence[str], seq: str,
                  dim_fields: Sequence[str], buckets: int | None = None, bounds=None) -> DataFrame:
    """Facts with ``dim_fields`` of the latest earlier dimension row of the
    same key; unmatched facts are dropped."""
    keys = list(keys)
    fact_cols = [c for c in facts.columns]
    dim_struct = F.struct(F.col(seq).alias("_s"), *[F.col(f).alias(f) for f in dim_fields])
    tagged_facts = facts.select(*[F.col(c) for c in fact_cols], F.lit(None).cast(
        dims.select(dim_struct.alias("d")).schema["d"].dataType).alias("_dim"), F.lit(True).alias("_is_fact"))
    tagged_dims = dims.select(
        *[F.col(k) for k in keys], F.col(seq),
        *[F.lit(None).cast(t).alias(c) for c, t in facts.dtypes if c not in keys and c != seq],
        dim_struct.alias("_dim"), F.lit(False).alias("_is_fact"))
    both = tagged_facts.unionByName(tagged_dims)
    carried = running(both, seq, {"_latest": ("max", F.col("_dim"))}, keys=keys, buckets=buckets, bounds=bounds)
    kept = carried.where(F.col("_is_fact") & F.col("_latest").isNotNull())
    return kept.select(*fact_cols, *[F.col(f"_latest.{f}").alias(f) for f in dim_fields])
