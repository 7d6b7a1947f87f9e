"""Generations of a set whose expiry is fixed at its first write.

A set store that sets a time-to-live only when the key has none (``EXPIRE NX``)
behaves like this: the first write when no live set exists starts a
generation that expires ``ttl`` later; writes inside it never extend it; the
first write at or after the expiry starts the next generation.

Generation starts form a chain ``s0 = first write``,
``s(k+1) = first write >= s(k) + ttl`` -- each step depends on the previous
one.  It is computed without a sequential scan:

1. ``next(t)`` for every distinct write time, as an as-of lookup expressed as
   a running minimum in descending order (the two-level prefix scan);
2. pointer doubling: ``next^(2^k)`` by ``k`` self-joins, each checkpointed;
3. the chain itself grows from ``{s0}`` by applying ``next^(2^k)`` for each
   ``k``.  Chain members are at least ``ttl`` apart, so the chain has at most
   ``span / ttl + 1`` rows -- a proven bound that makes it safe to replicate.

Each write then finds its generation by an equi-join on the ``ttl``-aligned
bucket (a generation overlaps at most two buckets) plus a range check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.prefix import running


def _next_pointers(times: DataFrame, ttl_us: int) -> DataFrame:
    queries = times.select(F.col("t").alias("src"), (F.col("t") + F.lit(ttl_us)).alias("v"), F.lit(0).alias("tag"))
    data = times.select(F.lit(None).cast("long").alias("src"), F.col("t").alias("v"), F.lit(1).alias("tag"))
    both = queries.unionByName(data).withColumn("_rev", -(F.col("v") * 2 + F.col("tag")))
    found = running(both, "_rev", {"nxt": ("min", F.when(F.col("tag") == 1, F.col("v")))})
    return found.where(F.col("tag") == 0).select("src", "nxt")


def generation_starts(write_times: DataFrame, ttl_seconds: int) -> DataFrame:
    """Generation start instants (column ``generation_start``) for a column
    ``t`` of write instants in epoch microseconds."""
    ttl_us = ttl_seconds * 1_000_000
    times = write_times.select("t").where(F.col("t").isNotNull()).distinct()
    lo, hi = times.agg(F.min("t"), F.max("t")).first()
    if lo is None:
        return times.sparkSession.createDataFrame([], "generation_start long")
    spark = times.sparkSession
    longest_chain = (hi - lo) // ttl_us + 1
    rounds = max(1, math.ceil(math.log2(longest_chain + 1)))

    jump = _next_pointers(times, ttl_us).checkpoint()
    chain = spark.createDataFrame([(int(lo),)], "s long")
    for k in range(rounds):
        # The chain side is bounded by longest_chain rows, so it is replicated.
        step = (jump.join(F.broadcast(chain), F.col("src") == F.col("s"))
                .select(F.col("nxt").alias("s")).where(F.col("s").isNotNull()))
        chain = chain.unionByName(step).distinct().checkpoint()
        if k + 1 < rounds:
            a, b = jump.alias("a"), jump.alias("b")
            jump = (a.join(b, F.col("a.nxt") == F.col("b.src"), "left")
                    .select(F.col("a.src").alias("src"), F.col("b.nxt").alias("nxt")).checkpoint())
    return chain.select(F.col("s").alias("generation_start"))


def assign_generation(writes: DataFrame, time_us: str, starts: DataFrame, ttl_seconds: int) -> DataFrame:
    """Attach ``generation_start`` (epoch microseconds) to every write.

    ``starts`` has at most ``span / ttl + 1`` rows (see module notes), so it is
    replicated; the join is an equi-join on the ttl-aligned bucket plus a
    range check, never a nested loop over all generations.
    """
    ttl_us = ttl_seconds * 1_000_000
    buckets = starts.select(
        "generation_start",
        F.explode(F.array(F.floor(F.col("generation_start") / ttl_us).cast("long"),
                          F.floor(F.col("generation_start") / ttl_us).cast("long") + 1)).alias("_b"))
    keyed = writes.withColumn("_b", F.floor(F.col(time_us) / ttl_us).cast("long"))
    joined = keyed.join(F.broadcast(buckets), "_b")
    return joined.where((F.col(time_us) >= F.col("generation_start")) &
                        (F.col(time_us) < F.col("generation_start") + ttl_us)).drop("_b")
