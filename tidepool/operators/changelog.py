"""Key-value state kept as a changelog table ``(key, op, value, seq)``.

A store that applies puts, batched puts and deletes in ``seq`` order is, at
any point, the latest operation per key with the deletes removed.  The
operators here compute that snapshot, merge later operations into a stored
snapshot, look keys up, and scan a snapshot in key order.  Keys are compared
as raw bytes (Spark orders binary values as unsigned bytes, shorter prefix
first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.prefix import ordered_positions

PUT = "put"
DELETE = "delete"


def snapshot(log: DataFrame, key: str = "key", seq: str = "seq", op: str = "op",
             value: str = "value") -> DataFrame:
    """(key, value, last_seq) for every key present after the last operation.

    One mergeable ``max_by`` per key, so a key written millions of times is
    combined map-side.  An empty value is a value; deleting an absent key
    changes nothing; a key put again after a delete is present.
    """
    latest = log.groupBy(key).agg(
        F.max_by(F.struct(F.col(op).alias("op"), F.col(value).alias("value"), F.col(seq).alias("seq")),
                 F.col(seq)).alias("_last"))
    return (latest.where(F.col("_last.op") == PUT)
            .select(F.col(key).alias("key"), F.col("_last.value").alias("value"),
                    F.col("_last.seq").alias("last_seq")))


def merge_into_snapshot(stored: DataFrame, changes: DataFrame, key: str = "key", seq: str = "seq",
                        op: str = "op", value: str = "value") -> DataFrame:
    """Upsert and delete ``changes`` (all later than the stored snapshot) into
    ``stored`` (key, value, last_seq); the result equals the snapshot of the
    whole log."""
    as_puts = stored.select(F.col("key"), F.lit(PUT).alias("op"), F.col("value"), F.col("last_seq").alias("seq"))
    later = changes.select(F.col(key).alias("key"), F.col(op).alias("op"), F.col(value).alias("value"),
                           F.col(seq).alias("seq"))
    return snapshot(as_puts.unionByName(later))


def multi_get(keys: DataFrame, snap: DataFrame, key: str = "key") -> DataFrame:
    """Look every key of ``keys`` up in ``snap``: value (null when absent) and
    ``found``.  A shuffled equi-join; both sides usually arrive hash
    partitioned by key already."""
    right = snap.select(F.col("key").alias("_k"), F.col("value"))
    joined = keys.select(F.col(key).alias("key")).join(right, F.col("key") == F.col("_k"), "left")
    return joined.select("key", "value", F.col("_k").isNotNull().alias("found"))


def range_scan(snap: DataFrame, start: bytes | None = None, forward: bool = True) -> DataFrame:
    """Present keys ``>= start`` (all when ``start`` is None) with their
    0-based position in key order, counted from the smallest key (forward)
    or the largest (backward)."""
    rows = snap if start is None else snap.where(F.col("key") >= F.lit(bytearray(start)))
    ranked = ordered_positions(rows.select("key", "value"), ["key"], "position")
    if forward:
        return ranked.select("key", "value", F.col("position").cast("long").alias("position"))
    total = ranked.count()
    return ranked.select("key", "value", (F.lit(total - 1) - F.col("position")).cast("long").alias("position"))
