"""Jobs over the key-value store's operation log (``kv_ops``).

The log holds puts (some grouped in write batches) and deletes in ``seq``
order, with binary keys and values.  ``cfg:global`` takes about a tenth of
the operations; the snapshot aggregate is partial before its shuffle, so
that key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changelog, sorted_store
from tidepool.operators.prefix import ordered_positions
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

RANGE_START = b"sku:"

_LAST_OP_SQL = """
  SELECT key, op, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM kv_ops) WHERE rn = 1
"""

KV_SNAPSHOT_SQL = f"SELECT key, value, seq AS last_seq FROM ({_LAST_OP_SQL}) WHERE op = 'put'"

KV_MULTI_GET_SQL = f"""
SELECT key, CASE WHEN op = 'put' THEN value END AS value, op = 'put' AS found FROM ({_LAST_OP_SQL})
"""

KV_RANGE_SCAN_SQL = f"""
SELECT key, value, (row_number() OVER (ORDER BY key) - 1)::BIGINT AS position
FROM ({KV_SNAPSHOT_SQL}) WHERE key >= 'sku:'::BLOB
"""

KV_SNAPSHOT_MERGE_SQL = KV_SNAPSHOT_SQL


def _ops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_ops").select("seq", "op", "key", "value")


def kv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current value per key after applying the whole log."""
    return changelog.snapshot(_ops(spark, root))


def kv_multi_get(spark: SparkSession, root: str) -> DataFrame:
    """Every key ever written, looked up in the final snapshot."""
    ops = _ops(spark, root)
    return changelog.multi_get(ops.select("key").distinct(), changelog.snapshot(ops))


def kv_range_scan(spark: SparkSession, root: str, start: bytes = RANGE_START,
                  forward: bool = True) -> DataFrame:
    """The final snapshot from ``start`` in unsigned byte order, with positions."""
    return changelog.range_scan(changelog.snapshot(_ops(spark, root)), start, forward)


def kv_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write a snapshot of the log up to its median ``seq``, then merge the
    later operations into it as upserts and deletes.

    Both tables go to a fresh folder under the shared checkpoint root; the
    merged table is read back, so its lineage is the written files only.
    """
    ops = _ops(spark, root)
    split = ops.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0]
    if split is None:
        return changelog.snapshot(ops)
    base = work_dir(spark, "kv-snapshot")
    changelog.snapshot(ops.where(F.col("seq") <= split)).write.mode("errorifexists").parquet(f"{base}/v0")
    stored = spark.read.parquet(f"{base}/v0")
    merged = changelog.merge_into_snapshot(stored, ops.where(F.col("seq") > split))
    merged.write.mode("errorifexists").parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


KV_WRITE_BATCH_SIZES_SQL = """
SELECT batch_id, count(*)::BIGINT AS puts, count(DISTINCT key)::BIGINT AS keys,
       sum(octet_length(value))::BIGINT AS value_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM kv_ops WHERE batch_id IS NOT NULL GROUP BY batch_id
"""


def kv_write_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per write batch of the store's log: puts, distinct keys, bytes of
    values written and the batch's seq span."""
    ops = read_table(spark, root, "kv_ops").where(F.col("batch_id").isNotNull())
    return ops.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("puts"), F.countDistinct("key").alias("keys"),
        F.sum(F.octet_length("value")).cast("long").alias("value_bytes"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def kv_sorted_store(spark: SparkSession, root: str, prefix: bytes = b"bin:") -> DataFrame:
    """The store's key-ordered files after half of the operations were stored and
    the rest merged in, and which of them a scan for ``prefix`` opens."""
    ops, base = _ops(spark, root), work_dir(spark, "sorted-store")
    placed = ordered_positions(ops, ["seq"], "place")
    half = F.lit(ops.count() // 2)
    sorted_store.write_store(changelog.snapshot(placed.where(F.col("place") < half)), f"{base}/half")
    sorted_store.merge_store(f"{base}/half", placed.where(F.col("place") >= half), f"{base}/all")
    return sorted_store.store_files(spark, f"{base}/all").select(
        "file_no", "first_key", "last_key", "entries", sorted_store.holds_prefix(prefix).alias("opened"))
