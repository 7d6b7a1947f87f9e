"""Key-value tables in key-ordered files, of which a scan opens only those it needs.

A store is a folder with ``data`` (Parquet files, every key in one smaller than
every key in the next) and ``files`` (their first and last keys).  Stores are
not changed in place: merging later operations writes a new one, so scans of
the old one go on undisturbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.changelog import merge_into_snapshot

FILE_ROWS = 1_000_000
LEAST_FILES = 16


def write_store(rows: DataFrame, folder: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``rows`` (a snapshot: ``key``, ``value``, ``last_seq``) as a new
    store of about ``file_rows`` keys a file, and at least some 16 files."""
    n = max(LEAST_FILES, rows.count() // file_rows)
    rows.repartitionByRange(n, "key").sortWithinPartitions("key").write.parquet(f"{folder}/data")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    files = stored.groupBy(name.alias("name")).agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"),
                                                   F.count("*").alias("entries"))
    files.write.parquet(f"{folder}/files")


def store_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_no`` in key order, ``name``, ``first_key``, ``last_key`` and
    ``entries``: one row a file, so a single task can number them."""
    files = spark.read.parquet(f"{folder}/files")
    number = F.row_number().over(Window.orderBy("first_key")).cast("int") - 1
    return files.select(number.alias("file_no"), "name", "first_key", "last_key", "entries")


def merge_store(folder: str, operations: DataFrame, target: str) -> None:
    """Apply later ``operations`` to the store in ``folder`` and write ``target``."""
    spark = operations.sparkSession
    write_store(merge_into_snapshot(spark.read.parquet(f"{folder}/data"), operations), target)


def _after(prefix: bytes) -> bytes | None:
    """The smallest key above all that begin with ``prefix`` (None: there is none)."""
    kept = prefix.rstrip(b"\xff")
    return kept[:-1] + bytes([kept[-1] + 1]) if kept else None


def holds_prefix(prefix: bytes) -> Column:
    """Whether a file's range of keys can include one that begins with ``prefix``."""
    end = _after(prefix)
    reaches = F.col("last_key") >= F.lit(bytearray(prefix))
    return reaches if end is None else reaches & (F.col("first_key") < F.lit(bytearray(end)))


def scan_prefix(spark: SparkSession, folder: str, prefix: bytes) -> DataFrame:
    """``key`` and ``value`` of all keys that begin with ``prefix``, read from the
    files that can hold them.  The driver sees the names of these files."""
    names = [row["name"] for row in store_files(spark, folder).where(holds_prefix(prefix)).select("name").collect()]
    rows = spark.read.parquet(*[f"{folder}/data/{name}" for name in names]) if names else (
        spark.read.parquet(f"{folder}/data").limit(0))
    rows = rows.where(F.col("key") >= F.lit(bytearray(prefix)))
    end = _after(prefix)
    return (rows if end is None else rows.where(F.col("key") < F.lit(bytearray(end)))).select("key", "value")
