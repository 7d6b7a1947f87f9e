"""Assign rows to shards by jump consistent hashing.

The hash (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash
Algorithm") walks from jump to jump with a linear congruential generator seeded
by the key; the last jump below the number of shards is the shard.  Adding a
shard moves only the rows that land in the new one.  There is no ring table,
and everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.numbering import number_rows, write_parts
from tidepool.sources.tables import read_table

_MULTIPLIER = 2862933555777941757
_LOW, _HALF = 0xFFFFFFFF, 0xFFFF


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """state * multiplier + 1 modulo 2**64, on two 32-bit halves so that no
    intermediate value overflows a long."""
    m = [(_MULTIPLIER >> shift) & _HALF for shift in (0, 16, 32, 48)]
    first = low * m[0] + 1
    second = low * m[1] + F.shiftright(first, 16)
    carried = (F.shiftright(second, 16) + high * m[0] + F.shiftleft((high * m[1]).bitwiseAND(_HALF), 16)
               + low * m[2] + F.shiftleft((low * m[3]).bitwiseAND(_HALF), 16))
    return carried.bitwiseAND(_LOW), F.shiftleft(second.bitwiseAND(_HALF), 16).bitwiseOR(first.bitwiseAND(_HALF))


def jump_walk(key: Column, shards: int) -> Column:
    """The shards of an unsigned 64-bit key held in a long, as a struct:
    ``now`` among ``shards`` shards and ``grown`` among one more."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(s: Column) -> Column:
        high, low = _next_state(s["high"], s["low"])
        jump = F.floor((s["jump"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)))
        return F.struct(high.alias("high"), low.alias("low"), s["jump"].alias("last"),
                        s["last"].alias("earlier"), jump.cast("long").alias("jump"))

    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(_LOW).alias("low"),
                     F.lit(-1).cast("long").alias("last"), F.lit(-1).cast("long").alias("earlier"),
                     F.lit(0).cast("long").alias("jump"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(shards)), start,
        lambda s, _: F.when(s["jump"] <= shards, step(s)).otherwise(s),
        lambda s: F.struct(F.when(s["last"] < shards, s["last"]).otherwise(s["earlier"]).cast("int").alias("now"),
                           s["last"].cast("int").alias("grown")))


def assign_shards(df: DataFrame, key: str, shards: int, name: str = "shard", grown: str = "grown_shard") -> DataFrame:
    """Add each row's shard (0 to ``shards`` - 1) and the shard it would have
    if one more were appended.

    Only the key and the number of shards decide.  Keys of any type work; rows
    with a null key all share one shard, and so do rows that repeat a key.
    """
    walk = "_jump_walk"
    return (df.withColumn(walk, jump_walk(F.xxhash64(df[key]), shards))
            .withColumn(name, F.col(f"{walk}.now")).withColumn(grown, F.col(f"{walk}.grown")).drop(walk))


def shard_documents(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` shards by its id.

    One row for each document: its size (UTF-8 bytes of the text plus 8 for the
    id; a null text has none), the CRC-32 of the text, its shard, its gapless
    slot inside the shard, and its shard once another one is appended.
    Documents that repeat an id share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = write_parts(assign_shards(rows, "doc_id", shards), "shards")
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
