"""Jump consistent hashing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm.sharding import assign_shards, jump_walk, shard_documents


def jump(key: int, shards: int) -> int:
    """The published algorithm, one key at a time."""
    last, following = -1, 0
    while following < shards:
        last = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((last + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return last


@pytest.mark.parametrize("shards", [1, 2, 24, 100])
def test_walk_equals_the_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, 2**63 - 1, -2**63, *(rng.randrange(-2**63, 2**63) for _ in range(200))]
    rows = spark.createDataFrame([(k,) for k in keys], "key long").select("key", jump_walk(F.col("key"), shards).alias("w")).collect()
    for row in rows:
        assert (row["w"]["now"], row["w"]["grown"]) == (jump(row["key"] % 2**64, shards), jump(row["key"] % 2**64, shards + 1))


def test_new_shard_only_receives(spark):
    rows = assign_shards(spark.range(20_000), "id", 24).collect()
    moved = [row for row in rows if row["shard"] != row["grown_shard"]]
    assert {row["grown_shard"] for row in moved} == {24}
    assert 0.03 < len(moved) / len(rows) < 0.05


def test_documents_get_gapless_slots(spark, odd_documents):
    placed = shard_documents(spark, odd_documents, shards=3)
    assert dict(placed.dtypes)["slot"] == "bigint"
    rows = placed.toPandas()
    assert len(rows) == spark.read.parquet(f"{odd_documents}/documents.parquet").count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.loc[rows["doc_id"] == 0, ["size", "text_crc32"]].values.tolist() == [[8, 0]]
