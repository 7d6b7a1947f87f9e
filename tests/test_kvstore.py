"""Key-value changelog jobs against DuckDB and the classic put/delete example."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidepool.operators import changelog
from tidepool.plans import kvstore as kv

CASES = [
    (kv.kv_snapshot, kv.KV_SNAPSHOT_SQL),
    (kv.kv_multi_get, kv.KV_MULTI_GET_SQL),
    (kv.kv_range_scan, kv.KV_RANGE_SCAN_SQL),
    (kv.kv_snapshot_merge, kv.KV_SNAPSHOT_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_put_delete_put(spark):
    rows = [(0, "put", b"hello", b"world"), (1, "put", b"k", b""), (2, "delete", b"k", None),
            (3, "put", b"k", b"again"), (4, "delete", b"absent", None), (5, "put", b"\xff", b"raw")]
    log = spark.createDataFrame(rows, "seq long, op string, key binary, value binary")
    snap = {bytes(r["key"]): bytes(r["value"]) for r in changelog.snapshot(log).collect()}
    assert snap == {b"hello": b"world", b"k": b"again", b"\xff": b"raw"}
    fwd = [bytes(r["key"]) for r in sorted(changelog.range_scan(changelog.snapshot(log)).collect(),
                                           key=lambda r: r["position"])]
    assert fwd == [b"hello", b"k", b"\xff"]
    back = {bytes(r["key"]): r["position"] for r in
            changelog.range_scan(changelog.snapshot(log), forward=False).collect()}
    assert back == {b"\xff": 0, b"k": 1, b"hello": 2}
    got = {bytes(r["key"]): (r["found"], r["value"]) for r in
           changelog.multi_get(log.select("key").distinct(), changelog.snapshot(log)).collect()}
    assert got[b"absent"] == (False, None) and got[b"k"][0]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_kv_write_batch_sizes(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(kv.kv_write_batch_sizes(spark, root), root, kv.KV_WRITE_BATCH_SIZES_SQL) > 0
