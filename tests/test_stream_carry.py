"""Streams with carried state give the same rows as the batch operators,
across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import lateness
from tidepool.plans import meters, ticks
from tidepool.streaming.carry import LatenessBatches, RouteBatches
from tidepool.streaming.replay import replay_stream, run_to_end, write_chunks


def _replay_twice(spark, df, seq, handler, base):
    """Replay ``df`` in two runs on one checkpoint (a stop in the middle)."""
    mid = df.agg(F.percentile_approx(seq, 0.5)).first()[0]
    last = write_chunks(df.where(F.col(seq) <= mid), seq, f"{base}/src", 3, files_per_batch=2)
    for phase in range(2):
        if phase == 1:
            write_chunks(df.where(F.col(seq) > mid), seq, f"{base}/src", 3, start_ms=last + 1000, files_per_batch=2)
        stream = replay_stream(spark, f"{base}/src", df.schema, files_per_batch=2)
        run_to_end(stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{base}/ckpt"))


def test_routes_stream_equals_batch(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="run-routes-", dir="/tmp")
    df = spark.read.parquet(f"{odd_dir}/meter_readings.parquet").where("v IS NOT NULL").select("seq", "v")
    _replay_twice(spark, df, "seq", RouteBatches(os.path.join(base, "out"), meters.reading_routes), base)
    for name, want in meters.reading_routes(df).items():
        got = spark.read.parquet(os.path.join(base, "out", name)).drop("batch")
        assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0


def test_lateness_stream_equals_batch(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="run-late-", dir="/tmp")
    parsed = ticks.parsed_ticks(spark.read.parquet(f"{odd_dir}/tick_lines.parquet").select("seq", "line"))
    handler = LatenessBatches(os.path.join(base, "state"), "seq", "event_ms", 3000, 10000, 2000)
    _replay_twice(spark, parsed, "seq", handler, base)
    got = lateness.late_firings(handler.classified(spark), ["key"], "seq", "event_ms")["firings"]
    want = ticks.late_window_outputs(spark, odd_dir)["firings"]
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_expiring_set_stream_equals_batch(spark, odd_dir):
    from tidepool.plans.sockets import set_members
    from tidepool.streaming.carry import ExpiringSetBatches

    base = tempfile.mkdtemp(prefix="run-set-", dir="/tmp")
    df = spark.read.parquet(f"{odd_dir}/tag_lines.parquet").select("seq", "sent_at", "line")
    handler = ExpiringSetBatches(os.path.join(base, "state"))
    _replay_twice(spark, df, "seq", handler, base)
    got = spark.read.parquet(os.path.join(base, "state", "out")).drop("batch").distinct()
    want = set_members(df)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
