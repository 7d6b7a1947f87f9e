"""Small operators and adapters: generated sources, strict delimited parsing,
list flattening, UDF adapters against built-in answers, and the streaming
state processors against the batch forms."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidepool.operators import transforms, udfs
from tidepool.sources import streams as src
from tidepool.streaming.replay import replay_stream, run_to_end, write_chunks


def test_sources(spark):
    assert [r["value"] for r in src.sequence(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]
    assert src.sequence(spark, 1, 3000).where("value > 780").count() == 2220
    m = src.from_mapping(spark, {1: "a", 2: "b"}, "int", "string")
    assert sorted(tuple(r) for r in m.collect()) == [(1, "a"), (2, "b")]
    assert src.from_rows(spark, [1, 2], "v int").count() == 2


def test_parse_delimited(spark):
    # Visit lines made up for the test, one of them malformed.
    df = spark.createDataFrame([("LiuYang,female,20",), ("FangBo,female,x",)], "line string")
    fields = [("name", "string"), ("sex", "string"), ("amount", "int")]
    kept = transforms.parse_delimited(df, "line", fields, exact_count=True, on_error="keep")
    assert sorted((r["name"], r["_error"]) for r in kept.collect()) == [("FangBo", "bad_amount"),
                                                                       ("LiuYang", None)]
    with pytest.raises(Exception):
        transforms.parse_delimited(df, "line", fields, exact_count=True).select("name").collect()
    two = spark.createDataFrame([("a,b",)], "line string")
    with pytest.raises(Exception):
        transforms.parse_delimited(two, "line", fields).collect()


def test_flatten_list(spark):
    df = spark.createDataFrame([(1, [("A", 1), ("B", 2)])], "id int, pairs array<struct<k:string,n:int>>")
    assert [tuple(r) for r in transforms.flatten_list(df, "pairs").collect()] == [(1, "A", 1), (1, "B", 2)]


def test_mergeable_aggregate_matches_avg(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/meter_readings.parquet").where("v IS NOT NULL")
    got = udfs.mergeable_aggregate(
        df, ["meter_id"], "v", create=lambda: (0, 0), add=lambda a, v: (a[0] + int(v), a[1] + 1),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda a: a[0] / a[1],
        acc_schema="s long, n long", result_type="double", out="avg_v")
    want = {r["meter_id"]: r["a"] for r in df.groupBy("meter_id").agg(F.avg("v").alias("a")).collect()}
    assert {r["meter_id"]: round(r["avg_v"], 9) for r in got.collect()} == {k: round(v, 9) for k, v in want.items()}


def test_scalar_and_setup(spark):
    df = spark.range(10).select(F.col("id").alias("v"))
    plus = udfs.scalar(lambda s: s + 1, "long")
    assert sorted(r[0] for r in df.select(plus("v")).collect()) == list(range(1, 11))
    tagged = udfs.with_setup(lambda: 100, lambda base, s: s + base, "long")
    assert sorted(r[0] for r in df.select(tagged("v")).collect()) == list(range(100, 110))


def test_window_apply_matches_builtin(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/meter_readings.parquet").where("v IS NOT NULL")

    def summary(key, start, end, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"meter_id": [key[0]], "window_start": [start], "n": [len(rows)]})

    got = udfs.window_apply(df, ["meter_id"], "read_at", "1 hour", summary,
                            "meter_id long, window_start timestamp, n long")
    want = df.groupBy("meter_id", F.window("read_at", "1 hour").start.alias("window_start")).count()
    assert got.exceptAll(want.withColumnRenamed("count", "n")).count() == 0
    assert got.count() == want.count()


def test_native_event_windows(spark):
    from tidepool.streaming.windows import event_time_windows

    base = tempfile.mkdtemp(prefix="run-win-", dir="/tmp")
    rows = spark.createDataFrame([(i, "k", i * 1000) for i in range(20)], "seq long, key string, ms long")
    rows = rows.withColumn("ts", F.timestamp_millis("ms"))
    write_chunks(rows, "seq", os.path.join(base, "src"), 2)
    stream = replay_stream(spark, os.path.join(base, "src"), rows.schema)
    out = event_time_windows(stream, ["key"], "ts", "5 seconds", "0 seconds", [F.count(F.lit(1)).alias("n")])
    run_to_end(out.writeStream.format("parquet").option("path", os.path.join(base, "out"))
               .option("checkpointLocation", os.path.join(base, "ckpt")).outputMode("append"))
    got = spark.read.parquet(os.path.join(base, "out")).collect()
    # Append mode emits the windows the watermark has passed: all but the last.
    assert sorted(r["n"] for r in got) == [5, 5, 5][: len(got)] and len(got) >= 2


def test_console_sink_labels_rows(spark):
    from tidepool.sinks.console import console_sink

    base = tempfile.mkdtemp(prefix="run-console-", dir="/tmp")
    rows = spark.createDataFrame([(0, 10), (1, 11)], "seq long, v long")
    write_chunks(rows, "seq", os.path.join(base, "src"), 1, files_per_batch=1)
    stream = replay_stream(spark, os.path.join(base, "src"), rows.schema)
    writer = console_sink(stream, "even").option("checkpointLocation", os.path.join(base, "ckpt"))
    query = run_to_end(writer)
    # The console prints in the JVM; the progress shows both rows went through.
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_text_stream_reads_new_files(spark):
    folder = tempfile.mkdtemp(prefix="run-textstream-", dir="/tmp")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x\n\ny\n")
    out = tempfile.mkdtemp(prefix="run-textstream-out-", dir="/tmp")
    run_to_end(src.text_stream(spark, folder).writeStream.format("parquet").option("path", out)
               .option("checkpointLocation", out + "-ckpt"))
    assert sorted(r["line"] for r in spark.read.parquet(out).collect()) == ["", "x", "y"]


def test_flat_map_and_map_partitions(spark):
    numbers = spark.range(6, numPartitions=3).withColumnRenamed("id", "n")
    repeated = udfs.flat_map(numbers, lambda rows: rows.loc[rows.index.repeat(rows["n"])], "n long")
    assert sorted(r["n"] for r in repeated.collect()) == [n for n in range(6) for _ in range(n)]

    def total(batches):
        yield pd.DataFrame({"total": [sum(int(b["n"].sum()) for b in batches)]})

    assert sorted(r["total"] for r in udfs.map_partitions(numbers, total, "total long").collect()) == [1, 5, 9]


def test_counter_stream_counts_from_one_in_every_copy(spark, tmp_path):
    counted = src.counter_stream(spark, rows_per_second=50, copies=2)
    query = (counted.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ckpt")).start())
    while sum(p["numInputRows"] for p in query.recentProgress) < 50:
        query.awaitTermination(1)
    query.stop()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    values = {copy: sorted(r["value"] for r in rows if r["copy"] == copy) for copy in (1, 2)}
    assert values[1] == values[2] == list(range(1, len(values[1]) + 1))
