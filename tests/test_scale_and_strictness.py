"""Positions on large key sets, strict parsing, exact CSV and restarts of sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.parse import strict_int, unsigned_long
from tidepool.operators.changelog import range_scan
from tidepool.operators.joins import lookup_by_position
from tidepool.operators.prefix import add_bucket, running
from tidepool.plans.streams import start_sharded_text_sink
from tidepool.sinks.files import read_csv, write_csv
from tidepool.sources.files import read_typed_csv
from tidepool.streaming.replay import replay_stream, run_to_end, write_chunks


@pytest.mark.parametrize("forward", [True, False])
def test_every_position_of_a_large_scan_is_right(spark, tmp_path, forward):
    n = 400_000
    snap = spark.range(n).select(F.lpad(F.col("id").cast("string"), 9, "0").cast("binary").alias("key"),
                                 F.lit(b"v").alias("value")).repartition(16)
    range_scan(snap, forward=forward).write.parquet(str(tmp_path / "scan"))
    number = F.col("key").cast("string").cast("long")
    expected = number if forward else F.lit(n - 1) - number
    rows = spark.read.parquet(str(tmp_path / "scan"))
    assert rows.count() == n and rows.where(F.col("position") != expected).count() == 0


def test_lookup_table_has_no_size_limit(spark):
    table = spark.range(1_100_000).select(F.format_string("%09d", "id").alias("name"))
    found = lookup_by_position(spark.createDataFrame([(0,), (1_099_999,)], "at long"), "at", table, ["name"], "name", "out")
    assert {r["at"]: r["out"] for r in found.collect()} == {0: "000000000", 1_099_999: "001099999"}


def test_numbers_followed_by_a_line_end_are_refused(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("+7",), (" 7",)], "t string")
    got = rows.select(strict_int(F.col("t")).alias("i"), unsigned_long(F.col("t")).alias("u")).collect()
    assert [tuple(r) for r in got] == [(12, 12), (None, None), (None, None), (7, None), (None, None)]


def test_null_keys_run_across_ranges(spark):
    rows = spark.createDataFrame([(i, None, 1) for i in range(8)], "seq long, k string, v int")
    out = running(rows, "seq", {"total": ("sum", F.col("v"))}, keys=["k"], buckets=4).orderBy("seq").collect()
    assert [r["total"] for r in out] == list(range(1, 9))


def test_a_far_value_leaves_ranges_alike_in_size(spark):
    rows = spark.range(1_000).select(F.when(F.col("id") == 999, 1 << 60).otherwise(F.col("id")).alias("seq"), F.lit(1).alias("v"))
    sizes = [r["count"] for r in add_bucket(rows, "seq", 8).groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 130
    totals = running(rows, "seq", {"total": ("sum", F.col("v"))}, buckets=8).orderBy("seq").collect()
    assert [r["total"] for r in totals] == list(range(1, 1_001))


def test_csv_keeps_padding_empty_text_and_nulls(spark, tmp_path):
    rows = [(1, " Ann "), (2, ""), (3, None), (4, 'say "hi"'), (5, "a||b")]
    write_csv(spark.createDataFrame(rows, "id int, name string"), str(tmp_path / "csv"), sep="||")
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), "id int, name string", sep="||").collect()) == rows


def test_csv_keeps_line_breaks_inside_values(spark, tmp_path):
    rows = [(1, "two\nlines"), (2, "a;b\n\n"), (3, None), (4, "plain")]
    write_csv(spark.createDataFrame(rows, "id int, name string"), str(tmp_path / "csv"), sep=";")
    back = read_csv(spark, str(tmp_path / "csv"), "id int, name string", sep=";", line_breaks=True)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_malformed_row_fails_whatever_is_selected(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id;n\n1;2\n2;x\n")
    table = read_typed_csv(spark, str(tmp_path / "t.csv"), "id int, n int")
    for action in (table.count, table.select("id").collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            action()


def test_sharded_sink_restarts_refuses_and_overwrites(spark, tmp_path):
    target = str(tmp_path / "out")

    def start(name: str, lines: list[str], overwrite: bool = False) -> None:
        rows = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
        write_chunks(rows, "seq", str(tmp_path / name / "src"), 1)
        stream = replay_stream(spark, str(tmp_path / name / "src"), rows.schema).withColumn("shard", F.lit(1))
        run_to_end(start_sharded_text_sink(stream, target, str(tmp_path / name / "ckpt"), overwrite))

    start("first", ["a", "b"])
    stream = replay_stream(spark, str(tmp_path / "first" / "src"), "seq long, line string").withColumn("shard", F.lit(1))
    run_to_end(start_sharded_text_sink(stream, target, str(tmp_path / "first" / "ckpt")))
    assert sorted(r["value"] for r in spark.read.text(target).collect()) == ["a", "b"]
    with pytest.raises(FileExistsError):
        start("second", ["c"])
    start("third", ["d"], overwrite=True)
    assert [r["value"] for r in spark.read.text(target).collect()] == ["d"]
