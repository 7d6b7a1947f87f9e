"""Log files that grow under a stream, and text editions."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tidepool.sinks.editions import EditionWriter, publish_edition, read_edition
from tidepool.sources.growing import GrowingShards, read_shard_lines, take_in_new_lines


def test_lines_are_taken_in_once_and_whole(spark, tmp_path):
    folder, target = tmp_path / "logs", str(tmp_path / "taken")
    folder.mkdir()
    (folder / "0").write_bytes(b"one\n\n  two \r\nthr")
    (folder / "notes.txt").write_bytes(b"not a shard\n")
    first = take_in_new_lines(spark, str(folder), target)
    assert sorted(map(tuple, first.collect())) == [(0, 1, "one"), (0, 2, ""), (0, 3, "  two \r")]
    (folder / "0").write_bytes(b"one\n\n  two \r\nthree\none\n")
    (folder / "12").write_bytes("é\n".encode() * 2)
    rows = sorted(map(tuple, take_in_new_lines(spark, str(folder), target).collect()))
    assert rows == [(0, 1, "one"), (0, 2, ""), (0, 3, "  two \r"), (0, 4, "three"), (0, 5, "one"), (12, 1, "é"), (12, 2, "é")]
    assert sorted(map(tuple, take_in_new_lines(spark, str(folder), target).collect())) == rows
    assert sorted(map(tuple, read_shard_lines(spark, str(folder)).collect())) == rows


@pytest.mark.parametrize("split", [1, 4, 7, 1000])
def test_large_files_are_read_in_parts(spark, tmp_path, split):
    lines = ["", "a", "bcd", "", "e" * 20, "f"]
    (tmp_path / "3").write_bytes("".join(f"{line}\n" for line in lines).encode())
    spark.dataSource.register(GrowingShards)
    rows = spark.read.format("growing-shards").option("splitBytes", split).load(str(tmp_path)).orderBy("position").collect()
    assert [row["line"] for row in rows] == lines


def test_missing_and_empty_folders_have_no_lines(spark, tmp_path):
    assert read_shard_lines(spark, str(tmp_path)).count() == 0
    assert read_shard_lines(spark, str(tmp_path / "none")).count() == 0


def lines_of(spark, folder):
    return sorted(map(tuple, read_edition(spark, folder).collect()))


def test_a_failed_export_changes_nothing(spark, tmp_path):
    folder, schema = str(tmp_path), "output string, line string"
    assert lines_of(spark, folder) == []
    old = [("a.log", "x"), ("a.log", ""), ("b/ü %3D.log", " \r")]
    publish_edition(spark.createDataFrame(old, schema), folder)
    assert lines_of(spark, folder) == sorted(old)

    def fail(batches):
        yield from batches
        raise RuntimeError("made up for the test")

    new = spark.createDataFrame([("a.log", "new"), ("c.log", "new")], schema)
    with pytest.raises(Exception, match="made up"):
        publish_edition(new.mapInArrow(fail, schema), folder)
    assert lines_of(spark, folder) == sorted(old)
    publish_edition(new, folder)
    assert lines_of(spark, folder) == [("a.log", "new"), ("c.log", "new")]


def test_a_repeated_task_counts_once(spark, tmp_path):
    writer = EditionWriter(str(tmp_path))
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b"]), pa.array(["1", "2"])], ["output", "line"])

    def breaks_off():
        yield batch
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        writer.write(breaks_off())
    other = writer.write(iter([batch]))
    writer.abort([other, None])
    writer.commit([writer.write(iter([batch])), None])
    assert lines_of(spark, str(tmp_path)) == [("a", "1"), ("b", "2")]
