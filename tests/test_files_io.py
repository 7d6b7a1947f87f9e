"""File sources and sinks: round trips, line numbers across splits and
compressed files, malformed CSV and refusing an existing folder."""

from __future__ import annotations

import bz2
import gzip
import os
import tempfile

import pytest

from tests.oracle import assert_same
from tidepool.plans import files_io
from tidepool.sinks.files import write_text
from tidepool.sources.files import read_sharded_text, read_text_lines, read_typed_csv


@pytest.mark.parametrize("job,sql", [(files_io.write_text_sink, files_io.WRITE_TEXT_SINK_SQL),
                                     (files_io.write_csv_multichar, files_io.WRITE_CSV_MULTICHAR_SQL)],
                         ids=["write_text_sink", "write_csv_multichar"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_round_trips(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def _tree(lines_by_path):
    root = tempfile.mkdtemp(prefix="run-tree-", dir="/tmp")
    for rel, lines in lines_by_path.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        data = "".join(x + "\n" for x in lines).encode()
        opener = gzip.open if rel.endswith(".gz") else bz2.open if rel.endswith(".bz2") else open
        with opener(full, "wb") as f:
            f.write(data)
    return root


def test_text_tree_line_numbers(spark):
    big = [f"line {i} with\ttab" for i in range(5000)] + ["", "   "]
    files = {"a/b/c.txt": big, "a/d.txt.gz": ["x", "", "y"], "e.txt.bz2": ["p", "q\rr"]}
    root = _tree(files)
    # Small splits so one plain file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_text_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by = {(r["path"], r["line_no"]): r["line"] for r in got}
    want = {(p, i + 1): x for p, xs in files.items() for i, x in enumerate(xs)}
    assert by == want and len(got) == len(want)


def test_shards_any_number(spark):
    root = _tree({"00003": ["c1", "c2"], "17": ["s"], "0": [""]})
    got = sorted(tuple(r) for r in read_sharded_text(spark, root).collect())
    assert got == [(0, 1, ""), (3, 1, "c1"), (3, 2, "c2"), (17, 1, "s")]


def test_typed_csv_fails_on_bad_row(spark):
    root = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("id;name;age\n1;ann;30\n2;bob;x\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, root, "id long, name string, age int").collect()
    good = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    with open(os.path.join(good, "a.csv"), "w") as f:
        f.write("id;name;age\n1;ann;30\n2;;\n")
    assert sorted(tuple(r) for r in read_typed_csv(spark, good, "id long, name string, age int").collect()) == [
        (1, "ann", 30), (2, None, None)]


def test_fail_mode_refuses_existing(spark):
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    target = os.path.join(tempfile.mkdtemp(prefix="run-sink-", dir="/tmp"), "out")
    write_text(df, target, mode="fail")
    with pytest.raises(Exception):
        write_text(df, target, mode="fail")
    write_text(df.limit(1), target, mode="overwrite")
    assert spark.read.text(target).count() == 1
