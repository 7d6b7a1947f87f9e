"""Text jobs against DuckDB and against hand-made rows with edge cases."""

from __future__ import annotations

import pytest
from tidepool.functions.text import jvm_split


def test_jvm_split_edges(spark):
    rows = [("",), (",,",), ("a,",), (",a",), ("a,,b,,",), ("  ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(jvm_split("s", ",")).collect()]
    assert got == [[""], [], ["a"], ["", "a"], ["a", "", "b"], ["  "]]
