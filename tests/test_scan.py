"""Running merges with a caller's own function."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tidepool.operators.scan import decaying_average, running_merge


def test_any_associative_merge_runs_in_order(spark):
    """A stretch is its first and last value and its longest jump: order matters."""
    rng = random.Random(4)
    rows = [(seq, rng.choice([None, 7, 7, 7, seq % 50]), float(rng.randint(0, 99)), "kept") for seq in range(3000)]
    frame = spark.createDataFrame(rows, "seq long, key long, v double, more string").selectExpr(
        "*", "v AS first", "v AS last", "0D AS jump")

    def merge(a, b):
        jump = pd.concat([a["jump"], b["jump"], (b["first"] - a["last"]).abs()], axis=1).max(axis=1)
        return pd.DataFrame({"first": a["first"], "last": b["last"], "jump": jump})

    found = {row["seq"]: row for row in running_merge(frame.repartition(5), ["key"], "seq", ["first", "last", "jump"], merge).collect()}
    state: dict = {}
    for seq, key, v, _ in rows:
        first, last, jump = state.get(key, (v, v, 0.0))
        state[key] = (first, v, max(jump, abs(v - last)))
        assert (found[seq]["first"], found[seq]["last"], found[seq]["jump"]) == state[key]
        assert found[seq]["v"] == v and found[seq]["more"] == "kept"
    assert running_merge(frame.limit(0), ["key"], "seq", ["first", "last", "jump"], merge).count() == 0


def test_decaying_average_equals_a_fold(spark):
    rows = [(seq, 7 if seq % 3 else seq % 11, (-1) ** seq * seq) for seq in range(2000)]
    found = {row["seq"]: row["trend"] for row in decaying_average(
        spark.createDataFrame(rows, "seq long, meter long, v long"), ["meter"], "seq", "v", 0.2, "trend").collect()}
    state: dict = {}
    for seq, meter, v in rows:
        state[meter] = 0.2 * v + 0.8 * state[meter] if meter in state else v
        assert found[seq] == pytest.approx(state[meter])
