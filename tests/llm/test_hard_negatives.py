"""The Hilbert curve and hard-negative mining."""

from __future__ import annotations

import itertools
import random
from math import floor

import numpy as np
import pandas as pd
import pytest

from tidepool.llm import hard_negatives
from tidepool.llm.hard_negatives import mine_hard_negatives
from tidepool.llm.hilbert import hilbert_keys

SCHEMA = "id long, label int, vector array<float>, anchor boolean, key string, strip string"


@pytest.mark.parametrize("dims,bits", [(1, 4), (2, 3), (3, 2), (5, 1)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def all_pairs(rows, positives=5, negatives=10):
    """Every anchor against every row."""
    points = [(i, label, [floor(256 * x) for x in vector]) for i, label, vector, *_ in rows]
    out = []
    for i, label, vector in [point for point, row in zip(points, rows, strict=True) if row[3]]:
        ranked = sorted((-sum(x * y for x, y in itertools.zip_longest(vector, other, fillvalue=0)), j, own)
                        for j, own, other in points if j != i)
        for score, j, _ in [row for row in ranked if row[2] == label][:positives]:
            fits = [(n, -s) for s, n, own in ranked if own != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(i, j, rank, n, -score, s) for rank, (n, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [True, False])
def test_results_equal_all_pairs(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "STRIP_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 8)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(300):
        centre = rng.choice(centres) if clustered else [0] * 6
        vector = [float(np.float32(x + rng.gauss(0, 0.1 if clustered else 1))) for x in centre]
        rows.append((i, rng.choice([0, 0, 0, 1, 2, 700]), vector, i % 9 == 0, "k", "s"))
    rows += [(i, 0, rows[9][2], i % 2 == 0, None, None) for i in range(300, 340)]  # one vector many times
    rows += [(400, 1, [0.5], True, None, None), (401, 1, [], True, None, None)]
    odd = [(500, None, [1.0] * 6, True, None, None), (501, 1, None, True, None, None), (502, 1, [1.0, None], True, None, None),
           (503, 1, [float("nan")] * 6, True, None, None), (504, 1, [float("inf")] * 6, True, None, None),
           (None, 1, [1.0] * 6, True, None, None), rows[0]]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA))
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_zone_maps_save_reading(spark):
    """Anchors in one corner of the space skip the blocks of the other."""
    def pack(*values):
        return np.array(values, "<i4").tobytes()

    zones = pd.DataFrame({"low": [pack(90, 90), pack(-110, -110)], "high": [pack(110, 110), pack(-90, -90)],
                          "low_label": [0, 0], "high_label": [0, 0], "n": [20, 20]})
    windows = pd.DataFrame({"vector": [pack(100, 100)], "label": [0], "low": [-1 << 62], "high": [1 << 62]})
    assert hard_negatives._needed(windows, zones, 5, True).tolist() == [True, False]
    assert hard_negatives._needed(windows, zones, 5, False).tolist() == [False, False]


def test_no_rows_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
