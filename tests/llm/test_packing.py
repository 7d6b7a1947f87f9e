"""Tokens, bin completion and packing."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import ODD_TEXTS, prose
from tidepool.llm.bin_completion import complete_bins, least_bins
from tidepool.llm.packing import default_vocabulary, pack_documents
from tidepool.llm.tokens import text_encoder


def reference_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(default_vocabulary()), "byte_bpe_50k.json"))
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    *{t for t in ODD_TEXTS if t and len(t) < 6000}, "a  b", "  a ", "\n a\n\n  b ", "I'm 's don't", "\x1c a \x1c b", "a　 b",
    "1 2  3\t 4", " " * 50 + "x", "é ́a", "-- ## %%"])
def test_words_encode_like_the_whole_text(text):
    assert np.frombuffer(text_encoder(default_vocabulary())(text), "<u4").tolist() == reference_ids(text)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_bins_hold_every_item_once(counts):
    plan = complete_bins(counts, 64)
    packed: dict[int, int] = {}
    for filling in plan:
        assert sum(length * n for length, n in filling.copies) <= 64
        for length, n in filling.copies:
            packed[length] = packed.get(length, 0) + n * filling.times
    assert packed == counts
    assert sum(filling.times for filling in plan) >= least_bins(counts, 64)


def test_search_finds_the_best_packing_of_a_known_case():
    # Two bins are filled exactly by 6+4 and 5+3+2, which best fit alone can miss.
    assert sum(filling.times for filling in complete_bins({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10)) == 2


def fewest_bins(lengths: tuple[int, ...], capacity: int) -> int:
    """Place items one by one in every bin that has room."""
    best = len(lengths)

    def place(at: int, room: tuple[int, ...]) -> None:
        nonlocal best
        if len(room) >= best:
            return
        if at == len(lengths):
            best = len(room)
            return
        for left in {r for r in room if r >= lengths[at]}:
            i = room.index(left)
            place(at + 1, (*room[:i], left - lengths[at], *room[i + 1:]))
        place(at + 1, (*room, capacity - lengths[at]))

    place(0, ())
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_search_finds_the_fewest_bins(lengths):
    plan = complete_bins(dict(Counter(lengths)), 20)
    assert sum(filling.times for filling in plan) == fewest_bins(tuple(sorted(lengths, reverse=True)), 20)


def test_search_tries_fillings_that_waste_more():
    # Filling the first bin exactly, by 14+3+3, costs a fourth bin.
    lengths = (14, 12, 12, 5, 5, 4, 3, 3)
    assert sum(filling.times for filling in complete_bins(dict(Counter(lengths)), 20)) == fewest_bins(lengths, 20) == 3


def test_packing_is_gapless_and_complete(spark, odd_documents):
    rows = pack_documents(spark, odd_documents, capacity=256).toPandas()
    documents = spark.read.parquet(f"{odd_documents}/documents.parquet").collect()
    expected = []
    for row in documents:
        ids = np.array([*reference_ids(row["text"] or ""), 0], "<u4")
        first = len(ids) % 256 or 256
        starts = [0, *range(first, len(ids), 256)]
        expected += [(-1 if row["doc_id"] is None else row["doc_id"], i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
    got = rows[["doc_id", "piece", "start", "length", "ids_crc32"]].fillna(-1).astype(int)
    assert sorted(got.itertuples(index=False, name=None)) == sorted(expected)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 256


def test_empty_table_packs_to_nothing(spark, save_documents):
    assert pack_documents(spark, save_documents([(1, prose(1, 3), "s")][:0])).count() == 0
