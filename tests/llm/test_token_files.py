"""Huffman codes and files of token ids."""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.test_packing import reference_ids
from tidepool.llm.huffman import STEP, Code, code_lengths
from tidepool.llm.packing import default_vocabulary
from tidepool.llm.token_files import read_token_files, stored_token_ids, write_token_files
from tidepool.session import work_dir


def unlimited_cost(counts: list[int]) -> int:
    """Bits of Huffman's own code: merge the two smallest until one is left."""
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=2, max_size=40))
def test_lengths_are_the_best_possible(counts):
    used = [n for n in counts if n]
    lengths = code_lengths(np.array(counts), 40)
    if len(used) > 1:
        assert (lengths * np.array(counts)).sum() == unlimited_cost(used)
        assert sum(2.0 ** -int(length) for length in lengths if length) == 1


def test_lengths_keep_their_limit():
    counts = np.array([1 << i for i in range(30)])
    assert code_lengths(counts, 40).max() == 29
    limited = code_lengths(counts, 5)
    assert limited.max() == 5 and sum(2.0 ** -int(length) for length in limited) <= 1
    with pytest.raises(ValueError):
        code_lengths(counts, 4)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 20), max_size=3 * STEP), min_size=1, max_size=6))
def test_decoding_can_begin_at_any_checkpoint(arrays):
    sizes = np.array([len(ids) for ids in arrays])
    ids = np.concatenate([np.array(ids, np.int64) for ids in arrays])
    code = Code(code_lengths(np.bincount(ids, minlength=21), 7))
    words, n_words, offsets = code.encode(ids, sizes)
    steps = -(-sizes // STEP)
    offsets = offsets + np.repeat(32 * (np.cumsum(n_words) - n_words), steps)
    left = np.array([min(STEP, size - at) for size in sizes for at in range(0, size, STEP)], np.int64)
    chosen = slice(None, None, 2)
    places = np.concatenate([np.arange(first, first + n) for first, n in zip(
        [end - size + at for end, size in zip(np.cumsum(sizes), sizes, strict=True) for at in range(0, size, STEP)], left, strict=True)][chosen]
        or [np.zeros(0, np.int64)])
    assert code.decoder()(words, offsets[chosen], left[chosen]).tolist() == ids[places].tolist()


def test_files_give_back_every_id(spark, odd_documents):
    rows = stored_token_ids(spark, odd_documents).toPandas()
    documents = spark.read.parquet(f"{odd_documents}/documents.parquet").toPandas()
    expected = {}
    for doc_id, text in zip(documents["doc_id"].fillna(-1), documents["text"], strict=True):
        ids = np.array([*reference_ids(text or ""), 2], "<u4")
        expected.setdefault(int(doc_id), []).append((len(ids), zlib.crc32(ids.tobytes())))
    got: dict[int, list] = {}
    for row in rows.fillna({"doc_id": -1}).sort_values("start").itertuples():
        got.setdefault(int(row.doc_id), []).append((row.n_tokens, row.ids_crc32))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    assert list(got) == sorted(got)  # ascending ids, null (-1) first
    starts = rows.sort_values("start")
    assert (starts["n_tokens"].cumsum() - starts["n_tokens"]).tolist() == starts["start"].tolist()


def test_empty_table_gives_empty_files(spark, save_documents):
    folder = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{save_documents([(1, 'a', 's')])}/documents.parquet").limit(0), folder, default_vocabulary())
    assert read_token_files(spark, folder).count() == 0
