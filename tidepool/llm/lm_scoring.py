"""Score texts with an n-gram language model counted on the corpus itself.

Scores follow stupid backoff (Brants et al., "Large Language Models in Machine
Translation"): the share of a context's occurrences that the next word follows,
or 0.4 times the score with a shorter context if it never does.  A text's own
words are left out of the counts, so no text vouches for itself.

Texts are dealt out in blocks.  Each block sends its distinct n-grams to the
count tables, which are partitioned by hash, and gets back their totals; the
block then joins them to the n-grams of its texts and sums the scores.  Sorted
hashes travel packed, since one row for each n-gram would be many times larger
than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import window_hashes, word_hashes
from tidepool.sources.tables import read_table

BACKOFF = 0.4
BLOCK_BYTES = 1 << 23
TABLE_NGRAMS = 1 << 21


def _pack(keys: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts, most of which are small."""
    return zstandard.compress(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text; blocks of texts are the largest thing dealt out."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [compressor.compress(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)],
                                         ["doc_id", "packed", "block"])


def _grams(words: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all n-grams.  Among 3 * 10**9 different n-grams, less
    than one pair is expected to share its hash."""
    return window_hashes(words, counts, n)[0]


def _bounds(parts: int) -> np.ndarray:
    """The first hash of every part of the count tables but the first."""
    return np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)


def backoff_scores(words: np.ndarray, counts: np.ndarray, totals: list[np.ndarray], corpus_words: int) -> np.ndarray:
    """The summed log score of each text.

    ``totals[n - 1]`` has the corpus count of every n-gram inside a text, in
    order.  Words that no other text has count as half an occurrence.  An n-gram
    counted more often than its context shares its hash with another one and is
    taken as unseen.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[text]
    score = np.zeros(len(words))
    shorter = None
    for n, total in enumerate(totals, 1):
        windows, kept = window_hashes(words, counts, n)
        owner = np.repeat(np.arange(len(counts)), kept)
        order = np.lexsort((windows, owner))
        new = np.concatenate([[True], (np.diff(windows[order]) != 0) | (np.diff(owner[order]) != 0)])[:len(order)]
        group = np.cumsum(new) - 1
        own = np.empty(len(windows), np.int64)
        own[order] = np.bincount(group)[group] if len(group) else group
        others = np.zeros(len(words), np.int64)  # by the n-gram's last word
        ends = place >= n - 1
        others[ends] = total - own
        if n == 1:
            rest = np.maximum(corpus_words - counts[text], 1)
            score = np.log(np.maximum(others, 0.5) / rest)
        else:
            context = np.concatenate([[0], shorter[:-1]])
            seen = ends & (others > 0) & (others <= context)
            score = np.where(ends, score + np.log(BACKOFF), score)
            score[seen] = np.log(others[seen] / context[seen])
        shorter = others
    return np.bincount(text, score, len(counts))


def score_texts(documents: DataFrame, order: int = 3) -> DataFrame:
    """Score every text (``doc_id``, ``text``) under n-grams up to ``order``.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum over words) and
    ``mean_log_score``, which is null, with a sum of 0, for texts without words,
    null included.
    """
    size = documents.agg(F.sum(F.octet_length("text")).alias("bytes"),
                         F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")).first()
    corpus_words = size["words"] or 0
    blocks, parts = 1 + (size["bytes"] or 0) // BLOCK_BYTES, 1 + corpus_words // TABLE_NGRAMS
    bounds = _bounds(parts)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    dealt = documents.select("doc_id", "text", block).mapInArrow(_pack_texts, "doc_id long, packed binary, block long")

    def block_words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes([zstandard.decompress(packed) for packed in texts.column("packed").to_pylist()])

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        words, counts = block_words(texts)
        rows = []
        for n in range(1, order + 1):
            grams, times = np.unique(_grams(words, counts, n), return_counts=True)
            cuts = np.searchsorted(grams, bounds)
            rows += [(n, part, key[0].as_py(), _pack(g), _pack_counts(t))
                     for part, (g, t) in enumerate(zip(np.split(grams, cuts), np.split(times, cuts), strict=True))]
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(
            (("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()),
             ("times", pa.binary())), zip(*rows, strict=True), strict=True)})

    def total(key: tuple, asked: pa.Table) -> pa.Table:
        grams = [_unpack(packed) for packed in asked.column("grams").to_pylist()]
        times = np.concatenate([_unpack_counts(packed) for packed in asked.column("times").to_pylist()])
        _, index = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(index, times)[index] if len(index) else index
        answers = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"n": asked.column("n"), "part": asked.column("part"), "answer_block": asked.column("block"),
                         "totals": pa.array(map(_pack_counts, answers), pa.binary())})

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, counts = block_words(texts)
        answered = answers.sort_by([("n", "ascending"), ("part", "ascending")])
        totals = []
        for n in range(1, order + 1):
            rows = answered.filter(pc.equal(answered.column("n"), n)).column("totals").to_pylist()
            _, index = np.unique(_grams(words, counts, n), return_inverse=True)
            totals.append(np.concatenate([_unpack_counts(packed) for packed in rows])[index])
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "log_score": backoff_scores(words, counts, totals, corpus_words)})

    asked = dealt.groupBy("block").applyInArrow(ask, "n int, part int, block long, grams binary, times binary")
    answers = asked.groupBy("n", "part").applyInArrow(total, "n int, part int, answer_block long, totals binary")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("answer_block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents, for ranking or filtering."""
    return score_texts(read_table(spark, tables, "documents"))
