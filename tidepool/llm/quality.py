"""Quality rules on documents and on the hosts they come from.

Each text is measured and tested by rules of its own.  Failures are then summed
by host.  A host's failure rate is shrunk towards that of all hosts by a beta
prior fitted to them, so that a few documents cannot condemn a host, and
documents of hosts whose shrunk rate stays too high are dropped as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import by_size, window_hashes, word_hashes
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, its words inside windows that occur twice or more in it."""
    windows, kept = window_hashes(words, counts, REPEAT_WINDOW)
    if not len(windows):
        return np.zeros(len(counts), np.int64)
    text = np.repeat(np.arange(len(counts)), kept)
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    start = (np.cumsum(counts) - counts)[text] + np.arange(len(windows)) - (np.cumsum(kept) - kept)[text]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start[again], 1)
    np.add.at(edges, start[again] + REPEAT_WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    ends = np.cumsum(counts)
    return inside[ends] - inside[ends - counts]


def measure_texts(texts: list[bytes | None]) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in
    repeated windows of each text; all 0 for a null or blank text."""
    words, counts = word_hashes(texts)
    data = np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", np.uint8)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    first = np.concatenate([[0], ends[:-1]])
    in_word = (data & 0xC0) != 0x80  # the first byte of each character
    for space in (0x20, *range(0x09, 0x0E)):
        in_word &= data != space
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    repeated_lines = []
    for text in texts:
        lines = [line for line in (text or b"").split(b"\n") if line.strip()]
        repeated_lines.append(len(lines) - len(set(lines)))
    return [counts, np.add.reduceat(in_word, first, dtype=np.int64), np.add.reduceat(symbol, first, dtype=np.int64),
            np.array(repeated_lines, np.int64), _repeated_words(words, counts)]


def measure_documents(documents: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the measures of every whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("host", pa.string()), *((name, pa.int64()) for name in _MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, texts in by_size(range(batch.num_rows), batch.column(2).cast(pa.binary()).to_pylist()):
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, measure_texts(texts))], schema=schema)

    return documents.select("doc_id", F.col(host).cast("string"), "text").mapInArrow(
        measure, "doc_id long, host string, " + ", ".join(f"{name} long" for name in _MEASURES))


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_failed() -> Column:
    """The rules that count against a host: the base rules, more than one
    symbol for ten words, or more than ten repeated lines."""
    return base_failed() | (10 * F.col("n_symbols") > F.col("n_words")) | (F.col("n_dup_lines") > 10)


def host_verdicts(measured: DataFrame, highest_rate: float) -> DataFrame:
    """Each host's documents, failures, shrunk failure rate and verdict.

    The beta prior has the mean of the hosts' rates and the variance between
    them beyond what chance gives hosts of their sizes.  Rows without a host
    count as one host.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"), F.sum(rule_failed().cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("documents")).alias("chance")).first()
    mean = min(max(prior["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max(prior["variance"] - spread * (prior["chance"] or 0.0), spread / 1000)
    strength = max(spread / between - 1, 1.0)
    shrunk = (F.col("failures") + strength * mean) / (F.col("documents") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", F.col("host_rate") <= highest_rate)


def apply_quality_rules(documents: DataFrame, host: str = "source", highest_rate: float = 0.5) -> DataFrame:
    """Measure documents (``doc_id``, ``text`` and a host column) and decide
    which to keep.

    A document is dropped when it fails a base rule, as null and blank texts
    do, or when its host's shrunk failure rate exceeds ``highest_rate``.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "quality")
    measure_documents(documents, host).write.parquet(path)
    measured = spark.read.parquet(path)
    verdicts = host_verdicts(measured, highest_rate).withColumnRenamed("host", "verdict_host")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
    return joined.select("doc_id", *_MEASURES, base_failed().alias("base_failed"),
                         (~base_failed() & F.col("host_kept")).alias("kept"), "host", "host_rate")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and the keep-or-drop decision for every document, with its
    source as the host."""
    return apply_quality_rules(read_table(spark, tables, "documents"))
