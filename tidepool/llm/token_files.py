"""Store the token ids of a corpus as compact files, and read them back.

1. Tasks tokenize whole texts; the ids are written once, to be counted first
   and encoded afterwards.
2. The counts of all documents give one canonical Huffman code.  The driver
   sees one row for each id of the vocabulary, whatever the corpus.
3. Documents are encoded, put in order and written.

A folder of token files holds three Parquet tables, so any store that Spark
writes to will do:

* ``code``: ``id`` and ``length`` in bits; the codes follow from the lengths;
* ``documents``, in ascending order of ``doc_id``: ``row`` (ascending and
  unique), ``doc_id``, ``n_tokens``, ``steps`` (bits of every 128 ids) and
  ``words`` (the bits, in big-endian 32-bit words);
* ``index``: ``row`` and ``start``, the number of ids before the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.llm.huffman import STEP, Code, code_lengths
from tidepool.llm.packing import default_vocabulary
from tidepool.llm.tokens import load_encoding, text_encoder
from tidepool.operators.prefix import running
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

END_ID = 2
#: Longest code.  The table that decodes 16 bits at once fits in a processor's cache.
LONGEST_CODE = 16
_SLICE = 200_000


def _width(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def token_ids(documents: DataFrame, vocabulary: str, end_id: int, width: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each document: the ids of its whole text
    (null: none), then ``end_id``, as little-endian integers of ``width``."""
    end = np.array([end_id], width).tobytes()

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            ids = [np.frombuffer(encode(text.as_py() or ""), "<u4").astype(width).tobytes() + end for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode_texts, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, width: str) -> DataFrame:
    """``id`` and its number of occurrences (``n``) in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts = np.bincount(np.frombuffer(ids.as_py(), width))
                short, total = sorted((counts, total), key=len)
                total[:len(short)] += short
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of documents of about ``_SLICE`` ids."""
    run = (np.cumsum(sizes) - sizes) // _SLICE
    edges = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        yield slice(first, last)


def _parts(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes)
    return [values[end - size:end].tobytes() for end, size in zip(ends, sizes, strict=True)]


def encoded(tokens: DataFrame, lengths: np.ndarray, width: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``steps`` and ``words`` of each document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            ids = [np.frombuffer(value.as_py(), width) for value in batch.column(1)]
            sizes = np.array([len(own) for own in ids], np.int64)
            for part in _slices(sizes):
                own = sizes[part]
                words, n_words, offsets = code.encode(np.concatenate(ids[part]).astype(np.int64), own)
                n_steps = -(-own // STEP)
                bits = np.append(offsets[1:], 0) - offsets
                bits[np.cumsum(n_steps)[n_steps > 0] - 1] = 0  # nothing begins after a document's last step
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(own), pa.array(_parts(bits.astype("<u2"), n_steps), pa.binary()),
                     pa.array(_parts(words, n_words), pa.binary())], ["doc_id", "n_tokens", "steps", "words"])

    return tokens.select("doc_id", "ids").mapInArrow(encode, "doc_id long, n_tokens long, steps binary, words binary")


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      longest_code: int = LONGEST_CODE) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write their ids to the
    new ``folder`` in ascending order of ``doc_id``, nulls first."""
    size = max(load_encoding(vocabulary).n_vocab, end_id + 1)
    width = _width(size)
    path = work_dir(documents.sparkSession, "token-ids")
    token_ids(documents, vocabulary, end_id, width).write.option("compression", "zstd").parquet(path)
    tokens = documents.sparkSession.read.parquet(path)

    counts = np.zeros(size, np.int64)
    for row in count_ids(tokens, width).toLocalIterator():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts, max(longest_code, int(size - 1).bit_length()))
    used = np.flatnonzero(lengths)
    documents.sparkSession.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)),
                                           "id long, length int").coalesce(1).write.parquet(f"{folder}/code")

    order = F.asc_nulls_first("doc_id")
    (encoded(tokens, lengths, width).repartitionByRange(order).sortWithinPartitions(order)
     .select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(f"{folder}/documents"))
    sizes = documents.sparkSession.read.parquet(f"{folder}/documents").select(
        "row", "n_tokens", F.shiftright("row", 33).alias("file"))  # the upper bits number the writing task
    (running(sizes, "row", {"start": ("sum", F.col("n_tokens"))}, inclusive=False, bucket_col="file")
     .select("row", F.coalesce("start", F.lit(0)).alias("start")).write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``row``, ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers) of all documents in the folder."""
    used = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(used["id"].max()) + 1 if len(used) else 1, np.uint8)
    lengths[used["id"]] = used["length"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Code(lengths).decoder()
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for part in _slices(sizes):
                own, rows = sizes[part], batch.slice(part.start, part.stop - part.start)
                words = [np.frombuffer(value.as_py(), ">u4") for value in rows.column(4)]
                first_word = np.cumsum([0, *map(len, words)])[:-1]
                steps = [np.frombuffer(value.as_py(), "<u2").astype(np.int64) for value in rows.column(3)]
                offsets = [np.cumsum(bits) - bits + 32 * first for bits, first in zip(steps, first_word, strict=True)]
                left = [np.minimum(STEP, n - STEP * np.arange(len(bits))) for bits, n in zip(steps, own, strict=True)]
                ids = read(np.concatenate(words), np.concatenate(offsets), np.concatenate(left))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(_parts(ids.astype("<u4"), own), pa.binary())],
                                                 ["row", "doc_id", "n_tokens", "ids"])

    return spark.read.parquet(f"{folder}/documents").select("row", "doc_id", "n_tokens", "steps", "words").mapInArrow(
        decode, "row long, doc_id long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and report what is read
    back: where each document starts in the corpus, its number of ids and
    their CRC-32."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), folder, vocabulary or default_vocabulary())
    found = read_token_files(spark, folder).select("row", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return written(found, "token-digests").join(spark.read.parquet(f"{folder}/index"), "row").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
