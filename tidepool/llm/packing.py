"""Pack tokenized documents into training sequences of a fixed length.

1. Tasks tokenize whole texts.  Only documents longer than a sequence are cut.
2. The pieces are counted by length, which gives a table of at most one row for
   each length, and a bin-completion search plans the sequences from it.
3. Each piece is numbered among those of its length; the number and the plan
   give its sequence and its place there.

The plan's size depends on the sequence length alone, not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bin_completion import Filling, complete_bins
from tidepool.llm.numbering import number_rows, write_parts
from tidepool.sources.tables import read_table

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, separator: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut what exceeds ``capacity``.

    Each document ends with the ``separator`` id; a null or empty text is that
    id alone.  Of a longer document, the first piece takes the remainder and
    all others are full.  ``ids`` holds a piece's ids as little-endian unsigned
    32-bit integers when ``keep_ids`` is set, else null.
    """
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tidepool.llm.tokens import text_encoder

        encode = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    part = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part if keep_ids else None))
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), _PIECES, strict=True)],
                    schema=_PIECES)

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


class _Places:
    """Sequence and offset of the r-th piece of a length, under a plan."""

    def __init__(self, plan: list[Filling]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for filling in plan:
            offset = 0
            for length, copies in filling.copies:
                rows.append((length, taken.get(length, 0), sequence, copies, offset))
                taken[length] = taken.get(length, 0) + copies * filling.times
                offset += length * copies
            sequence += filling.times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.sequence, self.copies, self.offset = table.T.copy()

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = 1 << 44  # above any number of pieces of one length
        at = np.searchsorted(self.length * shift + self.first, length * shift + rank, "right") - 1
        within = rank - self.first[at]
        return (self.sequence[at] + within // self.copies[at],
                self.offset[at] + within % self.copies[at] * length)


def pack_pieces(pieces: DataFrame, capacity: int, nodes: int = 4_000) -> DataFrame:
    """Place every piece (a row with ``doc_id``, ``piece`` and ``length``) in a
    sequence: adds ``sequence_id`` and ``offset``.

    Sequences have no gaps and hold at most ``capacity`` ids.  ``nodes`` bounds
    the search for a better plan, never what is packed.
    """
    parts = write_parts(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in parts.groupBy("length").count().collect()}
    places = _Places(complete_bins(counts, capacity, nodes))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = number_rows(parts, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, tables: str, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    One row for each piece of a document: where it starts in the document, its
    length, the CRC-32 of its ids, its sequence and its offset there.
    """
    pieces = token_pieces(read_table(spark, tables, "documents"), vocabulary or default_vocabulary(), capacity)
    return pack_pieces(pieces.drop("ids"), capacity)
