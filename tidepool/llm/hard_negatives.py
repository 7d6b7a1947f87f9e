"""Mine hard negatives: rows of other labels that are nearly as close to an
anchor as its positives.

1. Vectors are put on a grid of integers, which makes scores exact.
2. Rows are ordered by label and, inside a label, along a Hilbert curve, and
   written as Parquet blocks.  Each block has a zone map: its lowest and
   highest value in every dimension, and its range of labels.
3. What an anchor looks for is a window: its best rows with a score between
   two bounds.  Interval arithmetic on the zone maps bounds all scores that a
   block can have with an anchor, and so tells which blocks a window must read.
4. Anchors come in batches.  A task scores one batch against the blocks of one
   strip of the order, and the best of all strips are combined.

The first search finds each anchor's positives.  Their scores set the windows
of the second one, which finds the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.llm.hilbert import hilbert_keys
from tidepool.operators.prefix import ordered_positions

BLOCK_ROWS = 1024
STRIP_ROWS = 16 * BLOCK_ROWS
ANCHOR_ROWS = 2048
#: Zone maps of so many strips are compared with a batch of anchors at once.
STRIPS_AT_ONCE = 64
CURVE_BITS = 4
#: Largest value on the grid.  Scores of up to 128 dimensions then fit in 64 bits.
LARGEST = 1 << 28
_ANY = 1 << 62
_BLOCK = ("strip long, low_label long, high_label long, low binary, high binary, n long, ids binary, labels binary, "
          "vectors binary")


def _on_grid(rows: DataFrame, scale: int) -> DataFrame:
    """Add each row's place on the curve (``key``) and turn its vector into
    32-bit integers.  Shorter vectors end in zeros."""
    widest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    dims, reach = max(1, widest[0] or 0), float(widest[1] or 0) * scale + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            sizes = vectors.value_lengths().to_numpy()
            grid = np.zeros((len(sizes), dims))
            grid[np.arange(dims) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(float))
            cells = ((grid + reach) * (1 << CURVE_BITS) / (2 * reach)).astype(np.int64)
            keys = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(keys, pa.binary()),
                 pa.array([row.tobytes() for row in grid.astype("<i4")], pa.binary())],
                ["id", "label", "anchor", "key", "vector"])

    return rows.select("id", "label", "vector", "anchor").mapInArrow(
        place, "id long, label long, anchor boolean, key binary, vector binary")


def _cut(rows: DataFrame, n: int, block_rows: int) -> DataFrame:
    """Order rows by label and curve in ``n`` strips and cut these into blocks
    of at most ``block_rows``, one row each, with their zone maps."""
    order = ["label", "key", "id"]

    def block(part: pa.Table, strip: int) -> pa.RecordBatch:
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        vectors = b"".join(part["vector"].to_pylist())
        grid = np.frombuffer(vectors, "<i4").reshape(len(ids), -1)
        values = [strip, labels.min(), labels.max(), grid.min(0).tobytes(), grid.max(0).tobytes(), len(ids),
                  ids.tobytes(), labels.tobytes(), vectors]
        return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], [
            "strip", "low_label", "high_label", "low", "high", "n", "ids", "labels", "vectors"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, strip = None, None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            strip = new["strip"][0].as_py() if strip is None and len(new) else strip
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            while len(waiting) >= block_rows:
                yield block(waiting.slice(0, block_rows), strip)
                waiting = waiting.slice(block_rows)
        if waiting is not None and len(waiting):
            yield block(waiting, strip)

    strips = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return strips.select("id", "label", "vector", F.spark_partition_id().alias("strip")).mapInArrow(cut, _BLOCK)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i4").reshape(len(column), -1).astype(float)


def _needed(windows: pd.DataFrame, zones: pd.DataFrame, k: int, same_label: bool) -> np.ndarray:
    """Which blocks these windows must read.

    A window skips a block when all scores there lie outside its bounds, or
    below those that another block surely has ``k`` times.
    """
    anchors, low, high = _matrix(windows["vector"]), _matrix(zones["low"]), _matrix(zones["high"])
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1 + 1e-12 * np.abs(np.stack([least, most])).max(0)  # sums above 2**53 are rounded
    least, most = least - slack, most + slack
    label = windows["label"].to_numpy()[:, None]
    from_label, to_label = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
    inside, only = (from_label <= label) & (label <= to_label), (from_label == label) & (to_label == label)
    some, all_rows = (inside, only) if same_label else (~only, ~inside)
    floor, ceiling = windows["low"].to_numpy()[:, None], windows["high"].to_numpy()[:, None]
    sure = all_rows & (least >= floor) & (most <= ceiling) & (zones["n"].to_numpy() > k)  # the anchor itself may be one
    reached = np.where(sure, least, floor).max(1, keepdims=True)
    return (some & (most >= reached) & (least <= ceiling)).any(0)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    reach = anchors.shape[1] * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0)
    if reach < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best_in_block(windows: pd.DataFrame, block: pd.Series, k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows of a block for each window, ties to smaller ids."""
    ids = np.frombuffer(block["ids"], "<i8")
    order = np.argsort(-ids, kind="stable")  # of equal scores, the smaller id comes later and so counts as better
    ids, labels = ids[order], np.frombuffer(block["labels"], "<i8")[order]
    rows = np.frombuffer(block["vectors"], "<i4").reshape(len(ids), -1)[order].astype(float)
    for start in range(0, len(windows), 512):
        part = windows.iloc[start:start + 512]
        anchors, at = np.unique(part["anchor_id"].to_numpy(), return_index=True)
        scores = _scores(_matrix(part["vector"].iloc[at]), rows)[np.searchsorted(anchors, part["anchor_id"])]
        label = part["label"].to_numpy()[:, None]
        fits = ((labels == label) == same_label) & (ids != part["anchor_id"].to_numpy()[:, None])
        fits &= (scores >= part["low"].to_numpy()[:, None]) & (scores <= part["high"].to_numpy()[:, None])
        window, column = np.nonzero(fits)
        best = np.lexsort([-column, -scores[window, column], window])
        window, column = window[best], column[best]
        best = np.arange(len(window)) - np.searchsorted(window, window) < k
        window, column = window[best], column[best]
        yield pd.DataFrame({"anchor_id": part["anchor_id"].to_numpy()[window], "positive_id": part["positive_id"].to_numpy()[window],
                            "id": ids[column], "score": scores[window, column]})


def _search(windows: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each window, from the blocks that it must read:
    ``anchor_id``, ``positive_id``, ``id``, ``score`` and ``rank``."""
    spans = blocks.agg(F.max("strip")).first()[0], windows.agg(F.max("batch")).first()[0]
    last_chunk, last_batch = (spans[0] or 0) // STRIPS_AT_ONCE, spans[1] or 0
    zones = blocks.select("block", "strip", "n", "low_label", "high_label", "low", "high",
                          F.floor(F.col("strip") / STRIPS_AT_ONCE).alias("chunk"),
                          F.explode(F.sequence(F.lit(0), F.lit(last_batch))).alias("batch"))

    def plan(key: tuple, batch: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(batch) or not len(zones):
            return pd.DataFrame({"batch": [], "strip": [], "block": []})
        return zones.loc[_needed(batch, zones, k, same_label), ["batch", "strip", "block"]]

    by = ["batch", "chunk"]
    needed = written(windows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_chunk).cast("long"))))
                     .groupBy(*by).cogroup(zones.groupBy(*by)).applyInPandas(plan, "batch int, strip long, block long"), "needed")

    def best(key: tuple, batch: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "id": [], "score": []})]
        for _, block in own.iterrows():
            found += _best_in_block(batch, block, k, same_label)
        rows = pd.concat(found).astype("int64").sort_values(["anchor_id", "positive_id", "score", "id"],
                                                            ascending=[True, True, False, True])
        return rows[rows.groupby(["anchor_id", "positive_id"]).cumcount() < k]

    read = needed.join(blocks.select("block", "ids", "labels", "vectors"), "block")
    asked = windows.join(needed.select("batch", F.col("strip").alias("wanted")).distinct(), "batch")
    found = asked.groupBy("batch", "wanted").cogroup(read.groupBy("batch", "strip")).applyInPandas(
        best, "anchor_id long, positive_id long, id long, score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels whose
    score lies between two shares of the positive's.

    ``rows`` has ``id`` and ``label`` (integers), ``vector`` and ``anchor``, a
    boolean.  Component x counts as ``floor(scale * x)`` and a score is the
    integer inner product.  An anchor's positives are its ``positives`` best
    other rows of the same label.  For each, up to ``negatives`` rows return:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to smaller ids.

    Rows without id, label or vector, and those with a null, non-finite or huge
    component (``LARGEST`` on the grid), take no part.  Missing dimensions count
    as 0.  Of rows with the same id, the one with the greatest label and vector
    counts.  Other columns are ignored.
    """
    value = F.transform("vector", lambda x: x.cast("double"))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    valid = (rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         value.alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor"))
             .where("id is not null and label is not null and vector is not null").where(fits))
    one = valid.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    grid = written(_on_grid(written(one, "vectors"), scale), "grid")

    blocks = written(_cut(grid, max(1, grid.count() // STRIP_ROWS), BLOCK_ROWS).withColumn(
        "block", F.monotonically_increasing_id()), "blocks")
    placed = ordered_positions(grid.where("anchor"), ["label", "key", "id"], "place")
    anchors = written(placed.select(F.floor(F.col("place") / ANCHOR_ROWS).cast("int").alias("batch"),
                                    F.col("id").alias("anchor_id"), "label", "vector"), "anchors")

    everything = anchors.withColumns({"positive_id": F.col("anchor_id"), "low": F.lit(-_ANY), "high": F.lit(_ANY)})
    found = written(_search(everything, blocks, positives, True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # A negative score leaves no room between its two shares.
    bounds = found.where("positive_score >= 0").selectExpr(
        "anchor_id", "positive_id", f"({least_percent} * positive_score + 99) div 100 AS low",
        f"({most_percent} * positive_score) div 100 AS high")
    chosen = _search(anchors.join(bounds, "anchor_id"), blocks, negatives, False)
    return chosen.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
