"""Approximate nearest neighbours by inner product with multiprobe hashing.

Vectors get one more component that gives all of them the same length, which
turns the largest inner product into the smallest distance.  Hash tables cut
random projections of them into slots of equal width (p-stable hashing).  A
query visits its own bucket and perturbed ones in the order in which they are
estimated to hold a neighbour, until the estimates add up to the wanted recall,
and ranks the vectors found in all tables by their exact inner product.

The index is dealt out in shards and the queries in blocks; each task searches
one shard for one block, and the best of all shards are merged.  Memory in a
task depends on these two sizes alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

_GRID = np.linspace(-6, 6, 4097)
_NORMAL_CDF = np.array([0.5 + 0.5 * erf(x / 2 ** 0.5) for x in _GRID])


@dataclass(frozen=True)
class HashTables:
    """Random projections (tables x functions x components), shifts, and what
    the estimates need: the slot width and the distance of a typical last
    neighbour, both in units of the longest vector."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    radius: float
    longest: float
    recall: float

    @staticmethod
    def draw(dimension: int, longest: float, radius: float, recall: float, tables: int = 8, functions: int = 6,
             width: float = 1.5, seed: int = 7) -> HashTables:
        rng = np.random.default_rng(seed)
        return HashTables(rng.standard_normal((tables, functions, dimension + 1)),
                          rng.random((tables, functions, 1)), width, radius, longest, recall)

    def positions(self, table: int, points: np.ndarray) -> np.ndarray:
        """Positions of points on the projections, in slots."""
        return (self.projections[table] @ points.T / self.width + self.shifts[table]).T

    @staticmethod
    def codes(slots: np.ndarray) -> np.ndarray:
        """One integer for each bucket; the codes of perturbed buckets differ
        from their neighbours' by constants."""
        return (slots.astype(np.int64) + 64) @ (128 ** np.arange(slots.shape[1], dtype=np.int64))

    def probes(self, table: int, queries: np.ndarray) -> list[np.ndarray]:
        """The codes of the buckets that each query visits, likeliest first."""
        at = self.positions(table, queries)
        slots = np.floor(at)
        moves = np.array(list(product((-1, 0, 1), repeat=at.shape[1])))
        edges = np.stack([slots + move - at for move in (-1, 0, 1, 2)]) * (self.width / self.radius)
        chance = np.diff(np.interp(edges, _GRID, _NORMAL_CDF), axis=0)  # of each move, query and function
        success = np.ones((len(queries), len(moves)))
        for i in range(at.shape[1]):
            success *= chance[moves[:, i] + 1, :, i].T
        order = np.argsort(-success, axis=1)
        enough = 1 - (1 - self.recall) ** (1 / len(self.projections))
        visited = (np.cumsum(np.take_along_axis(success, order, 1), 1) < enough).sum(1) + 1
        offsets = moves @ (128 ** np.arange(at.shape[1], dtype=np.int64))
        own = self.codes(slots)
        return [code + offsets[row[:n]] for code, row, n in zip(own, order, visited, strict=True)]


def _same_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, rest]) / longest


def _query_points(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True)), np.zeros(len(vectors))])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 tables: HashTables, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` found for each query among one shard's vectors: positions
    of queries, ids and inner products.  Ties go to the smaller id.

    When a query's buckets hold fewer than ``k`` vectors it goes on to all
    others.
    """
    points, probing = _same_length(vectors, tables.longest), _query_points(queries)
    found = np.zeros((len(queries), len(ids)), bool)
    for table in range(len(tables.projections)):
        codes, bucket = np.unique(tables.codes(np.floor(tables.positions(table, points))), return_inverse=True)
        for row, probes in zip(found, tables.probes(table, probing), strict=True):
            at = np.minimum(np.searchsorted(codes, probes), len(codes) - 1)
            visited = np.zeros(len(codes), bool)
            visited[at[codes[at] == probes]] = True
            row |= visited[bucket]
    out = []
    for i, row in enumerate(found):
        other = ids != query_ids[i]
        at = np.flatnonzero(row & other)
        if len(at) < k:
            at = np.flatnonzero(other)
        score = vectors[at] @ queries[i]
        if len(at) > k:
            least = np.partition(score, len(at) - k)[len(at) - k]
            at, score = at[score >= least], score[score >= least]
        best = np.lexsort((ids[at], -score))[:k]
        out.append((np.full(len(best), i), ids[at][best], score[best]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _usable(vector: Column, dimension: int) -> Column:
    """Vectors of the right length without null, NaN or infinite components,
    and not zero."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return (F.size(vector) == dimension) & finite & F.exists(vector, lambda v: v != 0)


def _typical_radius(vectors: np.ndarray, total: int, k: int, longest: float) -> float:
    """The distance within which most queries have ``k`` neighbours among
    ``total`` vectors, from a sample: its first few neighbours are about as
    near as the first ``k`` of all."""
    if len(vectors) < 3:
        return 1.0
    probing = _query_points(vectors[:256])[:, :-1]
    products = probing @ vectors.T / longest
    np.fill_diagonal(products, -np.inf)
    rank = min(len(vectors) - 2, max(0, round(k * len(vectors) / total) - 1))
    nearest = -np.partition(-products, rank, axis=1)[:, rank]
    return float(np.sqrt(max(2 - 2 * np.quantile(nearest, 0.1), 0.01)))


def nearest_by_inner_product(
        index: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample: int = 4096,
        shard_rows: int = 4096, block_rows: int = 1024) -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner product found.

    Both frames have ``id`` (long) and ``vector`` (array of numbers).  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id.  Rows with the query's own id are not its neighbours.  Rows with a null
    id, and vectors that are null, zero, of another length than most, or have
    null or non-finite components, take no part.  Queries that repeat an id are
    answered once, from all their vectors.

    At most about ``sample`` vectors are used to fit the hash tables; all are
    indexed.  Of identical vectors only the ``k`` + 1 with the smallest ids can
    be in a result, so the others are left out, however many there are.
    """
    dimension = index.where(F.col("vector").isNotNull()).agg(F.mode(F.size("vector")).alias("n")).first()["n"] or 0
    empty = "query_id long, rank int, id long, score double"
    rows = [df.where(F.col("id").isNotNull() & _usable(F.col("vector"), dimension))
            .select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
            for df in (index, queries)]
    squared = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    size = rows[0].agg(F.count("*").alias("n"), F.sqrt(F.max(squared)).alias("longest")).first()
    asked = rows[1].count()
    if not size["n"] or not asked:
        return index.sparkSession.createDataFrame([], empty)

    share = int(min(1.0, sample / size["n"]) * 1_000_000)
    taken = rows[0].where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1_000_000)) < share).select("vector").collect()
    vectors = np.array([row["vector"] for row in taken]).reshape(-1, dimension)
    longest = float(size["longest"])
    tables = HashTables.draw(dimension, longest, _typical_radius(vectors, size["n"], k, longest), recall)

    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows[0].withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    shards, blocks = -(-size["n"] // shard_rows), -(-asked // block_rows)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        query_ids = block["id"].to_numpy()
        at, ids, score = search_shard(shard["id"].to_numpy(), np.stack(shard["vector"]), query_ids,
                                      np.stack(block["vector"]), tables, k)
        return pd.DataFrame({"query_id": query_ids[at], "id": ids, "score": score})

    best = (dealt(distinct, "shard", shards, "block", blocks).groupBy("shard", "block")
            .cogroup(dealt(rows[1], "block", blocks, "shard", shards).groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, id long, score double"))
    merged = best.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables: str, every: int = 20) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by
    ``every``."""
    vectors = read_table(spark, tables, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_by_inner_product(vectors, vectors.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
