"""Find texts whose word shingles have a Jaccard similarity of 0.8 or more.

The join follows the chosen-path method (Christiani, Pagh and Sivertsen,
"Scalable and Robust Set Similarity Join"):

1. Each text becomes a vector of minimum hashes of its shingles.  Two texts
   agree in a coordinate with a probability equal to their similarity.
2. Texts are split recursively by sampled coordinates: those that share the
   sampled value stay together.  Small groups, and groups that no longer
   shrink because their texts are alike, are compared by brute force.
3. Independent runs are repeated as often as the wanted recall needs.

Candidates that the vectors suggest are then compared by their full sets of
shingles.  A pair that meets in several groups is counted in the first one
only, so links can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components, written
from tidepool.llm.words import by_size, mix, window_hashes, word_hashes
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 64
#: Groups up to this size are compared by brute force; larger ones in blocks.
GROUP_LIMIT = 512
#: Shingles that one block may hold, and that a task compares at once.
BLOCK_SHINGLES = 4_000_000
#: Pairs whose vectors agree less often are not similar: at the threshold, this
#: is more than four standard deviations low.
LEAST_AGREEMENT = 0.57
_ODD = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles, repeats included, and their numbers.
    A text with fewer words than a shingle has one shingle of all its words; a
    text without words has none."""
    words, counts = word_hashes(texts)
    windows, kept = window_hashes(words, counts, SHINGLE_WORDS)
    short = np.flatnonzero((counts > 0) & (kept == 0))
    if not len(short):
        return windows, kept
    starts = np.cumsum(counts) - counts
    whole = [mix(np.cumsum(words[starts[i]:starts[i] + counts[i]]) * np.uint64(SHINGLE_WORDS))[-1] for i in short]
    return np.insert(windows, (np.cumsum(kept) - kept)[short], whole), np.where((counts > 0) & (kept == 0), 1, kept)


def minimum_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of coordinates for each text that has shingles."""
    first = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(first), COORDINATES), "<u4")
    for i, odd in enumerate(_ODD):
        out[:, i] = np.minimum.reduceat(shingles * odd, first) >> np.uint64(24)
    return out


def _sketches(documents: DataFrame) -> DataFrame:
    """``id``, ``key`` (a digest of the text), ``sketch`` (its coordinates,
    null without words) and ``shingles`` (their number) of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for _, texts in by_size(range(batch.num_rows), batch.column(2).cast(pa.binary()).to_pylist()):
                part, done = batch.slice(done, len(texts)), done + len(texts)
                shingles, counts = shingle_sets(texts)
                rows = iter(minimum_hashes(shingles, counts)) if counts.any() else iter(())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array([next(rows).tobytes() if n else None for n in counts], pa.binary()), pa.array(counts, pa.int64())],
                    ["id", "key", "sketch", "shingles"])

    return documents.select("id", "key", "text").mapInArrow(sketch, "id long, key binary, sketch binary, shingles long")


def _coordinates(column: pd.Series | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u4").reshape(-1, COORDINATES)


def _children(nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and ids of the groups into which texts of ``nodes`` are split.

    A group is split by one coordinate, or by two so often that a pair at the
    threshold is expected to stay together once.  The group's id decides which.
    """
    drawn = mix(nodes)
    rows = np.arange(len(nodes))
    second = (drawn >> np.uint64(40)).astype(float) / (1 << 24) < 1 / SIMILARITY - 1
    out_rows, out_nodes = [], []
    for turn, at in ((1, rows), (2, rows[second])):
        split = mix(drawn[at] + np.uint64(turn))  # from the mixed id: ids of runs are neighbours, and their splits must differ
        coordinate = (split % np.uint64(COORDINATES)).astype(np.int64)
        value = sketches[at, coordinate].astype(np.uint64)
        out_rows.append(at)
        out_nodes.append(mix(split ^ (value + np.uint64(1))))
    return np.concatenate(out_rows), np.concatenate(out_nodes)


def _split(rows: DataFrame) -> DataFrame:
    """Replace each row's group (``node``) by its children."""

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                at, nodes = _children(part["node"].to_numpy(np.int64).view(np.uint64), _coordinates(part["sketch"]))
                yield pd.DataFrame({"node": nodes.view(np.int64), "key": part["key"].to_numpy()[at],
                                    "shingles": part["shingles"].to_numpy()[at], "parent_size": part["size"].to_numpy()[at]})

    return rows.select("node", "key", "sketch", "shingles", "size").mapInPandas(
        split, "node long, key binary, shingles long, parent_size long")


def chosen_paths(sketches: DataFrame, runs: int, limit: int, depth: int) -> DataFrame:
    """Split texts (``key``, ``sketch``, ``shingles``) recursively and return the
    groups to compare: ``node``, ``key``, and the group's ``size`` and number of
    ``shingles``."""
    roots = sketches.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("node"), "key", "sketch",
                            "shingles", F.lit(1 << 62).alias("size"))
    groups = None
    rows = written(_split(roots), "paths")
    for level in range(depth):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.max("parent_size").alias("parent_size"),
                                          F.sum("shingles").alias("shingles"))
        # A group that kept most of its parent's texts has texts that are alike.
        done = (F.col("size") <= limit) | (F.col("size") > 0.7 * F.col("parent_size")) | F.lit(level == depth - 1)
        # Written, since two readers follow; most texts are alone in their group by now and are not written.
        sized = written(rows.drop("parent_size", "shingles").join(
            sizes.where("size > 1").withColumn("done", done).drop("parent_size"), "node"), "sized")
        found = sized.where("done").drop("done")
        groups = found if groups is None else groups.unionByName(found)
        if level == depth - 1:
            break
        rows = written(_split(sized.where("not done").drop("shingles").join(sketches, "key")), "paths")
        if rows.isEmpty():
            break
    return groups


def _blocks(rows: DataFrame, limit: int) -> DataFrame:
    """Cut groups above ``limit`` texts, and those with very long ones, into
    blocks and deal out each pair of blocks: ``left`` and ``right`` name the pair and ``own`` the row's block."""
    blocks = F.greatest(F.ceil(F.col("size") / limit), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("key", "node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other", "blocks", "size", "shingles"))


def _candidate_pairs(group: dict[str, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group's rows whose coordinates agree often enough and that
    have not met in an earlier group."""
    sketches, own = np.ascontiguousarray(_coordinates(group["sketch"]).T), group["own"]
    left, right = group["left"][0], group["right"][0]
    first, second = np.flatnonzero(own == left), np.flatnonzero(own == right)
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(first), 16):
        rows = first[start:start + 16]
        equal = sketches[:, rows, None] == sketches[:, None, second]
        a, b = np.nonzero(equal.view(np.uint8).sum(0, dtype=np.uint8) >= least * COORDINATES)
        lefts.append(rows[a])
        rights.append(second[b])
    a, b = np.concatenate(lefts), np.concatenate(rights)
    if left == right:
        a, b = a[a < b], b[a < b]
    node, nodes = group["node"][0], group["nodes"]
    members: dict[int, np.ndarray] = {}
    for row in np.unique(np.concatenate([a, b])).tolist():
        for other in nodes[row][nodes[row] < node].tolist():
            members.setdefault(other, np.zeros(len(own), bool))[row] = True
    new = np.ones(len(a), bool)
    for inside in members.values():
        if inside.sum() > 1:
            new &= ~(inside[a] & inside[b])
    return a[new], b[new]


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements of all pairs of sorted sets.  Large sets are
    compared one range of values at a time."""
    ranges = 1 + sum(map(len, sets)) // 1_000_000
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges if ranges > 1 else 0)
    cuts = [[0, *np.searchsorted(elements, bounds), len(elements)] for elements in sets]
    return sum(_shared_in_range([elements[cut[i]:cut[i + 1]] for elements, cut in zip(sets, cuts, strict=True)])
               for i in range(ranges))


def _shared_in_range(sets: list[np.ndarray]) -> np.ndarray:
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    common = counts[column] > 1
    row, column = row[common], (np.cumsum(counts > 1) - 1)[column[common]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((counts > 1).sum()), 4096):
        inside = (column >= start) & (column < start + 4096)
        present = np.zeros((len(sets), 4096), np.float32)
        present[row[inside], column[inside] - start] = 1
        total += present @ present.T
    return total


def _groups_of(rows: pd.DataFrame) -> Iterator[dict[str, np.ndarray]]:
    """The groups (one pair of blocks each) inside a task's share of them, as the
    parts of its columns: most groups hold two rows, too few for a frame each.
    ``at`` has the rows' places in ``rows``."""
    order = rows[["node", "left", "right"]].reset_index(drop=True).sort_values(["node", "left", "right"], kind="stable").index
    rows = rows.iloc[order]
    columns = {name: rows[name].to_numpy() for name in rows} | {"at": order.to_numpy()}
    keys = rows[["node", "left", "right"]].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start > 1:
            yield {name: values[start:end] for name, values in columns.items()}


def _promising(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows with at least one candidate pair."""
    kept = [np.zeros(0, np.int64)]
    for group in _groups_of(rows):
        a, b = _candidate_pairs(group, LEAST_AGREEMENT)
        if len(a):
            kept.append(group["at"][np.unique(np.concatenate([a, b]))])
    return rows.iloc[np.concatenate(kept)][["node", "left", "right", "own", "key", "sketch", "shingles", "nodes"]]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Each text's links within its groups, and one text that stands for all it
    is connected to there."""
    out = []
    for group in _groups_of(rows):
        a, b = _candidate_pairs(group, LEAST_AGREEMENT)
        sets = [np.frombuffer(shingles, np.uint64) for shingles in group["elements"]]
        sizes = np.array([len(elements) for elements in sets])
        common = _shared(sets)[a, b]
        alike = common / (sizes[a] + sizes[b] - common) >= SIMILARITY
        a, b = a[alike], b[alike]
        root = np.arange(len(sets))
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        linked = np.unique(np.concatenate([a, b]))
        keys = group["key"]
        out.append(pd.DataFrame({"key": keys[linked], "links": np.bincount(np.concatenate([a, b]), minlength=len(sets))[linked],
                                 "peer": keys[root[linked]]}))
    return pd.concat(out) if out else pd.DataFrame({"key": [], "links": [], "peer": []})


def _shingles_of(documents: DataFrame) -> DataFrame:
    """``key`` and the sorted distinct shingles (``elements``) of each text."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            sets = [np.unique(shingle_sets([text])[0]).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["key", "elements"])

    return documents.select("key", "text").mapInArrow(shingle, "key binary, elements binary")


def runs_for(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with this probability,
    when a run splits groups ``depth`` times."""
    lost = 0.0
    for _ in range(depth):
        apart = 1 - SIMILARITY + SIMILARITY * lost
        lost = apart * (2 - 1 / SIMILARITY + (1 / SIMILARITY - 1) * apart)
    return ceil(log(1 - recall) / log(lost))


def near_duplicates(documents: DataFrame, recall: float = 0.9999, depth: int = 6) -> DataFrame:
    """Group documents (``id`` long, ``text``) whose texts are equal or similar.

    Returns one row for each document: ``id``, ``class_id`` (the smallest id of
    all documents connected to it by equal or similar texts) and ``n_links``
    (the number of different texts similar to its own).  A text without words,
    null included, is similar to nothing and stands alone.

    ``recall`` is the probability with which a pair exactly at the threshold is
    found; more similar pairs are likelier still.
    """
    keyed = documents.select("id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    sketches = written(_sketches(keyed), "sketches")
    texts = written(sketches.where("sketch is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.any_value("sketch").alias("sketch"), F.max("shingles").alias("shingles")), "texts")
    groups = written(_blocks(chosen_paths(texts.drop("id"), runs_for(recall, depth), GROUP_LIMIT, depth), GROUP_LIMIT), "groups")
    met = groups.groupBy("key").agg(F.collect_set("node").alias("nodes"))

    def tasks(n: int) -> Column:
        return F.pmod(F.xxhash64("node", "left", "right"), F.lit(1 + n)).alias("task")

    columns = "node long, left int, right int, own int, key binary, sketch binary, shingles long, nodes array<long>"
    promising = written(
        groups.join(texts.drop("id"), "key").join(met, "key").groupBy(tasks(groups.count() // 8_192)).applyInPandas(_promising, columns),
        "promising")

    # The smallest id's text stands for all equal ones; ids, unlike keys, spread a text with many copies.
    wanted = promising.select("key").distinct().join(texts.select("key", "id"), "key").select("id", F.col("key").alias("wanted"))
    shingles = _shingles_of(keyed.join(wanted, "id").where("key = wanted").dropDuplicates(["key"]))
    size = promising.agg(F.sum(F.col("shingles") + 64)).first()[0] or 0
    links = written(promising.join(shingles, "key").groupBy(tasks(size // (BLOCK_SHINGLES // 2))).applyInPandas(
        _links, "key binary, links long, peer binary"), "links")

    labels = connected_components(links.select(F.col("key").alias("a"), F.col("peer").alias("b")))
    labelled = (texts.select("key", "id").join(labels.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("label", F.coalesce("label", "key")))
    classes = labelled.join(labelled.groupBy("label").agg(F.min("id").alias("class_id")), "label").select("key", "class_id")
    counted = classes.join(links.groupBy("key").agg(F.sum("links").alias("n_links")), "key", "left")
    counted = counted.select("key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    worded = sketches.where("sketch is not null").join(counted, "key").select("id", "class_id", "n_links")
    return worded.unionByName(sketches.where("sketch is null").select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class and number of similar texts of every document."""
    documents = read_table(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(documents).withColumnRenamed("id", "doc_id")
