"""The tree of all beginnings that conversations share.

A node stands for a sequence of first turns.  Storing or encoding each node
once, instead of each conversation, saves the words that conversations repeat.

1. Each turn becomes a digest, and a conversation a row of eight positional
   columns.  Longer conversations continue in further rows, each keyed by the
   path of all turns before it.
2. ``GROUP BY path, ROLLUP (turn_1, ..., turn_8)`` then aggregates all nodes of
   all depths together.
3. A node's smallest member stands for it.  Each conversation therefore owns
   the nodes at the end of its path that it stands for, and sums over a
   subtree become sums over members, which a second ROLLUP gives.

No step goes down the tree level by level, and no task needs all members of a
node or all turns of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.llm.numbering import number_rows, write_parts
from tidepool.llm.words import WORD_PATTERN
from tidepool.operators.prefix import running

TURNS = 8
_COLUMNS = [f"turn_{i}" for i in range(1, TURNS + 1)]
_NODE = ["depth", "path_1", "path_2"]


def _steps(turn: Column, depth: Column) -> list[Column]:
    """What a turn at this depth adds to the two halves of a path.  A path is
    the exclusive or of its steps, so its parts can be joined in any order."""
    return [F.when(turn.isNotNull(), F.xxhash64(F.lit(half), depth, turn)).otherwise(0) for half in (1, 2)]


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0), ``digest`` and ``words`` of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    ordered = (turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    parts = write_parts(ordered.select(
        "conv_id", F.monotonically_increasing_id().alias("place"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("words")), "turns")
    return written(number_rows(parts, ["conv_id"], ["place"], "position"), "positions")


def _rows_of_turns(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """Up to eight turns of a conversation in each row: ``conv_id``, ``before``
    (its number of earlier turns), their path and words, and the turns."""
    inside = F.col("position") % TURNS
    columns = [F.max(F.when(inside == i, F.struct("digest", "words"))).alias(name) for i, name in enumerate(_COLUMNS)]
    steps = _steps(F.col("digest"), F.col("position") + 1)
    known = numbered.withColumns({"before": F.col("position") - inside, "step_1": steps[0], "step_2": steps[1]})
    empty = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("before"))
    rows = known.unionByName(empty, allowMissingColumns=True).groupBy("conv_id", "before").agg(
        *columns, F.bit_xor("step_1").alias("own_1"), F.bit_xor("step_2").alias("own_2"),
        F.sum("words").alias("own_words"), F.min("place").alias("place"))
    rows = written(rows.withColumn("range", F.coalesce(F.shiftright("place", 33), F.lit(0))), "turn-rows")
    earlier = running(rows, "before", {"path_1": ("xor", F.col("own_1")), "path_2": ("xor", F.col("own_2")),
                                       "path_words": ("sum", F.col("own_words"))},
                      keys=["conv_id"], inclusive=False, bucket_col="range")
    return written(earlier.fillna(0, ["path_1", "path_2", "path_words"]).drop("place", "range"), "paths")


def _nodes(rows: DataFrame, aggregates: str) -> DataFrame:
    """Aggregate the members of every node.  Adds its ``depth`` and path, its
    parent's path (``up_1``, ``up_2``), the ``words`` of its last turn and
    ``words_before``, those of all earlier turns."""
    grouped = rows.sparkSession.sql(f"""
        SELECT before, path_1 AS base_1, path_2 AS base_2, path_words, {', '.join(_COLUMNS)},
               {TURNS} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{rows}} GROUP BY before, path_1, path_2, path_words, ROLLUP ({', '.join(_COLUMNS)})""", rows=rows)
    turns = F.array(*_COLUMNS)
    last = F.when(F.col("level") > 0, F.get(turns, F.col("level") - 1))
    found = grouped.where(last.isNotNull() | (F.col("before") + F.col("level") == 0))  # shorter conversations leave nulls
    steps = [_steps(F.col(name)["digest"], F.col("before") + i) for i, name in enumerate(_COLUMNS, 1)]
    last_steps = _steps(last["digest"], F.col("before") + F.col("level"))
    paths = {}
    for half in (0, 1):
        path = F.col(f"base_{half + 1}")
        for step in steps:
            path = path.bitwiseXOR(step[half])
        paths |= {f"path_{half + 1}": path, f"up_{half + 1}": path.bitwiseXOR(last_steps[half])}
    words = F.coalesce(last["words"], F.lit(0))
    all_words = F.aggregate(turns, F.col("path_words"), lambda total, turn: total + F.coalesce(turn["words"], F.lit(0)))
    return found.withColumns({"depth": F.col("before") + F.col("level"), "words": words, "words_before": all_words - words,
                              **paths}).drop("before", "level", "base_1", "base_2", "path_words", *_COLUMNS)


def _ends(members: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending, comma-joined ids of the conversations that
    end at each node.

    Ids are joined in pieces first.  What must pass through one task, since
    the hash reads a node's ids in order, is then a few long strings.
    """
    schema = "depth long, path_1 long, path_2 long"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(*node, ids[0], ",".join(map(str, ids))) for node, rows in groupby(
                zip(*(column.to_pylist() for column in batch.columns), strict=True), key=lambda row: row[:3])
                if (ids := [row[3] for row in rows])]
            if runs:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*runs, strict=True)], [*_NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*done, strict=True)], [*_NODE, "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, state.hexdigest())], [*_NODE, "ends_sha256"])

    order = [*_NODE, "conv_id"]
    pieces = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, f"{schema}, first long, ids string")
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, f"{schema}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, null first, then by role
    and text; null role or text counts as empty, and repeated rows are turns
    of their own.  ``conversations`` may name more ``conv_id`` without turns.
    Rows without ``conv_id`` take no part, and other columns are ignored.

    One row for each node, the textless root included: ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (in its subtree: childless
    nodes, and each node's repeated words) and ``ends_sha256`` (a hash of the
    members that end there).  Without conversations there is no node.
    """
    numbered = _numbered_turns(turns)
    ids = turns.select("conv_id").limit(0) if conversations is None else conversations.select("conv_id")
    rows = _rows_of_turns(numbered, ids.distinct())

    first = written(_nodes(rows, "min(conv_id) AS conv_id"), "first-nodes")
    children = written(first.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_1").alias("path_1"),
                                                        F.col("up_2").alias("path_2")).agg(F.count("*").alias("n_children")), "children")
    owned = first.join(children, _NODE, "left").groupBy("conv_id").agg(
        F.sum("words").alias("own"), F.count(F.when(F.col("n_children").isNull(), 1)).alias("leaves"))
    length = rows.groupBy("conv_id").agg(F.sum("own_words").alias("all_words"), F.max("before").alias("last"))
    totals = length.join(owned, "conv_id", "left").fillna(0)
    members = written(rows.join(totals, "conv_id"), "members")

    nodes = _nodes(members, """min(struct(conv_id, own, all_words)) AS least, count(*) AS n_convs, sum(leaves) AS n_leaves,
        sum(all_words) AS all_words, sum(own) AS own""")
    # Every member's words from here on, less those of each node below counted once.
    repeated = F.col("all_words") - F.col("n_convs") * F.col("words_before")
    once = F.col("own") - F.col("least.own") + F.col("least.all_words") - F.col("words_before")
    size = F.aggregate(F.array(*_COLUMNS), F.col("before"), lambda n, turn: n + turn.isNotNull().cast("long"))
    ends = _ends(members.where("before = last").select(
        "conv_id", size.alias("depth"), F.col("path_1").bitwiseXOR(F.coalesce("own_1", F.lit(0))).alias("path_1"),
        F.col("path_2").bitwiseXOR(F.coalesce("own_2", F.lit(0))).alias("path_2")))
    parents = first.select((F.col("depth") + 1).alias("depth"), F.col("path_1").alias("up_1"), F.col("path_2").alias("up_2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, _NODE, "left").join(ends, _NODE, "left").join(parents, ["depth", "up_1", "up_2"], "left")
            .select(F.col("least.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (repeated - once).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
