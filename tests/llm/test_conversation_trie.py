"""The tree of shared conversation beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidepool.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, place string"


def tree_of(rows, ids=()):
    """Every beginning of every conversation, followed one by one."""
    turns = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {conv_id: tuple(turn[1:] for turn in sorted(own)) for conv_id, own in turns.items()}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    out = []
    for path, own in members.items():
        below = [other for other in members if other[:len(path)] == path]
        leaves = [other for other in below if not any(len(one) == len(other) + 1 and one[:-1] == other for one in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(own) if len(paths[i]) == len(path))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                    sum(len(other) == len(path) + 1 for other in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), more).collect()), key=str)


def test_tree_equals_a_walk_over_all_beginnings(spark):
    # Made-up turns; few different ones, so that conversations share beginnings.
    rng = random.Random(3)
    texts = ["yes", "no thanks", "a b c", "", None, "  "]
    rows = [(i, turn, rng.choice(["user", None]), rng.choice(texts[:2 + turn % 5]), 7, "x")
            for i in range(60) for turn in range(rng.choice([1, 2, 3, 8, 9]))]
    rows += [(i, turn, "user", "same", 7, "x") for i in range(100, 130) for turn in range(20)]
    rows += [(130, turn, "user", "same", 7, "x") for turn in range(16)]
    rows += [(131, None, "user", "b", 7, "x"), (131, None, "user", "a", 7, "x"), (131, 0, "user", "c", 7, "x"), *[(132, 1, "u", "twice", 7, "x")] * 2]
    assert found(spark, [*rows, (None, 0, "user", "lost", 7, "x")], [0, 500, 501, None]) == tree_of(rows, [500, 501])


def test_conversations_without_turns_are_members_of_the_root(spark):
    assert found(spark, [], [5, 3, 5]) == tree_of([], [3, 5])
    assert found(spark, []) == []
