"""Similarity join, vector search, toxicity, mixing and the pipeline."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tidepool.llm import jaccard_join
from tidepool.llm.components import connected_components
from tidepool.llm.jaccard_join import chosen_paths, near_duplicates, similar_documents
from tidepool.llm.mixing import mixed_documents
from tidepool.llm.neighbours import nearest_by_inner_product
from tidepool.llm.packing import default_vocabulary
from tidepool.llm.tokens import text_encoder
from tidepool.llm.toxicity import document_toxicity
from tidepool.llm.words import WORD_PATTERN


def shingles(text):
    words = re.findall(WORD_PATTERN, text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_join_finds_all_links(spark, save_documents):
    rng = random.Random(3)
    texts = [None, "", " ", "one two", "one two", *(prose(i, 120) for i in range(20))]
    passage = prose(99, 60)
    texts += [f"{passage} {prose(200 + i, 200)}" for i in range(20)]  # share a passage, but are not similar
    for base in range(3):
        words = prose(300 + base, 200).split()
        for _ in range(15):
            changed = list(words)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(200)] = "changed"
            texts.append(" ".join(changed))
    rows = {r["doc_id"]: r for r in similar_documents(spark, save_documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    sets = {text: shingles(text) for text in texts if text}
    links = {(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    for i, text in enumerate(texts):
        assert rows[i]["n_links"] == sum(text in pair for pair in links)
    assert all(rows[texts.index(a)]["class_id"] == rows[texts.index(b)]["class_id"] for a, b in links)
    assert rows[3]["class_id"] == rows[4]["class_id"] == 3
    assert [rows[i]["class_id"] for i in (0, 1, 2)] == [0, 1, 2]


def test_join_repeats_until_the_deepest_groups_reach_the_recall(spark, monkeypatch):
    asked = []

    def paths(sketches, runs, limit, depth):
        asked.append((runs, depth))
        return chosen_paths(sketches, runs, limit, depth)

    monkeypatch.setattr(jaccard_join, "chosen_paths", paths)
    near_duplicates(spark.createDataFrame([(1, prose(1, 50)), (2, prose(1, 50))], "id long, text string"), 0.9999, 6)
    # A pair at the threshold is apart after six splits of one run with this probability.
    lost = 0.0
    for _ in range(6):
        apart = 0.2 + 0.8 * lost
        lost = 0.75 * apart + 0.25 * apart**2
    assert [depth for _, depth in asked] == [6] and lost ** asked[0][0] <= 0.0001


def test_groups_to_compare_are_read_not_joined_again(spark):
    texts = spark.createDataFrame([(i, prose(i // 2, 50) + " end" * (i % 2)) for i in range(8)], "id long, text string")
    keyed = texts.selectExpr("id", "text", "unhex(md5(text)) AS key")
    groups = chosen_paths(jaccard_join._sketches(keyed).drop("id"), runs=5, limit=4, depth=3)
    assert groups.count() > 0 and "Join" not in groups._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_that_met_in_an_earlier_group_are_left_out():
    same, other = (np.full(jaccard_join.COORDINATES, i, "<u4").tobytes() for i in (1, 2))
    rows = pd.DataFrame(
        [(node, 0, 0, 0, key, sketch, 1, np.array(nodes)) for node in (9, 5) for key, sketch, nodes in
         ((b"a", same, [5, 9]), (b"b", same, [9, 5]), (b"c", other, [5, 9]))] + [(9, 0, 0, 0, b"d", same, 1, np.array([9]))],
        columns=["node", "left", "right", "own", "key", "sketch", "shingles", "nodes"], index=range(3, 10))
    kept = jaccard_join._promising(rows)
    assert sorted(zip(kept["node"], kept["key"], strict=True)) == [(5, b"a"), (5, b"b"), (9, b"a"), (9, b"b"), (9, b"d")]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    labels = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert labels == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_vector_search_recall_and_order(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = nearest_by_inner_product(frame, frame.where("id % 50 = 0"), k=10, shard_rows=700, block_rows=30).toPandas()
    assert found["id"].max() < 9000 and found["query_id"].nunique() == 60
    right = 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        score = vectors @ vectors[query]
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-score[i], i))[:10]
        assert np.allclose(group["score"], score[group["id"]]) and list(group["rank"]) == list(range(1, 11))
        right += len(set(best) & set(group["id"]))
    assert right / 600 >= 0.9
    assert nearest_by_inner_product(frame.limit(0), frame).count() == 0


@pytest.fixture
def labelled(spark, save_documents):
    """Invented words stand for insults."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words, toxic = prose(i, 80).split(), i % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["grumblefutz", "snorklewit", "bozzwhack"])
        rows.append((i, " ".join(words), f"s{i % 3}"))
        labels.append((i, 1, int(toxic)))
    folder = save_documents([*rows, (1000, None, None), (1001, "", "s0")])
    spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxicity_on_held_out_documents(spark, labelled):
    rows = document_toxicity(spark, labelled).collect()
    held = [row for row in rows if row["held_out"] and row["doc_id"] < 1000]
    assert len(rows) == 602 and len(held) > 100
    assert np.mean([row["predicted"] == (row["doc_id"] % 4 == 0) for row in held]) > 0.97


def test_mix_meets_targets_and_repeats(spark, save_documents):
    rows = [(i, prose(i, 5 + i % 90), ("a", "b", "c", None)[i % 4]) for i in range(2000)]
    folder = save_documents([*rows, (5000, None, "a"), (5001, "", "z")])
    first = mixed_documents(spark, folder).toPandas()
    again = mixed_documents(spark, folder).toPandas()
    assert first.sort_values("doc_id").equals(again.sort_values("doc_id")) or (
        first.set_index("doc_id")["taken"].sort_index().equals(again.set_index("doc_id")["taken"].sort_index()))
    total = first["size"].sum()
    rate = total / (5 + 2 + 1 + 2)  # null comes last and weighs 2; "z" has no words to repeat
    for source, weight in (("a", 5), ("b", 2), ("c", 1)):
        part = first[first["source"] == source]
        assert part["taken"].sum() == pytest.approx(part["target"].iloc[0], rel=0.01)
        assert (part["taken"] <= 3 * part["size"]).all()
        assert part["target"].iloc[0] == pytest.approx(min(weight * rate, 3 * part["size"].sum()))
    assert first.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(total)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, labelled):
    documents = spark.read.parquet(f"{labelled}/documents.parquet").withColumns({"row": F.lit(1), "doc": F.lit("x")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, labelled)
        assert kept.columns == documents.columns, name
    clean = corpus_pipeline.drop_toxic(spark, documents, labelled)
    assert 440 <= clean.count() <= 460
    assert corpus_pipeline.drop_near_duplicates(spark, clean, labelled).count() == clean.count()
    assert corpus_pipeline.run(spark, labelled).count() > 0


def test_packed_pieces_hold_their_token_ids(spark, save_documents):
    folder = save_documents([(1, prose(1, 20), "s"), (2, prose(2, 3000), "s"), (3, None, "s")])
    rows = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    encode = text_encoder(default_vocabulary())
    for doc_id, text in ((1, prose(1, 20)), (2, prose(2, 3000)), (3, "")):
        pieces = sorted((row for row in rows if row["doc_id"] == doc_id), key=lambda row: row["start"])
        assert all(len(row["ids"]) == 4 * row["length"] for row in pieces)
        assert b"".join(row["ids"] for row in pieces) == encode(text) + bytes(4)
