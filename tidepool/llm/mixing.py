"""Mix sources to target weights by repeating and dropping whole documents.

Every source gets a share of all words.  A document is then taken as often as
its source's target needs: the whole part of that number always, the fraction
by chance.  The chances of a source's documents are rounded together (pivotal
sampling): two documents exchange words at random until one of them has no
fraction left, which keeps the source's words at its target.  Each bucket of
documents leaves one fraction at most, and a tree of further rounds combines
these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.llm.numbering import number_rows, write_parts, write_rows
from tidepool.llm.words import WORD_PATTERN, mix
from tidepool.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKET_ROWS = 8192
FAN_IN = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Each ``source`` with its ``source_size``, ``source_rows`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them.  No target exceeds ``most`` times its source; what
    is cut off goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    ranked = number_rows(write_parts(totals.repartitionByRange(F.asc_nulls_last("source")), "sources"), [],
                         [F.asc_nulls_last("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = written(ranked.withColumn("weight", weight), "sources")
    limit, rate = F.col("source_size") * float(most), 0.0
    everything = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    while True:  # the rate rises until no further source reaches its limit
        full = F.col("weight") * rate > limit if rate else F.lit(False)
        rest = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
                           F.sum(F.when(~full, F.col("weight")).otherwise(0)).alias("weight")).first()
        new = (everything - (rest["given"] or 0.0)) / rest["weight"] if rest["weight"] else rate
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return sources.select("source", "source_size", "source_rows", F.least(limit, F.col("weight") * rate).alias("target"))


def pivot(copies: np.ndarray, sizes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round fractional copies pair by pair.  ``sum(copies * sizes)`` and the
    expected copies stay the same, and one fraction may be left."""
    copies = copies.copy()
    a = -1
    for b in np.flatnonzero(copies % 1 > 0):
        if a < 0:
            a = b
            continue
        low_a, low_b = np.floor(copies[a]), np.floor(copies[b])
        to_b = min((copies[a] - low_a) * sizes[a], (low_b + 1 - copies[b]) * sizes[b])
        to_a = min((low_a + 1 - copies[a]) * sizes[a], (copies[b] - low_b) * sizes[b])
        moved = to_b if chance[b] * (to_a + to_b) < to_a else -to_a
        copies[a] -= moved / sizes[a]
        copies[b] += moved / sizes[b]
        for i in (a, b):
            if abs(copies[i] - round(copies[i])) < 1e-9:
                copies[i] = round(copies[i])
        a = a if copies[a] % 1 else b if copies[b] % 1 else -1
    return copies


def round_alike(fraction: float, sizes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round documents that all have the same ``fraction``, largest first.

    Each one exchanges words with all smaller ones as a single partner, since a
    very large document has no equal.  The last one may keep a fraction.
    """
    out = np.zeros(len(sizes))
    rest = sizes[::-1].cumsum()[::-1] - sizes
    for i, (size, others) in enumerate(zip(sizes, rest, strict=True)):
        gain, loss = min((1 - fraction) * size, fraction * others), min(fraction * size, (1 - fraction) * others)
        if gain + loss <= 0:  # the others are whole, or there are none
            out[i:] = fraction
            break
        moved = gain if chance[i] * (gain + loss) < loss else -loss
        out[i] = fraction + moved / size
        fraction = min(1.0, max(0.0, fraction - moved / others))
        fraction = float(round(fraction)) if abs(fraction - round(fraction)) < 1e-9 else fraction
    near = np.abs(out - np.round(out)) < 1e-9
    out[near] = np.round(out[near])
    return out


def _chance(marks: np.ndarray) -> np.ndarray:
    return (mix(marks.view(np.uint64)) >> np.uint64(11)) / (1 << 53)


def _round_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Round one bucket of a source.  What is left over, if it is not the
    source's last bucket, is the fraction of a small document."""
    rows = rows.sort_values(["size", "mark"], ascending=[False, True], ignore_index=True)
    sizes, copies = rows["size"].to_numpy(float), rows["copies"].to_numpy(float).copy()
    chance = _chance(rows["mark"].to_numpy(np.int64))
    worded = sizes > 0
    if rows["level"].iat[0] == 0:
        whole = np.floor(copies[0])
        copies[worded] = whole + round_alike(copies[0] - whole, sizes[worded], chance[worded])
    else:
        copies[worded] = pivot(copies[worded], sizes[worded], chance[worded])
    alone = (copies % 1 > 0) & (~worded | (rows["buckets"].iat[0] == 1))  # nothing to balance it with
    copies[alone] = np.floor(copies[alone]) + (chance[alone] < copies[alone] % 1)
    return rows.assign(copies=copies)


def choose_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Decide how often each document is taken.

    ``sized`` has ``row`` (unique), ``source``, ``size`` and ``mark``, a hash of
    the document that drives all chance, so that reruns agree.  Adds
    ``source_size``, ``target`` and ``copies`` (a whole number, at most
    ``most``).  Documents of size 0 are rounded one by one.
    """
    sources = source_targets(sized, weights, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS).cast("long")
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", rate).withColumn("buckets", buckets)
            .withColumn("bucket", F.pmod("mark", "buckets")).withColumn("level", F.lit(0)))
    columns = [*sized.columns, "source_size", "target", "copies", "buckets", "bucket", "level"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}"
                       for field in rows.select(columns).schema.fields)
    done = None
    while True:
        rounded = written(rows.select(*columns).groupBy("source", "bucket").applyInPandas(_round_bucket, schema), "rounded")
        whole = F.col("copies") % 1 == 0
        part = rounded.where(whole)
        done = part if done is None else done.unionByName(part)
        left = rounded.where(~whole)
        if left.isEmpty():
            return done.select(*sized.columns, "source_size", "target", F.col("copies").cast("int").alias("copies"))
        rows = (left.withColumn("level", F.col("level") + 1).withColumn("buckets", F.ceil(F.col("buckets") / FAN_IN).cast("long"))
                .withColumn("bucket", F.floor(F.col("bucket") / FAN_IN).cast("long")))


def _sized(documents: DataFrame, row: Column, key: Column) -> DataFrame:
    return documents.select(row.alias("row"), F.col("source").cast("string").alias("source"),
                            word_count(F.col("text")).alias("size"), F.xxhash64(key, "text").alias("mark"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """Repeat or drop the rows of ``documents`` (with ``source`` and ``text``)
    so that each source has its target number of words; columns stay."""
    rows = write_rows(documents, "documents")
    chosen = choose_copies(written(_sized(rows.select("row", "doc.source", "doc.text"), F.col("row"), F.col("row")), "sized"))
    taken = chosen.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return rows.join(taken, "row").select("doc.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, with
    the size and the target of its source."""
    documents = read_table(spark, tables, "documents")
    sized = written(_sized(documents, F.col("doc_id"), F.col("doc_id")), "sized")
    return choose_copies(sized).select(
        F.col("row").alias("doc_id"), "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
