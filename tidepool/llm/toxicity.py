"""Score texts for toxicity with a linear classifier on character n-grams.

The presence of an n-gram is scaled by its naive Bayes log-count ratio, the log
of how much more often toxic texts have it than others, and a logistic
regression on the scaled features gives the score (Wang and Manning's NBSVM
recipe).  Only n-grams whose ratio stands out from chance become features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import by_size
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

SIZES = (4, 5, 6)
#: Characters worked on at once; each needs about 100 bytes.  Counts shrink with
#: the repeats in a chunk, so counting takes larger ones.
CHUNK = 1 << 16
COUNTED_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes with the weight of their presence."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_windows(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of all character n-grams of lower-cased texts, for each size:
    the hashes, the offsets where texts start and the size.

    Each text stands between two spaces, and control characters count as
    spaces.  Windows that reach into the next text are left in; :func:`inside`
    tells them apart.
    """
    padded = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.maximum(codes, 0x20).astype(np.uint64)
    starts = np.cumsum([0, *map(len, padded)])
    value = codes
    for n in range(2, max(SIZES) + 1):
        value = value[:-1] * np.uint64(_BASE) + codes[n - 1:]
        if n in SIZES:
            hashed = value * np.uint64(0xBF58476D1CE4E5B9)
            yield hashed ^ (hashed >> np.uint64(29)), starts, n


def inside(at: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of windows, and which windows end in the text they start in."""
    text = np.searchsorted(starts, at, "right") - 1
    return text, at + n <= starts[text + 1]


def present_grams(texts: Sequence[str | None], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, index in the sorted ``grams``) of n-grams that occur."""
    marks = np.zeros(1 << 20, bool)
    marks[grams >> np.uint64(44)] = True
    pairs = [np.zeros(0, np.int64)]
    for hashed, starts, n in gram_windows(texts):
        at = np.flatnonzero(marks[hashed >> np.uint64(44)])
        index = np.minimum(np.searchsorted(grams, hashed[at]), len(grams) - 1)
        text, whole = inside(at, starts, n)
        hit = whole & (grams[index] == hashed[at])
        pairs.append(text[hit] * len(grams) + index[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(grams)))


def _gram_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other texts have each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            done = 0
            for _, texts in by_size(range(batch.num_rows), batch.column(0).to_pylist(), COUNTED_CHUNK):
                toxic, done = labels[done:done + len(texts)], done + len(texts)
                found = []
                for hashed, starts, n in gram_windows(texts):
                    text, whole = inside(np.arange(len(hashed)), starts, n)
                    order = np.lexsort((text[whole], hashed[whole]))
                    gram, text = hashed[whole][order], text[whole][order]
                    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])[:len(gram)]
                    found.append((gram[new], toxic[text[new]]))
                gram = np.concatenate([g for g, _ in found])
                grams, index = np.unique(gram, return_inverse=True)
                both = np.bincount(index, minlength=len(grams))
                with_toxic = np.bincount(index, np.concatenate([t for _, t in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(with_toxic), pa.array(both - with_toxic)],
                    ["gram", "toxic", "other"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "gram long, toxic long, other long")
    return counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_toxicity(labelled: DataFrame, most_documents: int = 10_000, features: int = 2_000,
                 penalty: float = 0.002) -> ToxicityModel:
    """Train on rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows without a label are ignored and null texts count as empty.  Of more
    than ``most_documents`` rows, a sample of about that many is used, drawn by
    a hash of the id.  Without both labels every text gets the share of toxic
    rows (0.5 without any row) as its score.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col("toxic").isin(0, 1))
    share = most_documents / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    path = work_dir(spark, "labelled")
    rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double")).write.parquet(path)
    rows = spark.read.parquet(path)

    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("toxic")).first()
    n_toxic, n_other = total["toxic"], total["n"] - total["toxic"]
    if not n_toxic or not n_other:
        rate = (n_toxic + 0.5) / (total["n"] + 1)
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(rate / (1 - rate))))
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("other") + 1) / (n_other + 2))
    deviation = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    chosen = (_gram_counts(rows).where(F.col("toxic") + F.col("other") >= 3).withColumn("ratio", ratio)
              .orderBy(F.desc(F.abs(F.col("ratio")) / deviation), "gram").limit(features).select("gram", "ratio").collect())
    grams = np.array([row["gram"] for row in chosen] or [0], np.int64).view(np.uint64)
    ratios = np.array([row["ratio"] for row in chosen] or [0.0])
    order = np.argsort(grams)
    grams, ratios = grams[order], ratios[order]

    @F.udf(VectorUDT())
    def scaled(text):
        _, index = present_grams([text], grams)
        return Vectors.sparse(len(grams), index, ratios[index])

    fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=60).setLabelCol("toxic").fit(
        rows.select("toxic", scaled("text").alias("features")))
    return ToxicityModel(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_texts(texts: Sequence[str | None], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; a null or empty text gets what
    the intercept alone gives."""
    text, index = present_grams(texts, model.grams)
    total = np.bincount(text, model.weights[index], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the toxicity score of each whole ``text``; other columns stay."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.where(texts.notna(), None).tolist()
        parts = [score_texts(part, model) for part, _ in by_size(rows, rows, CHUNK)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(name, score(documents["text"]))


def held_out() -> Column:
    """Documents kept from training: one third by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_rows(documents: DataFrame, spark: SparkSession, tables: str) -> DataFrame:
    """The labelled documents that may be trained on.  Contradicting labels of
    one id are all used."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull())
    return documents.select("doc_id", "text").where(~held_out()).join(labels, "doc_id")


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and verdict for every document, from a classifier trained
    on the labelled documents that are not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(training_rows(documents, spark, tables))
    scored = score_toxicity(documents, model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
