"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept.  Its result is
written as Parquet and read again, so a later failure does not repeat it.  All
stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.llm.jaccard_join import near_duplicates
from tidepool.llm.mixing import mix_sources
from tidepool.llm.numbering import write_rows
from tidepool.llm.packing import default_vocabulary, pack_pieces, token_pieces
from tidepool.llm.pii import mask_documents
from tidepool.llm.toxicity import fit_toxicity, score_toxicity, training_rows
from tidepool.sources.tables import read_table

TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones scores as
    toxic.  Null and empty texts stay."""
    model = fit_toxicity(training_rows(docs, spark, sf_dir))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("toxicity") < TOXIC_SCORE).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal or similar texts.
    Documents without words stay."""
    rows = write_rows(docs, "documents")
    classes = near_duplicates(rows.select(F.col("row").alias("id"), "doc.text"))
    repeated = classes.where("id != class_id").select(F.col("id").alias("row"))
    return rows.join(repeated, "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every text and update its number of characters."""
    return mask_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target sizes."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and place their pieces, token ids included, in
    training sequences."""
    pieces = token_pieces(docs, default_vocabulary(), SEQUENCE_TOKENS, keep_ids=True)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
