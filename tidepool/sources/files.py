"""File sources: text trees (plain or compressed), numbered shards and typed CSV.

Text files are read with Spark's line reader, so a large plain file is split
across many tasks.  Line numbers are recovered without reading a file in one
piece: every split of a file is read by exactly one task in order, so a row's
line number is the number of lines in earlier splits of its file (a running
count over one row per split) plus its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.prefix import running

#: What the CSV parser returns for an empty field without quotes.  It only has
#: to differ from real text; empty text would swallow quoted empty fields.
NULL_FIELD = "\x00"


def _with_line_numbers(raw: DataFrame) -> DataFrame:
    """(file_path, file_name, line_no, line) from a text scan with metadata."""
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    numbered = running(tagged, "_pos", {"line_no": ("count", F.lit(1))}, keys=["file_path"], bucket_col="_split")
    return numbered.select("file_path", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, root: str, recursive: bool = True,
                    line_sep: str = "\n") -> DataFrame:
    """One row per line of every file under ``root``: path relative to the
    root, 1-based line number and text.

    Files ending in ``.gz``, ``.bz2`` or ``.deflate`` are decompressed by the
    Hadoop codec their extension names.  Only ``line_sep`` ends a line, so a
    carriage return inside a line is kept.  Empty and white-space-only lines
    are rows like any other.
    """
    reader = spark.read.option("lineSep", line_sep)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    numbered = _with_line_numbers(reader.text(root))
    root_path = root.rstrip("/")
    if "://" in root_path:
        root_path = root_path.split("://", 1)[1]
        root_path = root_path[root_path.index("/"):] if "/" in root_path else ""
    rel = F.regexp_extract("file_path", r"\Q" + root_path + r"/\E(.*)$", 1)
    return numbered.select(rel.alias("path"), "line_no", "line")


def read_sharded_text(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Lines of a folder of numbered shard files, tagged with the shard number
    taken from each file name (every shard is read, whatever its number; a
    missing number is simply absent)."""
    numbered = _with_line_numbers(spark.read.option("lineSep", line_sep).text(folder))
    shard = F.regexp_extract("file_name", r"([0-9]+)", 1).cast("int")
    return numbered.select(shard.alias("shard"), "line_no", "line")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
                   header: bool = True) -> DataFrame:
    """Delimited text with a header into fixed types; a row with the wrong
    field count or an unparsable value fails the job (no inference, no
    silently nulled fields), whichever columns are then used.  Empty fields are
    nulls and quoted empty fields are empty text."""
    rows = (spark.read.option("columnPruning", "false")
            .csv(path, schema=schema, sep=sep, header=header, mode="FAILFAST", enforceSchema=True,
                 nullValue=NULL_FIELD))
    # Always true, but it needs every column, so Spark parses and checks them all.
    return rows.where(F.xxhash64(*rows.columns) >= F.lit(-2 ** 63))
