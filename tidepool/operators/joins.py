"""Fillers for outer joins and lookups by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.prefix import ordered_positions

def fill_missing(df: DataFrame, columns: Sequence[str], when_missing: Column,
                 filler: str = "-") -> DataFrame:
    """Replace ``columns`` with ``filler`` on rows where ``when_missing`` holds
    (the other side of an outer join did not match); stored nulls of matched
    rows stay null."""
    return df.withColumns({c: F.when(when_missing, F.lit(filler)).otherwise(F.col(c)) for c in columns})


def lookup_by_position(df: DataFrame, position: str, table: DataFrame, order: Sequence[str],
                       value: str, out: str) -> DataFrame:
    """Replace an integer ``position`` with ``value`` of row ``position``
    (0-based) of ``table`` sorted by ``order``; a position outside the table
    fails the job."""
    indexed = ordered_positions(table, order, "_pos").select("_pos", F.col(value).alias("_value"))
    joined = df.join(indexed, F.col(position).cast("long") == F.col("_pos"), "left")
    return (joined.withColumn(out, F.when(F.col("_pos").isNull(), F.raise_error(
        F.concat(F.lit("position out of range: "), F.coalesce(F.col(position).cast("string"), F.lit("null")))))
        .otherwise(F.col("_value")))
        .drop("_pos", "_value"))
