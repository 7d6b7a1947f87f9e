"""Printing a stream for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_sink(stream: DataFrame, label: str | None = None, rows: int = 20):
    """Stream writer printing each micro-batch to the driver's console, each
    row prefixed by ``label`` when given (for trials, not for production
    output)."""
    if label is not None:
        stream = stream.select(F.lit(label).alias("label"), "*")
    return stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
