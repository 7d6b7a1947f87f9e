"""Record-level transforms: typed parsing of delimited lines, flattening of
lists, event/processing time columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parse import SIGNED_INT
from tidepool.functions.text import jvm_split

# Spark types a delimited field may be parsed into, and their strict checks.
_INTEGRAL = {"int", "bigint", "long", "smallint", "tinyint"}


def parse_delimited(df: DataFrame, line: str, fields: Sequence[tuple[str, str]], sep: str = ",",
                    exact_count: bool = False, on_error: str = "fail") -> DataFrame:
    """Parse ``line`` into typed ``fields`` ((name, spark type) pairs).

    Splits as a JVM split does (trailing empty fields dropped).  A line with
    too few fields (or, with ``exact_count``, a different number), or a field
    that does not parse, either fails the job (``on_error="fail"``) or gets
    a non-null ``_error`` and null fields (``on_error="keep"``) so it can be
    routed to a quarantine output.  Integral fields accept an optionally
    signed base-10 number without spaces.
    """
    parts = F.col("_parts")
    staged = df.withColumn("_parts", jvm_split(F.col(line), sep)).withColumn("_n", F.size(parts))
    want = len(fields)
    count_ok = (F.col("_n") == want) if exact_count else (F.col("_n") >= want)
    typed: dict[str, Column] = {}
    bad: list[Column] = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind in _INTEGRAL:
            val = F.when(raw.rlike(SIGNED_INT), raw.try_cast(kind))
        elif kind == "string":
            val = raw
        else:
            val = raw.try_cast(kind)
        typed[name] = val
        bad.append(raw.isNotNull() & val.isNull())
    error = F.when(~count_ok, F.lit("field_count"))
    for (name, _), b in zip(fields, bad):
        error = error.when(b, F.lit(f"bad_{name}"))
    staged = staged.withColumns(typed).withColumn("_error", error)
    if on_error == "fail":
        # A filter is never pruned away, so the check runs even when the
        # caller keeps only some of the fields.
        checked = staged.where(F.when(F.col("_error").isNull(), F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("malformed line ("), F.col("_error"), F.lit("): "), F.col(line)))))
        return checked.drop("_parts", "_n", "_error")
    return staged.drop("_parts", "_n")


def flatten_list(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """One row per element of an array column; arrays of structs become the
    struct's fields (``inline``)."""
    dtype = dict(df.dtypes)[column]
    others = [c for c in df.columns if c != column]
    if dtype.startswith("array<struct"):
        return df.select(*others, F.inline(column))
    return df.select(*others, F.explode(column).alias(out or column))


def with_event_time(df: DataFrame, millis: str, out: str = "event_time") -> DataFrame:
    """Event time from epoch milliseconds."""
    return df.withColumn(out, F.timestamp_millis(F.col(millis)))


def with_processing_time(df: DataFrame, out: str = "processing_time") -> DataFrame:
    """Processing time: the clock of the query (fixed per micro-batch on a
    stream, so windows over it are reproducible within a batch)."""
    return df.withColumn(out, F.current_timestamp())


def format_millis(millis: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Epoch milliseconds as text in the session time zone."""
    ms = F.col(millis) if isinstance(millis, str) else millis
    return F.date_format(F.timestamp_millis(ms), pattern)
