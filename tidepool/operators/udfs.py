"""Adapters for caller-supplied logic, all Arrow-batched (never row at a time).

Prefer a built-in column expression or aggregate whenever one exists: these
run Python on the executors and leave whole-stage code generation.

* :func:`scalar` -- one value in, one out, over pandas Series.
* :func:`with_setup` -- the same with per-task setup (a connection, a model)
  done once per task, not once per row.
* :func:`flat_map` -- any number of output rows per input row.
* :func:`map_partitions` -- one call per partition (share a connection).
* :func:`mergeable_aggregate` -- an aggregate given as create / add / merge /
  result, computed as partials per partition before one shuffle, like a
  combiner.
* :func:`window_apply` -- a function over the rows of each key and tumbling
  window, with the window bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scalar(fn: Callable[[pd.Series], pd.Series], return_type) -> Callable[..., Column]:
    """A vectorized scalar UDF from a function of pandas Series."""
    return F.pandas_udf(fn, returnType=return_type)


def with_setup(setup: Callable[[], object], fn: Callable[[object, pd.Series], pd.Series],
               return_type) -> Callable[..., Column]:
    """A vectorized UDF whose ``setup()`` runs once per task; ``fn(state,
    series)`` then handles each Arrow batch of that task."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)

    return F.pandas_udf(run, returnType=return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of rows; it may return any number of
    rows for each input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: StructType | str) -> DataFrame:
    """One call of ``fn`` per partition, over an iterator of Arrow batches."""
    return df.mapInPandas(fn, schema)


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], value: str,
                        create: Callable[[], tuple], add: Callable[[tuple, object], tuple],
                        merge: Callable[[tuple, tuple], tuple], result: Callable[[tuple], object],
                        acc_schema: str, result_type: str, out: str = "result") -> DataFrame:
    """Aggregate ``value`` per key with a caller-defined accumulator.

    Each partition folds its rows into one accumulator per key
    (``mapInPandas``); only those partials are shuffled, then merged per key
    (``applyInPandas`` over at most one row per partition and key).
    ``acc_schema`` is the DDL of the accumulator fields, e.g.
    ``"s long, n long"``.
    """
    keys = list(keys)
    acc_cols = [c.strip().split()[0] for c in acc_schema.split(",")]
    key_types = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                accs[k] = add(accs.get(k, create()), getattr(row, value))
        if accs:
            rows = [list(k) + list(a) for k, a in accs.items()]
            yield pd.DataFrame(rows, columns=keys + acc_cols)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for row in group[acc_cols].itertuples(index=False):
            acc = merge(acc, tuple(row))
        return pd.DataFrame([list(group.iloc[0][keys]) + [result(acc)]], columns=keys + [out])

    part = df.select(*keys, value).mapInPandas(partials, f"{key_types}, {acc_schema}")
    return part.groupBy(*keys).applyInPandas(finish, f"{key_types}, {out} {result_type}")


def window_apply(df: DataFrame, keys: Sequence[str], time: str, size: str,
                 fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                 schema: StructType | str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` for the rows of each
    key and tumbling window of ``time``.  Each (key, window) group must fit in
    one task; prefer a windowed built-in aggregate when one exists."""
    keys = list(keys)
    framed = df.withColumn("_w", F.window(time, size)).withColumns(
        {"_ws": F.col("_w.start"), "_we": F.col("_w.end")}).drop("_w")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        return fn(tuple(first[k] for k in keys), first["_ws"], first["_we"],
                  group.drop(columns=["_ws", "_we"]))

    return framed.groupBy(*keys, "_ws", "_we").applyInPandas(run, schema)
