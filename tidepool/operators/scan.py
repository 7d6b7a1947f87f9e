"""Running results of any associative merge, with busy keys spread over tasks.

:mod:`tidepool.operators.prefix` does this for sums, counts and extremes.  Here
the caller says how two neighbouring stretches of rows combine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.prefix import join_by_keys
from tidepool.session import work_dir

#: Combines the states of two stretches, the earlier one first, row by row.
Merge = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _scanned(states: pd.DataFrame, starts: np.ndarray, merge: Merge) -> pd.DataFrame:
    """Merge each state with all before it since its key's first row
    (``starts``).  Each pass doubles the rows that a state covers."""
    at, reach = np.arange(len(states)), 1
    while True:
        more = np.flatnonzero(at - reach >= starts)
        if not len(more):
            return states
        merged = merge(states.iloc[more - reach].reset_index(drop=True), states.iloc[more].reset_index(drop=True))
        states = states.copy()
        states.iloc[more] = merged[states.columns].to_numpy()
        reach *= 2


def _scan_sorted(rows: DataFrame, keys: Sequence[str], state: Sequence[str], merge: Merge, earlier: bool = False) -> DataFrame:
    """Scan partitions that are sorted by key.  ``earlier`` leaves a row's own
    state out, so a key's first row gets nulls."""
    keys, state = list(keys), list(state)

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for part in parts:
            if not len(part):
                continue
            rows = part if last is None else pd.concat([last, part], ignore_index=True)
            new = np.ones(len(rows), bool)
            if len(rows) > 1:
                own, before = rows[keys].iloc[1:].reset_index(drop=True), rows[keys].iloc[:-1].reset_index(drop=True)
                new[1:] = ~((own == before) | (own.isna() & before.isna())).all(axis=1)
            starts = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            scanned = _scanned(rows[state].astype(float), starts, merge)
            done = rows.assign(**scanned)
            out = done.assign(**scanned.shift().where(~pd.Series(new))) if earlier else done
            yield out.iloc[0 if last is None else 1:]
            last = done.iloc[-1:]

    return rows.mapInPandas(scan, rows.schema)


def running_merge(df: DataFrame, keys: Sequence[str], seq: str, state: Sequence[str], merge: Merge) -> DataFrame:
    """Replace each row's ``state`` columns (doubles) by the merge of its key's
    states in ``seq`` order, up to and including its own.

    Rows are cut into ranges of ``seq`` and scanned there.  The last states of
    the ranges are scanned next, one row for each key and range, and what they
    carry over is merged into the rows of later ranges.
    """
    keys, state = list(keys), list(state)
    spark, path = df.sparkSession, work_dir(df.sparkSession, "scan")
    ranged = df.repartitionByRange(seq).sortWithinPartitions(*keys, seq).withColumn("_range", F.spark_partition_id())
    _scan_sorted(ranged, keys, state, merge).write.parquet(path)
    rows = spark.read.parquet(path)

    last = rows.groupBy(*keys, "_range").agg(F.max_by(F.struct(*state), seq).alias("_state")).select(*keys, "_range", "_state.*")
    carried = _scan_sorted(last.repartition(*keys).sortWithinPartitions(*keys, "_range"), keys, state, merge, earlier=True)
    names = {name: f"_earlier_{name}" for name in state}
    joined, columns = join_by_keys(rows, carried.withColumnsRenamed(names), [*keys, "_range"]), df.columns

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = np.flatnonzero(part[names[state[0]]].notna())
            if len(at):
                before = part[list(names.values())].iloc[at].set_axis(state, axis=1).reset_index(drop=True)
                merged = merge(before, part[state].iloc[at].reset_index(drop=True))
                part = part.reset_index(drop=True)
                part.loc[at, state] = merged[state].to_numpy()
            yield part[columns]

    return joined.mapInPandas(add, df.schema)


def decaying_average(df: DataFrame, keys: Sequence[str], seq: str, value: str, weight: float, out: str) -> DataFrame:
    """Add each row's average so far, in which every new value counts with
    ``weight`` and all earlier ones with the rest.

    A stretch of rows turns the average before it, x, into ``_keep * x + out``.
    """

    def merge(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_keep": first["_keep"] * second["_keep"], out: first[out] * second["_keep"] + second[out]})

    firsts = df.groupBy(*keys).agg(F.min(seq).alias("_first"))
    rows = join_by_keys(df, firsts, keys).withColumn("_is_first", F.col(seq) == F.col("_first"))
    states = rows.withColumns({
        "_keep": F.when(F.col("_is_first"), 0.0).otherwise(1 - weight),
        out: F.when(F.col("_is_first"), F.col(value)).otherwise(F.col(value) * F.lit(weight)).cast("double")})
    return running_merge(states.drop("_first", "_is_first"), keys, seq, ["_keep", out], merge).drop("_keep")
