"""Enriching a fact stream from a dimension stream that shares its arrival
order (the streaming form of :func:`tidepool.operators.enrich.enrich_latest`).

The latest dimension row per key is carried in a
:class:`tidepool.streaming.keyed.KeyedTable`, to which each micro-batch adds the
keys it changed.  A batch applies the batch form to the carried rows plus its
own (facts match the latest earlier dimension row, inside the batch or before
it).  A retried batch sees the same carried rows and leaves the same files.
Unmatched facts are dropped, never retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidepool.operators.aggregates import latest_per_key
from tidepool.operators.enrich import enrich_latest
from tidepool.streaming.keyed import KeyedTable


class EnrichFromSnapshot:
    """``foreachBatch`` handler over a stream of tagged rows.

    ``split(batch)`` returns ``(facts, dims)``; both carry ``keys`` and
    ``seq``, dims also ``dim_fields``.  ``emit(enriched, batch_id)`` writes
    the enriched facts.
    """

    def __init__(self, folder: str, keys: Sequence[str], seq: str, dim_fields: Sequence[str],
                 split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                 emit: Callable[[DataFrame, int], None]):
        self.keys, self.seq = list(keys), seq
        self.dim_fields = list(dim_fields)
        self.split, self.emit = split, emit
        self.latest = KeyedTable(folder, self._latest)

    def _latest(self, dims: DataFrame) -> DataFrame:
        return latest_per_key(dims, self.keys, self.seq, self.dim_fields)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            facts, dims = self.split(batch)
            dims = dims.select(*self.keys, self.seq, *self.dim_fields)
            carried = self.latest.before(batch.sparkSession, batch_id)
            known = dims if carried is None else carried.unionByName(dims)
            self.emit(enrich_latest(facts, known, self.keys, self.seq, self.dim_fields), batch_id)
            self.latest.put(self._latest(dims), batch_id)
        finally:
            batch.unpersist()
