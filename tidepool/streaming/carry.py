"""``foreachBatch`` forms of ordered operators that carry a little state from
one micro-batch to the next in tables versioned by batch id (see
:class:`tidepool.streaming.batches.CarryStore`): a retried batch reads the
same carried values and rewrites the same outputs.

* :class:`RouteBatches` -- side outputs of a stream, each route its own output,
  the micro-batch read once.
* :class:`SegmentBatches` -- sentinel-delimited segments of an un-keyed
  stream; the open tail after the last sentinel waits for later batches.
* :class:`LatenessBatches` -- per-record lateness classes with the largest
  event time carried across batches; window firings are assembled from the
  classified rows with :func:`tidepool.operators.lateness.late_firings`.
* :class:`EarlyFireBatches` -- windows firing every n rows and finally when
  the carried watermark passes their end.
* :class:`ExpiringSetBatches` -- generations of a set whose expiry is fixed
  at its first write, with the open generation carried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import lateness
from tidepool.operators.prefix import running
from tidepool.operators.sequences import sentinel_segments
from tidepool.streaming.batches import CarryStore, write_batch_once


class RouteBatches:
    """Write every route of ``routes(batch) -> {name: frame}`` to
    ``folder/<name>``, reading the micro-batch once."""

    def __init__(self, folder: str, routes: Callable[[DataFrame], dict[str, DataFrame]]):
        self.folder, self.routes = folder, routes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, out in self.routes(batch).items():
                write_batch_once(out, f"{self.folder}/{name}", batch_id)
        finally:
            batch.unpersist()


class SegmentBatches:
    """Segments closed by ``sentinel`` over a stream of (seq, value) rows
    whose ``seq`` rises from batch to batch."""

    def __init__(self, folder: str, seq: str = "seq", value: str = "v", sentinel: int = 1):
        self.folder, self.seq, self.value, self.sentinel = folder, seq, value, sentinel

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = CarryStore(spark, f"{self.folder}/carry")
        previous = store.get_before(batch_id)
        rows = batch.select(self.seq, self.value)
        if previous is not None and previous.get("tail") is not None:
            rows = spark.read.parquet(f"{self.folder}/tail/batch={previous['tail']}").select(
                self.seq, self.value).unionByName(rows)
        rows = rows.persist()
        try:
            write_batch_once(sentinel_segments(rows, self.seq, self.value, self.sentinel),
                             f"{self.folder}/out", batch_id)
            last = rows.where(F.col(self.value) == self.sentinel).agg(F.max(self.seq)).first()[0]
            tail = rows if last is None else rows.where(F.col(self.seq) > last)
            write_batch_once(tail, f"{self.folder}/tail", batch_id)
            store.put(batch_id, {"tail": batch_id})
        finally:
            rows.unpersist()


class LatenessBatches:
    """Classify each row against the watermark of all earlier rows (earlier
    batches through the carried maximum, earlier rows of the batch through a
    running maximum) and write the classified rows per batch."""

    def __init__(self, folder: str, seq: str, event_ms: str, size_ms: int, delay_ms: int, lateness_ms: int):
        self.folder, self.seq, self.event_ms = folder, seq, event_ms
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = CarryStore(batch.sparkSession, f"{self.folder}/carry")
        previous = store.get_before(batch_id)
        prior = (previous or {}).get("max_event_ms")
        batch = batch.persist()
        try:
            traced = running(batch, self.seq, {"_m": ("max", F.col(self.event_ms))}, inclusive=False)
            if prior is not None:
                traced = traced.withColumn("_m", F.greatest(F.col("_m"), F.lit(prior).cast("long")))
            ms = F.col(self.event_ms)
            start = lateness.window_start_ms(ms, self.size_ms)
            last = start + F.lit(self.size_ms - 1)
            wm = F.coalesce(F.col("_m"), F.lit(0)) - F.lit(self.delay_ms)
            classified = traced.select(
                *batch.columns, wm.alias("watermark_ms"), start.alias("window_start_ms"),
                (start + F.lit(self.size_ms)).alias("window_end_ms"),
                F.when(wm < last, F.lit(lateness.ON_TIME))
                .when(wm < last + F.lit(self.lateness_ms), F.lit(lateness.LATE_ALLOWED))
                .otherwise(F.lit(lateness.TOO_LATE)).alias("lateness_class"))
            write_batch_once(classified, f"{self.folder}/classified", batch_id)
            top = batch.agg(F.max(self.event_ms)).first()[0]
            best = max(x for x in (prior, top) if x is not None) if (prior, top) != (None, None) else None
            store.put(batch_id, {"max_event_ms": best})
        finally:
            batch.unpersist()

    def classified(self, spark) -> DataFrame:
        """All rows classified so far."""
        return spark.read.parquet(f"{self.folder}/classified").drop("batch")


class EarlyFireBatches:
    """Tumbling windows per key that fire after every ``every``-th row (rows
    counted in ``seq`` order, contents kept) and finally once the carried
    watermark -- the largest ``time`` seen minus ``delay_s`` -- passes the
    window end.  Open windows' (rows_seen, v_sum) are carried per batch;
    :meth:`flush` emits the final firings of windows still open when a
    bounded input ends.  Output rows: keys, window_start, rows_seen, v_sum,
    is_final."""

    def __init__(self, folder: str, key: str, seq: str, time: str, value: str, size: str = "1 minute",
                 every: int = 10, delay_s: int = 0):
        self.folder, self.key, self.seq, self.time, self.value = folder, key, seq, time, value
        self.size, self.every, self.delay_s = size, every, delay_s

    def _open(self, spark, previous: dict | None) -> DataFrame | None:
        if previous is None or previous.get("open") is None:
            return None
        return spark.read.parquet(f"{self.folder}/open/batch={previous['open']}").drop("batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = CarryStore(spark, f"{self.folder}/carry")
        previous = store.get_before(batch_id)
        wkeys = [self.key, "window_start"]
        rows = batch.select(self.key, self.seq, self.value, self.time,
                            F.window(self.time, self.size).alias("_w")).select(
            self.key, self.seq, self.value, self.time, F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end")).persist()
        try:
            opened = self._open(spark, previous)
            base = opened.select(*wkeys, F.col("rows_seen").alias("_r0"), F.col("v_sum").alias("_s0")) \
                if opened is not None else None
            counted = running(rows, self.seq, {"_rn": ("count", F.lit(1)), "_cs": ("sum", F.col(self.value))},
                              keys=wkeys)
            if base is not None:
                counted = counted.join(base, wkeys, "left")
            else:
                counted = counted.withColumns({"_r0": F.lit(None).cast("long"), "_s0": F.lit(None).cast("long")})
            seen = F.coalesce("_r0", F.lit(0)) + F.col("_rn")
            total = F.coalesce("_s0", F.lit(0)) + F.col("_cs")
            early = counted.where(seen % self.every == 0).select(
                *wkeys, seen.alias("rows_seen"), total.alias("v_sum"), F.lit(False).alias("is_final"))
            batch_agg = rows.groupBy(*wkeys, "window_end").agg(F.count(F.lit(1)).alias("rows_seen"),
                                                               F.sum(self.value).alias("v_sum"))
            merged = batch_agg
            if opened is not None:
                merged = opened.unionByName(batch_agg).groupBy(*wkeys, "window_end").agg(
                    F.sum("rows_seen").alias("rows_seen"), F.sum("v_sum").alias("v_sum"))
            top = rows.agg(F.max(F.unix_micros(self.time))).first()[0]
            prior = (previous or {}).get("max_time_us")
            known = [x for x in (prior, top) if x is not None]
            best = max(known) if known else None
            if best is not None:
                mark = F.timestamp_micros(F.lit(best - self.delay_s * 1_000_000))
                closed = F.col("window_end") <= mark
            else:
                closed = F.lit(False)
            merged = merged.persist()
            finals = merged.where(closed).select(*wkeys, "rows_seen", "v_sum", F.lit(True).alias("is_final"))
            write_batch_once(early.unionByName(finals), f"{self.folder}/out", batch_id)
            write_batch_once(merged.where(~closed), f"{self.folder}/open", batch_id)
            store.put(batch_id, {"max_time_us": best, "open": batch_id})
            merged.unpersist()
        finally:
            rows.unpersist()

    def flush(self, spark) -> DataFrame:
        """Final firings of the windows still open (end of a bounded input)."""
        store = CarryStore(spark, f"{self.folder}/carry")
        previous = store.get_before(1 << 62)
        opened = self._open(spark, previous)
        if opened is None:
            return spark.createDataFrame([], f"{self.key} long, window_start timestamp, rows_seen long, "
                                             "v_sum long, is_final boolean")
        return opened.select(self.key, "window_start", "rows_seen", "v_sum", F.lit(True).alias("is_final"))

    def firings(self, spark) -> DataFrame:
        """Every firing written so far plus the flushed finals."""
        out = spark.read.parquet(f"{self.folder}/out").drop("batch")
        return out.unionByName(self.flush(spark))


class ExpiringSetBatches:
    """Members written to one expiring set, generation by generation, over a
    stream of (time, line) rows whose time rises from batch to batch.

    The open generation (start, expiry) is carried per batch: rows before the
    carried expiry join it; the rest start new generations, found with the
    same pointer-doubling chain as the batch form.  Each batch writes its
    (generation_start, expires_at, member) rows once; with ``client_factory``
    the members also go to the live store (see
    :func:`tidepool.sinks.external.write_set_generations`).  A member written in
    several batches of one generation appears once per batch; read the
    output with ``distinct`` (a set store keeps it once anyway).
    """

    def __init__(self, folder: str, time: str = "sent_at", line: str = "line", ttl_seconds: int = 3600,
                 set_key: str = "tags", client_factory=None):
        self.folder, self.time, self.line, self.ttl = folder, time, line, ttl_seconds
        self.set_key, self.client_factory = set_key, client_factory

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from tidepool.functions.text import is_blank, jvm_split
        from tidepool.operators.expiry import assign_generation, generation_starts
        from tidepool.sinks.external import write_set_generations

        spark = batch.sparkSession
        store = CarryStore(spark, f"{self.folder}/carry")
        previous = store.get_before(batch_id)
        open_start = (previous or {}).get("start_us")
        ttl_us = self.ttl * 1_000_000
        tokens = (batch.where(~is_blank(self.line))
                  .select(F.unix_micros(F.col(self.time)).alias("_t"),
                          F.explode(jvm_split(self.line, ",")).alias("member"))).persist()
        try:
            if open_start is not None:
                inside = tokens.where(F.col("_t") < F.lit(open_start + ttl_us)).withColumn(
                    "generation_start", F.lit(open_start).cast("long"))
                rest = tokens.where(F.col("_t") >= F.lit(open_start + ttl_us))
            else:
                inside, rest = None, tokens
            starts = generation_starts(rest.select(F.col("_t").alias("t")), self.ttl)
            assigned = assign_generation(rest, "_t", starts, self.ttl)
            if inside is not None:
                assigned = inside.unionByName(assigned.select(*inside.columns))
            members = (assigned.select(F.timestamp_micros("generation_start").alias("generation_start"), "member")
                       .distinct()
                       .withColumn("expires_at", F.col("generation_start") + F.make_interval(secs=F.lit(self.ttl))))
            write_batch_once(members.select("generation_start", "expires_at", "member"), f"{self.folder}/out",
                             batch_id)
            if self.client_factory is not None:
                write_set_generations(members, self.set_key, self.ttl, self.client_factory)
            newest = starts.agg(F.max("generation_start")).first()[0]
            store.put(batch_id, {"start_us": newest if newest is not None else open_start})
        finally:
            tokens.unpersist()
