"""Structured Streaming jobs.

Each job reads its table as a stream in arrival order (replayed from files,
see :mod:`tidepool.streaming.replay`), runs to the end of the available input
and returns the table it wrote, read back.  Jobs that must survive a stop run
in two phases on one checkpoint: the first half of the input, a stop, then
the rest -- the output must show no loss and no duplicate.

Work folders are fresh folders under the shared checkpoint root.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import latest_per_key, top_n
from tidepool.operators.prefix import join_by_keys, order_bounds, running
from tidepool.operators.sequences import list_blocks, unfold_lists, value_periods, with_next_seq
from tidepool.plans import access_logs, ticks, visits
from tidepool.plans.corpus import window_word_counts
from tidepool.session import ensure_utc, shuffle_partitions, work_dir
from tidepool.sources.tables import read_table
from tidepool.streaming.batches import path_exists, write_batch_once
from tidepool.streaming.dedupe import FirstDeliveryBatches, first_delivery_aggregate
from tidepool.streaming.enrich import EnrichFromSnapshot
from tidepool.streaming.keyed import KeyedTable, RunningAggregates
from tidepool.streaming.periods import PeriodBatches, standing
from tidepool.streaming.replay import replay_stream, run_to_end, write_chunks
from tidepool.streaming.silence import OnTimeBatches, silences
from tidepool.streaming.state import ROCKSDB_PROVIDER

# Files (one micro-batch each) a replayed table is cut into.  Jobs that stop
# and resume split them between the two runs.
REPLAY_CHUNKS = 4
RESUME_CHUNKS = 2

REPLAY_STREAM_IN_ORDER_SQL = "SELECT seq, meter_id, channel, v, read_at FROM meter_readings"

STREAM_RUNNING_SUM_RESUME_SQL = """
SELECT seq, meter_id, v, sum(v) OVER (PARTITION BY meter_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
       AS running_sum FROM meter_readings WHERE v IS NOT NULL
"""

STREAM_METER_STATE_SQL = """
SELECT seq, meter_id, channel, v, max(v) OVER (PARTITION BY meter_id ORDER BY seq) AS running_max,
       (sum(v) OVER entry - first_value(v) OVER entry)::BIGINT AS entry_sum
FROM meter_readings WHERE v IS NOT NULL WINDOW entry AS (PARTITION BY meter_id, channel ORDER BY seq)
"""

METER_GAP_ALERTS_SQL = """
WITH traced AS (SELECT meter_id, read_at, max(read_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       AS newest FROM meter_readings),
signs AS (SELECT DISTINCT meter_id, read_at FROM traced WHERE newest IS NULL OR read_at > newest - INTERVAL 10 SECOND),
gaps AS (SELECT *, lead(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) AS next_at FROM signs)
SELECT meter_id, read_at AS silent_since, read_at + INTERVAL 6 HOUR AS due_at FROM gaps
WHERE (next_at IS NULL OR next_at > read_at + INTERVAL 6 HOUR)
  AND read_at + INTERVAL 6 HOUR <= (SELECT max(read_at) FROM meter_readings) - INTERVAL 10 SECOND
"""

SENSOR_ACTIVITY_PERIODS_SQL = f"""
WITH t AS (SELECT key, ms, row_number() OVER (PARTITION BY key ORDER BY ms) AS n FROM ({ticks.PULSE_SQL})),
s AS (SELECT key, ms, sum(CASE WHEN ms - before <= 5000 THEN 0 ELSE 1 END) OVER (PARTITION BY key ORDER BY n) AS period
      FROM (SELECT *, lag(ms) OVER (PARTITION BY key ORDER BY n) AS before FROM t))
SELECT key, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS ticks FROM s GROUP BY key, period
"""

STREAM_VALUE_LISTS_SQL = """
SELECT seq, meter_id, v, list(v) OVER (PARTITION BY meter_id ORDER BY seq) AS values
FROM meter_readings WHERE v IS NOT NULL
"""

TRENDING_TAGS_SQL = """
WITH tags AS (SELECT epoch_us(sent_at) // 300000000 AS pane, unnest(string_split(line, ',')) AS tag FROM tag_lines),
counts AS (SELECT pane - back AS first, tag, count(*) AS n FROM tags, range(12) AS r(back) WHERE tag <> '' GROUP BY 1, 2)
SELECT make_timestamp(first * 300000000) AS window_start, make_timestamp((first + 12) * 300000000) AS window_end,
       (row_number() OVER (PARTITION BY first ORDER BY n DESC, tag))::INTEGER AS rank, tag, n AS count
FROM counts QUALIFY rank <= 10
"""

STREAM_WORD_COUNT_WINDOWS_SQL = """
SELECT make_timestamp(b * 5000000) AS window_start, make_timestamp(b * 5000000 + 5000000) AS window_end,
       w AS word, count(*)::BIGINT AS count
FROM (SELECT epoch_us(written_at) // 5000000 AS b, unnest(string_split(line, ' ')) AS w FROM text_files)
WHERE w <> '' GROUP BY b, w
"""

STREAM_SHARDED_TEXT_SINK_SQL = "SELECT (seq % 8)::INTEGER AS shard, line FROM tag_lines"

DEDUPE_REDELIVERED_STREAM_SQL = """
SELECT min(msg_id) AS msg_id, line FROM access_lines WHERE line IS NOT NULL AND line <> '' GROUP BY line
"""

ACCESS_LOG_INGEST_SQL = access_logs.ACCESS_LOG_INGEST_SQL

SHOPPING_TIME_WINDOWS_STREAM_SQL = visits.SHOPPING_TIME_WINDOWS_SQL

PROFILE_CURRENT_UPSERT_STREAM_SQL = visits.PROFILE_CURRENT_UPSERT_SQL

PROFILE_HISTORY_SQL = visits.PROFILE_HISTORY_SQL

ENRICH_VISITS_KEYED_TEXT_STREAM_SQL = visits.ENRICH_VISITS_KEYED_TEXT_SQL

PERSONS_TO_TABLE_STREAM_SQL = """
SELECT seq, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age
FROM (SELECT seq, string_split(line, ',') AS f FROM person_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

STREAM_TRAFFIC_PER_MINUTE_SQL = f"""
WITH f AS ({access_logs.FIRST_DELIVERY_SQL}),
c AS (SELECT *, max(event_time) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
             date_trunc('minute', event_time) AS ws FROM f)
SELECT domain, level, ws AS window_start, count(*)::BIGINT AS requests, sum(traffic)::BIGINT AS total_traffic
FROM c WHERE m IS NULL OR ws + INTERVAL 1 MINUTE > m - INTERVAL 10 MINUTE
GROUP BY domain, level, ws
"""


def _prepare(spark: SparkSession) -> None:
    ensure_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _stateful(job):
    """Start the job's streaming queries with one state partition per core
    (a query keeps the partition count of its first start)."""

    @functools.wraps(job)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        with shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
            return job(spark, root, *args, **kwargs)

    return run


def _split_replay(df: DataFrame, seq: str, folder: str, halves: bool) -> tuple[DataFrame, DataFrame | None]:
    """Rows for the first phase and (when ``halves``) for the second."""
    if not halves:
        return df, None
    mid = df.agg(F.percentile_approx(seq, 0.5, 10000)).first()[0]
    if mid is None:
        return df, None
    return df.where(F.col(seq) <= mid), df.where(F.col(seq) > mid)


def _run_phases(df: DataFrame, seq: str, src: str, start_query, chunks: int = REPLAY_CHUNKS,
                stop_and_resume: bool = True) -> None:
    """Replay ``df`` into ``src``; run ``start_query()`` to the end; if
    ``stop_and_resume``, add the second half afterwards and run again on the
    same checkpoint."""
    first, second = _split_replay(df, seq, src, stop_and_resume)
    last_time = write_chunks(first, seq, src, max(1, chunks // (2 if second is not None else 1)))
    run_to_end(start_query())
    if second is not None:
        write_chunks(second, seq, src, max(1, chunks // 2), start_ms=last_time + 1000)
        run_to_end(start_query())


def replay_stream_in_order(spark: SparkSession, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """The readings replayed as a stream in ``seq`` order over several
    micro-batches, each row tagged with its micro-batch number."""
    _prepare(spark)
    base = work_dir(spark, "replay")
    readings = read_table(spark, root, "meter_readings")
    write_chunks(readings, "seq", f"{base}/src", chunks)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_no", F.lit(batch_id).cast("long")), f"{base}/out", batch_id)

    stream = replay_stream(spark, f"{base}/src", readings.schema)
    run_to_end(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/out").select("seq", "meter_id", "channel", "v", "read_at", "batch_no")


def _resumed_meter_stream(spark: SparkSession, root: str, label: str, columns: list[str], start_state,
                          chunks: int) -> DataFrame:
    """Readings with a value streamed in ``seq`` order through the function
    ``start_state(folder)`` returns, stopped halfway and resumed."""
    _prepare(spark)
    base = work_dir(spark, label)
    readings = read_table(spark, root, "meter_readings").where(F.col("v").isNotNull()).select("seq", *columns, "v")
    add_state = start_state(f"{base}/state")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_once(add_state(batch, batch_id), f"{base}/out", batch_id)
        finally:
            batch.unpersist()

    def start():
        return (replay_stream(spark, f"{base}/src", readings.schema).writeStream.foreachBatch(sink)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(readings, "seq", f"{base}/src", start, chunks)
    return spark.read.parquet(f"{base}/out").drop("batch")


def stream_running_sum_resume(spark: SparkSession, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Running sum per meter as a stream that is stopped halfway and restarted
    from its saved state."""
    def start_state(folder: str):
        return RunningAggregates(folder, ["meter_id"], "seq", {"running_sum": ("sum", F.col("v"))}).add

    return _resumed_meter_stream(spark, root, "running-sum", ["meter_id"], start_state, chunks)


def stream_meter_state(spark: SparkSession, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Each reading with its meter's largest value so far and the running sum of
    its meter and channel, in which an entry's first value is not added; kept by
    a stream that is stopped halfway and restarted."""
    def start_state(folder: str):
        meters = RunningAggregates(f"{folder}/meters", ["meter_id"], "seq", {"running_max": ("max", F.col("v"))})
        entries = RunningAggregates(f"{folder}/entries", ["meter_id", "channel"], "seq", {
            "_sum": ("sum", F.col("v")), "_first": ("min", F.struct("seq", "v"))})

        def add(batch: DataFrame, batch_id: int) -> DataFrame:
            rows = entries.add(batch, batch_id).withColumn("entry_sum", F.col("_sum") - F.col("_first.v"))
            return meters.add(rows.drop("_sum", "_first"), batch_id)

        return add

    out = _resumed_meter_stream(spark, root, "meter-state", ["meter_id", "channel"], start_state, chunks)
    return out.select("seq", "meter_id", "channel", "v", "running_max", "entry_sum")


@_stateful
def meter_gap_alerts(spark: SparkSession, root: str, limit_s: int = 6 * 3600, delay_s: int = 10,
                     chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Meters that stay silent for more than ``limit_s`` seconds, each alert sent
    by a timer when the watermark reaches its due time.

    One stream drops late readings, a second one keeps the timers.  Both are
    stopped halfway, with alerts pending, and restarted.
    """
    _prepare(spark)
    base = work_dir(spark, "gap-alerts")
    readings = read_table(spark, root, "meter_readings").select(
        "seq", "meter_id", F.unix_micros("read_at").alias("read_us"))
    if readings.isEmpty():
        return readings.selectExpr("meter_id", "timestamp_micros(read_us) AS silent_since", "timestamp_micros(read_us) AS due_at")
    on_time = OnTimeBatches(f"{base}/on-time", "seq", "read_us", delay_s * 1_000_000)
    first, second = _split_replay(readings, "seq", f"{base}/src", True)
    last_time = None
    for part in (first, second):
        last_time = write_chunks(part, "seq", f"{base}/src", max(1, chunks // 2), start_ms=last_time and last_time + 1000)
        run_to_end(replay_stream(spark, f"{base}/src", readings.schema).writeStream.foreachBatch(on_time)
                   .option("checkpointLocation", f"{base}/on-time-ckpt"))
        rows = spark.readStream.schema("meter_id long, read_us long, newest long").parquet(f"{base}/on-time/rows")
        alerts = silences(rows, "meter_id", "read_us", limit_s * 1_000_000, delay_s * 1_000_000)
        run_to_end(alerts.writeStream.format("parquet").option("path", f"{base}/alerts")
                   .option("checkpointLocation", f"{base}/alerts-ckpt"))
    since = F.col("silent_since")
    return spark.read.schema("meter_id long, silent_since long").parquet(f"{base}/alerts").select(
        "meter_id", F.timestamp_micros(since).alias("silent_since"),
        F.timestamp_micros(since + limit_s * 1_000_000).alias("due_at"))


def sensor_activity_periods(spark: SparkSession, root: str, gap_ms: int = 5000, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Each sensor's activity periods, added up from a feed of additions and
    withdrawals that a stream writes, stopped halfway and restarted."""
    _prepare(spark)
    base = work_dir(spark, "activity")
    events = ticks.parsed_ticks(read_table(spark, root, "pulse_lines").select("seq", "line")).select("seq", "key", "event_ms")
    if events.isEmpty():
        return events.selectExpr("key", "event_ms AS start_ms", "event_ms AS end_ms", "seq AS ticks")

    def start():
        return (replay_stream(spark, f"{base}/src", events.schema).writeStream.foreachBatch(PeriodBatches(f"{base}/feed", gap_ms))
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(events, "seq", f"{base}/src", start, chunks)
    return standing(spark.read.parquet(f"{base}/feed/changes")).select("key", "start_ms", "end_ms", "ticks")


def stream_value_lists(spark: SparkSession, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Each reading with the list of its meter's values so far, kept by a stream
    that is stopped halfway and restarted.  The output grows with the square of a
    meter's readings by definition, so the stream writes its lists folded, one for
    each block of readings, and they are unfolded when they are read."""
    def chained(lists: DataFrame) -> DataFrame:
        in_order = F.sort_array(F.collect_list(F.struct("first_seq", "so_far")))
        return lists.groupBy("meter_id").agg(
            F.min("first_seq").alias("first_seq"),
            F.flatten(F.transform(in_order, lambda part: part["so_far"])).alias("so_far"))

    def start_state(folder: str):
        lists = KeyedTable(folder, chained)

        def add(batch: DataFrame, batch_id: int) -> DataFrame:
            in_order = F.sort_array(F.collect_list(F.struct("seq", "v")))
            lists.put(batch.groupBy("meter_id").agg(
                F.min("seq").alias("first_seq"), F.transform(in_order, lambda row: row["v"]).alias("so_far")), batch_id)
            blocks = list_blocks(batch, ["meter_id"], "seq", "v", buckets=spark.sparkContext.defaultParallelism)
            earlier = lists.before(spark, batch_id)
            if earlier is None:
                return blocks
            joined = join_by_keys(blocks, earlier.drop("first_seq"), ["meter_id"])
            return joined.withColumn("values", F.concat(F.coalesce("so_far", F.array().cast("array<bigint>")),
                                                        "values")).drop("so_far")

        return add

    blocks = _resumed_meter_stream(spark, root, "value-lists", ["meter_id"], start_state, chunks)
    return unfold_lists(blocks, ["meter_id"]).select("seq", "meter_id", "v", "values")


def stream_word_count_windows(spark: SparkSession, root: str, size: str = "5 seconds",
                              chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Word counts per tumbling window of the write clock over the corpus
    lines read as a stream (space split, case kept, empty tokens dropped).

    Each micro-batch writes its own counts and the answer adds them up, so a
    line counts however late it comes and no window has to be kept open.
    """
    _prepare(spark)
    base = work_dir(spark, "word-windows")
    lines = read_table(spark, root, "text_files").select("line_id", "written_at", "line")
    write_chunks(lines, "line_id", f"{base}/src", chunks)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(window_word_counts(batch, size=size), f"{base}/counts", batch_id)

    run_to_end(replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(sink)
               .option("checkpointLocation", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/counts").groupBy("window_start", "window_end", "word").agg(
        F.sum("count").alias("count"))


class ShardedTextSink:
    """``foreachBatch`` handler writing each line to the text output of its
    shard (``target/shard=<n>/batch=<id>/``).  A retried batch replaces only
    its own shard folders (dynamic partition overwrite)."""

    def __init__(self, target: str, shard: str = "shard", line: str = "line"):
        self.target, self.shard, self.line = target, shard, line

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col(self.line).cast("string").alias("value"), F.col(self.shard).alias("shard"),
                      F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard", "batch").text(self.target))


def start_sharded_text_sink(stream: DataFrame, target: str, checkpoint: str, overwrite: bool = False):
    """Stream writer for :class:`ShardedTextSink`.

    A first start (no ``checkpoint`` yet) refuses an existing target, or
    replaces its content with ``overwrite``.  A restart continues."""
    spark = stream.sparkSession
    if not path_exists(spark, checkpoint) and path_exists(spark, target):
        if not overwrite:
            raise FileExistsError(f"sink target already exists: {target}")
        (spark.createDataFrame([], "value string, shard int, batch long").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("shard", "batch").text(target))
    return stream.writeStream.foreachBatch(ShardedTextSink(target)).option("checkpointLocation", checkpoint)


def export_lines_by_shard(lines: DataFrame, target: str, shards: int = 8, overwrite: bool = False,
                          chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Stream (seq, line) rows into one text output per shard (``seq % shards``)
    of ``target``, stopped halfway and resumed; returns (shard, line) read back."""
    spark = lines.sparkSession
    _prepare(spark)
    base = work_dir(spark, "sharded-export")

    def start():
        stream = replay_stream(spark, f"{base}/src", lines.schema)
        return start_sharded_text_sink(stream.withColumn("shard", (F.col("seq") % shards).cast("int")), target,
                                       f"{base}/ckpt", overwrite)

    _run_phases(lines, "seq", f"{base}/src", start, chunks)
    back = spark.read.option("lineSep", "\n").text(target)
    if "shard" not in back.columns:  # no line was written, so there is no shard folder
        back = back.withColumn("shard", F.lit(None))
    return back.select(F.col("shard").cast("int").alias("shard"), F.col("value").alias("line"))


def stream_sharded_text_sink(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Tag lines streamed into one text output per shard and read back."""
    tags = read_table(spark, root, "tag_lines").select("seq", "line")
    return export_lines_by_shard(tags, work_dir(spark, "tag-shards"), shards)


TAG_PANE_SECONDS = 300
TAG_WINDOW_PANES = 12


def trending_tags(spark: SparkSession, root: str, n: int = 10, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """The ``n`` most used tags of every hour-long window, a new window starting
    each 5 minutes, over the tag stream.

    Each micro-batch adds up its tags per 5-minute pane.  A window is 12 panes,
    so panes are counted once and only their totals are given to 12 windows; a
    late line simply adds to its pane.
    """
    _prepare(spark)
    base = work_dir(spark, "trending-tags")
    lines = read_table(spark, root, "tag_lines").select("seq", "sent_at", "line")

    def sink(batch: DataFrame, batch_id: int) -> None:
        pane = F.floor(F.unix_seconds("sent_at") / TAG_PANE_SECONDS)
        tags = batch.select(pane.alias("pane"), F.explode(F.split("line", ",", -1)).alias("tag"))
        counts = tags.where((F.col("tag") != "") & F.col("pane").isNotNull()).groupBy("pane", "tag").count()
        write_batch_once(counts, f"{base}/panes", batch_id)

    def start():
        return (replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(sink)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(lines, "seq", f"{base}/src", start, chunks)
    panes = spark.read.parquet(f"{base}/panes").groupBy("pane", "tag").agg(F.sum("count").alias("count"))
    first = F.explode(F.sequence(F.col("pane") - (TAG_WINDOW_PANES - 1), F.col("pane")))
    windows = panes.select(first.alias("first"), "tag", "count").groupBy("first", "tag").agg(
        F.sum("count").alias("count"))
    top = top_n(windows, ["first"], [F.desc("count"), F.asc("tag")], n)
    start_s = F.col("first") * TAG_PANE_SECONDS
    return top.select(F.timestamp_seconds(start_s).alias("window_start"),
                      F.timestamp_seconds(start_s + TAG_WINDOW_PANES * TAG_PANE_SECONDS).alias("window_end"),
                      "rank", "tag", "count")


@_stateful
def dedupe_redelivered_stream(spark: SparkSession, root: str, chunks: int = RESUME_CHUNKS) -> DataFrame:
    """The access-log stream without redeliveries: each non-empty payload once,
    at its first delivery; the dedupe state survives a stop and restart."""
    _prepare(spark)
    base = work_dir(spark, "dedupe")
    messages = read_table(spark, root, "access_lines").select("msg_id", "received_at", "line")

    def on_new(new: DataFrame, batch_id: int, previous: dict | None) -> None:
        write_batch_once(new.select("msg_id", "line"), f"{base}/out", batch_id)

    def start():
        stream = replay_stream(spark, f"{base}/src", messages.schema)
        kept = stream.where(F.col("line").isNotNull() & (F.col("line") != ""))
        agg = first_delivery_aggregate(kept, carry_along=())
        return (agg.writeStream.outputMode("update").foreachBatch(FirstDeliveryBatches(f"{base}/carry", on_new))
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(messages, "msg_id", f"{base}/src", start, chunks)
    return spark.read.parquet(f"{base}/out").select("msg_id", "line")


@_stateful
def access_log_ingest(spark: SparkSession, root: str, chunks: int = RESUME_CHUNKS) -> DataFrame:
    """Consume the access-log topic: validate and type each message,
    quarantine invalid ones with their reason, drop redeliveries and write a
    table partitioned by event date; stopped halfway and resumed."""
    _prepare(spark)
    base = work_dir(spark, "ingest")
    messages = read_table(spark, root, "access_lines").select("msg_id", "received_at", "line")
    table = f"{base}/table"

    def on_new(new: DataFrame, batch_id: int, previous: dict | None) -> None:
        typed = access_logs.valid_access(new).select("msg_id", "received_at", *access_logs.RECORD_COLUMNS)
        (typed.withColumn("event_date", F.to_date("event_time")).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch").parquet(table))

    def start_main():
        stream = replay_stream(spark, f"{base}/src", messages.schema)
        parsed = access_logs.with_parsed(stream)
        valid = parsed.where(F.col("reason").isNull()).select("msg_id", "received_at", "line")
        agg = first_delivery_aggregate(valid)
        return (agg.writeStream.outputMode("update").foreachBatch(FirstDeliveryBatches(f"{base}/carry", on_new))
                .option("checkpointLocation", f"{base}/ckpt-main"))

    def start_quarantine():
        stream = replay_stream(spark, f"{base}/src", messages.schema)
        bad = access_logs.quarantine(stream)
        return (bad.writeStream.format("parquet").option("path", f"{base}/quarantine")
                .option("checkpointLocation", f"{base}/ckpt-quarantine"))

    def start_both():
        run_to_end(start_quarantine())
        return start_main()

    _run_phases(messages, "msg_id", f"{base}/src", start_both, chunks)
    columns = access_logs.valid_access(messages).select("msg_id", "received_at", *access_logs.RECORD_COLUMNS)
    return spark.read.schema(columns.schema).parquet(table).select(*columns.columns)


@_stateful
def stream_traffic_per_minute(spark: SparkSession, root: str, delay_minutes: int = 10,
                              chunks: int = RESUME_CHUNKS) -> DataFrame:
    """Traffic per domain and level in 1-minute event-time windows with a
    watermark 10 minutes behind the largest event time seen; too-late rows
    go to a late output; redeliveries count once; stopped halfway and
    resumed without double counting.

    Each micro-batch classifies its first deliveries against the largest
    event time of earlier batches (carried per batch) plus a running maximum
    inside the batch, and writes its partial aggregates; the answer sums the
    partials.
    """
    _prepare(spark)
    base = work_dir(spark, "traffic-minute")
    messages = read_table(spark, root, "access_lines").select("msg_id", "received_at", "line")
    delay_us = delay_minutes * 60 * 1_000_000

    def on_new(new: DataFrame, batch_id: int, previous: dict | None) -> dict:
        prior = (previous or {}).get("max_event_us")
        typed = access_logs.valid_access(new).select(
            "msg_id", "level", "domain", "traffic", F.unix_micros("event_time").alias("t"))
        traced = running(typed, "msg_id", {"_m": ("max", F.col("t"))}, inclusive=False, bounds=order_bounds(new, "msg_id"))
        seen = F.greatest(F.col("_m"), F.lit(prior).cast("long")) if prior is not None else F.col("_m")
        win = F.col("t") - F.pmod(F.col("t"), F.lit(60_000_000))
        classified = (traced.withColumn("_seen", seen).withColumn("_ws", win)
                      .withColumn("_late", F.col("_seen").isNotNull() &
                                  (F.col("_ws") + F.lit(60_000_000) <= F.col("_seen") - F.lit(delay_us))))
        classified = classified.persist()
        try:
            accepted = classified.where(~F.col("_late")).groupBy("domain", "level", "_ws").agg(
                F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("total_traffic"))
            write_batch_once(accepted, f"{base}/partials", batch_id)
            write_batch_once(classified.where(F.col("_late")).select("msg_id", "domain", "level", "t"),
                             f"{base}/late", batch_id)
            top = classified.agg(F.max("t")).first()[0]
        finally:
            classified.unpersist()
        best = max(x for x in (prior, top) if x is not None) if (prior is not None or top is not None) else None
        return {"max_event_us": best}

    def start():
        stream = replay_stream(spark, f"{base}/src", messages.schema)
        valid = access_logs.valid_access(stream).select("msg_id", "line")
        agg = first_delivery_aggregate(valid, carry_along=())
        return (agg.writeStream.outputMode("update").foreachBatch(FirstDeliveryBatches(f"{base}/carry", on_new))
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(messages, "msg_id", f"{base}/src", start, chunks)
    partials = spark.read.parquet(f"{base}/partials")
    return partials.groupBy("domain", "level", F.timestamp_micros("_ws").alias("window_start")).agg(
        F.sum("requests").alias("requests"), F.sum("total_traffic").alias("total_traffic"))


def shopping_time_windows_stream(spark: SparkSession, root: str, size: str = "5 seconds",
                                 chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Both visit files read as one stream, parsed strictly with invalid lines
    quarantined by ``seq``, one account excluded, minutes summed per name, sex
    and window.

    Each micro-batch writes its own sums and the answer adds them up, so a late
    line still counts and no window has to be kept open.
    """
    _prepare(spark)
    base = work_dir(spark, "shopping")
    lines = read_table(spark, root, "visit_lines").select("seq", "arrived_at", "line")
    write_chunks(lines, "seq", f"{base}/src", chunks)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_once(visits.quarantined(visits.parsed_visits(batch)), f"{base}/quarantine", batch_id)
            write_batch_once(visits.shopping_time_windows_of(batch, size), f"{base}/sums", batch_id)
        finally:
            batch.unpersist()

    run_to_end(replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(sink)
               .option("checkpointLocation", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/sums").groupBy("name", "sex", "window_start", "window_end").agg(
        F.sum("total_amount").alias("total_amount"))


def profile_current_upsert_stream(spark: SparkSession, root: str, chunks: int = RESUME_CHUNKS) -> DataFrame:
    """Profile changes streamed in ``seq`` order and upserted into a table
    keyed by name (last write wins), invalid lines quarantined; stopped
    halfway and resumed.

    Each micro-batch adds the names it changed to a keyed table, which merges
    them from time to time and once more at the end, into one row per name.
    """
    _prepare(spark)
    base = work_dir(spark, "profiles")
    lines = read_table(spark, root, "profile_lines").select("seq", "line")

    def latest(changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, ["name"], "seq", ["job"])

    profiles = KeyedTable(f"{base}/profiles", latest)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = visits.parsed_profiles(batch).persist()
        try:
            write_batch_once(visits.quarantined(parsed), f"{base}/quarantine", batch_id)
            profiles.put(latest(parsed.where(F.col("reason").isNull()).select("seq", "name", "job")), batch_id)
        finally:
            parsed.unpersist()

    def start():
        return (replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(sink)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(lines, "seq", f"{base}/src", start, chunks)
    profiles.current(spark).write.parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table").select("name", "job", F.col("seq").alias("updated_seq"))


def profile_history(spark: SparkSession, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Every user's jobs as periods of validity, from a history table that each
    load of profile lines extends.

    A load appends the lines at which a job changed, seen against the user's job
    at the end of earlier loads, and never rewrites a period.  A period ends
    where the user's next one begins, so ends are found on reading.
    """
    _prepare(spark)
    base = work_dir(spark, "profile-history")
    lines = read_table(spark, root, "profile_lines").select("seq", "arrived_at", "line")

    def latest(starts: DataFrame) -> DataFrame:
        return latest_per_key(starts, ["name"], "seq", ["job", "arrived_at"])

    current = KeyedTable(f"{base}/current", latest)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = visits.valid_profiles(batch).select("name", "job", "seq", "arrived_at", F.lit(True).alias("new"))
        earlier = current.before(spark, batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier.withColumn("new", F.lit(False)))
        starts = value_periods(rows, ["name"], "seq", "job").where("new").drop("new")
        write_batch_once(starts, f"{base}/starts", batch_id)
        current.put(latest(spark.read.parquet(f"{base}/starts/batch={batch_id}")), batch_id)

    def start():
        return (replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(load)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(lines, "seq", f"{base}/src", start, chunks)
    periods = with_next_seq(spark.read.parquet(f"{base}/starts"), ["name"], "seq", "to_seq")
    return periods.select("name", "job", F.col("seq").alias("from_seq"), "to_seq",
                          F.col("arrived_at").alias("valid_from"))


def enrich_visits_keyed_text_stream(spark: SparkSession, root: str, chunks: int = RESUME_CHUNKS) -> DataFrame:
    """Visits and profile changes replayed as one stream in their shared
    arrival order; each visit is keyed by name and joined to the profile
    state carried from batch to batch, then rendered as one text line.
    Stopped halfway and resumed."""
    _prepare(spark)
    base = work_dir(spark, "enrich")
    vis = read_table(spark, root, "visit_lines").select("seq", "line", F.lit("visit").alias("kind"))
    prof = read_table(spark, root, "profile_lines").select("seq", "line", F.lit("profile").alias("kind"))
    both = vis.unionByName(prof)

    def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        facts = visits.valid_visits(batch.where(F.col("kind") == "visit").select("seq", "line")).select(
            "seq", "name", "sex", "amount")
        dims = visits.valid_profiles(batch.where(F.col("kind") == "profile").select("seq", "line")).select(
            "seq", "name", "job")
        return facts, dims

    def emit(enriched: DataFrame, batch_id: int) -> None:
        write_batch_once(visits.render_visit_text(enriched), f"{base}/out", batch_id)

    handler = EnrichFromSnapshot(f"{base}/state", ["name"], "seq", ["job"], split, emit)

    def start():
        return (replay_stream(spark, f"{base}/src", both.schema).writeStream.foreachBatch(handler)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(both, "seq", f"{base}/src", start, chunks)
    return spark.read.parquet(f"{base}/out").select("seq", "text")


def persons_to_table_stream(spark: SparkSession, root: str, jdbc_url: str | None = None,
                            jdbc_table: str = "persons", jdbc_properties: dict | None = None,
                            chunks: int = RESUME_CHUNKS) -> DataFrame:
    """Person socket lines streamed into a relational table, appended without
    upsert, invalid lines quarantined, stopped halfway and resumed.

    With ``jdbc_url`` the rows go to that database through
    :class:`tidepool.sinks.external.JdbcBatchAppender` (a retried batch first
    deletes its own rows).  Without it, the table is a Parquet folder written
    per batch id under the checkpoint root, with the same once-only rule,
    and the rows are read back from it.
    """
    from tidepool.plans.sockets import parsed_persons
    from tidepool.sinks.external import JdbcBatchAppender

    _prepare(spark)
    base = work_dir(spark, "persons")
    lines = read_table(spark, root, "person_lines").select("seq", "line")
    appender = JdbcBatchAppender(jdbc_url, jdbc_table, jdbc_properties) if jdbc_url else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_persons(batch).persist()
        try:
            write_batch_once(parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason"),
                             f"{base}/quarantine", batch_id)
            rows = parsed.where(F.col("reason").isNull()).select("seq", "id", "name", "age")
            if appender is not None:
                appender(rows, batch_id)
            else:
                write_batch_once(rows, f"{base}/table", batch_id)
        finally:
            parsed.unpersist()

    def start():
        return (replay_stream(spark, f"{base}/src", lines.schema).writeStream.foreachBatch(sink)
                .option("checkpointLocation", f"{base}/ckpt"))

    _run_phases(lines, "seq", f"{base}/src", start, chunks)
    if appender is not None:
        return spark.read.jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {}).select(
            "seq", "id", "name", "age")
    return spark.read.parquet(f"{base}/table").select("seq", "id", "name", "age")
