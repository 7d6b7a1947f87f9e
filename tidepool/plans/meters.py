"""Jobs over the keyed counter stream ``meter_readings``.

Readings carry a unique arrival order ``seq``; meter 7 holds about a tenth of
all rows.  The running forms use the two-level prefix scan, so that meter is
spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import aggregates as agg
from tidepool.operators import routing
from tidepool.operators import sequences as seqops
from tidepool.operators.joins import lookup_by_position
from tidepool.operators.latest_maps import hourly_latest
from tidepool.operators.scan import decaying_average
from tidepool.session import ensure_utc, work_dir
from tidepool.sources.tables import read_table

_READINGS = "SELECT * FROM meter_readings WHERE v IS NOT NULL"

METER_RUNNING_SUM_SQL = f"""
SELECT seq, meter_id, v, sum(v) OVER (PARTITION BY meter_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
       AS running_sum FROM ({_READINGS})
"""

COUNT_WINDOW_SUM_SQL = f"""
SELECT meter_id, min(seq) AS first_seq, max(seq) AS last_seq, sum(v)::BIGINT AS v_sum FROM (
  SELECT *, (row_number() OVER (PARTITION BY meter_id ORDER BY seq) - 1) // 2 AS g FROM ({_READINGS}))
GROUP BY meter_id, g HAVING count(*) = 2
"""

FIRST_READINGS_PER_METER_SQL = """
SELECT seq, meter_id, v FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY seq) AS rn FROM meter_readings) WHERE rn <= 2
"""

FIRST_ROWS_SQL = "SELECT seq, meter_id, v FROM meter_readings ORDER BY seq LIMIT 10"

RUNNING_VALUE_LIST_SQL = f"""
SELECT seq, meter_id, v, list(v) OVER (PARTITION BY meter_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS "values"
FROM ({_READINGS})
"""

RUNNING_CHANNEL_SUM_SQL = f"""
SELECT seq, meter_id, channel,
       (sum(v) OVER w - first_value(v) OVER w)::BIGINT AS entry_sum
FROM ({_READINGS})
WINDOW w AS (PARTITION BY meter_id, channel ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

SENTINEL_SEGMENTS_SQL = f"""
WITH r AS (SELECT seq, v, coalesce(sum(CASE WHEN v = 1 THEN 1 ELSE 0 END)
             OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
           FROM ({_READINGS})),
vals AS (SELECT seg, count(*)::INTEGER AS value_count,
                string_agg(v::VARCHAR || ' ', '' ORDER BY seq) AS values_text
         FROM r WHERE v <> 1 GROUP BY seg)
SELECT r.seq AS closing_seq, vals.value_count, vals.values_text
FROM r JOIN vals ON r.seg = vals.seg WHERE r.v = 1
"""

SIDE_OUTPUT_ROUTES_SQL = f"""
SELECT seq, 'main' AS route, v, NULL::VARCHAR AS text FROM ({_READINGS}) WHERE v % 2 = 0
UNION ALL SELECT seq, 'not_div5', v, NULL FROM ({_READINGS}) WHERE v % 5 <> 0
UNION ALL SELECT seq, 'div5', v, v::VARCHAR || ' is divided by 5' FROM ({_READINGS}) WHERE v % 5 = 0
"""

SPLIT_SELECT_EVEN_ODD_SQL = f"SELECT seq, v, ['even'] AS labels FROM ({_READINGS}) WHERE v % 2 = 0"

REPEAT_LETTERS_SQL = """
SELECT seq, CASE WHEN v BETWEEN 0 AND 1000 THEN repeat('a', v::INTEGER) END AS text FROM meter_readings
"""

EARLY_FIRE_COUNT_WINDOWS_SQL = f"""
WITH r AS (SELECT meter_id, seq, v, make_timestamp(epoch_us(read_at) // 60000000 * 60000000) AS window_start
           FROM ({_READINGS})),
c AS (SELECT *, row_number() OVER w AS rows_seen, sum(v) OVER w AS v_sum FROM r
      WINDOW w AS (PARTITION BY meter_id, window_start ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT meter_id, window_start, rows_seen::BIGINT AS rows_seen, v_sum::BIGINT AS v_sum, false AS is_final
FROM c WHERE rows_seen % 10 = 0
UNION ALL
SELECT meter_id, window_start, count(*)::BIGINT, sum(v)::BIGINT, true FROM r GROUP BY meter_id, window_start
"""

CHANNEL_DOMAIN_LOOKUP_SQL = """
SELECT m.seq, c.domain FROM meter_readings m
JOIN (SELECT domain, row_number() OVER (ORDER BY domain) - 1 AS pos FROM domain_catalog) c ON m.channel = c.pos
"""

METER_SMOOTHED_READINGS_SQL = f"""
WITH RECURSIVE r AS (SELECT seq, meter_id, v, row_number() OVER (PARTITION BY meter_id ORDER BY seq) AS n FROM ({_READINGS})),
s AS (SELECT seq, meter_id, v, n, v::DOUBLE AS smoothed FROM r WHERE n = 1
      UNION ALL SELECT r.seq, r.meter_id, r.v, r.n, 0.2 * r.v + 0.8 * s.smoothed FROM s JOIN r ON r.meter_id = s.meter_id AND r.n = s.n + 1)
SELECT seq, meter_id, v, smoothed FROM s
"""

METER_HOURLY_STATE_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', read_at) AS h FROM ({_READINGS})),
hours AS (SELECT meter_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM r GROUP BY meter_id),
counts AS (SELECT meter_id, h, count(*) AS n FROM r GROUP BY ALL),
latest AS (SELECT g.meter_id, g.hour_start, r.channel, arg_max(r.v, (r.read_at, r.seq)) AS v
           FROM hours g JOIN r ON r.meter_id = g.meter_id AND r.h <= g.hour_start GROUP BY ALL)
SELECT g.meter_id, g.hour_start, coalesce(any_value(c.n), 0)::BIGINT AS readings, map(list(l.channel), list(l.v)) AS channel_values
FROM hours g JOIN latest l USING (meter_id, hour_start) LEFT JOIN counts c ON c.meter_id = g.meter_id AND c.h = g.hour_start
GROUP BY g.meter_id, g.hour_start
"""


def _readings(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "meter_readings")


def _valued(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root).where(F.col("v").isNotNull())


def meter_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its meter's running sum of values in arrival order."""
    df = _valued(spark, root).select("seq", "meter_id", "v")
    return seqops.running_sum(df, ["meter_id"], "seq", "v").select("seq", "meter_id", "v", "running_sum")


def count_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each consecutive pair of a meter's readings; an odd last reading
    is withheld."""
    df = _valued(spark, root).select("seq", "meter_id", "v")
    return seqops.count_window_sum(df, ["meter_id"], "seq", "v", size=2)


def first_readings_per_meter(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` readings of every meter in arrival order."""
    return agg.first_n_per_key(_readings(spark, root).select("seq", "meter_id", "v"), ["meter_id"], "seq", n)


def first_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings in arrival order."""
    return agg.first_n(_readings(spark, root).select("seq", "meter_id", "v"), "seq", n)


def running_value_list(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with all of its meter's values so far, in order."""
    df = _valued(spark, root).select("seq", "meter_id", "v")
    return seqops.running_list(df, ["meter_id"], "seq", "v").select("seq", "meter_id", "v", "values")


def running_channel_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running sum per (meter, channel) entry in which the entry's first value
    emits 0 and is never added."""
    df = _valued(spark, root).select("seq", "meter_id", "channel", "v")
    return seqops.running_entry_sum(df, ["meter_id", "channel"], "seq", "v").select(
        "seq", "meter_id", "channel", "entry_sum")


def sentinel_segments(spark: SparkSession, root: str, sentinel: int = 1) -> DataFrame:
    """Segments of the unkeyed reading stream closed by the sentinel value."""
    return seqops.sentinel_segments(_valued(spark, root).select("seq", "v"), "seq", "v", sentinel)


def reading_routes(readings: DataFrame) -> dict[str, DataFrame]:
    """The three outputs of the routing job: even values, values not divisible
    by 5, and a text output for multiples of 5 (remainders keep the sign)."""
    v = F.col("v")
    return routing.side_outputs(readings, {
        "main": (v % 2 == 0, [F.col("seq"), F.col("v")]),
        "not_div5": (v % 5 != 0, [F.col("seq"), F.col("v")]),
        "div5": (v % 5 == 0, [F.col("seq"), F.col("v"),
                              F.concat(v.cast("string"), F.lit(" is divided by 5")).alias("text")]),
    })


def side_output_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each route of :func:`reading_routes` delivered as its own output
    folder, then all routes read back as one table tagged by route."""
    readings = _valued(spark, root).select("seq", "v")
    base = work_dir(spark, "routes")
    for name, out in reading_routes(readings).items():
        out.write.mode("errorifexists").parquet(f"{base}/{name}")
    outs = {name: spark.read.parquet(f"{base}/{name}") for name in ("main", "not_div5", "div5")}
    main = outs["main"].select("seq", F.lit("main").alias("route"), "v", F.lit(None).cast("string").alias("text"))
    nd5 = outs["not_div5"].select("seq", F.lit("not_div5").alias("route"), "v",
                                  F.lit(None).cast("string").alias("text"))
    d5 = outs["div5"].select("seq", F.lit("div5").alias("route"), "v", "text")
    return main.unionByName(nd5).unionByName(d5)


def split_select_even_odd(spark: SparkSession, root: str) -> DataFrame:
    """Readings labelled even or odd, selecting the even ones."""
    readings = _valued(spark, root).select("seq", "v")
    labels = F.when(F.col("v") % 2 == 0, F.array(F.lit("even"))).otherwise(F.array(F.lit("odd")))
    return routing.label_and_select(readings, labels, "even").select("seq", "v", "labels")


def repeat_letters(spark: SparkSession, root: str, letter: str = "a", limit: int = 1000) -> DataFrame:
    """Each reading's value ``n`` as ``n`` copies of a letter (null when the
    value is null, negative or above ``limit``)."""
    v = F.col("v")
    text = F.when((v >= 0) & (v <= limit), F.repeat(F.lit(letter), v.cast("int")))
    return _readings(spark, root).select("seq", text.alias("text"))


def hash_partition_rows(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Readings hash-partitioned so each meter's rows share one partition."""
    n = partitions or spark.sparkContext.defaultParallelism
    return routing.partition_by_hash(_readings(spark, root), n, "meter_id")


def range_partition_rows(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Readings in disjoint, ordered ``meter_id`` ranges per partition."""
    n = partitions or spark.sparkContext.defaultParallelism
    return routing.partition_by_range(_readings(spark, root), n, "meter_id")


def early_fire_count_windows(spark: SparkSession, root: str, every: int = 10) -> DataFrame:
    """One-minute windows per meter firing after every ``every`` readings
    (contents kept) and finally at window end."""
    df = _valued(spark, root).select("seq", "meter_id", "v", "read_at")
    return seqops.early_fire_windows(df, ["meter_id"], "seq", "read_at", "v", "1 minute", every).select(
        "meter_id", "window_start", "rows_seen", "v_sum", "is_final")


def channel_domain_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's channel replaced by the domain at that 0-based position
    of the catalog in domain order; an out-of-range channel fails the job."""
    catalog = read_table(spark, root, "domain_catalog").select("domain")
    out = lookup_by_position(_readings(spark, root).select("seq", "channel"), "channel", catalog,
                             order=["domain"], value="domain", out="domain")
    return out.select("seq", "domain")


METER_RUNNING_MAX_SQL = f"""
SELECT seq, meter_id, v, max(v) OVER (PARTITION BY meter_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_max
FROM ({_READINGS})
"""


def meter_running_max(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its meter's largest value so far: the running form
    with a pluggable reduce (here maximum) instead of a sum."""
    df = _valued(spark, root).select("seq", "meter_id", "v")
    return seqops.running_reduce(df, ["meter_id"], "seq", "v", "max", "running_max").select(
        "seq", "meter_id", "v", "running_max")


def task_key_counts(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """How many readings of each meter every task holds under two layouts:
    ``by_meter`` keeps a meter in one task, ``even`` spreads rows whatever
    their meter.  Comparing them shows what a hot meter costs a job.

    ``partitions`` is the number of tasks (default: the session's shuffle
    partitions, at least 2).
    """
    n = partitions or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    readings = _readings(spark, root).select("seq", "meter_id")
    layouts = {"by_meter": routing.partition_by_hash(readings, n, "meter_id"),
               "even": routing.rebalance(readings, n)}
    counts = [agg.group_partial_count(rows, ["meter_id"]).select(
        F.lit(name).alias("layout"), F.col("partition").alias("task"), "meter_id", F.col("count").alias("row_count"))
        for name, rows in layouts.items()]
    return counts[0].unionByName(counts[1])


def meter_smoothed_readings(spark: SparkSession, root: str, weight: float = 0.2) -> DataFrame:
    """Every reading with its meter's decaying average, which follows the trend
    and not each jump."""
    df = _valued(spark, root).select("seq", "meter_id", "v")
    return decaying_average(df, ["meter_id"], "seq", "v", weight, "smoothed").select("seq", "meter_id", "v", "smoothed")


def meter_hourly_state(spark: SparkSession, root: str) -> DataFrame:
    """A row for each meter and hour, without gaps, with the latest known value
    of every channel."""
    return hourly_latest(_valued(spark, root), "meter_id", "read_at", "seq", "channel", "v").select(
        "meter_id", "hour_start", "readings", F.col("latest").alias("channel_values"))
