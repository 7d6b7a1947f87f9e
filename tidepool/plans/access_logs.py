"""Jobs over the CDN access-log topic (``access_lines``) and the domain catalog.

The topic carries raw payloads: seven tab-terminated fields per message, with
dirty, late and redelivered messages mixed in.  ``valid_access`` is the one
place that decides what a valid record is; every job builds on it.

Skew: one domain holds about a tenth of all lines.  Every aggregate here is a
``groupBy`` that Spark plans with a map-side partial aggregate, so the hot
domain costs one partial row per map task; the catalog join replicates the
(size-checked) catalog so the log itself is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parse import (
    has_seven_fields,
    is_valid_access,
    with_access_columns,
    with_access_record,
)
from tidepool.operators.sessions import sessionize
from tidepool.operators.table_functions import register_table_functions
from tidepool.session import ensure_utc, work_dir
from tidepool.sources.tables import read_table

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  VALID_ACCESS_SQL states record validity once.
# ---------------------------------------------------------------------------

VALID_ACCESS_SQL = """
  SELECT msg_id, received_at, line, f[1] AS vendor, f[2] AS region, f[3] AS level,
         try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS event_time, f[5] AS ip, lower(f[6]) AS domain,
         TRY_CAST(f[7] AS BIGINT) AS traffic
  FROM (SELECT *, string_split(regexp_replace(line, chr(9) || '$', ''), chr(9)) AS f
        FROM access_lines WHERE line IS NOT NULL AND line <> '')
  WHERE len(f) = 7 AND NOT list_contains(f, '') AND f[3] IN ('M', 'E')
    AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[7], '[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
"""

FIRST_DELIVERY_SQL = f"""
  SELECT * FROM ({VALID_ACCESS_SQL}) v
  WHERE msg_id = (SELECT min(msg_id) FROM access_lines a WHERE a.line = v.line)
"""

TRAFFIC_PER_DOMAIN_SQL = f"""
SELECT domain, count(*)::BIGINT AS requests, sum(traffic)::BIGINT AS total_traffic
FROM ({VALID_ACCESS_SQL}) GROUP BY domain
"""

DOMAIN_TRAFFIC_WITH_OWNER_SQL = f"""
SELECT c.owner_id, c.tier, count(DISTINCT v.domain)::BIGINT AS domains,
       count(*)::BIGINT AS requests, sum(v.traffic)::BIGINT AS total_traffic
FROM ({VALID_ACCESS_SQL}) v JOIN domain_catalog c ON v.domain = c.domain
GROUP BY c.owner_id, c.tier
"""

AVERAGE_TRAFFIC_WINDOWS_SQL = f"""
SELECT domain, level, make_timestamp(b * 100000) AS window_start,
       make_timestamp(b * 100000 + 100000) AS window_end,
       count(*)::BIGINT AS requests, sum(traffic)::DOUBLE / count(*) AS avg_traffic
FROM (SELECT *, epoch_us(received_at) // 100000 AS b FROM ({VALID_ACCESS_SQL}))
GROUP BY domain, level, b
"""

CLIENT_IPS_PER_DOMAIN_SQL = f"""
SELECT domain, ip, count(*)::BIGINT AS requests FROM ({VALID_ACCESS_SQL}) GROUP BY domain, ip
"""

ERROR_RATE_PER_DOMAIN_HOUR_SQL = f"""
SELECT domain, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE level = 'E')::BIGINT AS errors,
       (count(*) FILTER (WHERE level = 'E'))::DOUBLE / count(*) AS error_rate
FROM ({FIRST_DELIVERY_SQL}) GROUP BY 1, 2
"""

TOP_DOMAINS_PER_HOUR_SQL = f"""
SELECT hour_start, rank::INTEGER AS rank, domain, total_traffic FROM (
  SELECT hour_start, domain, total_traffic,
         row_number() OVER (PARTITION BY hour_start ORDER BY total_traffic DESC, domain) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS hour_start, domain, sum(traffic)::BIGINT AS total_traffic
        FROM ({FIRST_DELIVERY_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""

CLIENT_SESSIONS_SQL = f"""
WITH v AS (SELECT msg_id, ip, event_time, traffic FROM ({VALID_ACCESS_SQL})),
m AS (SELECT *, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time, msg_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY event_time, msg_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT ip, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS requests, sum(traffic)::BIGINT AS total_traffic
FROM s GROUP BY ip, sid
"""

CLIENT_VISIT_PATHS_SQL = f"""
WITH v AS (SELECT msg_id, ip, event_time, traffic, domain FROM ({VALID_ACCESS_SQL})),
m AS (SELECT *, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time, msg_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY event_time, msg_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT ip, min(event_time) AS first_at, max(event_time) AS last_at, count(*)::BIGINT AS requests,
       sum(traffic)::BIGINT AS traffic, first(domain ORDER BY event_time, msg_id) AS entry,
       last(domain ORDER BY event_time, msg_id) AS exit
FROM s GROUP BY ip, sid
"""

COUNT_OBSERVED_ROWS_SQL = """
SELECT count(*) FILTER (WHERE line IS NOT NULL
         AND len(string_split(regexp_replace(line, chr(9) || '$', ''), chr(9))) = 7)::BIGINT AS passed,
       count(*)::BIGINT AS total
FROM access_lines
"""

ACCESS_LOG_PUBLISH_SQL = f"""
SELECT msg_id, vendor || chr(9) || region || chr(9) || level || chr(9) || strftime(event_time, '%Y-%m-%d %H:%M:%S')
       || chr(9) || ip || chr(9) || domain || chr(9) || traffic::VARCHAR || chr(9) AS value
FROM ({FIRST_DELIVERY_SQL})
"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT msg_id, received_at, vendor, region, level, event_time, ip, domain, traffic
FROM ({FIRST_DELIVERY_SQL})
"""

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

RECORD_COLUMNS = ("vendor", "region", "level", "event_time", "ip", "domain", "traffic")


def with_parsed(messages: DataFrame, payload: str = "line") -> DataFrame:
    """Add the parsed record fields and ``reason`` (null when valid)."""
    parsed = with_access_record(messages, payload)
    return parsed.select(*messages.columns, *RECORD_COLUMNS, "reason")


def valid_access(messages: DataFrame, payload: str = "line") -> DataFrame:
    """Messages whose payload is a valid access record, with typed fields.

    Validity is one anchored pattern plus two cheap checks, so the filter
    Catalyst pushes into the scan stays cheap; each kept payload is then
    split once.
    """
    return with_access_columns(messages.where(is_valid_access(payload)), payload)


def quarantine(messages: DataFrame, payload: str = "line") -> DataFrame:
    """Invalid messages with the reason they were rejected (and any other
    columns the messages carry besides the record fields)."""
    keep = [c for c in messages.columns if c not in (payload, "msg_id")]
    return (with_parsed(messages, payload).where(F.col("reason").isNotNull())
            .select("msg_id", "reason", F.col(payload).alias("payload"), *keep))


def first_deliveries(messages: DataFrame, payload: str = "line") -> DataFrame:
    """Keep each payload text once, at its smallest ``msg_id``.

    A grouped ``min`` (with the arrival time of that message) rather than a
    window: Spark combines map-side, so a payload redelivered millions of
    times never lands in one task.
    """
    return (messages.groupBy(payload)
            .agg(F.min("msg_id").alias("msg_id"),
                 F.min_by("received_at", "msg_id").alias("received_at")))


def _access(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "access_lines").select(*cols)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def traffic_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """Requests and total traffic per domain over every valid payload."""
    valid = valid_access(_access(spark, root, "line"))
    return valid.groupBy("domain").agg(F.count(F.lit(1)).alias("requests"),
                                       F.sum("traffic").alias("total_traffic"))


def domain_traffic_with_owner(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per catalog owner and tier.

    Spark copies the catalog to every task while it is below the broadcast
    threshold, so the skewed log is joined where it is read; the aggregate that
    follows is partial before its shuffle.
    """
    valid = valid_access(_access(spark, root, "line")).select("domain", "traffic")
    catalog = read_table(spark, root, "domain_catalog").select("domain", "owner_id", "tier")
    joined = valid.join(catalog, "domain")
    return joined.groupBy("owner_id", "tier").agg(
        F.countDistinct("domain").alias("domains"), F.count(F.lit(1)).alias("requests"),
        F.sum("traffic").alias("total_traffic"))


def average_traffic_windows(spark: SparkSession, root: str) -> DataFrame:
    """Mean traffic per domain and level in 100 ms windows of arrival time."""
    valid = valid_access(_access(spark, root, "received_at", "line"))
    agg = valid.groupBy("domain", "level", F.window("received_at", "100 milliseconds").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("_sum"))
    return agg.select("domain", "level", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "requests",
                      (F.col("_sum").cast("double") / F.col("requests")).alias("avg_traffic"))


def client_ips_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client IPs per domain with their request counts.

    Expressed as a grouped count on (domain, ip) instead of one function over
    each domain's whole group: the hot domain would otherwise be one task.
    """
    valid = valid_access(_access(spark, root, "line")).select("domain", "ip")
    return valid.groupBy("domain", "ip").agg(F.count(F.lit(1)).alias("requests"))


def _distinct_valid(spark: SparkSession, root: str) -> DataFrame:
    # Redeliveries repeat the payload text exactly, so the distinct texts are
    # the first deliveries; parsing after the distinct also parses less.
    return valid_access(_access(spark, root, "line").where(F.col("line").isNotNull()).distinct())


def error_rate_per_domain_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of error-level requests per domain and event hour, redeliveries
    dropped."""
    valid = _distinct_valid(spark, root)
    agg = valid.groupBy("domain", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("level") == "E", 1)).alias("errors"))
    return agg.withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))


def top_domains_per_hour(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` domains with most traffic per event hour (ties by name).

    The rank filter becomes a window group limit, which Spark applies before
    the shuffle as well as after it.
    """
    valid = _distinct_valid(spark, root)
    per = valid.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "domain").agg(
        F.sum("traffic").alias("total_traffic"))
    w = Window.partitionBy("hour_start").orderBy(F.desc("total_traffic"), F.asc("domain"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("hour_start", "rank", "domain", "total_traffic"))


def approx_distinct_ips_per_domain_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client IPs per domain and UTC day."""
    valid = valid_access(_access(spark, root, "line")).select("domain", "ip", "event_time")
    return valid.groupBy("domain", F.date_trunc("day", "event_time").alias("day_start")).agg(
        F.approx_count_distinct("ip", rsd).alias("approx_ips"))


def approx_traffic_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of traffic per domain (a
    mergeable quantile sketch per group, combined map-side)."""
    valid = valid_access(_access(spark, root, "line")).select("domain", "traffic")
    q = F.percentile_approx("traffic", [0.5, 0.99], accuracy)
    return valid.groupBy("domain").agg(q.alias("q")).select(
        "domain", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def _session_tasks(spark: SparkSession, root: str) -> int:
    """Tasks for merging sessions: four for each part in which Spark reads the
    log, so a larger log gets more tasks and not larger ones."""
    return 4 * _access(spark, root, "line").rdd.getNumPartitions()


def client_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of requests per client IP, closed by ``gap_seconds`` without
    events; events exactly that far apart stay in one session.  Built in two
    passes (per IP and hour, then per IP over the hourly pieces), so one busy
    IP does not have to be sorted in a single task."""
    valid = valid_access(_access(spark, root, "line")).select("ip", "event_time", "traffic")
    return sessionize(valid, ["ip"], "event_time", gap_seconds,
                      {"total_traffic": F.col("traffic")}, count="requests", partitions=_session_tasks(spark, root))


def client_visit_paths(spark: SparkSession, root: str, pause_seconds: int = 1800) -> DataFrame:
    """Visits per client IP with the domains they begin and end at, to see where
    clients enter and leave.

    Requests are first summed per IP and minute, map-side; the table function
    then joins minutes into visits, so it sees at most 1,440 rows of a client's
    day, however busy the client is.
    """
    register_table_functions(spark)
    valid = valid_access(_access(spark, root, "msg_id", "line")).select("msg_id", "ip", "event_time", "traffic", "domain")
    order = F.struct("event_time", "msg_id")
    minutes = valid.groupBy("ip", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"), F.count("*").alias("requests"),
        F.sum("traffic").alias("traffic"), F.min_by("domain", order).alias("entry"), F.max_by("domain", order).alias("exit"))
    return spark.sql("SELECT * FROM merge_visits(TABLE(SELECT * FROM {minutes}) PARTITION BY ip ORDER BY (first_at), :pause)",
                     args={"pause": pause_seconds}, minutes=minutes.drop("minute"))


def count_observed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pass the seven-field payloads through while a job-wide counter counts
    them; report (passed, total) after the job.

    The counters are Spark observed metrics: they are aggregated from the
    results of successful tasks of the one action, so a retried task is not
    counted twice.
    """
    seen = Observation("access_rows")
    lines = _access(spark, root, "line")
    observed = lines.observe(seen, F.count(F.lit(1)).alias("total"),
                             F.count(F.when(has_seven_fields("line"), 1)).alias("passed"))
    observed.where(has_seven_fields("line")).write.format("noop").mode("overwrite").save()
    got = seen.get
    return spark.createDataFrame([(int(got["passed"]), int(got["total"]))], "passed bigint, total bigint")


def rebalance_rows(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The access log spread round-robin over ``partitions`` partitions, so
    each holds close to rows/partitions whatever the domain skew."""
    df = read_table(spark, root, "access_lines")
    n = partitions or spark.sparkContext.defaultParallelism
    return df.repartition(n)


def render_access_message(rows: DataFrame) -> DataFrame:
    """Typed access rows back to keyless messages: each of the seven fields
    followed by a tab, time written ``yyyy-MM-dd HH:mm:ss``."""
    fields = [F.col("vendor"), F.col("region"), F.col("level"),
              F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), F.col("ip"), F.col("domain"),
              F.col("traffic").cast("string")]
    return rows.select("msg_id", F.concat(F.concat_ws("\t", *fields), F.lit("\t")).alias("value"))


def typed_access_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid, first-delivered access records with their message id and
    arrival time: the typed table the ingest job maintains."""
    firsts = first_deliveries(_access(spark, root, "msg_id", "received_at", "line")
                              .where(F.col("line").isNotNull()))
    return valid_access(firsts).select("msg_id", "received_at", *RECORD_COLUMNS)


def access_log_publish(spark: SparkSession, root: str, bootstrap_servers: str | None = None,
                       topic: str = "access-log") -> DataFrame:
    """Keyless messages rendered from the typed rows; with
    ``bootstrap_servers`` they are also published to ``topic``."""
    messages = render_access_message(typed_access_rows(spark, root))
    if bootstrap_servers:
        from tidepool.sinks.external import publish_to_topic

        publish_to_topic(messages, bootstrap_servers, topic)
    return messages


TRAFFIC_PER_REGION_VENDOR_HOUR_SQL = f"""
SELECT vendor, region, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE level = 'E')::BIGINT AS errors, sum(traffic)::BIGINT AS total_traffic
FROM ({FIRST_DELIVERY_SQL}) GROUP BY 1, 2, 3
"""

LATE_ROWS_PER_DOMAIN_HOUR_SQL = f"""
WITH c AS (SELECT *, max(event_time) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM ({FIRST_DELIVERY_SQL}))
SELECT domain, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS late_rows,
       sum(traffic)::BIGINT AS late_traffic
FROM c WHERE m IS NOT NULL AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= m - INTERVAL 10 MINUTE
GROUP BY 1, 2
"""


def traffic_per_region_vendor_hour(spark: SparkSession, root: str) -> DataFrame:
    """Capacity report: requests, error-level requests and traffic per CDN
    vendor, region and event hour, redeliveries dropped."""
    valid = _distinct_valid(spark, root)
    return valid.groupBy("vendor", "region", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("level") == "E", 1)).alias("errors"),
        F.sum("traffic").alias("total_traffic"))


def late_rows_per_domain_hour(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Rows that a one-minute event-time window with ``delay_minutes`` of
    disorder would set aside as too late, counted per domain and event hour
    (first deliveries in arrival order) -- the figures for tuning the delay.
    """
    from tidepool.operators.prefix import order_bounds, running

    firsts = typed_access_rows(spark, root).select(
        "msg_id", "domain", "traffic", "event_time", F.unix_micros("event_time").alias("t"))
    bounds = order_bounds(read_table(spark, root, "access_lines"), "msg_id")
    traced = running(firsts, "msg_id", {"_m": ("max", F.col("t"))}, inclusive=False, bounds=bounds)
    window_end = F.col("t") - F.pmod(F.col("t"), F.lit(60_000_000)) + F.lit(60_000_000)
    late = traced.where(F.col("_m").isNotNull() &
                        (window_end <= F.col("_m") - F.lit(delay_minutes * 60_000_000)))
    return late.groupBy("domain", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.sum("traffic").alias("late_traffic"))


SESSION_TRAFFIC_PER_DOMAIN_SQL = f"""
WITH v AS (SELECT msg_id, domain, ip, event_time, traffic FROM ({VALID_ACCESS_SQL})),
m AS (SELECT *, lag(event_time) OVER (PARTITION BY domain, ip ORDER BY event_time, msg_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY domain, ip ORDER BY event_time, msg_id ROWS UNBOUNDED PRECEDING) AS sid FROM m),
per AS (SELECT domain, ip, sid, count(*) AS n, sum(traffic) AS t,
               date_diff('second', min(event_time), max(event_time)) AS span FROM s GROUP BY domain, ip, sid)
SELECT domain, count(*)::BIGINT AS sessions, count(DISTINCT ip)::BIGINT AS clients,
       sum(n)::BIGINT AS requests, sum(t)::BIGINT AS total_traffic, avg(span + 1800)::DOUBLE AS avg_session_seconds
FROM per GROUP BY domain
"""


def session_traffic_per_domain(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per domain: client sessions (per (domain, ip), closed by a 30-minute
    gap), distinct clients, requests, traffic and the mean session length
    (first event to last event plus the gap)."""
    valid = valid_access(_access(spark, root, "line")).select("domain", "ip", "event_time", "traffic")
    sessions = sessionize(valid, ["domain", "ip"], "event_time", gap_seconds,
                          {"total_traffic": F.col("traffic")}, count="requests", partitions=_session_tasks(spark, root))
    seconds = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return sessions.groupBy("domain").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("ip").alias("clients"),
        F.sum("requests").alias("requests"), F.sum("total_traffic").alias("total_traffic"),
        F.avg(seconds.cast("double")).alias("avg_session_seconds"))


def domain_daily_uniques_exact_vs_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact and approximate distinct client IPs per domain and UTC day side
    by side, with the relative error, to watch the sketch.  The exact count
    is a two-stage distinct (partial before each shuffle); the estimate is
    the HyperLogLog++ sketch of :func:`approx_distinct_ips_per_domain_day`."""
    valid = valid_access(_access(spark, root, "line")).select(
        "domain", "ip", F.date_trunc("day", "event_time").alias("day_start"))
    # Two aggregates joined on their (small) results: mixing a distinct count
    # and a sketch in one aggregate makes Spark expand the rows and keep a
    # sketch buffer per (domain, day, ip) group.
    keys = ["domain", "day_start"]
    exact = valid.select(*keys, "ip").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("exact_ips"))
    approx = valid.groupBy(*keys).agg(F.approx_count_distinct("ip", rsd).alias("approx_ips"))
    out = exact.join(approx, keys)
    return out.withColumn("relative_error",
                          F.abs(F.col("approx_ips") - F.col("exact_ips")).cast("double") / F.col("exact_ips"))


INGEST_QUARANTINE_REASONS_SQL = """
WITH r AS (
  SELECT received_at, CASE
      WHEN line IS NULL OR line = '' THEN 'empty_payload'
      WHEN len(f) <> 7 THEN 'field_count'
      WHEN list_contains(f, '') THEN 'empty_field'
      WHEN f[3] NOT IN ('M', 'E') THEN 'bad_level'
      WHEN NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
      WHEN NOT regexp_full_match(f[7], '[0-9]+') OR TRY_CAST(f[7] AS BIGINT) IS NULL THEN 'bad_traffic'
    END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, chr(9) || '$', ''), chr(9)) AS f FROM access_lines))
SELECT reason, date_trunc('hour', received_at) AS hour_start, count(*)::BIGINT AS messages
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def ingest_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected access-log messages per rejection reason and arrival hour,
    to track the quality of what the topic delivers."""
    rejected = quarantine(_access(spark, root, "msg_id", "received_at", "line").withColumnRenamed(
        "received_at", "_received"))
    return rejected.groupBy("reason", F.date_trunc("hour", "_received").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"))


OWNER_DAILY_BILL_SQL = f"""
WITH slots AS (
  SELECT c.owner_id, date_trunc('day', f.event_time) AS day_start, epoch_us(f.event_time) // 300000000 AS slot,
         sum(f.traffic) AS traffic
  FROM (SELECT DISTINCT line, event_time, domain, traffic FROM ({VALID_ACCESS_SQL})) f
  JOIN (SELECT DISTINCT domain, owner_id FROM domain_catalog) c ON c.domain = f.domain
  GROUP BY 1, 2, 3)
SELECT owner_id, day_start, sum(traffic)::BIGINT AS total_traffic,
       coalesce(list_reverse_sort(list(traffic))[15], 0)::BIGINT AS billed_traffic, max(traffic)::BIGINT AS peak_traffic
FROM slots GROUP BY owner_id, day_start
"""

BILLING_SLOT_SECONDS = 300
FREE_SLOTS_PER_DAY = 14


def owner_daily_bill(spark: SparkSession, root: str) -> DataFrame:
    """What each domain owner pays for per UTC day: the 95th percentile of its
    traffic over the day's 288 five-minute intervals.

    The 14 busiest intervals are free, so the bill is the 15th largest sum, or
    0 when fewer intervals saw requests.  A day has at most 288 sums, so they
    are gathered per owner and day after the traffic itself has been added up.
    """
    requests = _distinct_valid(spark, root).select("domain", "event_time", "traffic")
    owners = read_table(spark, root, "domain_catalog").select("domain", "owner_id").distinct()
    slot = F.floor(F.unix_seconds("event_time") / BILLING_SLOT_SECONDS)
    slots = requests.join(owners, "domain").groupBy(
        "owner_id", F.date_trunc("day", "event_time").alias("day_start"), slot.alias("slot")).agg(
        F.sum("traffic").alias("traffic"))
    busiest_first = F.sort_array(F.collect_list("traffic"), asc=False)
    return slots.groupBy("owner_id", "day_start").agg(
        F.sum("traffic").alias("total_traffic"),
        F.coalesce(F.get(busiest_first, F.lit(FREE_SLOTS_PER_DAY)), F.lit(0)).alias("billed_traffic"),
        F.max("traffic").alias("peak_traffic"))


#: Hourly summaries keep the clients with at least this share of an hour's traffic.
KEPT_SHARE = 0.004


def hourly_heavy_clients(records: DataFrame) -> DataFrame:
    """For each domain and hour, the exact ``total`` and the clients (``top``)
    with at least ``KEPT_SHARE`` of it, of which there are 250 at most.

    Summaries can be added up in any order: what a client lacks in the sum is
    less than ``KEPT_SHARE`` of the whole traffic.
    """
    clients = records.groupBy("domain", F.date_trunc("hour", "event_time").alias("hour_start"), "ip").agg(
        F.sum("traffic").alias("traffic"))
    totals = clients.groupBy("domain", "hour_start").agg(F.sum("traffic").alias("total"))
    heavy = clients.join(totals, ["domain", "hour_start"]).where("traffic > 0").where(F.col("traffic") >= F.col("total") * KEPT_SHARE)
    top = heavy.groupBy("domain", "hour_start").agg(F.collect_list(F.struct("ip", "traffic")).alias("top"))
    return totals.join(top, ["domain", "hour_start"], "left")


def heavy_clients_per_domain_day(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Clients with at least ``share`` of a domain's daily traffic, estimated from
    stored hourly summaries.

    Estimates fall short by less than ``KEPT_SHARE`` of the traffic, so clients a
    little below ``share`` may be reported too.  Repeated deliveries count once.
    """
    stored = work_dir(spark, "hourly-clients")
    hourly_heavy_clients(valid_access(_access(spark, root, "line").distinct())).write.parquet(stored)
    hours = spark.read.parquet(stored).withColumn("day_start", F.date_trunc("day", "hour_start"))
    totals = hours.groupBy("domain", "day_start").agg(F.sum("total").alias("domain_traffic"))
    clients = hours.select("domain", "day_start", F.inline("top")).groupBy("domain", "day_start", "ip").agg(
        F.sum("traffic").alias("traffic_estimate"))
    return (clients.join(totals, ["domain", "day_start"])
            .where(F.col("traffic_estimate") >= F.col("domain_traffic") * (share - KEPT_SHARE))
            .select("domain", "day_start", "ip", "domain_traffic", "traffic_estimate"))
