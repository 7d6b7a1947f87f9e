"""Jobs over the visit logs (``visit_lines``) and the changing user profiles
(``profile_lines``).

Both feeds are text lines sharing one arrival order ``seq``.  Profiles are a
slowly changing dimension: a user's line appears again when the job changes
and the last one wins.  The hot account ``Kiosk_main`` holds about a tenth of
the visits, so keyed running state goes through the two-level prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_profile_line, parse_visit_line
from tidepool.operators import aggregates as agg
from tidepool.operators.enrich import enrich_latest
from tidepool.operators.prefix import order_bounds, running
from tidepool.plans.sql_snippets import SIGNED_INT_RE, jvm_split_sql
from tidepool.session import ensure_utc
from tidepool.sources.tables import read_table

EXCLUDED_NAME = "Kiosk_main"

_VALID_VISITS_SQL = f"""
  SELECT seq, file_name, arrived_at, f[1] AS name, f[2] AS sex, TRY_CAST(f[3] AS INTEGER) AS amount
  FROM (SELECT *, {jvm_split_sql('line', ',')} AS f FROM visit_lines)
  WHERE len(f) = 3 AND regexp_full_match(f[3], '{SIGNED_INT_RE}') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

_VALID_PROFILES_SQL = f"""
  SELECT seq, f[1] AS name, f[2] AS job
  FROM (SELECT *, {jvm_split_sql('line', ',')} AS f FROM profile_lines)
  WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
"""

ENRICH_VISITS_LATEST_PROFILE_SQL = f"""
SELECT v.seq, v.name, v.sex, v.amount, p.job
FROM ({_VALID_VISITS_SQL}) v ASOF JOIN ({_VALID_PROFILES_SQL}) p ON v.name = p.name AND v.seq > p.seq
"""

ENRICH_VISITS_KEYED_TEXT_SQL = f"""
SELECT seq, 'user:(name -> ' || name || ', job -> ' || job || '); order:(sex -> ' || sex || ', age -> '
            || amount::VARCHAR || ')' AS text
FROM ({ENRICH_VISITS_LATEST_PROFILE_SQL})
"""

PUNCTUATED_WATERMARK_SQL = """
SELECT seq, arrived_at AS stamp,
       max(arrived_at - INTERVAL 60 MILLISECOND) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS watermark
FROM visit_lines
"""

SHOPPING_TIME_WINDOWS_SQL = f"""
SELECT name, sex, make_timestamp(b * 5000000) AS window_start, make_timestamp(b * 5000000 + 5000000) AS window_end,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT *, epoch_us(arrived_at) // 5000000 AS b FROM ({_VALID_VISITS_SQL}))
WHERE name <> '{EXCLUDED_NAME}'
GROUP BY name, sex, b
"""

PROFILE_CURRENT_UPSERT_SQL = f"""
SELECT name, arg_max(job, seq) AS job, max(seq) AS updated_seq FROM ({_VALID_PROFILES_SQL}) GROUP BY name
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT name, date_trunc('day', arrived_at) AS day FROM ({_VALID_VISITS_SQL})),
cohorts AS (SELECT name, min(day) AS cohort_day FROM days GROUP BY name),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, date_diff('day', cohort_day, day)::INTEGER AS days_after, count(*) AS visitors,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM days JOIN cohorts USING (name) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
"""

PROFILE_HISTORY_SQL = f"""
SELECT name, job, seq AS from_seq, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS to_seq, arrived_at AS valid_from
FROM (SELECT p.*, l.arrived_at, lag(job) OVER (PARTITION BY name ORDER BY seq) AS previous
      FROM ({_VALID_PROFILES_SQL}) p JOIN profile_lines l USING (seq))
WHERE previous IS DISTINCT FROM job
"""


def parsed_visits(lines: DataFrame) -> DataFrame:
    """Visit lines with the parsed (name, sex, amount) and ``reason``."""
    return lines.withColumn("_v", parse_visit_line("line")).select(
        *[c for c in lines.columns], "_v.name", "_v.sex", "_v.amount", "_v.reason")


def valid_visits(lines: DataFrame) -> DataFrame:
    return parsed_visits(lines).where(F.col("reason").isNull()).drop("reason")


def parsed_profiles(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_p", parse_profile_line("line")).select(
        *[c for c in lines.columns], "_p.name", "_p.job", "_p.reason")


def valid_profiles(lines: DataFrame) -> DataFrame:
    return parsed_profiles(lines).where(F.col("reason").isNull()).drop("reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their ``seq`` and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def _visits(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "visit_lines")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_lines")


def enrich_visits_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each valid visit with the job of the visitor's latest earlier profile
    line; visits with none are dropped."""
    visits = valid_visits(_visits(spark, root).select("seq", "line")).select("seq", "name", "sex", "amount")
    profiles = valid_profiles(_profiles(spark, root).select("seq", "line")).select("seq", "name", "job")
    # Both feeds share one seq order; their raw rows give the ranges of the parsed ones.
    bounds = order_bounds(_visits(spark, root).select("seq").unionByName(_profiles(spark, root).select("seq")), "seq")
    return enrich_latest(visits, profiles, ["name"], "seq", ["job"], bounds=bounds).select(
        "seq", "name", "sex", "amount", "job")


def render_visit_text(enriched: DataFrame) -> DataFrame:
    """One text line per matched visit, naming the user and the order."""
    text = F.concat(F.lit("user:(name -> "), F.col("name"), F.lit(", job -> "), F.col("job"),
                    F.lit("); order:(sex -> "), F.col("sex"), F.lit(", age -> "),
                    F.col("amount").cast("string"), F.lit(")"))
    return enriched.select("seq", text.alias("text"))


def enrich_visits_keyed_text(spark: SparkSession, root: str) -> DataFrame:
    """The keyed enrichment rendered as text, one line per matched visit."""
    return render_visit_text(enrich_visits_latest_profile(spark, root))


def punctuated_watermark(spark: SparkSession, root: str, delay_ms: int = 60) -> DataFrame:
    """Each visit line stamped with its arrival clock and the watermark
    proposed after it: clock minus ``delay_ms``, never decreasing."""
    lines = _visits(spark, root).select("seq", F.col("arrived_at").alias("stamp"))
    proposed = F.col("stamp") - F.make_interval(secs=F.lit(delay_ms / 1000.0))
    traced = running(lines, "seq", {"watermark": ("max", proposed)})
    return traced.select("seq", "stamp", "watermark")


def shopping_time_windows_of(visits: DataFrame, size: str = "5 seconds",
                             excluded: str = EXCLUDED_NAME) -> DataFrame:
    """Minutes spent per (name, sex) and tumbling window of arrival time,
    excluding one account.  Works on a batch or a streaming frame of raw
    visit lines from both files."""
    valid = valid_visits(visits).where(F.col("name") != excluded)
    out = valid.groupBy("name", "sex", F.window("arrived_at", size).alias("w")).agg(
        F.sum("amount").cast("long").alias("total_amount"))
    return out.select("name", "sex", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total_amount")


def shopping_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Both visit files as one input, parsed strictly, one account excluded,
    minutes summed per name, sex and 5-second window."""
    return shopping_time_windows_of(_visits(spark, root).select("seq", "arrived_at", "line"))


def current_profiles(changes: DataFrame) -> DataFrame:
    """Latest valid profile per exact name: (name, job, updated_seq)."""
    latest = agg.latest_per_key(valid_profiles(changes).select("seq", "name", "job"), ["name"], "seq", ["job"])
    return latest.select("name", "job", F.col("seq").alias("updated_seq"))


def profile_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current profile per user name (last write wins)."""
    return current_profiles(_profiles(spark, root).select("seq", "line"))


VISIT_MINUTES_PER_JOB_SQL = f"""
SELECT job, count(*)::BIGINT AS visits, sum(amount)::BIGINT AS total_minutes,
       count(DISTINCT name)::BIGINT AS visitors
FROM ({ENRICH_VISITS_LATEST_PROFILE_SQL}) GROUP BY job
"""


def visit_minutes_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits, minutes and distinct visitors per job, each visit counted under
    the job its visitor held when the visit arrived (as-of enrichment)."""
    enriched = enrich_visits_latest_profile(spark, root)
    return enriched.groupBy("job").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("amount").cast("long").alias("total_minutes"),
        F.countDistinct("name").alias("visitors"))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    visits = valid_visits(_visits(spark, root).select("arrived_at", "line"))
    days = visits.select("name", F.date_trunc("day", "arrived_at").alias("day")).distinct()
    cohorts = days.groupBy("name").agg(F.min("day").alias("cohort_day"))
    counts = days.join(cohorts, "name").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(
        F.count("*").alias("visitors"))
    sizes = counts.where("days_after = 0").select("cohort_day", F.col("visitors").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "days_after", "visitors", "cohort_size", (F.col("visitors") / F.col("cohort_size")).alias("retention"))
