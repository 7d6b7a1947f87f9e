"""Jobs over the socket text feeds: ``tick_lines``, ``tag_lines`` and
``person_lines``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_person_line
from tidepool.functions.text import is_blank, jvm_split
from tidepool.operators.expiry import assign_generation, generation_starts
from tidepool.plans.sql_snippets import SIGNED_INT_RE, jvm_split_sql
from tidepool.session import ensure_utc
from tidepool.sinks.external import write_set_generations
from tidepool.sources.tables import read_table

SET_TTL_SECONDS = 3600

UNION_SOCKET_LINES_SQL = """
SELECT 'tick' AS source, seq, line FROM tick_lines
UNION ALL SELECT 'tag', seq, line FROM tag_lines
UNION ALL SELECT 'person', seq, line FROM person_lines
"""

PERSONS_TO_JDBC_SQL = f"""
SELECT seq, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age
FROM (SELECT seq, string_split(line, ',') AS f FROM person_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[1], '{SIGNED_INT_RE}') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '{SIGNED_INT_RE}') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

TAGS_TO_EXPIRING_SET_SQL = f"""
WITH RECURSIVE toks AS (
  SELECT sent_at, unnest({jvm_split_sql('line', ',')}) AS member
  FROM tag_lines WHERE NOT regexp_full_match(line, '\\s*')
), w AS (SELECT DISTINCT sent_at AS t FROM toks),
gens(s) AS (
  SELECT min(t) FROM w
  UNION ALL
  SELECT (SELECT min(t) FROM w WHERE w.t >= gens.s + INTERVAL {SET_TTL_SECONDS} SECOND) FROM gens WHERE s IS NOT NULL
)
SELECT DISTINCT g.s AS generation_start, g.s + INTERVAL {SET_TTL_SECONDS} SECOND AS expires_at, toks.member
FROM toks JOIN gens g ON g.s IS NOT NULL AND toks.sent_at >= g.s
                     AND toks.sent_at < g.s + INTERVAL {SET_TTL_SECONDS} SECOND
"""


def union_socket_lines(spark: SparkSession, root: str) -> DataFrame:
    """The three socket feeds concatenated with their source, repeats kept."""
    parts = [read_table(spark, root, name).select(F.lit(tag).alias("source"), "seq", "line")
             for tag, name in (("tick", "tick_lines"), ("tag", "tag_lines"), ("person", "person_lines"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def parsed_persons(lines: DataFrame) -> DataFrame:
    """``id,name,age`` lines with parsed fields and ``reason``."""
    return lines.withColumn("_p", parse_person_line("line")).select(
        *lines.columns, "_p.id", "_p.name", "_p.age", "_p.reason")


def person_rows(lines: DataFrame) -> DataFrame:
    """Valid persons as (seq, id, name, age): the rows a relational sink
    appends (repeats kept, no upsert)."""
    return parsed_persons(lines).where(F.col("reason").isNull()).select("seq", "id", "name", "age")


def persons_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Person rows parsed from the socket lines, as appended to the table by
    :class:`tidepool.sinks.external.JdbcBatchAppender`."""
    return person_rows(read_table(spark, root, "person_lines").select("seq", "line"))


def set_members(lines: DataFrame, clock: str = "sent_at", ttl_seconds: int = SET_TTL_SECONDS) -> DataFrame:
    """(generation_start, expires_at, member) for tags written to one
    expiring set, ``clock`` giving each write's time."""
    tokens = (lines.where(~is_blank("line"))
              .select(F.unix_micros(F.col(clock)).alias("_t"), F.explode(jvm_split("line", ",")).alias("member")))
    starts = generation_starts(tokens.select(F.col("_t").alias("t")), ttl_seconds)
    assigned = assign_generation(tokens, "_t", starts, ttl_seconds)
    return (assigned.select(F.timestamp_micros("generation_start").alias("generation_start"), "member")
            .distinct()
            .withColumn("expires_at", F.col("generation_start") + F.make_interval(secs=F.lit(ttl_seconds)))
            .select("generation_start", "expires_at", "member"))


def tags_to_expiring_set(spark: SparkSession, root: str, client_factory: Callable[[], object] | None = None,
                         set_key: str = "tags") -> DataFrame:
    """Members of each generation of the expiring tag set (expiry fixed at a
    generation's first write).

    With ``client_factory`` the members are also written to a set store, each
    generation to a set of its own; see
    :func:`tidepool.sinks.external.write_set_generations`.
    """
    ensure_utc(spark)
    members = set_members(read_table(spark, root, "tag_lines").select("sent_at", "line"))
    if client_factory is not None:
        write_set_generations(members, set_key, SET_TTL_SECONDS, client_factory)
    return members
