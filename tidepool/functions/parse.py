"""Parsers for the raw text records the jobs receive.

Each parser turns a line column into a struct column of typed fields plus a
``reason`` field that is null for a valid record and names the first failed
check otherwise.  Invalid records are therefore never lost silently: a job
either filters on ``reason IS NULL`` or routes the rest to a quarantine
output.  Everything is a built-in column expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import jvm_split

# Optionally signed base-10 integer, no white space (what ``Integer.parseInt``
# and ``Long.parseLong`` accept).
SIGNED_INT = r"^[+-]?[0-9]+\z"
# Unsigned base-10 digits.
DIGITS = r"^[0-9]+\z"
# Event times in the access log, e.g. 2026-03-02 00:07:59.
ACCESS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ACCESS_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The seven fields of an access-log payload, in order.
ACCESS_FIELDS = ("vendor", "region", "level", "time", "ip", "domain", "traffic")
# Levels an access-log record may carry.
ACCESS_LEVELS = ("M", "E")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column) -> Column:
    """32-bit integer from text, or null unless it is an optionally signed
    base-10 integer without spaces that fits."""
    return F.when(text.rlike(SIGNED_INT), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """64-bit counterpart of :func:`strict_int`."""
    return F.when(text.rlike(SIGNED_INT), text.try_cast("bigint"))


def unsigned_long(text: Column) -> Column:
    """64-bit integer from base-10 digits only (no sign, no spaces)."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def access_time(text: Column) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss`` text already checked against
    :data:`ACCESS_TIME_SHAPE`, or null when it names no real time (Feb 30,
    hour 24).  The cast uses Spark's own date-time parser, which rejects
    impossible dates without the cost of a formatter exception per row; the
    session time zone (UTC) applies."""
    return text.try_cast("timestamp")


def access_fields(payload: str | Column) -> Column:
    """The tab-separated fields of an access-log payload after removing one
    trailing tab (every field is written followed by a tab)."""
    payload = _col(payload)
    return F.split(F.regexp_replace(payload, r"\t\z", ""), "\t", -1)


def with_access_record(df: DataFrame, payload: str = "line") -> DataFrame:
    """Add the typed access-record columns and ``reason`` to ``df``.

    A payload is valid when, after removing one trailing tab, it has exactly
    seven non-empty tab-separated fields, the level is ``M`` or ``E``, the
    time is a real ``yyyy-MM-dd HH:mm:ss`` instant (UTC session zone) and
    traffic is base-10 digits that fit in 64 bits.  The domain is
    lower-cased; other fields are kept exactly.

    The work is staged as successive projections so the split, the time parse and the number parse each run once per row
    (a single nested expression would repeat them inside every field).  A filter on ``reason`` is moved below these
    projections and repeats them all, so ``reason`` first asks :func:`is_valid_access`, which settles most rows.
    """
    f = F.col("_f")
    staged = df.withColumn("_f", access_fields(payload)).withColumn("_n", F.size(f))
    staged = staged.withColumns({name: F.get(f, i) for i, name in enumerate(ACCESS_FIELDS)})
    staged = staged.withColumns({
        "event_time": F.when(F.col("time").rlike(ACCESS_TIME_SHAPE),
                             access_time(F.col("time"))),
        "_traffic": unsigned_long(F.col("traffic")),
        "_empty": F.exists(f, lambda x: x == ""),
    })
    p = F.col(payload)
    reason = (
        F.when(is_valid_access(payload), F.lit(None))
        .when(p.isNull() | (p == ""), F.lit("empty_payload"))
        .when(F.col("_n") != 7, F.lit("field_count"))
        .when(F.col("_empty"), F.lit("empty_field"))
        .when(~F.col("level").isin(*ACCESS_LEVELS), F.lit("bad_level"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("_traffic").isNull(), F.lit("bad_traffic"))
    )
    return (staged.withColumn("reason", reason)
            .withColumn("domain", F.lower("domain"))
            .withColumn("traffic", F.col("_traffic"))
            .drop("_f", "_n", "_traffic", "_empty"))


# A whole valid payload: seven non-empty tab-free fields with the level, time
# shape and traffic digits in place, each field followed by a tab (the last
# tab optional).
ACCESS_LINE_SHAPE = (r"^[^\t]+\t[^\t]+\t[ME]\t[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
                     r"\t[^\t]+\t[^\t]+\t[0-9]+\t?\z")


def access_field(payload: str | Column, name: str) -> Column:
    """One raw field of a payload by name (1-based ``split_part``); for
    reading several fields split once with :func:`with_access_columns`."""
    return F.split_part(_col(payload), F.lit("\t"), F.lit(ACCESS_FIELDS.index(name) + 1))


def is_valid_access(payload: str | Column) -> Column:
    """True for a valid access payload (same rules as
    :func:`with_access_record`): one anchored regular expression for the
    shape, plus the two checks a pattern cannot make -- a real calendar time
    and traffic that fits in 64 bits."""
    p = _col(payload)
    return (p.rlike(ACCESS_LINE_SHAPE)
            & access_time(access_field(p, "time")).isNotNull()
            & access_field(p, "traffic").try_cast("bigint").isNotNull())


def with_access_columns(df: DataFrame, payload: str = "line") -> DataFrame:
    """Add the typed record columns of payloads already known to be valid.

    The payload is split once into an array column; the fields are read
    from it in the next projection (Catalyst does not inline a costly column
    that is used several times), so each row is split exactly once.
    """
    f = F.col("_f")
    staged = df.withColumn("_f", F.split(F.col(payload), "\t", -1))
    cols = {name: F.get(f, i) for i, name in enumerate(ACCESS_FIELDS) if name not in ("time", "domain", "traffic")}
    cols["event_time"] = access_time(F.get(f, ACCESS_FIELDS.index("time")))
    cols["domain"] = F.lower(F.get(f, ACCESS_FIELDS.index("domain")))
    cols["traffic"] = F.get(f, ACCESS_FIELDS.index("traffic")).try_cast("bigint")
    return staged.withColumns(cols).drop("_f")


def has_seven_fields(payload: str | Column) -> Column:
    """True when the payload splits into exactly seven tab-separated fields
    after removing one trailing tab (null payloads give false)."""
    payload = _col(payload)
    return F.coalesce(F.size(access_fields(payload)) == 7, F.lit(False)) & payload.isNotNull()


def parse_tick_line(line: str | Column) -> Column:
    """``key,epochMillis[,...]`` socket line to struct(key, event_ms, reason).

    Split on commas as a JVM split does; the first field is the key (kept
    exactly), the second the event time in epoch milliseconds; extra fields
    are ignored.
    """
    parts = jvm_split(_col(line), ",")
    n = F.size(parts)
    ms = F.when(n >= 2, strict_long(parts.getItem(1)))
    reason = (F.when(n < 2, F.lit("field_count"))
              .when(ms.isNull(), F.lit("bad_millis")))
    return F.struct(F.when(n >= 2, parts.getItem(0)).alias("key"), ms.alias("event_ms"),
                    reason.alias("reason"))


def parse_visit_line(line: str | Column) -> Column:
    """``name,sex,amount`` visit line to struct(name, sex, amount, reason).

    Valid only with exactly three fields (trailing empty fields dropped) and an
    amount that is an optionally signed 32-bit integer without spaces.
    """
    parts = jvm_split(_col(line), ",")
    n = F.size(parts)
    amount = F.when(n == 3, strict_int(parts.getItem(2)))
    reason = (F.when(n != 3, F.lit("field_count"))
              .when(amount.isNull(), F.lit("bad_amount")))
    return F.struct(F.when(n == 3, parts.getItem(0)).alias("name"),
                    F.when(n == 3, parts.getItem(1)).alias("sex"),
                    amount.alias("amount"), reason.alias("reason"))


def parse_profile_line(line: str | Column) -> Column:
    """``name,job[,...]`` profile line to struct(name, job, reason).

    Valid with at least two fields whose first and second are non-empty;
    extra fields are ignored.  Names are kept exactly.
    """
    parts = jvm_split(_col(line), ",")
    n = F.size(parts)
    name = F.when(n >= 2, parts.getItem(0))
    job = F.when(n >= 2, parts.getItem(1))
    reason = (F.when(n < 2, F.lit("field_count"))
              .when((name == "") | (job == ""), F.lit("empty_field")))
    return F.struct(name.alias("name"), job.alias("job"), reason.alias("reason"))


def parse_person_line(line: str | Column) -> Column:
    """``id,name,age[,...]`` line to struct(id, name, age, reason).

    Valid with at least three fields where id and age are optionally signed
    32-bit integers without spaces; the name is kept exactly and may be empty.
    """
    parts = F.split(_col(line), ",", -1)
    n = F.size(parts)
    pid = F.when(n >= 3, strict_int(parts.getItem(0)))
    age = F.when(n >= 3, strict_int(parts.getItem(2)))
    reason = (F.when(n < 3, F.lit("field_count"))
              .when(pid.isNull(), F.lit("bad_id"))
              .when(age.isNull(), F.lit("bad_age")))
    return F.struct(pid.alias("id"), F.when(n >= 3, parts.getItem(1)).alias("name"),
                    age.alias("age"), reason.alias("reason"))
