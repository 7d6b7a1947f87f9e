"""Maps of the latest known values, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_latest(rows: DataFrame, key: str, time: str, order: str, entry: str, value: str) -> DataFrame:
    """``key``, ``hour_start``, ``readings`` (rows in that hour) and ``latest``, a
    map from each ``entry`` seen so far to its value at the largest ``time``
    (ties: the largest ``order``), for every hour between a key's first and last.

    Rows shrink to one for each key, entry and hour before anything is sorted,
    so a busy key costs no more than its hours.  Each of these values is then
    repeated until the entry's next one, and an hour's values form its map.
    """
    changes = rows.groupBy(key, entry, F.date_trunc("hour", time).alias("_hour")).agg(
        F.count("*").alias("_rows"), F.max_by(value, F.struct(time, order)).alias("_value"))
    last = rows.groupBy(F.col(key).alias("_key")).agg(F.date_trunc("hour", F.max(time)).alias("_last"))
    following = F.lead("_hour").over(Window.partitionBy(key, entry).orderBy("_hour")) - F.expr("INTERVAL '1' HOUR")
    held = (changes.withColumn("_next", following).join(last, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("hour_start", F.explode(F.sequence("_hour", F.coalesce("_next", "_last"), F.expr("INTERVAL '1' HOUR")))))
    return held.groupBy(key, "hour_start").agg(
        F.sum(F.when(F.col("hour_start") == F.col("_hour"), F.col("_rows")).otherwise(0)).alias("readings"),
        F.map_from_entries(F.collect_list(F.struct(entry, "_value"))).alias("latest"))
