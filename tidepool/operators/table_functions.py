"""Table functions for use from SQL."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf


class MergeVisits:
    """Joins a client's stretches of activity into visits.

    Call it with a table argument that is partitioned by client and ordered by
    time, and the longest pause inside a visit in seconds::

        SELECT * FROM merge_visits(TABLE(stretches) PARTITION BY ip ORDER BY (first_at), 1800)

    The table has ``ip``, ``first_at``, ``last_at``, ``requests``, ``traffic``,
    ``entry`` and ``exit`` (the first and last page or domain).  Stretches of one
    client must not overlap.  Only the open visit is kept in memory.
    """

    def __init__(self):
        self.visit: list | None = None

    def eval(self, stretch: Row, pause: int) -> Iterator[tuple]:
        if self.visit and stretch["first_at"] - self.visit[2] <= timedelta(seconds=pause):
            self.visit[2] = stretch["last_at"]
            self.visit[3] += stretch["requests"]
            self.visit[4] += stretch["traffic"]
            self.visit[6] = stretch["exit"]
            return
        if self.visit:
            yield tuple(self.visit)
        self.visit = [stretch[name] for name in ("ip", "first_at", "last_at", "requests", "traffic", "entry", "exit")]

    def terminate(self) -> Iterator[tuple]:
        if self.visit:
            yield tuple(self.visit)


class HoursBetween:
    """The hours that a span of time touches, each with the seconds inside it::

        SELECT ip, hour, seconds FROM visits, LATERAL hours_between(first_at, last_at)
    """

    def eval(self, start: datetime | None, end: datetime | None) -> Iterator[tuple]:
        if start is None or end is None:
            return
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour <= end:
            after = hour + timedelta(hours=1)
            yield hour, (min(end, after) - max(start, hour)).total_seconds()
            hour = after


def register_table_functions(spark: SparkSession) -> None:
    """Make ``merge_visits`` and ``hours_between`` known to the session's SQL."""
    spark.udtf.register("merge_visits", udtf(MergeVisits, returnType=(
        "ip string, first_at timestamp, last_at timestamp, requests long, traffic long, entry string, exit string")))
    spark.udtf.register("hours_between", udtf(HoursBetween, returnType="hour timestamp, seconds double"))
