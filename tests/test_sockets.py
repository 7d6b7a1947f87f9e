"""Socket-feed jobs against DuckDB, the expiring-set generations against a
sequential model, and the set sink against an in-memory fake client."""

from __future__ import annotations

import datetime as dt
import functools

import pytest

from tests.oracle import assert_same
from tidepool.plans import sockets as so

CASES = [
    (so.union_socket_lines, so.UNION_SOCKET_LINES_SQL),
    (so.persons_to_jdbc, so.PERSONS_TO_JDBC_SQL),
    (so.tags_to_expiring_set, so.TAGS_TO_EXPIRING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def _model(writes, ttl):
    """Record-at-a-time model of a set whose expiry is set only once."""
    out, expiry, start = set(), None, None
    for t, tags in sorted(writes):
        if expiry is None or t >= expiry:
            start, expiry = t, t + ttl
        for tag in tags:
            out.add((start, tag))
    return out


def test_generations_match_sequential_model(spark):
    base = dt.datetime(2026, 3, 2)
    secs = [0, 10, 3599, 3600, 3601, 7300, 7300, 20000, 23599, 23600]
    rows = [(base + dt.timedelta(seconds=s), f"t{i % 3},x") for i, s in enumerate(secs)]
    rows.append((base + dt.timedelta(seconds=50), "   "))
    df = spark.createDataFrame(rows, "sent_at timestamp, line string")
    got = {(r["generation_start"], r["member"]) for r in so.set_members(df, ttl_seconds=3600).collect()}
    want = _model([(t, line.split(",")) for t, line in rows if line.strip()], dt.timedelta(seconds=3600))
    assert got == want


class FileSetClient:
    """Set-store client made up for the test: it appends every call to a
    log file, so the calls made on the executors can be checked here."""

    def __init__(self, log_path):
        self.log_path = log_path

    def _log(self, *entry):
        with open(self.log_path, "a", encoding="utf-8") as f:
            f.write("\t".join(str(x) for x in entry) + "\n")

    def sadd(self, key, *members):
        for m in members:
            self._log("sadd", key, m)

    def expire(self, key, seconds, nx=False):
        self._log("expire", key, seconds, nx)


def test_each_generation_goes_to_its_own_expiring_set(spark, odd_dir, tmp_path):
    log = str(tmp_path / "calls.log")
    members = so.tags_to_expiring_set(spark, odd_dir, functools.partial(FileSetClient, log))
    with open(log, encoding="utf-8", newline="\n") as f:
        calls = [line.rstrip("\n").split("\t") for line in f]
    want = {(f"tags:{int(r['generation_start'].timestamp())}", r["member"]) for r in members.collect()}
    added = [(c[1], c[2]) for c in calls if c[0] == "sadd"]
    assert sorted(added) == sorted(want)
    expiries = [c for c in calls if c[0] == "expire"]
    assert {c[1] for c in expiries} == {key for key, _ in want}
    assert all(c[2:] == ["3600", "True"] for c in expiries)
