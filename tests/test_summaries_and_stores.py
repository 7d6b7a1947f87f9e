"""Jobs on stored summaries, maps, cohorts and key-ordered files."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.oracle import assert_same, duck_rows
from tidepool.operators.sorted_store import merge_store, scan_prefix, store_files, write_store
from tidepool.plans import access_logs, kvstore, meters, visits
from tidepool.session import work_dir


@pytest.mark.parametrize("job,sql", [
    (meters.meter_smoothed_readings, meters.METER_SMOOTHED_READINGS_SQL),
    (meters.meter_hourly_state, meters.METER_HOURLY_STATE_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL)], ids=lambda case: getattr(case, "__name__", ""))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_heavy_clients_keep_their_error_bound(spark, odd_dir):
    exact: dict = defaultdict(Counter)
    for domain, day, ip, traffic in duck_rows(odd_dir, f"""
            SELECT domain, date_trunc('day', event_time), ip, sum(traffic)
            FROM (SELECT DISTINCT line, domain, event_time, ip, traffic FROM ({access_logs.VALID_ACCESS_SQL})) GROUP BY ALL"""):
        exact[domain, day][ip] = int(traffic)
    found: dict = defaultdict(dict)
    for row in access_logs.heavy_clients_per_domain_day(spark, odd_dir).collect():
        group = row["domain"], row["day_start"].replace(tzinfo=None)
        assert row["domain_traffic"] == exact[group].total()
        found[group][row["ip"]] = row["traffic_estimate"]
    for group, clients in exact.items():
        total = clients.total()
        for ip, traffic in clients.items():
            if ip in found[group]:
                assert traffic >= 0.04 * total and abs(found[group][ip] - traffic) <= 0.005 * total
            else:
                assert traffic < 0.05 * total or not total


def test_sorted_store_opens_few_files_and_keeps_its_order(spark, odd_dir):
    files = kvstore.kv_sorted_store(spark, odd_dir).orderBy("file_no").collect()
    keys = [bytes(key) for key, *_ in duck_rows(odd_dir, kvstore.KV_SNAPSHOT_SQL)]
    assert len(files) >= 8 and sum(file["entries"] for file in files) == len(keys)
    assert all(a["last_key"] < b["first_key"] for a, b in zip(files, files[1:]))
    assert 0 < sum(file["opened"] for file in files) < len(files)
    assert all(file["opened"] for file in files if any(
        file["first_key"] <= key <= file["last_key"] and key.startswith(b"bin:") for key in keys))


def test_scan_finds_every_key_after_a_merge(spark):
    schema = "seq long, op string, key binary, value binary"
    keys = [b"", b"a", b"a\xff", b"a\xff\xff", b"b", *(b"k%03d" % i for i in range(200))]
    rows = [(i, "put", key, b"1") for i, key in enumerate(keys)]
    first, second = work_dir(spark, "store"), work_dir(spark, "store")
    write_store(kvstore.changelog.snapshot(spark.createDataFrame(rows, schema)), first)
    later = [(900, "delete", b"k007", None), (901, "put", b"a\xffz", b""), (902, "put", b"k008", b"2")]
    merge_store(first, spark.createDataFrame(later, schema), second)
    values = {key: b"1" for key in keys} | {b"a\xffz": b"", b"k008": b"2"}
    del values[b"k007"]
    for prefix in (b"", b"a", b"a\xff", b"\xff", b"k00", b"zz"):
        got = {bytes(row["key"]): bytes(row["value"]) for row in scan_prefix(spark, second, prefix).collect()}
        assert got == {key: value for key, value in values.items() if key.startswith(prefix)}
    assert store_files(spark, second).agg({"entries": "sum"}).first()[0] == len(values)
