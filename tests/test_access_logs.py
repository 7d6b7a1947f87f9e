"""Access-log jobs against DuckDB, plus the approximate ones against exact
answers and the parser against hand-made payloads."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from tidepool.functions.parse import ACCESS_LINE_SHAPE
from tidepool.plans import access_logs as al

CASES = [
    (al.traffic_per_domain, al.TRAFFIC_PER_DOMAIN_SQL),
    (al.domain_traffic_with_owner, al.DOMAIN_TRAFFIC_WITH_OWNER_SQL),
    (al.average_traffic_windows, al.AVERAGE_TRAFFIC_WINDOWS_SQL),
    (al.client_ips_per_domain, al.CLIENT_IPS_PER_DOMAIN_SQL),
    (al.error_rate_per_domain_hour, al.ERROR_RATE_PER_DOMAIN_HOUR_SQL),
    (al.top_domains_per_hour, al.TOP_DOMAINS_PER_HOUR_SQL),
    (al.client_sessions, al.CLIENT_SESSIONS_SQL),
    (al.client_visit_paths, al.CLIENT_VISIT_PATHS_SQL),
    (al.count_observed_rows, al.COUNT_OBSERVED_ROWS_SQL),
    (al.access_log_publish, al.ACCESS_LOG_PUBLISH_SQL),
    (al.owner_daily_bill, al.OWNER_DAILY_BILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_parser_edges(spark):
    # Payloads made up for the test: valid, padded, wrong counts, bad dates.
    rows = [
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\tA.Example\t37\t", None),
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t37", None),
        ("xx\tUS\tm\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t37\t", "bad_level"),
        ("xx\tUS\tM\t2026/03/02 00:07:59\t10.0.0.1\ta.example\t37\t", "bad_time"),
        ("xx\tUS\tM\t2026-02-30 00:07:59\t10.0.0.1\ta.example\t37\t", "bad_time"),
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t 37\t", "bad_traffic"),
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t99999999999999999999\t", "bad_traffic"),
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t", "field_count"),
        ("xx\tUS\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t37\t\t", "field_count"),
        ("xx\t\tM\t2026-03-02 00:07:59\t10.0.0.1\ta.example\t37\t", "empty_field"),
        ("", "empty_payload"),
        (None, "empty_payload"),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "msg_id long, line string")
    got = al.with_parsed(df).orderBy("msg_id").collect()
    assert [r["reason"] for r in got] == [r[1] for r in rows]
    assert got[0]["domain"] == "a.example" and got[0]["traffic"] == 37


def test_a_filter_on_the_reason_first_asks_the_whole_pattern(spark):
    lines = spark.createDataFrame([(1, "no record")], "msg_id long, line string")
    plan = al.quarantine(lines)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert 0 <= condition.find(ACCESS_LINE_SHAPE) < condition.find("split(")


def _exact(root, sql):
    return {tuple(r[:-1]): r[-1] for r in duck_rows(root, sql)}


def test_approx_distinct_ips(spark, sf_mid):
    exact = _exact(sf_mid, f"""SELECT domain, date_trunc('day', event_time) AS d, count(DISTINCT ip)
                              FROM ({al.VALID_ACCESS_SQL}) GROUP BY 1, 2""")
    got = al.approx_distinct_ips_per_domain_day(spark, sf_mid).collect()
    assert len(got) == len(exact)
    within = 0
    for r in got:
        true = exact[(r["domain"], r["day_start"])]
        if true < 100:
            assert abs(r["approx_ips"] - true) <= 2
        within += abs(r["approx_ips"] - true) <= 0.02 * true
    assert within >= 0.95 * len(got)


def test_approx_quantiles(spark, sf_mid):
    values: dict[str, list[int]] = {}
    for d, t in duck_rows(sf_mid, f"SELECT domain, traffic FROM ({al.VALID_ACCESS_SQL})"):
        values.setdefault(d, []).append(t)
    got = al.approx_traffic_quantiles(spark, sf_mid).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r["domain"]])
        n = len(xs)
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "quantile must be one of the domain's values"
            slack = max(1, math.ceil(0.01 * n))
            assert min(abs(k - target) for k in ranks) <= slack


def test_rebalance_even(spark, sf_small):
    df = al.rebalance_rows(spark, sf_small, partitions=8)
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    counts = [r["count"] for r in sizes]
    assert sum(counts) == 1900 and max(counts) - min(counts) <= 0.1 * 1900 / 8 + 2


@pytest.mark.parametrize("job,sql", [(al.traffic_per_region_vendor_hour, al.TRAFFIC_PER_REGION_VENDOR_HOUR_SQL),
                                     (al.late_rows_per_domain_hour, al.LATE_ROWS_PER_DOMAIN_HOUR_SQL)],
                         ids=["traffic_per_region_vendor_hour", "late_rows_per_domain_hour"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_reports_match_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) >= 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_session_traffic_per_domain(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(al.session_traffic_per_domain(spark, root), root, al.SESSION_TRAFFIC_PER_DOMAIN_SQL) > 0


def test_sessions_get_more_tasks_with_more_files(spark, sf_small, tmp_path):
    log = spark.read.parquet(f"{sf_small}/access_lines.parquet")
    for files in (2, 6):
        log.repartition(files).write.parquet(f"{tmp_path}/{files}/access_lines.parquet")
        with_tasks = al.client_sessions(spark, f"{tmp_path}/{files}")
        read = spark.read.parquet(f"{tmp_path}/{files}/access_lines.parquet").rdd.getNumPartitions()
        assert with_tasks.rdd.getNumPartitions() == 4 * read
        assert sorted(with_tasks.collect()) == sorted(al.client_sessions(spark, sf_small).collect())


def test_uniques_exact_vs_approx(spark, sf_mid):
    exact = _exact(sf_mid, f"""SELECT domain, date_trunc('day', event_time) AS d, count(DISTINCT ip)
                              FROM ({al.VALID_ACCESS_SQL}) GROUP BY 1, 2""")
    rows = al.domain_daily_uniques_exact_vs_approx(spark, sf_mid).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert r["exact_ips"] == exact[(r["domain"], r["day_start"])]
        assert r["relative_error"] == pytest.approx(abs(r["approx_ips"] - r["exact_ips"]) / r["exact_ips"])
    assert sum(r["relative_error"] <= 0.02 for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_quarantine_reasons(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(al.ingest_quarantine_reasons(spark, root), root, al.INGEST_QUARANTINE_REASONS_SQL) > 0
