"""Meter jobs against DuckDB, and the ordered operators on the classic
hand-made inputs (digits 0..9, keyed pairs, sentinel stream)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidepool.plans import meters as m

CASES = [
    (m.meter_running_sum, m.METER_RUNNING_SUM_SQL),
    (m.count_window_sum, m.COUNT_WINDOW_SUM_SQL),
    (m.first_readings_per_meter, m.FIRST_READINGS_PER_METER_SQL),
    (m.first_rows, m.FIRST_ROWS_SQL),
    (m.running_value_list, m.RUNNING_VALUE_LIST_SQL),
    (m.running_channel_sum, m.RUNNING_CHANNEL_SUM_SQL),
    (m.sentinel_segments, m.SENTINEL_SEGMENTS_SQL),
    (m.side_output_routes, m.SIDE_OUTPUT_ROUTES_SQL),
    (m.split_select_even_odd, m.SPLIT_SELECT_EVEN_ODD_SQL),
    (m.repeat_letters, m.REPEAT_LETTERS_SQL),
    (m.early_fire_count_windows, m.EARLY_FIRE_COUNT_WINDOWS_SQL),
    (m.channel_domain_lookup, m.CHANNEL_DOMAIN_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_partitioners(spark, sf_small):
    hp = m.hash_partition_rows(spark, sf_small, 6).withColumn("p", F.spark_partition_id())
    assert hp.groupBy("meter_id").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    rp = m.range_partition_rows(spark, sf_small, 6).withColumn("p", F.spark_partition_id())
    ranges = sorted((r["lo"], r["hi"], r["p"]) for r in
                    rp.groupBy("p").agg(F.min("meter_id").alias("lo"), F.max("meter_id").alias("hi")).collect())
    for (lo1, hi1, p1), (lo2, hi2, p2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2 and p1 < p2
    assert rp.count() == 600 and hp.count() == 600


def test_lookup_out_of_range_fails(spark):
    from tidepool.operators.joins import lookup_by_position
    facts = spark.createDataFrame([(0, 0), (1, 5)], "seq long, channel int")
    table = spark.createDataFrame([("a",), ("b",)], "domain string")
    with pytest.raises(Exception):
        lookup_by_position(facts, "channel", table, ["domain"], "domain", "d").collect()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_meter_running_max(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(m.meter_running_max(spark, root), root, m.METER_RUNNING_MAX_SQL) > 0


def test_task_key_counts_cover_every_reading(spark, sf_mid):
    rows = m.task_key_counts(spark, sf_mid, partitions=6).collect()
    readings = spark.read.parquet(f"{sf_mid}/meter_readings.parquet")
    want = {r["meter_id"]: r["count"] for r in readings.groupBy("meter_id").count().collect()}
    for layout in ("by_meter", "even"):
        got, load = Counter(), Counter()
        for r in rows:
            if r["layout"] == layout:
                got[r["meter_id"]] += r["row_count"]
                load[r["task"]] += r["row_count"]
        assert got == want and len(load) > 1
        if layout == "even":
            assert max(load.values()) <= 1.1 * sum(want.values()) / 6 + 100
    assert sum(r["layout"] == "by_meter" for r in rows) == len(want)
