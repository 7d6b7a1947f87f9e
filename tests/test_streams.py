"""Streaming jobs (with a stop and restart where the job must resume)
against DuckDB, and the streaming state processors against the batch forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidepool.plans import streams as st

CASES = [
    (st.replay_stream_in_order, None),
    (st.stream_running_sum_resume, st.STREAM_RUNNING_SUM_RESUME_SQL),
    (st.stream_meter_state, st.STREAM_METER_STATE_SQL),
    (st.stream_value_lists, st.STREAM_VALUE_LISTS_SQL),
    (st.trending_tags, st.TRENDING_TAGS_SQL),
    (st.meter_gap_alerts, st.METER_GAP_ALERTS_SQL),
    (st.sensor_activity_periods, st.SENSOR_ACTIVITY_PERIODS_SQL),
    (st.profile_history, st.PROFILE_HISTORY_SQL),
    (st.stream_word_count_windows, st.STREAM_WORD_COUNT_WINDOWS_SQL),
    (st.stream_sharded_text_sink, st.STREAM_SHARDED_TEXT_SINK_SQL),
    (st.dedupe_redelivered_stream, st.DEDUPE_REDELIVERED_STREAM_SQL),
    (st.access_log_ingest, st.ACCESS_LOG_INGEST_SQL),
    (st.stream_traffic_per_minute, st.STREAM_TRAFFIC_PER_MINUTE_SQL),
    (st.shopping_time_windows_stream, st.SHOPPING_TIME_WINDOWS_STREAM_SQL),
    (st.profile_current_upsert_stream, st.PROFILE_CURRENT_UPSERT_STREAM_SQL),
    (st.enrich_visits_keyed_text_stream, st.ENRICH_VISITS_KEYED_TEXT_STREAM_SQL),
    (st.persons_to_table_stream, st.PERSONS_TO_TABLE_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[1]], ids=[c[0].__name__ for c in CASES if c[1]])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_replay_batches_rise_with_seq(spark, sf_small):
    out = st.replay_stream_in_order(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/meter_readings.parquet")
    assert out.drop("batch_no").exceptAll(src).count() == 0 and out.count() == src.count()
    rows = sorted((r["seq"], r["batch_no"]) for r in out.select("seq", "batch_no").collect())
    batches = [b for _, b in rows]
    assert batches == sorted(batches) and len(set(batches)) > 1
    assert out.agg(F.min("batch_no")).first()[0] == 0


@pytest.mark.parametrize("job,sql", [
    (st.stream_running_sum_resume, st.STREAM_RUNNING_SUM_RESUME_SQL),
    (st.stream_meter_state, st.STREAM_METER_STATE_SQL),
    (st.profile_history, st.PROFILE_HISTORY_SQL),
    (st.sensor_activity_periods, st.SENSOR_ACTIVITY_PERIODS_SQL),
    (st.meter_gap_alerts, st.METER_GAP_ALERTS_SQL),
    (st.dedupe_redelivered_stream, st.DEDUPE_REDELIVERED_STREAM_SQL),
    (st.stream_traffic_per_minute, st.STREAM_TRAFFIC_PER_MINUTE_SQL),
    (st.enrich_visits_keyed_text_stream, st.ENRICH_VISITS_KEYED_TEXT_STREAM_SQL),
    (st.persons_to_table_stream, st.PERSONS_TO_TABLE_STREAM_SQL),
], ids=["running_sum", "meter_state", "profile_history", "periods", "gap_alerts", "dedupe", "traffic_per_minute", "enrich", "persons"])
def test_many_batches_per_run(spark, odd_dir, job, sql):
    # Several micro-batches on each side of the restart exercise the values
    # carried from batch to batch, not only across the restart.
    assert assert_same(job(spark, odd_dir, chunks=6), odd_dir, sql) > 0


def test_value_lists_are_kept_folded(spark, tmp_path, monkeypatch):
    n = 3000
    spark.range(n).selectExpr("id AS seq", "7L AS meter_id", "id % 5 AS v").write.parquet(f"{tmp_path}/meter_readings.parquet")
    monkeypatch.setattr(st, "work_dir", lambda spark, label: f"{tmp_path}/{label}")
    lists = st.stream_value_lists(spark, str(tmp_path), chunks=4)
    kept = spark.read.parquet(f"{tmp_path}/value-lists/out").agg(F.sum(F.size("values"))).first()[0]
    assert kept <= 4 * spark.sparkContext.defaultParallelism * n
    want = spark.range(n).selectExpr("id AS seq", "transform(sequence(0, id), x -> x % 5) AS values")
    assert lists.count() == n and lists.select("seq", "values").exceptAll(want).count() == 0


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_empty_tables_give_no_rows(spark, odd_dir, tmp_path, job):
    for name in ("meter_readings", "text_files", "tag_lines", "access_lines", "visit_lines", "profile_lines",
                 "person_lines", "pulse_lines"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_minute_traffic_sizes_ranges_without_parsing(spark, sf_small, monkeypatch):
    given, running = [], st.running

    def traced(rows, *args, **kwargs):
        given.append("bounds" in kwargs)
        return running(rows, *args, **kwargs)

    monkeypatch.setattr(st, "running", traced)
    st.stream_traffic_per_minute(spark, sf_small)
    assert given and all(given)
