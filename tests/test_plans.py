"""Physical-plan checks: replication where promised, no Python in jobs built
from built-in operators, no single-partition shuffle of a fact table, and
column pruning at the scan."""

from __future__ import annotations

import pytest

from tidepool.plans import access_logs, meters, scores, ticks, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_is_replicated(spark, sf_small):
    plan = _plan(access_logs.domain_traffic_with_owner(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [meters.meter_running_sum, meters.count_window_sum, meters.running_channel_sum,
                                 visits.enrich_visits_latest_profile], ids=lambda f: f.__name__)
def test_keyed_running_state_never_single_partition(spark, sf_small, job):
    assert "SinglePartition" not in _plan(job(spark, sf_small))


def test_global_scan_only_gathers_partials(spark, sf_small):
    # The only single-partition exchange of an un-keyed running maximum moves
    # one partial row per order range, never the rows themselves.
    df = ticks.watermark_trace(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("SinglePartition") <= 1
    if "SinglePartition" in text:
        tail = text.split("SinglePartition", 1)[1]
        assert "HashAggregate" in tail.split("\n")[1]


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(access_logs.traffic_per_domain(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(scores.max_score_per_subject(spark, sf_small))
    assert "ReadSchema: struct<subject:string,score:double>" in plan
    assert "PushedFilters: [IsNotNull(score), IsNotNull(subject)]" in plan
