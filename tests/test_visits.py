"""Visit and profile jobs against DuckDB, and the enrichment on the classic
users-and-visits example."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidepool.operators.enrich import enrich_latest
from tidepool.plans import visits as vi

CASES = [
    (vi.enrich_visits_latest_profile, vi.ENRICH_VISITS_LATEST_PROFILE_SQL),
    (vi.enrich_visits_keyed_text, vi.ENRICH_VISITS_KEYED_TEXT_SQL),
    (vi.punctuated_watermark, vi.PUNCTUATED_WATERMARK_SQL),
    (vi.shopping_time_windows, vi.SHOPPING_TIME_WINDOWS_SQL),
    (vi.profile_current_upsert, vi.PROFILE_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_enrich_changing_dimension(spark):
    # A user changes job between two visits; another is never profiled.
    dims = spark.createDataFrame([(0, "LiuYang", "Sailer"), (2, "LiuYang", "Driver"), (3, "CaiXuyu", None)],
                                 "seq long, name string, job string")
    facts = spark.createDataFrame([(1, "LiuYang", 20), (4, "LiuYang", 20), (5, "CaiXuyu", 50), (6, "FangBo", 50)],
                                  "seq long, name string, amount int")
    got = sorted(tuple(r) for r in enrich_latest(facts, dims, ["name"], "seq", ["job"], buckets=2).collect())
    # The null job of the newest CaiXuyu row is kept, not filled from elsewhere.
    assert got == [(1, "LiuYang", 20, "Sailer"), (4, "LiuYang", 20, "Driver"), (5, "CaiXuyu", 50, None)]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_visit_minutes_per_job(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(vi.visit_minutes_per_job(spark, root), root, vi.VISIT_MINUTES_PER_JOB_SQL) > 0
