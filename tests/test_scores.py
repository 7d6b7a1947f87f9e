"""Score and roster jobs against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidepool.plans import scores as sc

CASES = [
    (sc.max_score_per_subject, sc.MAX_SCORE_PER_SUBJECT_SQL),
    (sc.min_score_row_per_subject, sc.MIN_SCORE_ROW_PER_SUBJECT_SQL),
    (sc.max_score_row_per_subject, sc.MAX_SCORE_ROW_PER_SUBJECT_SQL),
    (sc.first_sitting_per_student_subject, sc.FIRST_SITTING_PER_STUDENT_SUBJECT_SQL),
    (sc.top_scores_per_subject, sc.TOP_SCORES_PER_SUBJECT_SQL),
    (sc.scores_with_names, sc.SCORES_WITH_NAMES_SQL),
    (sc.scores_left_join_students, sc.SCORES_LEFT_JOIN_STUDENTS_SQL),
    (sc.students_right_join_scores, sc.STUDENTS_RIGHT_JOIN_SCORES_SQL),
    (sc.scores_full_join_students, sc.SCORES_FULL_JOIN_STUDENTS_SQL),
    (sc.class_subject_grid, sc.CLASS_SUBJECT_GRID_SQL),
    (sc.best_score_per_class, sc.BEST_SCORE_PER_CLASS_SQL),
    (sc.student_report_cards, sc.STUDENT_REPORT_CARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0


def test_sorted_within_partitions(spark, odd_dir):
    df = sc.sort_students_within_partitions(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/students.parquet")
    assert df.count() == src.count() and df.exceptAll(src).count() == 0
    for part in df.rdd.glom().collect():
        ages = [(-1 if r["info"] is None or r["info"]["age"] is None else r["info"]["age"]) for r in part]
        assert ages == sorted(ages)


def test_joins_on_fixture(spark):
    # Names and cities of the classic example: ids 1-4 and 1, 2, 3, 5.
    names = spark.createDataFrame([(1, "PK"), (2, "J"), (3, "Xiao"), (4, "Wu")], "id int, name string")
    cities = spark.createDataFrame([(1, "Beijing"), (2, "Shanghai"), (3, "Chengdu"), (5, "Hangzhou")],
                                   "id int, city string")
    full = names.alias("a").join(cities.alias("b"), F.col("a.id") == F.col("b.id"), "full")
    assert full.count() == 5
