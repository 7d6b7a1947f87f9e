"""Jobs over exam results (``exam_scores``) and the ``students`` roster.

Scores are the fact table (dirty: null and out-of-range scores, subject case
variants, exact repeats, unknown students); students are a dimension that
grows with the data, so joins are left to the planner (a broadcast when the
runtime size allows it, otherwise a shuffled join that adaptive execution can
split on a skewed key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import aggregates as agg
from tidepool.operators.joins import fill_missing
from tidepool.session import ensure_utc
from tidepool.sources.tables import read_table

_VALID_SCORES = "SELECT * FROM exam_scores WHERE score IS NOT NULL AND subject IS NOT NULL"

MAX_SCORE_PER_SUBJECT_SQL = f"SELECT subject, max(score) AS max_score FROM ({_VALID_SCORES}) GROUP BY subject"

MIN_SCORE_ROW_PER_SUBJECT_SQL = f"""
SELECT subject, student_id, score, taken_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score, student_id, taken_at) AS rn
  FROM ({_VALID_SCORES})) WHERE rn = 1
"""

MAX_SCORE_ROW_PER_SUBJECT_SQL = f"""
SELECT subject, student_id, score, taken_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score DESC, student_id, taken_at) AS rn
  FROM ({_VALID_SCORES})) WHERE rn = 1
"""

FIRST_SITTING_PER_STUDENT_SUBJECT_SQL = """
SELECT student_id, subject, score, taken_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id, subject ORDER BY taken_at, score NULLS LAST) AS rn
  FROM exam_scores WHERE subject IS NOT NULL) WHERE rn = 1
"""

TOP_SCORES_PER_SUBJECT_SQL = f"""
SELECT subject, rn::INTEGER AS rank, student_id, score, taken_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score DESC, student_id, taken_at) AS rn
  FROM ({_VALID_SCORES})) WHERE rn <= 3
"""

SCORES_WITH_NAMES_SQL = """
SELECT e.student_id, s.info.name AS name, e.subject, e.score
FROM exam_scores e JOIN students s ON e.student_id = s.student_id
"""

SCORES_LEFT_JOIN_STUDENTS_SQL = """
SELECT e.student_id, e.subject, e.score,
       CASE WHEN s.student_id IS NULL THEN '-' ELSE s.info.name END AS name,
       CASE WHEN s.student_id IS NULL THEN '-' ELSE s.city END AS city
FROM exam_scores e LEFT JOIN students s ON e.student_id = s.student_id
"""

STUDENTS_RIGHT_JOIN_SCORES_SQL = """
SELECT s.student_id, s.info.name AS name,
       CASE WHEN e.student_id IS NULL THEN '-' ELSE e.subject END AS subject, e.score
FROM exam_scores e RIGHT JOIN students s ON e.student_id = s.student_id
"""

SCORES_FULL_JOIN_STUDENTS_SQL = """
SELECT coalesce(e.student_id, s.student_id) AS student_id,
       CASE WHEN s.student_id IS NULL THEN '-' ELSE s.info.name END AS name,
       CASE WHEN e.student_id IS NULL THEN '-' ELSE e.subject END AS subject, e.score
FROM exam_scores e FULL JOIN students s ON e.student_id = s.student_id
"""

CLASS_SUBJECT_GRID_SQL = """
SELECT c.class_name, t.subject
FROM (SELECT DISTINCT class_name FROM students WHERE class_name IS NOT NULL) c,
     (SELECT DISTINCT subject FROM exam_scores WHERE subject IS NOT NULL) t
"""

BEST_SCORE_PER_CLASS_SQL = """
SELECT e.subject, s.class_name, max(e.score) AS max_score
FROM exam_scores e JOIN students s ON e.student_id = s.student_id
WHERE e.score IS NOT NULL AND e.subject IS NOT NULL AND s.class_name IS NOT NULL
GROUP BY e.subject, s.class_name
"""


def _scores(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "exam_scores")


def _valid_scores(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).where(F.col("score").isNotNull() & F.col("subject").isNotNull())


def _students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "students")


def max_score_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """Maximum score per subject (subjects compared exactly)."""
    return agg.group_max(_valid_scores(spark, root), ["subject"], "score", "max_score")


def min_score_row_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """The score row with each subject's lowest score; ties to the smallest
    student id, then the earliest sitting."""
    return agg.extreme_row(_valid_scores(spark, root), ["subject"], ["student_id", "score", "taken_at"],
                           [F.col("score"), F.col("student_id"), F.col("taken_at")])


def max_score_row_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """The score row with each subject's highest score; ties to the smallest
    student id, then the earliest sitting."""
    return agg.extreme_row(_valid_scores(spark, root), ["subject"], ["student_id", "score", "taken_at"],
                           [-F.col("score"), F.col("student_id"), F.col("taken_at")])


def first_sitting_per_student_subject(spark: SparkSession, root: str) -> DataFrame:
    """Each student's earliest sitting per subject; ties to the smaller score,
    null scores last."""
    scores = _scores(spark, root).where(F.col("subject").isNotNull())
    return agg.extreme_row(scores, ["student_id", "subject"], ["score", "taken_at"],
                           [F.col("taken_at"), F.col("score").isNull(), F.col("score")])


def top_scores_per_subject(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` best score rows per subject (score descending, then student
    id and sitting time ascending)."""
    ranked = agg.top_n(_valid_scores(spark, root), ["subject"],
                       [F.desc("score"), F.asc("student_id"), F.asc("taken_at")], n)
    return ranked.select("subject", "rank", "student_id", "score", "taken_at")


def _named_students(spark: SparkSession, root: str) -> DataFrame:
    return _students(spark, root).select(
        F.col("student_id").alias("s_id"), F.col("info.name").alias("name"), "city", "class_name")


def scores_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Inner equi-join of scores to students: id, name, subject, score."""
    joined = _scores(spark, root).join(_named_students(spark, root), F.col("student_id") == F.col("s_id"))
    return joined.select("student_id", "name", "subject", "score")


def scores_left_join_students(spark: SparkSession, root: str) -> DataFrame:
    """Every score row with its student's name and city; ``-`` when no
    student matches (a matched student's stored nulls stay null)."""
    joined = _scores(spark, root).join(_named_students(spark, root),
                                       F.col("student_id") == F.col("s_id"), "left")
    joined = fill_missing(joined, ["name", "city"], F.col("s_id").isNull())
    return joined.select("student_id", "subject", "score", "name", "city")


def students_right_join_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every student with each of their scores; subject ``-`` for a student
    without scores."""
    scores = _scores(spark, root).select(F.col("student_id").alias("e_id"), "subject", "score")
    joined = scores.join(_named_students(spark, root), F.col("e_id") == F.col("s_id"), "right")
    joined = fill_missing(joined, ["subject"], F.col("e_id").isNull())
    return joined.select(F.col("s_id").alias("student_id"), "name", "subject", "score")


def scores_full_join_students(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join: the id from whichever side exists, ``-`` for the
    missing side's text."""
    scores = _scores(spark, root).select(F.col("student_id").alias("e_id"), "subject", "score")
    joined = scores.join(_named_students(spark, root), F.col("e_id") == F.col("s_id"), "full")
    joined = fill_missing(joined, ["name"], F.col("s_id").isNull())
    joined = fill_missing(joined, ["subject"], F.col("e_id").isNull())
    return joined.select(F.coalesce("e_id", "s_id").alias("student_id"), "name", "subject", "score")


def class_subject_grid(spark: SparkSession, root: str) -> DataFrame:
    """Cartesian product of the distinct classes and the distinct subjects."""
    classes = _students(spark, root).where(F.col("class_name").isNotNull()).select("class_name").distinct()
    subjects = _scores(spark, root).where(F.col("subject").isNotNull()).select("subject").distinct()
    return subjects.crossJoin(classes).select("class_name", "subject")


def best_score_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Highest score per subject and class: scores joined to the students'
    classes, then a grouped maximum (partial before its shuffle)."""
    scores = _valid_scores(spark, root).select(F.col("student_id").alias("e_id"), "subject", "score")
    classes = _students(spark, root).where(F.col("class_name").isNotNull()).select(
        F.col("student_id").alias("s_id"), "class_name")
    joined = scores.join(classes, F.col("e_id") == F.col("s_id"))
    return agg.group_max(joined, ["subject", "class_name"], "score", "max_score")


def sort_students_within_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Students sorted inside each partition by nested age (nulls first), no
    order across partitions and no shuffle."""
    return _students(spark, root).sortWithinPartitions(F.col("info.age").asc_nulls_first())


STUDENT_REPORT_CARDS_SQL = """
WITH marks AS (
  SELECT student_id, lower(trim(subject, ' ')) AS subject, round(max(score), 2) AS mark
  FROM exam_scores WHERE subject IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY 1, 2),
cards AS (
  SELECT student_id, list({'subject': subject, 'mark': mark} ORDER BY subject) AS marks, round(sum(mark), 2) AS total
  FROM marks GROUP BY student_id)
SELECT s.student_id, s.info.name AS name, s.class_name, coalesce(c.marks, []) AS marks, c.total,
       CASE WHEN c.total IS NOT NULL AND s.class_name IS NOT NULL
            THEN (rank() OVER (PARTITION BY s.class_name ORDER BY c.total DESC NULLS LAST))::INTEGER END AS class_rank
FROM students s LEFT JOIN cards c ON s.student_id = c.student_id
"""


def student_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """One report card per student: the best mark in each subject, their total
    and the student's place in the class (equal totals share a place).

    Students without marks have an empty list, no total and no place.  Places
    come from the number of students at each total of a class, so a class is
    never sorted student by student.
    """
    valid = _scores(spark, root).where(F.col("subject").isNotNull() & F.col("score").between(0, 100))
    marks = valid.groupBy("student_id", F.lower(F.trim("subject")).alias("subject")).agg(
        F.round(F.max("score"), 2).alias("mark"))
    cards = marks.groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("subject", "mark"))).alias("marks"),
        F.sum(F.col("mark").cast("decimal(10,2)")).cast("double").alias("total"))
    students = _students(spark, root).select("student_id", F.col("info.name").alias("name"), "class_name")
    carded = students.join(cards, "student_id", "left")

    better = Window.partitionBy("class_name").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    places = (carded.where(F.col("class_name").isNotNull() & F.col("total").isNotNull())
              .groupBy("class_name", "total").agg(F.count(F.lit(1)).alias("_students"))
              .select("class_name", "total",
                      (F.coalesce(F.sum("_students").over(better), F.lit(0)) + 1).cast("int").alias("class_rank")))
    no_marks = F.array().cast("array<struct<subject:string,mark:double>>")
    return carded.join(places, ["class_name", "total"], "left").select(
        "student_id", "name", "class_name", F.coalesce("marks", no_marks).alias("marks"), "total", "class_rank")
