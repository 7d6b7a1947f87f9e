"""File sink jobs: write a table out and read it back.

Targets are fresh folders under the shared checkpoint root, so nothing a
caller owns is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir
from tidepool.sinks.files import read_csv, write_csv, write_text
from tidepool.sources.tables import read_table

STUDENT_CSV_SCHEMA = "student_id long, name string, age int, height double, class_name string, city string"
MULTICHAR_SEP = "|#"

WRITE_TEXT_SINK_SQL = "SELECT line FROM person_lines"

WRITE_CSV_MULTICHAR_SQL = """
SELECT student_id, info.name AS name, info.age AS age, height, class_name, city FROM students
"""


def write_text_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write every person line as one text line to a new folder (refusing an
    existing one) and read the folder back."""
    target = work_dir(spark, "text-sink")
    write_text(read_table(spark, root, "person_lines").select("line"), target, mode="fail")
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


def write_csv_multichar(spark: SparkSession, root: str) -> DataFrame:
    """Students written as CSV with the two-character delimiter ``|#`` and
    newline rows (nested name and age flattened), then read back typed."""
    target = work_dir(spark, "csv-sink")
    students = read_table(spark, root, "students").select("student_id", "info", "height", "class_name", "city")
    write_csv(students, target, sep=MULTICHAR_SEP, line_sep="\n", mode="fail")
    return read_csv(spark, target, STUDENT_CSV_SCHEMA, sep=MULTICHAR_SEP, line_sep="\n")
