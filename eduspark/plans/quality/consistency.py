"""Checks of values that must agree within a raw record."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources.tables import Tables
from ..etl.loads import clean_students

LONGEST_TEXT = 1000
GPA_RANGE = (0, 5)


def _odd_text(df: DataFrame) -> Column:
    """Any text that is empty or too long."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return reduce(or_, (F.coalesce(~F.length(c).between(1, LONGEST_TEXT), F.lit(False)) for c in texts))


def _checked(df: DataFrame, table: str, broken: dict[str, Column]) -> DataFrame:
    """One row per check from one pass over ``df``. A check is true for rows that
    break it and null where a value is missing."""
    counts = df.select(*(c.alias(name) for name, c in broken.items())).agg(*(
        F.struct(F.lit(name).alias("check"), F.count(name).alias("checked"), F.count_if(name).alias("failures"))
        .alias(name) for name in broken))
    return (counts.select(F.inline(F.array(*broken)))
            .select(F.lit(table).alias("table"), "*", (F.col("failures") == 0).alias("passed")))


def record_consistency_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date order, ranges and text lengths over every raw record: rows with all
    values known, and rows that fail."""
    t = Tables(spark, base_dir)
    births = clean_students(t.students).select("student_id", F.col("date_of_birth").alias("_born"))
    marks, most = F.col("marks_obtained"), F.col("max_marks")
    changed = F.col("updated_at") < F.col("created_at")
    recorded = F.to_date("recorded_at")
    tables = {
        "students": (t.students, {}),
        "teachers": (t.teachers, {"updated_before_created": changed,
                                  "joined_before_birth": F.col("join_date") < F.col("date_of_birth")}),
        "enrollments": (t.enrollments.join(births, "student_id", "left"),
                        {"updated_before_created": changed,
                         "enrolled_before_birth": F.col("enrollment_date") < F.col("_born")}),
        "attendances": (t.attendances, {"recorded_before_event": recorded < F.col("attendance_date")}),
        "assessment_results": (t.assessment_results, {
            "recorded_before_event": recorded < F.col("assessment_date"),
            "negative_marks": marks < 0,
            "bad_max_marks": most <= 0,
            "bad_percentage": F.when(most > 0, ~marks.between(0, most))}),
        "student_profiles": (t.student_profiles, {"bad_gpa": ~F.col("gpa").between(*GPA_RANGE)}),
    }
    return reduce(DataFrame.unionByName, (
        _checked(df, name, broken | {"text_length": _odd_text(df)}) for name, (df, broken) in tables.items()))
