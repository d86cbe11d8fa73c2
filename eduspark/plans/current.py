"""Current versions of the raw records, shared by most jobs.

Raw exports carry several versions per id (status updates, regrades,
attendance corrections, student record changes) and exact repeats. These
functions pick the one current version per id with the tie rules the
warehouse uses, and attach the canonical codes that reports group by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, grading
from ..operators.dedupe import false_null_true, latest_per_key, true_false_null


def current_enrollments(enrollments: DataFrame) -> DataFrame:
    """Latest version per enrollment_id (updated_at, then created_at, then raw
    status text first), with ``status`` canonical and ``raw_status`` kept."""
    latest = latest_per_key(
        enrollments.filter(F.col("enrollment_id").isNotNull()),
        ["enrollment_id"],
        [F.col("updated_at").desc(), F.col("created_at").desc(), F.col("status").asc_nulls_last()],
    )
    return (latest.withColumnRenamed("status", "raw_status")
                  .withColumn("status", codes.canonical_status(F.col("raw_status"))))


def current_students(students: DataFrame) -> DataFrame:
    """Latest version per non-null student_id (created_at, then full_name
    first)."""
    return latest_per_key(
        students.filter(F.col("student_id").isNotNull()),
        ["student_id"],
        [F.col("created_at").desc(), F.col("full_name").asc_nulls_last()],
    )


def latest_results(results: DataFrame) -> DataFrame:
    """Latest record per assessment_result_id (recorded_at, then the greater
    marks) with ``percentage``, ``grade_letter`` and canonical ``type``."""
    latest = latest_per_key(
        results,
        ["assessment_result_id"],
        [F.col("recorded_at").desc(), F.col("marks_obtained").desc_nulls_last()],
    )
    pct = grading.percentage(F.col("marks_obtained"), F.col("max_marks"))
    return (latest.withColumn("percentage", pct)
                  .withColumn("grade_letter", grading.grade_letter(F.col("percentage")))
                  .withColumn("canonical_type", codes.canonical_assessment_type(F.col("assessment_type"))))


def latest_attendance(attendances: DataFrame) -> DataFrame:
    """Latest record per attendance_id; on a recorded_at tie an absence wins
    over unknown over presence, then an excused record first."""
    return latest_per_key(
        attendances,
        ["attendance_id"],
        [F.col("recorded_at").desc(), false_null_true(F.col("is_present")),
         true_false_null(F.col("is_excused"))],
    )


def canonical_schools(schools: DataFrame) -> DataFrame:
    """school_id with canonical division, type and level, and is_rural."""
    return schools.select(
        "school_id",
        codes.canonical_division(F.col("division")).alias("division"),
        codes.canonical_school_type(F.col("type")).alias("school_type"),
        codes.canonical_education_level(F.col("education_level")).alias("education_level"),
        "is_rural",
    )
