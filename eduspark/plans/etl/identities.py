"""Which records belong together: students registered twice, and the enrollment
behind each attendance record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.dedupe import latest_per_key
from ...sources.tables import Tables
from .loads import current_enrollment_versions


def duplicate_registrations(students: DataFrame) -> DataFrame:
    """Students of ``students`` (student_id, full_name, date_of_birth; one row each)
    that share name and date of birth with another one.

    Case is ignored in names. A blank name or a missing date matches nobody. Returns
    student_id, kept_id (the person's least id) and registrations (how many ids the
    person has)."""
    people = students.select("student_id", F.lower(F.trim("full_name")).alias("name"), "date_of_birth").where(
        "name != '' and date_of_birth is not null")
    several = people.groupBy("name", "date_of_birth").agg(
        F.min("student_id").alias("kept_id"), F.count("*").alias("registrations")).where("registrations > 1")
    return people.join(several, ["name", "date_of_birth"]).select("student_id", "kept_id", "registrations")


def link_attendances(attendances: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``attendances`` with enrollment_id and same_school of the enrollment that each
    record belongs to.

    It is the student's current enrollment of the record's year: of academic_year, else
    of the attendance date. One at the record's school comes first, then the latest
    enrollment date, then the greatest id. Both columns are null where none fits;
    same_school is null as well where a school is missing. Enrollments are reduced to one
    for each student, year and school first, so no record is ever repeated."""
    current = current_enrollment_versions(enrollments).where("student_id is not null and enrollment_year is not null")
    best = [F.col("enrollment_date").desc_nulls_last(), F.col("enrollment_id").desc()]
    fields = F.struct("enrollment_id", F.col("school_id").alias("enrolled_at"))
    any_school = latest_per_key(current, ["student_id", "enrollment_year"], best).select(
        F.col("student_id").alias("s"), F.col("enrollment_year").alias("y"), fields.alias("any_school"))
    own_school = latest_per_key(current.where("school_id is not null"), ["student_id", "enrollment_year", "school_id"], best).select(
        F.col("student_id").alias("s"), F.col("enrollment_year").alias("y"), F.col("school_id").alias("at"),
        fields.alias("own_school"))
    year = F.coalesce(F.substring("academic_year", 1, 4).try_cast("int"),
                      F.when(F.col("academic_year").isNull(), F.year("attendance_date")))
    linked = (attendances.withColumn("_year", year)
              .join(any_school, F.expr("student_id = s and _year = y"), "left").drop("s", "y")
              .join(own_school, F.expr("student_id = s and _year = y and school_id = at"), "left"))
    found = F.coalesce("own_school", "any_school")
    return linked.select(*attendances.columns, found["enrollment_id"].alias("enrollment_id"),
                         (F.col("school_id") == found["enrolled_at"]).alias("same_school"))


def attendance_enrollment_link(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The enrollment behind every raw attendance record. ``target`` names a folder for
    the whole records with their enrollment_id and, as ``report``, how many found none."""
    t = Tables(spark, base_dir)
    linked = link_attendances(t.attendances, t.enrollments)
    if target:
        linked.write.parquet(f"{target}/attendances")
        linked = spark.read.parquet(f"{target}/attendances")
        linked.agg(F.count("*").alias("records"), F.count_if(F.col("enrollment_id").isNull()).alias("without_enrollment")
                   ).write.parquet(f"{target}/report")
    return linked.select("attendance_id", "recorded_at", "enrollment_id", "same_school")
