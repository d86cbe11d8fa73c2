"""Facts: enrollments, attendances and assessment results, one current row per
id, partitioned by month.

The ``*_fact_rows`` functions build the rows from raw records; ``load_fact``
writes them into a month-partitioned catalog table, replacing only the
months touched (incremental runs pass the look-back slice of raw records);
``expire_fact`` drops months past retention."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import codes, grading
from ...operators.dedupe import false_null_true, latest_per_key, true_false_null
from ...session import new_work_dir, work_root
from ...sources import sinks
from ...sources.tables import Tables
from ..current import canonical_schools, current_students

DEFAULT_AS_OF = "2025-01-01"
# Look-back of incremental runs: late or corrected records older than this are
# picked up only by a full rebuild.
LOOKBACK = {"enrollments": "1 YEAR", "attendances": "1 MONTH", "assessment_results": "1 YEAR"}
# Retention of fact months, in years.
RETENTION_YEARS = {"attendances": 3, "enrollments": 5, "assessment_results": 5}


# When a raw record was last written: the time that the look-back goes by.
WRITTEN_AT = {"enrollments": "updated_at", "attendances": "recorded_at", "assessment_results": "recorded_at"}


def enrollment_fact_rows(enrollments: DataFrame, students: DataFrame, schools: DataFrame,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    latest = latest_per_key(enrollments.filter(F.col("enrollment_id").isNotNull()), ["enrollment_id"],
                            [F.col("updated_at").desc(), F.col("created_at").desc(),
                             F.col("status").asc_nulls_last()])
    gender = current_students(students).select(
        "student_id", codes.canonical_gender(F.col("gender")).alias("student_gender"))
    sch = canonical_schools(schools).select("school_id", "school_type")
    status = codes.canonical_status(F.col("status"))
    return (latest.join(gender, "student_id", "left").join(sch, "school_id", "left")
            .select("enrollment_id", "student_id", "school_id", status.alias("status"),
                    (status == "active").alias("is_active"),
                    (status == "transferred").alias("is_transferred"),
                    (status == "dropped_out").alias("is_dropped_out"),
                    F.datediff(F.lit(as_of).cast("date"), F.col("enrollment_date")).cast("int")
                     .alias("days_since_enrollment"),
                    "student_gender", "school_type",
                    F.trunc("enrollment_date", "month").alias("month")))


def fct_enrollments(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                    table: str | None = None) -> DataFrame:
    """Enrollment fact, loaded into ``table`` (see ``refresh_fact``): latest
    version per enrollment with canonical status, status flags, days since
    enrollment, student gender, school type, month."""
    t = Tables(spark, base_dir)
    return refresh_fact(t.enrollments, "enrollments", "enrollment_id",
                        lambda raw: enrollment_fact_rows(raw, t.students, t.schools, as_of), table, as_of)


def attendance_status(is_present, is_excused):
    return (F.when(is_present.isNull(), "Unknown").when(is_present, "Present")
             .when(is_excused == F.lit(True), "Absent (Excused)").otherwise("Absent (Unexcused)"))


def attendance_fact_rows(attendances: DataFrame) -> DataFrame:
    dated = attendances.filter(F.col("attendance_date").isNotNull())
    latest = latest_per_key(dated, ["attendance_id"],
                            [F.col("recorded_at").desc(), false_null_true(F.col("is_present")),
                             true_false_null(F.col("is_excused"))])
    status = attendance_status(F.col("is_present"), F.col("is_excused"))
    return latest.select(
        "attendance_id", "student_id", "school_id", "attendance_date",
        status.alias("attendance_status"),
        F.when(status == "Present", 1).otherwise(0).alias("present_count"),
        F.when(status.startswith("Absent"), 1).otherwise(0).alias("absent_count"),
        F.trunc("attendance_date", "month").alias("month"))


def fct_attendances(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                    table: str | None = None) -> DataFrame:
    """Attendance fact, loaded into ``table`` (see ``refresh_fact``): latest
    record per attendance id (absence wins a recorded_at tie), attendance status
    and counters, month."""
    return refresh_fact(Tables(spark, base_dir).attendances, "attendances", "attendance_id",
                        attendance_fact_rows, table, as_of)


def assessment_fact_rows(results: DataFrame) -> DataFrame:
    latest = latest_per_key(results, ["assessment_result_id"],
                            [F.col("recorded_at").desc(), F.col("marks_obtained").desc_nulls_last()])
    pct = grading.percentage(F.col("marks_obtained"), F.col("max_marks"))
    return (latest.withColumn("percentage", pct)
            .select("assessment_result_id", "student_id", "subject_id", "percentage",
                    grading.normalized_score(F.col("marks_obtained"), F.col("max_marks")).alias("normalized_score"),
                    grading.grade_letter(F.col("percentage")).alias("grade_letter"),
                    grading.is_passed(F.col("percentage")).alias("is_passed"),
                    codes.canonical_assessment_type(F.col("assessment_type")).alias("assessment_type"),
                    F.trunc("assessment_date", "month").alias("month")))


def fct_assessment_results(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                           table: str | None = None) -> DataFrame:
    """Assessment fact, loaded into ``table`` (see ``refresh_fact``): latest
    record per result id with percentage, normalised score, letter grade, pass
    flag, canonical type and month."""
    return refresh_fact(Tables(spark, base_dir).assessment_results, "assessment_results", "assessment_result_id",
                        assessment_fact_rows, table, as_of)


def refresh_fact(raw: DataFrame, fact: str, key: str, rows_of: Callable[[DataFrame], DataFrame],
                 table: str | None, as_of: str) -> DataFrame:
    """Load a fact into its month-partitioned table and return the table.

    The first run loads all raw records. Later runs read those written since the
    look-back before ``as_of`` and rewrite only the months they touch. Without a
    table name, the run makes a table of its own."""
    spark = raw.sparkSession
    work_root(spark)
    table = table or f"{fact}_{uuid.uuid4().hex[:12]}"
    if sinks.table_exists(spark, table):
        raw = lookback_slice(raw, WRITTEN_AT[fact], fact, as_of)
    load_fact(spark, table, rows_of(raw), key)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def load_fact(spark: SparkSession, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Upsert fact rows into the month-partitioned table ``table``: months
    touched by the rows (or holding their keys) are rewritten, others stay."""
    return sinks.upsert_partitions(spark, table, rows, key, "month")


def lookback_slice(raw: DataFrame, time_col: str, fact: str, as_of: str) -> DataFrame:
    """Raw records inside the incremental look-back window of a fact."""
    start = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {LOOKBACK[fact]}")
    return raw.filter(F.col(time_col) >= start)


def expire_fact(spark: SparkSession, table: str, fact: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Drop the months of ``table`` older than the fact's retention, and rows
    without a month; report how many rows went."""
    cutoff = spark.sql(
        f"SELECT trunc(add_months(DATE'{as_of}', -12 * {RETENTION_YEARS[fact]}), 'MM') AS c").first()[0]
    deleted = spark.table(table).filter((F.col("month") < F.lit(cutoff)) | F.col("month").isNull()).count()
    dropped = sinks.drop_partitions_before(spark, table, cutoff, "month")
    return {"fact": fact, "cutoff": cutoff, "deleted_rows": deleted, "dropped_months": dropped}


def fact_partition_retention(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                             tables: dict[str, str] | None = None, report: str | None = None) -> DataFrame:
    """Expire the months of the fact tables that retention no longer keeps:
    attendance three years, enrollment and assessment five years, counted from the
    month of ``as_of``. Returns the rows per fact and month of the raw records, and
    whether the month is kept.

    ``tables`` names the table of each fact; without it, new ones are loaded first.
    How many rows of each fact were deleted is written as Parquet to ``report``."""
    t = Tables(spark, base_dir)
    if tables is None:
        tables = {fact: f"{fact}_{uuid.uuid4().hex[:12]}" for fact in RETENTION_YEARS}
        for fact, load in (("attendances", fct_attendances), ("enrollments", fct_enrollments),
                           ("assessment_results", fct_assessment_results)):
            load(spark, base_dir, as_of, tables[fact])
    gone = [expire_fact(spark, table, fact, as_of) for fact, table in tables.items()]
    spark.createDataFrame([(g["fact"], g["cutoff"], g["deleted_rows"], len(g["dropped_months"])) for g in gone],
                          "fact string, cutoff date, deleted_rows bigint, deleted_months int").write.parquet(
        report or new_work_dir(spark, "retention"))
    parts = [("attendances", t.attendances, "attendance_date"),
             ("enrollments", t.enrollments, "enrollment_date"),
             ("assessment_results", t.assessment_results, "assessment_date")]
    out = None
    for fact, df, col in parts:
        cutoff = F.trunc(F.add_months(F.lit(as_of).cast("date"), -12 * RETENTION_YEARS[fact]), "month")
        one = (df.filter(F.col(col).isNotNull())
                 .groupBy(F.trunc(col, "month").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(fact).alias("fact"), "month", "rows", (F.col("month") >= cutoff).alias("kept")))
        out = one if out is None else out.unionByName(one)
    return out
