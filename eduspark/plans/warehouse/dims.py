"""Dimensions: geography (derived), schools (type 1), students (full-history
type 2) and teachers (incremental type 2 merge).

Type-2 logic uses windows partitioned by the entity id only, so work spreads
over all ids; no step compares rows across entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import codes, text
from ...operators.dedupe import latest_per_key
from ...session import new_work_dir
from ...sources import sinks
from ...sources.tables import Tables

STUDENT_TRACKED = ["full_name", "gender", "date_of_birth", "division", "district", "upazila",
                   "socioeconomic_status", "disability_status", "guardian_contact", "school_id"]
TEACHER_TRACKED = ["full_name", "gender", "qualification", "subject_specialization", "school_id",
                   "email", "phone_number", "present_address", "is_active"]
OPEN_END = "9999-12-31 23:59:59"


def joined_text(cols: list[str]) -> Column:
    """Tracked values joined as text (null as empty), for deterministic ties."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def same_values(cols: list[str], other: dict[str, Column]) -> Column:
    """All tracked columns equal their counterpart, null equal to null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(other[c])
    return cond


def dim_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical (division, district, upazila) places of students and
    schools, with an urban flag and a content-hash location key."""
    t = Tables(spark, base_dir)
    places = (t.students.select("division", "district", "upazila")
              .unionByName(t.schools.select("division", "district", "upazila"))
              .filter(F.col("division").isNotNull()))
    clean = places.select(
        codes.canonical_division(F.col("division")).alias("division"),
        F.initcap(F.trim(F.col("district"))).alias("district"),
        text.title_case(F.col("upazila")).alias("upazila")).distinct()
    key = F.sha2(F.to_json(F.struct("division", "district", "upazila")), 256)
    return clean.select(key.alias("location_key"), "division", "district", "upazila",
                        codes.is_urban_place(F.col("upazila")).alias("is_urban"))


def dim_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per school with canonical name, type, level and division."""
    s = Tables(spark, base_dir).schools
    return s.select(
        "school_id",
        text.collapse_ws(F.col("name")).alias("school_name"),
        codes.canonical_school_type(F.col("type")).alias("school_type"),
        codes.canonical_education_level(F.col("education_level")).alias("education_level"),
        codes.canonical_division(F.col("division")).alias("division"),
        "is_rural",
        F.lit(True).alias("is_current"))


def dim_students_scd2(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the full-history student dimension as a new version of ``target``
    and return it."""
    target = target or new_work_dir(spark, "dim-students")
    sinks.write_snapshot(student_history(Tables(spark, base_dir).students), target)
    return sinks.read_snapshot(spark, target)


def student_history(students: DataFrame) -> DataFrame:
    """One row per real change of a student's tracked attributes, with validity
    interval, version number and current flag."""
    s = students.filter(F.col("student_id").isNotNull())
    # One version per student and created_at: exact repeats collapse, and of
    # differing same-time versions the one whose values sort first is kept.
    per_time = (s.withColumn("_txt", joined_text(STUDENT_TRACKED))
                 .withColumn("_r", F.row_number().over(
                     Window.partitionBy("student_id", "created_at").orderBy("_txt")))
                 .filter(F.col("_r") == 1))
    w = Window.partitionBy("student_id").orderBy("created_at")
    prev = {c: F.lag(c).over(w) for c in STUDENT_TRACKED}
    changed = (per_time.withColumn("_first", F.lag("created_at").over(w).isNull())
                       .withColumn("_same", same_values(STUDENT_TRACKED, prev))
                       .filter(F.col("_first") | ~F.col("_same")))
    nxt = F.lead("created_at").over(w)
    return changed.select(
        "student_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("created_at").alias("effective_from"),
        F.coalesce(nxt - F.expr("INTERVAL 1 SECOND"),
                   F.lit(OPEN_END).cast("timestamp_ntz")).alias("effective_to"),
        nxt.isNull().alias("is_current"),
        "division", "socioeconomic_status", "school_id")


def experience_band(join_date: Column, as_of: Column) -> Column:
    """Novice under 2 calendar years since joining, Experienced 2-5, Veteran
    above 5, Unknown without a join date."""
    years = F.year(as_of) - F.year(join_date)
    return (F.when(join_date.isNull(), "Unknown").when(years < 2, "Novice")
             .when(years <= 5, "Experienced").otherwise("Veteran"))


DIM_TEACHER_COLUMNS = ["teacher_id", "valid_from", "valid_to", "is_current", *TEACHER_TRACKED,
                       "join_date", "first_loaded_at"]


def _empty_teacher_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "teacher_id STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN, "
        "full_name STRING, gender STRING, qualification STRING, subject_specialization STRING, "
        "school_id STRING, email STRING, phone_number STRING, present_address STRING, "
        "is_active BOOLEAN, join_date DATE, first_loaded_at TIMESTAMP_NTZ"))


def merge_teacher_versions(existing: DataFrame | None, versions: DataFrame,
                           loaded_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Merge a batch of raw teacher versions into the stored dimension.

    Of versions with the same updated_at the one created last counts, then the one
    with the greatest values. Per teacher, those newer than the current row follow
    it in order; a version opens a row when its tracked values differ from the
    previous one. The current row is closed at the first newly opened row. Untouched
    rows keep their first-load time. Running the same batch again changes
    nothing: its versions are no newer than the rows they opened, or equal to
    them."""
    spark = versions.sparkSession
    dim = existing if existing is not None else _empty_teacher_dim(spark)
    current = dim.filter(F.col("is_current"))
    anchor_from = current.select("teacher_id", F.col("valid_from").alias("_anchor_from"))
    greatest = [F.col(c).desc_nulls_last() for c in ("created_at", *TEACHER_TRACKED, "join_date")]
    batch = (latest_per_key(versions.filter(F.col("teacher_id").isNotNull()), ["teacher_id", "updated_at"], greatest)
             .join(anchor_from, "teacher_id", "left")
             .filter(F.col("_anchor_from").isNull() | (F.col("updated_at") > F.col("_anchor_from")))
             .select("teacher_id", F.col("updated_at").alias("valid_from"), *TEACHER_TRACKED, "join_date",
                     F.lit(1).alias("_new")))
    anchors = (current.join(batch.select("teacher_id").distinct(), "teacher_id", "left_semi")
               .select("teacher_id", "valid_from", *TEACHER_TRACKED, "join_date",
                       F.lit(0).alias("_new")))
    seq = anchors.unionByName(batch)
    w = Window.partitionBy("teacher_id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in TEACHER_TRACKED}
    opened = (seq.withColumn("_first", F.lag("valid_from").over(w).isNull())
                 .withColumn("_same", same_values(TEACHER_TRACKED, prev))
                 .filter(F.col("_first") | ~F.col("_same")))
    nxt = F.lead("valid_from").over(w)
    touched = opened.select(
        "teacher_id", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        *TEACHER_TRACKED, "join_date", "_new")
    # Anchors keep their first-load time; new rows take this load's time.
    anchor_loaded = current.select("teacher_id", "valid_from", "first_loaded_at")
    touched = (touched.join(anchor_loaded, ["teacher_id", "valid_from"], "left")
               .withColumn("first_loaded_at",
                           F.when(F.col("_new") == 1, F.lit(loaded_at).cast("timestamp_ntz"))
                            .otherwise(F.col("first_loaded_at")))
               .drop("_new"))
    touched_ids = batch.select("teacher_id").distinct()
    untouched_current = current.join(touched_ids, "teacher_id", "left_anti")
    closed = dim.filter(~F.col("is_current"))
    return (closed.unionByName(untouched_current).unionByName(touched.select(*DIM_TEACHER_COLUMNS))
                  .select(*DIM_TEACHER_COLUMNS))


def teacher_dimension_rows(dim: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Published columns of the teacher dimension."""
    return dim.select("teacher_id", "valid_from", "valid_to", "is_current", "school_id", "qualification",
                      experience_band(F.col("join_date"), F.lit(as_of).cast("date")).alias("experience_band"))


def dim_teachers_scd2(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01",
                      target: str | None = None) -> DataFrame:
    """Merge every raw teacher version into the dimension stored in ``target``
    (a new one if there is none) and return it. Incremental runs split at
    updated_at cut points give the same dimension as one run."""
    target = target or new_work_dir(spark, "dim-teachers")
    merged = merge_teacher_versions(sinks.read_snapshot(spark, target), Tables(spark, base_dir).teachers)
    sinks.write_snapshot(merged, target)
    return teacher_dimension_rows(sinks.read_snapshot(spark, target), as_of)
