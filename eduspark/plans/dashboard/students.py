"""Results of single students: ranks, yearly development, detail rows and the
student's circumstances at the time of an assessment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import codes, grading
from ...operators.dedupe import nth_per_key
from ...sources.tables import Tables
from ..current import current_enrollments, latest_attendance, latest_results
from ..etl.loads import clean_students
from ..warehouse.dims import dim_schools, student_history
from ..warehouse.facts import attendance_fact_rows

DEFAULT_AS_OF = "2025-01-01"
#: Change in percent of last year's score below which a student counts as stable.
STEADY = 2.0


def _year() -> Column:
    return F.expr("try_cast(substring(academic_year, 1, 4) as int)")


def _mean_score() -> Column:
    """Mean of ``percentage``, rounded half up once, from whole hundredths."""
    return F.expr("""cast(signum(sum(percentage)) * (
        (2 * abs(sum(cast(percentage * 100 as bigint))) + count(percentage))
        div (2 * nullif(count(percentage), 0))) / 100 as decimal(7,2))""")


def _ranks(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rank of each score among the rows of its group: 1 plus the rows above.
    The window runs over distinct scores, of which a group has few thousand."""
    above = Window.partitionBy(*keys).orderBy(F.desc("avg_percentage")).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.groupBy(*keys, "avg_percentage").agg(F.sum("rows").alias("rows"))
            .withColumn(name, F.coalesce(F.sum("rows").over(above), F.lit(0)) + 1).drop("rows"))


def class_school_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each enrolled student in class and school by the year's average.
    Ties share a rank; enrollments without a score are left out."""
    t = Tables(spark, base_dir)
    scores = (latest_results(t.assessment_results).where("percentage is not null")
              .groupBy("student_id", "school_id", _year().alias("enrollment_year"))
              .agg(_mean_score().alias("avg_percentage")))
    scored = (current_enrollments(t.enrollments)
              .withColumn("grade", codes.grade_number(F.col("grade")))
              .withColumn("section", F.upper(F.trim("section")))
              .join(scores, ["student_id", "school_id", "enrollment_year"])
              .select("enrollment_id", "student_id", "school_id", "enrollment_year", "grade", "section",
                      "avg_percentage"))
    school = ["school_id", "enrollment_year"]
    counts = scored.groupBy(*school, "grade", "section", "avg_percentage").agg(F.count("*").alias("rows"))
    ranked = scored
    for keys, name in ((school + ["grade", "section"], "rank_in_class"), (school, "rank_in_school")):
        ranks = _ranks(counts, keys, name).alias("r")
        same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*keys, "avg_percentage"]]
        ranked = ranked.alias("s").join(ranks, same).select("s.*", f"r.{name}")
    return ranked


def student_performance_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, grade, subjects and attendance per student and year, with the
    change in percent over the last earlier year that has a score.

    A change under ``STEADY`` percent is stable; a larger one that turns the
    direction of the student's previous change is fluctuating."""
    t = Tables(spark, base_dir)
    results = (latest_results(t.assessment_results).groupBy("student_id", _year().alias("year"))
               .agg(_mean_score().alias("overall_percentage"), F.countDistinct("subject_id").alias("subjects")))
    dated = t.attendances.select("attendance_id", "academic_year", "student_id", "school_id", "attendance_date",
                                 "is_present", "is_excused", "recorded_at").where("attendance_date is not null")
    present = (latest_attendance(dated).groupBy("student_id", _year().alias("year"))
               .agg(grading.safe_ratio(F.count_if("is_present") * 100, F.count("is_present"))
                    .alias("attendance_percentage")))
    years = (results.unionByName(present, allowMissingColumns=True).where("student_id is not null")
             .groupBy("student_id", "year")
             .agg(F.max("overall_percentage").alias("overall_percentage"),
                  F.coalesce(F.max("subjects"), F.lit(0)).alias("subjects"),
                  F.max("attendance_percentage").alias("attendance_percentage")))
    before = Window.partitionBy("student_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    score = F.when(F.col("year").isNotNull(), F.col("overall_percentage").cast("double"))
    previous = F.last(score, ignorenulls=True).over(before)
    rate = F.when(previous > 0, (score - previous) / previous * 100)
    changed = years.withColumn("improvement_rate", rate)
    last_rate = F.last("improvement_rate", ignorenulls=True).over(before)
    now = F.col("improvement_rate")
    trend = (F.when(now.isNull(), None).when(F.abs(now) < STEADY, "stable")
             .when((F.abs(last_rate) >= STEADY) & (F.signum(last_rate) != F.signum(now)), "fluctuating")
             .when(now > 0, "improving").otherwise("declining"))
    return changed.select(
        "student_id", "year", "overall_percentage",
        grading.grade_letter(F.col("overall_percentage")).alias("overall_grade"),
        "subjects", "attendance_percentage", "improvement_rate", trend.alias("trend_direction"))


#: Filters of the detail rows: compared for equality, or searched for as a part.
EQUAL_FILTERS = ["academic_year", "term", "division", "district", "gender", "age_group", "assessment_type",
                 "school_type"]
PART_FILTERS = ["school_name", "subject_name"]


def performance_dashboard_rows(spark: SparkSession, base_dir: str, filters: Mapping[str, object] | None = None,
                               first_date: str | None = None, last_date: str | None = None,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All results of all current students with student, school and subject
    attributes; a student without results has one row.

    ``filters`` maps a column of ``EQUAL_FILTERS`` to one value or a list, or one
    of ``PART_FILTERS`` to a text found anywhere in it, whatever the case. Both
    dates are included. A null value passes no filter."""
    t = Tables(spark, base_dir)
    age = grading.age_years(F.col("date_of_birth"), F.lit(as_of).cast("date"))
    students = clean_students(t.students).select(
        "student_id", "full_name", "gender", grading.age_group(age).alias("age_group"),
        codes.canonical_division(F.col("division")).alias("division"), "district")
    results = latest_results(t.assessment_results).select(
        "student_id", "assessment_result_id", "school_id", "academic_year", "term", "subject_id",
        F.col("canonical_type").alias("assessment_type"), "assessment_date", "percentage", "grade_letter",
        grading.is_passed(F.col("percentage")).alias("is_passed"))
    rows = (students.join(results, "student_id", "left")
            .join(dim_schools(spark, base_dir).select("school_id", "school_name", "school_type"), "school_id", "left")
            .join(t.subjects.select("subject_id", "subject_name"), "subject_id", "left"))
    for name, value in (filters or {}).items():
        if name in PART_FILTERS:
            rows = rows.where(F.lower(name).contains(str(value).lower()))
        elif name in EQUAL_FILTERS:
            rows = rows.where(F.col(name).isin(*([value] if isinstance(value, str) else value)))
        else:
            raise ValueError(f"no filter on {name}")
    if first_date:
        rows = rows.where(F.col("assessment_date") >= F.lit(first_date).cast("date"))
    if last_date:
        rows = rows.where(F.col("assessment_date") <= F.lit(last_date).cast("date"))
    return rows.select(
        "student_id", "assessment_result_id", "full_name", "gender", "age_group", "division", "district",
        "school_name", "school_type", "academic_year", "term", "subject_name", "assessment_type",
        "assessment_date", "percentage", "grade_letter", "is_passed")


def results_with_student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current result with the student's version that was valid when the
    assessment's day began. Versions of a student follow each other without
    overlap, so the range join finds one at most."""
    started = Window.partitionBy("student_id").orderBy("effective_from")
    versions = student_history(Tables(spark, base_dir).students).withColumn(
        "replaced", F.lead("effective_from").over(started))
    day = F.col("r.assessment_date").cast("timestamp_ntz")
    valid = ((F.col("r.student_id") == F.col("v.student_id")) & (F.col("v.effective_from") <= day)
             & (F.col("v.replaced").isNull() | (day < F.col("v.replaced"))))
    return latest_results(Tables(spark, base_dir).assessment_results).alias("r").join(
        versions.alias("v"), valid, "left").select(
        "assessment_result_id", "r.student_id", "assessment_date", "percentage",
        F.col("v.version").alias("student_version"), "v.division", "v.socioeconomic_status",
        F.col("v.school_id").alias("home_school_id"))


def nth_latest_results(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Each student's ``n``-th latest result in a subject, by default the one before the
    last. Results of one day follow their id, the greatest first; those without a date
    come last."""
    current = latest_results(Tables(spark, base_dir).assessment_results).where("student_id is not null and subject_id is not null")
    order = [F.col("assessment_date").desc_nulls_last(), F.col("assessment_result_id").desc()]
    return nth_per_key(current, ["student_id", "subject_id"], order, n).select(
        "student_id", "subject_id", "assessment_result_id", "assessment_date", "percentage", "grade_letter")
