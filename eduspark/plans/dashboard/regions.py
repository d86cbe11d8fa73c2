"""Regional figures: schools and their divisions joined to small per-school counts.

Facts are counted per school before they meet the school table, so a school
or a missing school id with very many records costs the join one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import codes
from ...functions.grading import safe_ratio
from ...sources.tables import Tables
from ..current import canonical_schools, current_enrollments, latest_results
from ..etl.loads import current_student_versions
from ..warehouse.facts import assessment_fact_rows, attendance_fact_rows


def _summed(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns))


def division_attendance_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance outcomes and rate per division and month. Records without a
    school or division count under a null division."""
    t = Tables(spark, base_dir)
    outcomes = {"present": "Present", "excused": "Absent (Excused)",
                "unexcused": "Absent (Unexcused)", "unknown": "Unknown"}
    per_school = attendance_fact_rows(t.attendances).groupBy("school_id", "month").agg(
        *(F.count_if(F.col("attendance_status") == label).alias(name) for name, label in outcomes.items()))
    schools = canonical_schools(t.schools).select("school_id", "division")
    months = _summed(per_school.join(schools, "school_id", "left"), ["division", "month"], list(outcomes))
    known = F.col("present") + F.col("excused") + F.col("unexcused")
    return months.withColumn("attendance_rate", safe_ratio(F.col("present") * 100, known))


def division_yearly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments, dropouts, transfers and dropout rate per school division and
    year. Enrollments without a known division are left out."""
    t = Tables(spark, base_dir)
    per_school = current_enrollments(t.enrollments).groupBy("school_id", "enrollment_year").agg(
        F.count("*").alias("enrollments"),
        F.count_if(F.col("status") == "dropped_out").alias("dropouts"),
        F.count_if(F.col("status") == "transferred").alias("transfers"))
    schools = canonical_schools(t.schools).where("division is not null").select("school_id", "division")
    years = _summed(per_school.join(schools, "school_id"), ["division", "enrollment_year"],
                    ["enrollments", "dropouts", "transfers"])
    return years.withColumn("dropout_rate", safe_ratio(F.col("dropouts"), F.col("enrollments")))


def regional_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schools, teachers, capacity and students per division of the school.
    Students of unknown schools count under a null division."""
    t = Tables(spark, base_dir)
    gender = codes.canonical_gender(F.col("gender"))
    students = current_student_versions(t.students).groupBy("school_id").agg(
        F.count("*").alias("students"),
        F.count_if(gender == "Female").alias("female_students"),
        F.count_if(gender == "Male").alias("male_students"))
    division = codes.canonical_division(F.col("division")).alias("division")
    schools = t.schools.select(
        division, F.lit(1).alias("schools"), F.col("is_rural").cast("int").alias("rural_schools"),
        F.col("total_teachers").alias("teachers"), F.col("total_capacity").alias("capacity"))
    placed = students.join(t.schools.select("school_id", division), "school_id", "left").drop("school_id")
    columns = ["schools", "rural_schools", "teachers", "capacity", "students", "female_students", "male_students"]
    total = _summed(schools.unionByName(placed, allowMissingColumns=True), ["division"], columns)
    return (total.fillna(0, [c for c in columns if c != "capacity"])
            .withColumn("students_per_school", safe_ratio(F.col("students"), F.col("schools")))
            .withColumn("students_per_teacher", safe_ratio(F.col("students"), F.col("teachers"))))


def school_enrollment_capacity(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Every school with all its enrollments, the active ones of ``year``, and
    how far these fill its places and teachers."""
    t = Tables(spark, base_dir)
    active = (F.col("enrollment_year") == year) & (F.col("status") == "active")
    counts = current_enrollments(t.enrollments).groupBy("school_id").agg(
        F.count("*").alias("total_enrollments"), F.count_if(active).alias("current_enrollment"))
    schools = (t.schools.select("school_id", "name", "total_capacity", "total_teachers")
               .join(counts, "school_id", "left").fillna(0, counts.columns[1:]))
    current = F.col("current_enrollment")
    return schools.select(
        "school_id", "name", "total_enrollments", "current_enrollment",
        F.when(F.col("total_capacity") > 0, safe_ratio(current * 100, F.col("total_capacity")))
        .alias("enrollment_percentage"),
        F.when(F.col("total_teachers") > 0, safe_ratio(current, F.col("total_teachers")))
        .alias("students_per_teacher"))


def transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers by division and rural flag of the school left and the school
    joined, and their share of all transfers out of the division."""
    t = Tables(spark, base_dir)
    moves = current_enrollments(t.enrollments).where("status = 'transferred'")
    for side, key in (("from", "school_id"), ("to", "transfer_school_id")):
        place = canonical_schools(t.schools).select(
            F.col("school_id").alias(key), F.col("division").alias(f"{side}_division"),
            F.col("is_rural").alias(f"{side}_rural"))
        moves = moves.join(place, key, "left")
    flows = moves.groupBy("from_division", "from_rural", "to_division", "to_rural").agg(
        F.count("*").alias("transfers"), F.countDistinct("student_id").alias("students"))
    leaving = F.sum("transfers").over(Window.partitionBy("from_division"))
    return flows.withColumn("share_pct", safe_ratio(F.col("transfers") * 100, leaving))


def monthly_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results, mean and spread of the percentage, and pass rate per month of
    assessment."""
    results = assessment_fact_rows(Tables(spark, base_dir).assessment_results)
    score = F.col("percentage").cast("double")
    return (results.where("percentage is not null and month is not null").groupBy("month")
            .agg(F.count("*").alias("results"), F.avg(score).alias("avg_percentage"),
                 F.stddev_samp(score).alias("std_percentage"), F.count_if("is_passed").alias("passed"))
            .withColumn("pass_rate", safe_ratio(F.col("passed") * 100, F.col("results"))))


def division_score_grid(spark: SparkSession, base_dir: str, by: str = "month",
                        years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Mean percentage of each school division, one column per calendar month
    (``m01`` to ``m12``) or, by ``year``, per year of ``years`` (``y2019`` and so on).
    All columns are there whatever the results hold; a mean of nothing is null."""
    t = Tables(spark, base_dir)
    date = F.col("assessment_date")
    names, column = {"month": ([f"m{k:02}" for k in range(1, 13)], F.date_format(date, "'m'MM")),
                     "year": ([f"y{k}" for k in range(years[0], years[1] + 1)], F.date_format(date, "'y'yyyy"))}[by]
    divisions = canonical_schools(t.schools).select("school_id", "division").where("division is not null")
    return (latest_results(t.assessment_results).select("school_id", "percentage", column.alias("at"))
            .join(divisions, "school_id").groupBy("division").pivot("at", names).agg(F.avg("percentage").cast("double")))
