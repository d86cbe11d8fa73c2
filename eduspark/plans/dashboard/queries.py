"""Queries behind the performance and demographic dashboards.

Every figure is computed over all current records (no row cap); each fact is
reduced to its own grain before it meets another, and filters are applied to
the scans so Parquet pushdown and pruning apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import grading
from ...operators.filters import apply_equal_filters, page
from ...sources.tables import Tables
from ..current import canonical_schools, latest_attendance, latest_results
from ..etl.loads import clean_students

DEFAULT_AS_OF = "2025-01-01"
APPROX_LG_K = 12          # HLL sketch size 2^12: about 1.6 % standard error
QUANTILE_ACCURACY = 10000  # rank error at most 1/10000 of n


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_results(Tables(spark, base_dir).assessment_results).withColumn(
        "pct", F.col("percentage").cast("double"))


def performance_key_metrics(spark: SparkSession, base_dir: str, academic_year: str | None = None,
                            term: str | None = None, subject_id: str | None = None,
                            school_id: str | None = None) -> DataFrame:
    """Students, average score, pass rate, schools and assessments over the
    current results that match the optional filters."""
    res = apply_equal_filters(_results(spark, base_dir), {
        "academic_year": academic_year, "term": term, "subject_id": subject_id, "school_id": school_id})
    return res.agg(
        F.countDistinct("student_id").alias("students"),
        F.round(F.avg("pct"), 2).alias("avg_score"),
        F.round(F.try_divide(F.count_if(F.col("pct") >= grading.PASS_MARK) * 100.0, F.count("pct")), 2)
        .alias("pass_rate"),
        F.countDistinct("school_id").alias("schools"),
        F.countDistinct("assessment_id").alias("assessments"))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank values of each dashboard filter, sorted as text."""
    t = Tables(spark, base_dir)
    sch = canonical_schools(t.schools)
    res = t.assessment_results
    sources = [("division", sch, F.col("division")), ("school_type", sch, F.col("school_type")),
               ("academic_year", res, F.col("academic_year")), ("term", res, F.trim("term")),
               ("subject_id", res, F.col("subject_id")),
               ("enrollment_year", t.enrollments, F.col("enrollment_year").cast("string"))]
    out = None
    for name, df, col in sources:
        vals = (df.select(F.lit(name).alias("filter"), col.alias("v"))
                  .filter(F.col("v").isNotNull() & (F.trim("v") != "")).distinct())
        out = vals if out is None else out.unionByName(vals)
    return out.groupBy("filter").agg(F.array_sort(F.collect_list("v")).alias("values"))


def student_search(spark: SparkSession, base_dir: str, name: str | None = None, division: str | None = None,
                   district: str | None = None, gender: str | None = None, offset: int = 0,
                   limit: int = 100) -> DataFrame:
    """One page of current students matching the optional filters, ordered
    by id, with the total number of matches on every row."""
    limit = max(0, min(int(limit), 1000))
    s = clean_students(Tables(spark, base_dir).students)
    cond = F.lit(True)
    if name:
        q = name.lower()
        first = F.lower(F.element_at(F.split("full_name", " "), 1))
        last = F.lower(F.element_at(F.split("full_name", " "), -1))
        cond = cond & (first.contains(q) | last.contains(q))
    if division:
        cond = cond & F.lower("division").contains(division.lower())
    if district:
        cond = cond & F.lower("district").contains(district.lower())
    if gender:
        cond = cond & (F.col("gender") == gender)
    hits = s.filter(cond).select("student_id", "full_name", "division", "gender")
    return page(hits, ["student_id"], offset, limit)


def student_demographic_summary(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per current student: age and age group, result count, average score,
    five score bins, attendance rate and last assessment date. Results and
    attendance are each reduced per student first, so neither multiplies the
    other."""
    t = Tables(spark, base_dir)
    stu = clean_students(t.students).select("student_id", "date_of_birth")
    res = latest_results(t.assessment_results).withColumn("pct", F.col("percentage").cast("double"))
    p = F.col("pct")
    r = res.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("results"), F.avg("pct").alias("avg_score"),
        F.count_if(p >= 90).alias("a_count"), F.count_if((p >= 80) & (p < 90)).alias("b_count"),
        F.count_if((p >= 70) & (p < 80)).alias("c_count"), F.count_if((p >= 60) & (p < 70)).alias("d_count"),
        F.count_if(p < 60).alias("f_count"), F.max("assessment_date").alias("last_assessment"))
    a = (latest_attendance(t.attendances).groupBy("student_id")
         .agg(grading.safe_ratio(F.count_if(F.col("is_present")), F.count("is_present")).alias("attendance_rate")))
    age = grading.age_years(F.col("date_of_birth"), F.lit(as_of).cast("date"))
    counts = ["results", "a_count", "b_count", "c_count", "d_count", "f_count"]
    return (stu.join(r, "student_id", "left").join(a, "student_id", "left")
               .select("student_id", age.alias("age"), grading.age_group(age).alias("age_group"),
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:1]],
                       "avg_score",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[1:]],
                       "attendance_rate", "last_assessment"))


def school_performance_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per school and year: average score, pass rate, attendance rate and the
    change of the average over the school's previous year with results. Years
    with attendance only are kept."""
    t = Tables(spark, base_dir)
    year = F.expr("try_cast(substring(academic_year, 1, 4) AS INT)")
    res = (_results(spark, base_dir).filter(F.col("school_id").isNotNull())
           .withColumn("year", year)
           .groupBy("school_id", "year").agg(
               F.avg("pct").alias("avg_score"),
               F.try_divide(F.count_if(F.col("pct") >= grading.PASS_MARK) * 100.0, F.count("pct"))
               .alias("pass_rate")))
    att = (latest_attendance(t.attendances).filter(F.col("school_id").isNotNull())
           .withColumn("year", year)
           .groupBy("school_id", "year")
           .agg(F.try_divide(F.count_if(F.col("is_present")) * 100.0, F.count("is_present"))
                .alias("attendance_rate")))
    from pyspark.sql import Window
    before = Window.partitionBy("school_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("avg_score", ignorenulls=True).over(before)
    return (res.unionByName(att, allowMissingColumns=True)
               .groupBy("school_id", "year").agg(*(F.max(c).alias(c) for c in (
                   "avg_score", "pass_rate", "attendance_rate")))
               .select("school_id", "year", "avg_score", "pass_rate", "attendance_rate",
                       (F.col("avg_score") - prev).alias("improvement")))


def division_subject_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean percentage per canonical school division and subject."""
    sch = canonical_schools(Tables(spark, base_dir).schools).select("school_id", "division")
    res = _results(spark, base_dir).filter(F.col("pct").isNotNull())
    return (res.join(sch, "school_id")
               .groupBy("division", "subject_id").agg(F.avg("pct").alias("avg_score"),
                                                      F.count(F.lit(1)).alias("n")))


def approx_distinct_students(spark: SparkSession, base_dir: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct students with attendance per school and month, from
    mergeable HLL sketches (exact for small groups, ~1.6 % error above)."""
    a = Tables(spark, base_dir).attendances.filter(
        F.col("school_id").isNotNull() & F.col("student_id").isNotNull() & F.col("attendance_date").isNotNull())
    return (a.groupBy("school_id", F.trunc("attendance_date", "month").alias("month"))
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", lg_k)).alias("students")))


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of percentage per subject (rank error at most
    n / accuracy)."""
    res = _results(spark, base_dir).filter(F.col("pct").isNotNull() & F.col("subject_id").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = res.groupBy("subject_id").agg(
        F.percentile_approx("pct", [float(q) for q in qs], accuracy).alias("vals"))
    return agg.select("subject_id", F.posexplode("vals").alias("i", "value")).select(
        "subject_id", ((F.col("i") + 1) / 10.0).alias("q"), "value")


