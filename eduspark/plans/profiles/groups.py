"""What sets groups of students apart: those at risk of dropping out, families by
income, and divisions on their way into the next years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import codes, grading
from ...sources.tables import Tables
from .analysis import SUBJECTS

MEASURES = ["gpa", *SUBJECTS, "days_absent", "attendance_rate", "study_hours_per_day", "previous_year_gpa", "family_income"]
TRAITS = ["gender", "socioeconomic_status", "area_type", "institution_type", "mother_education", "father_education"]


def risk_group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student-years at risk of dropping out against the others, one row per feature.

    Measures have both means and their difference. Traits have the most frequent value
    of each group (of equally frequent ones the first by name) and the percentages of
    rows that show the value typical for the group at risk. Rows without a risk label
    belong to neither group."""
    rows = Tables(spark, base_dir).student_profiles.where("dropout_risk is not null")
    rows = rows.withColumns({"days_absent": F.col("total_school_days") - F.col("days_present"),
                             "attendance_rate": grading.safe_ratio(F.col("days_present"), F.col("total_school_days"))})
    risk, other = F.col("dropout_risk") == 1, F.col("dropout_risk") != 1
    measures = rows.agg(*(F.avg(F.when(own, F.col(c))).alias(f"{g}_{c}") for c in MEASURES
                          for g, own in (("risk", risk), ("other", other))))
    none = F.lit(None).cast("string")
    measured = measures.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("feature"), F.col(f"risk_{c}").alias("at_risk"), F.col(f"other_{c}").alias("others"),
        none.alias("typical_at_risk"), none.alias("typical_others")) for c in MEASURES))))
    counts = (rows.select("dropout_risk", *TRAITS).unpivot(["dropout_risk"], TRAITS, "feature", "value").where("value is not null")
              .groupBy("feature", "value").agg(F.count_if(risk).alias("r"), F.count_if(other).alias("o")))
    first = lambda n: F.min_by("value", F.when(F.col(n) > 0, F.struct(-F.col(n), "value")))
    typical = counts.groupBy("feature").agg(first("r").alias("typical_at_risk"), first("o").alias("typical_others"),
                                            F.sum("r").alias("rs"), F.sum("o").alias("os"))
    traits = typical.join(counts, "feature").where(F.col("value") == F.coalesce("typical_at_risk", "typical_others")).select(
        "feature", F.try_divide(F.col("r") * 100.0, F.col("rs")).alias("at_risk"),
        F.try_divide(F.col("o") * 100.0, F.col("os")).alias("others"), "typical_at_risk", "typical_others")
    return measured.unionByName(traits).withColumn("difference", F.col("at_risk") - F.col("others"))


def income_band_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per band of monthly family income and kind of area: students, mean GPA, share
    at risk of dropping out and the most frequent type of institution."""
    return Tables(spark, base_dir).student_profiles.groupBy(
        codes.income_band(F.col("family_income")).alias("income_band"), "area_type").agg(
        F.count_distinct("student_id").alias("students"), F.avg("gpa").alias("avg_gpa"),
        (F.avg("dropout_risk") * 100).alias("at_risk_pct"), F.mode("institution_type", True).alias("usual_institution"))


def division_gpa_projection(spark: SparkSession, base_dir: str, years: int = 3) -> DataFrame:
    """Mean GPA of each division in the next ``years`` years, if it goes on changing by
    its mean yearly step. A missing year counts as a part of the step over it. Divisions
    with a single year have no projection."""
    yearly = Tables(spark, base_dir).student_profiles.where("gpa is not null").groupBy(
        codes.canonical_division(F.col("division")).alias("division"), "academic_year").agg(F.avg("gpa").alias("gpa"))
    order = Window.partitionBy("division").orderBy("academic_year")
    step = F.try_divide(F.col("gpa") - F.lag("gpa").over(order), F.col("academic_year") - F.lag("academic_year").over(order))
    ends = yearly.withColumn("step", step).groupBy("division").agg(
        F.max("academic_year").alias("last_year"), F.max_by("gpa", "academic_year").alias("last_gpa"), F.avg("step").alias("step"))
    ahead = ends.where("step is not null").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(years))))
    projected = F.greatest(F.lit(0.0), F.least(F.lit(5.0), F.col("last_gpa") + F.col("ahead") * F.col("step")))
    return ahead.select("division", (F.col("last_year") + F.col("ahead")).alias("academic_year"),
                        projected.alias("projected_gpa"), "step")
