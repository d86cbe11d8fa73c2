"""Changes of a division's mean GPA over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import codes
from ...functions.grading import safe_ratio
from ...sources.tables import Tables


def division_gpa_changes(spark: SparkSession, base_dir: str, threshold: float = 0.1) -> DataFrame:
    """First and last yearly mean GPA per division, their difference, and the years
    in which the mean of three years moved by more than ``threshold``."""
    profiles = Tables(spark, base_dir).student_profiles
    years = profiles.groupBy(codes.canonical_division(F.col("division")).alias("division"),
                             F.col("academic_year").alias("year")).agg(F.avg("gpa").alias("gpa"))
    order = Window.partitionBy("division").orderBy("year")
    recent = F.avg("gpa").over(order.rowsBetween(-2, 0))
    levels = years.withColumn("level", F.when(F.row_number().over(order) > 2, recent))
    moved = F.abs(F.col("level") - F.lag("level").over(order)) > threshold
    ends = levels.withColumn("moved", moved).groupBy("division").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("gpa", "year").alias("initial_gpa"), F.max_by("gpa", "year").alias("final_gpa"),
        F.array_sort(F.collect_list(F.when(F.col("moved"), F.col("year")))).alias("change_years"))
    change = F.col("final_gpa") - F.col("initial_gpa")
    return ends.select("division", "first_year", "last_year", "initial_gpa", "final_gpa", change.alias("change"),
                       safe_ratio(change * 100, F.col("initial_gpa")).alias("percent_change"), "change_years")
