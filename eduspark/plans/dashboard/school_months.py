"""Summary of assessment results per school and month, kept up to date by loads.

A load changes the summary by what it adds and what it takes back: a corrected result
leaves the month and school where it stood and joins the new ones. So a load reads its
own rows, the results that they correct and the sums of the months that they touch.
Several loads may be applied at once; every one of them counts as if it had come alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import grading
from ...operators.dedupe import latest_per_key
from ...session import new_work_dir
from ...sources import sinks
from ...sources.tables import Tables

GROUP = ["school_id", "month"]
#: Sums that make up the figures; percentages are counted in hundredths.
SUMS = ["students", "results", "hundredths", "rated", "passed"]
RESULTS = ("assessment_result_id string, load date, school_id string, month date, student_id string, "
           "hundredths long, passed boolean")
SUMMARY = f"school_id string, month date, {' long, '.join(SUMS)} long, last_changed date"


def _versions(raw: DataFrame, keys: list[str]) -> DataFrame:
    """The last record for each of ``keys``, which may name the month of recording, ``load``."""
    rows = raw.withColumn("load", F.trunc("recorded_at", "month"))
    greatest = [F.col(c).desc_nulls_last() for c in (
        "recorded_at", "marks_obtained", "assessment_date", "school_id", "student_id", "max_marks")]
    percentage = grading.percentage(F.col("marks_obtained"), F.col("max_marks"))
    return latest_per_key(rows, keys, greatest).select(
        "assessment_result_id", "load", "school_id", F.trunc("assessment_date", "month").alias("month"), "student_id",
        (percentage * 100).cast("long").alias("hundredths"), F.coalesce(grading.is_passed(percentage), F.lit(False)).alias("passed"))


def _semi(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose keys occur in ``others``; null equals null."""
    others = others.select(*(F.col(c).alias(f"_{c}") for c in keys)).distinct()
    return rows.join(others, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_semi")


def _changes(new: DataFrame, held: DataFrame) -> DataFrame:
    """What each load adds to its groups and takes back from those where the same
    results stood before, per student. ``held`` has the results' records so far."""
    order = Window.partitionBy("assessment_result_id").orderBy("load", "new")
    state = F.struct(*GROUP, "student_id", "hundredths", "passed")
    rows = new.withColumn("new", F.lit(1)).unionByName(held.withColumn("new", F.lit(0)))
    steps = rows.select("load", "new", state.alias("now"), F.lag(state).over(order).alias("before")).where("new = 1")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")),
                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")))
    return steps.select("load", F.inline(signed)).where("r is not null").groupBy("load", *(F.col(f"r.{c}") for c in (
        *GROUP, "student_id"))).agg(
        F.sum("sign").alias("results"), F.coalesce(F.sum(F.col("sign") * F.col("r.hundredths")), F.lit(0)).alias("hundredths"),
        F.sum(F.when(F.col("r.hundredths").isNotNull(), F.col("sign")).otherwise(0)).alias("rated"),
        F.sum(F.col("sign") * F.col("r.passed").cast("int")).alias("passed"))


def mean_of_hundredths(total: Column, n: Column) -> Column:
    """Exact mean in whole hundredths, halves rounded away from zero; null without values."""
    doubled, parts = 2 * F.abs(total) + n, F.nullif(2 * n, F.lit(0))
    rounded = (doubled - doubled % parts) / parts
    return (F.signum(total) * rounded).cast("decimal(18,0)")


def apply_loads(raw: DataFrame, results: DataFrame, summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``results`` and ``summary`` after all rows of ``raw``, load by load. Records
    older than those held change nothing, and neither do records loaded before."""
    held = results.join(raw.select("assessment_result_id").distinct(), "assessment_result_id", "left_semi")
    latest = held.select("assessment_result_id", F.col("load").alias("held"))
    # The last record of all comes from the last load, so it is found without those of each load.
    new, final = (_versions(raw, keys).join(latest, "assessment_result_id", "left").where("held is null or load >= held").drop("held")
                  for keys in (["assessment_result_id", "load"], ["assessment_result_id"]))
    changes = _changes(new, held)

    # A student counts while any result of theirs is in the group.
    person = [*GROUP, "student_id"]
    so_far = _semi(results, changes, person).groupBy(*person).agg(F.count("*").alias("results"))
    both = changes.unionByName(so_far, allowMissingColumns=True)
    earlier = Window.partitionBy(*person).orderBy(F.col("load").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("had", F.coalesce(F.sum("results").over(earlier), F.lit(0))).where("load is not null")
    present = (F.col("had") + F.col("results") > 0).cast("int") - (F.col("had") > 0).cast("int")
    changes = both.withColumn("students", F.when(F.col("student_id").isNotNull(), present).otherwise(0)).groupBy(
        *GROUP, "load").agg(*(F.sum(c).alias(c) for c in SUMS))

    touched = _semi(summary, changes, GROUP)
    steps = changes.unionByName(touched, allowMissingColumns=True)
    order = Window.partitionBy(*GROUP).orderBy(F.col("load").asc_nulls_first())
    steps = steps.withColumns({c: F.sum(c).over(order) for c in SUMS})
    figures = F.struct("students", "results", mean_of_hundredths(F.col("hundredths"), F.col("rated")).alias("mean"), "passed")
    steps = steps.withColumn("figures", figures).withColumn("before", F.lag("figures").over(order))
    changed = ~F.col("figures").eqNullSafe(F.col("before")) & ((F.col("results") > 0) | F.col("before").isNotNull())
    now = steps.groupBy(*GROUP).agg(
        *(F.max_by(c, F.coalesce("load", F.lit("0001-01-01").cast("date"))).alias(c) for c in SUMS),
        F.coalesce(F.max(F.when(changed, F.col("load"))), F.max("last_changed")).alias("last_changed"))
    kept = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    untouched = summary.join(now.select(*(F.col(c).alias(f"_{c}") for c in GROUP)), kept, "left_anti")
    results = results.join(final.select("assessment_result_id"), "assessment_result_id", "left_anti").unionByName(final)
    return results, untouched.unionByName(now)


def load_results(spark: SparkSession, target: str, raw: DataFrame) -> DataFrame:
    """Apply the loads in ``raw`` to the summary stored below ``target`` and return it.

    Results and summary are written as a new version, which counts once the summary
    is complete; a run that was stopped before is simply repeated."""
    versions = sinks.committed_versions(spark, f"{target}/summary")
    if versions:
        last = f"v={versions[-1]:08d}"
        results = spark.read.schema(RESULTS).parquet(f"{target}/results/{last}")
        summary = spark.read.schema(SUMMARY).parquet(f"{target}/summary/{last}")
    else:
        # The filter tells the planner that these are empty, so that a first load needs no joins with them.
        results, summary = (spark.createDataFrame([], schema).where(F.lit(False)) for schema in (RESULTS, SUMMARY))
    following = f"v={(versions or [0])[-1] + 1:08d}"
    results, summary = apply_loads(raw, results, summary)
    results.write.mode("overwrite").parquet(f"{target}/results/{following}")
    summary.write.mode("overwrite").parquet(f"{target}/summary/{following}")
    return spark.read.schema(SUMMARY).parquet(f"{target}/summary/{following}")


def school_month_summary(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Students, results, mean percentage and passed results per school and month of
    assessment, and the month of the last load that changed them. Loads are the
    months of recording; those that ``target`` holds already change nothing."""
    summary = load_results(spark, target or new_work_dir(spark, "school-months"), Tables(spark, base_dir).assessment_results)
    mean = mean_of_hundredths(F.col("hundredths"), F.col("rated")) * F.lit("0.01").cast("decimal(3,2)")
    return summary.where("results > 0").select(
        *GROUP, "students", "results", mean.cast("decimal(7,2)").alias("avg_percentage"), "passed", "last_changed")
