"""Quality profiles and warehouse tests, each one aggregate pass per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...sources.tables import Tables

RAW_TABLES = ["schools", "students", "teachers", "enrollments", "attendances", "assessment_results",
              "audit_events", "app_logs", "student_profiles"]
COMPLETENESS_THRESHOLD = 0.95
ROW = "row"


def _value_counts(df: DataFrame) -> DataFrame:
    """``n`` rows for each value of each column, and whether it is a ``value`` or null.
    ``position`` is the column's number; whole rows stand at ``ROW``.

    Tasks that remove repeated values hold each of them alone instead of in a row as wide as
    the table, and whole rows as SHA-256 digests."""
    names = [str(i) for i in range(len(df.columns))]
    # Adding 0.0 turns -0.0, which is the same number, into 0.0.
    texts = df.select(*((F.col(c) + F.lit(0.0) if kind in ("float", "double") else F.col(c)).cast("string").alias(name)
                        for name, (c, kind) in zip(names, df.dtypes)))
    # The lengths tell where a value ends and which are null.
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)) for c in names]
    rows = texts.select(F.lit(ROW).alias("position"), F.unhex(F.sha2(F.concat_ws(",", *lengths, *names), 256)).alias("value"))
    counts = [x.groupBy("position", "value").agg(F.count("*").alias("n")).withColumn("value", F.col("value").isNotNull())
              for x in (texts.unpivot([], names, "position", "value"), rows)]
    return counts[0].unionByName(counts[1])


def table_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table and column: rows, nulls and null percent, distinct
    values, the table's duplicate rows and whether completeness >= 95 %."""
    t = Tables(spark, base_dir)
    columns = spark.createDataFrame([(name, str(i), c) for name in RAW_TABLES for i, c in enumerate(getattr(t, name).columns)],
                                    "table string, position string, column string")
    counts = None
    for name in RAW_TABLES:
        one = _value_counts(getattr(t, name)).withColumn("table", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    found = counts.groupBy("table", "position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~F.col("value"), F.col("n")).otherwise(0)).alias("nulls"),
        F.count_if("value").alias("distinct_values"))
    distinct_rows = F.max(F.when(F.col("position") == ROW, F.col("distinct_values"))).over(Window.partitionBy("table"))
    found = found.withColumn("duplicate_rows", F.col("rows") - distinct_rows)
    # Empty tables have no values to count.
    return columns.join(found, ["table", "position"], "left").fillna(0).select(
        "table", "column", "rows", "nulls", F.when(F.col("rows") > 0, F.col("nulls") * 100.0 / F.col("rows")).alias("null_pct"),
        "distinct_values", "duplicate_rows",
        F.when(F.col("rows") > 0, F.lit(1.0) - F.col("nulls") / F.col("rows") >= COMPLETENESS_THRESHOLD)
         .otherwise(F.lit(True)).alias("completeness_ok"))


def warehouse_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique, not-null and relationship tests over the raw sources, as the
    number of failing rows per test."""
    t = Tables(spark, base_dir)
    tests: list[DataFrame] = []

    dup = (t.schools.filter(F.col("school_id").isNotNull()).groupBy("school_id").agg(F.count(F.lit(1)).alias("c"))
           .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("failures")))
    tests.append(dup.select(F.lit("unique_schools_school_id").alias("test"), "failures"))

    not_null = {"enrollments": ["enrollment_id", "student_id", "school_id"],
                "attendances": ["attendance_id", "student_id", "school_id"],
                "assessment_results": ["assessment_result_id", "student_id", "school_id", "subject_id"]}
    for table, cols in not_null.items():
        df = getattr(t, table)
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for c in cols:
            tests.append(wide.select(F.lit(f"not_null_{table}_{c}").alias("test"), F.col(c).alias("failures")))

    student_ids = t.students.select("student_id").filter(F.col("student_id").isNotNull()).distinct()
    school_ids = t.schools.select("school_id").filter(F.col("school_id").isNotNull()).distinct()
    for table in ["enrollments", "attendances", "assessment_results"]:
        df = getattr(t, table)
        for col, ref, ref_name in [("student_id", student_ids, "students"), ("school_id", school_ids, "schools")]:
            orphans = df.filter(F.col(col).isNotNull()).join(ref, col, "left_anti")
            tests.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(f"relationships_{table}_{col}_to_{ref_name}").alias("test"), "failures"))

    out = tests[0]
    for x in tests[1:]:
        out = out.unionByName(x)
    return out.select("test", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))
