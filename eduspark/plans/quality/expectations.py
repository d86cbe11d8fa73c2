"""Expectations that earlier records set for new ones.

They follow from a table's columns: text must be there and have a sensible length,
numbers must stay within what was seen before. One scan of the earlier records gives
all expectations of a table, one scan of a batch checks them, so a new column gets its
checks without code. Users may add functions of their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ...operators.rules import BatchRule, failed_functions
from ...session import new_work_dir
from ...sources.tables import Tables

#: The time by which records of a table count as earlier or new.
STAMPS = {"students": "created_at", "teachers": "updated_at", "enrollments": "updated_at",
          "attendances": "recorded_at", "assessment_results": "recorded_at"}
LENGTH = (1, 1000)
_KINDS = "table string, place int, column string, type string, expectation string, least double, greatest double"


def derive_expectations(table: str, baseline: DataFrame) -> DataFrame:
    """What the rows of ``baseline`` let expect of new ones, one row per column and
    expectation. Columns without an expectation have one row, so that the structure
    is known. A column without any value sets none."""
    fields = baseline.schema.fields
    limits = [F.lit(None).cast("double")] * 2
    kept = baseline.agg(*(F.count(f.name).alias(f"n{k}") for k, f in enumerate(fields)), *(
        pick(f.name).cast("double").alias(f"{x}{k}") for k, f in enumerate(fields) if isinstance(f.dataType, NumericType)
        for x, pick in (("least", F.min), ("greatest", F.max))))

    def entries(k, f):
        row = lambda name, least, greatest: F.struct(
            F.lit(table).alias("table"), F.lit(k).alias("place"), F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"), F.lit(name).cast("string").alias("expectation"),
            least.alias("least"), greatest.alias("greatest"))
        some = {StringType: [row("not_null", *limits), row("length", *(F.lit(float(x)) for x in LENGTH))]}.get(type(f.dataType))
        if isinstance(f.dataType, NumericType):
            some = [row("range", F.col(f"least{k}"), F.col(f"greatest{k}"))]
        nothing = F.array(row(None, *limits))
        return F.when(F.col(f"n{k}") > 0, F.array(*some)).otherwise(nothing) if some else nothing

    return kept.select(F.inline(F.flatten(F.array(*(entries(k, f) for k, f in enumerate(fields))))))


def check_batch(table: str, batch: DataFrame, expectations: DataFrame, rules: tuple[BatchRule, ...] = ()) -> DataFrame:
    """How many rows of ``batch`` were checked against each expectation of ``table``
    and how many break it. Raises if the batch's columns differ from the earlier ones.

    ``rules`` are a user's own functions (see ``BatchRule``); each has a row with its
    name as expectation and no column. An empty batch passes with no row checked."""
    known = expectations.where(F.col("table") == table).orderBy("place").collect()
    expected = list(dict.fromkeys((r.column, r.type) for r in known))
    if expected != batch.dtypes:
        raise ValueError(f"columns of {table} were {expected}, the batch has {batch.dtypes}")
    checks = []
    for r in known:
        value = F.col(r.column)
        if r.expectation == "not_null":
            checks.append((r.column, r.expectation, F.count(F.lit(1)), value.isNull()))
        elif r.expectation:
            measured = F.char_length(value) if r.expectation == "length" else value.cast("double")
            checks.append((r.column, r.expectation, F.count(value), ~measured.between(r.least, r.greatest)))
    if rules:
        batch = batch.withColumn("_failed", failed_functions(batch, rules))
        checks += [(None, rule.name, F.count(F.lit(1)), F.array_contains("_failed", rule.name)) for rule in rules]
    if not checks:
        return batch.sparkSession.createDataFrame(
            [], "table string, column string, expectation string, checked long, failures long, passed boolean")
    sums = batch.agg(*(x for k, (_, _, checked, fails) in enumerate(checks)
                       for x in (checked.alias(f"c{k}"), F.count_if(fails).alias(f"f{k}"))))
    rows = F.array(*(F.struct(F.lit(column).cast("string").alias("column"), F.lit(name).alias("expectation"),
                              F.col(f"c{k}").alias("checked"), F.col(f"f{k}").alias("failures"))
                     for k, (column, name, _, _) in enumerate(checks)))
    return sums.select(F.inline(rows)).select(F.lit(table).alias("table"), "*", (F.col("failures") == 0).alias("passed"))


def batch_expectations(spark: SparkSession, base_dir: str, as_of: str = "2024-01-01", store: str | None = None,
                       rules: dict[str, tuple[BatchRule, ...]] | None = None) -> DataFrame:
    """Check the records stamped from ``as_of`` on, table by table, against what the
    earlier ones let expect. The expectations are kept in the folder ``store``, if it
    is named, and used again by later runs. ``rules`` gives functions by table."""
    t = Tables(spark, base_dir)
    earlier = {name: F.coalesce(F.col(stamp) < F.lit(as_of).cast("timestamp_ntz"), F.lit(False))
               for name, stamp in STAMPS.items()}
    folder = store or new_work_dir(spark, "expectations")
    try:
        expectations = spark.read.schema(_KINDS).parquet(folder)
    except Exception as error:
        if getattr(error, "getCondition", str)() != "PATH_NOT_FOUND":
            raise
        reduce(DataFrame.unionByName, (derive_expectations(name, getattr(t, name).where(old))
                                       for name, old in earlier.items())).write.parquet(folder)
        expectations = spark.read.schema(_KINDS).parquet(folder)
    return reduce(DataFrame.unionByName, (
        check_batch(name, getattr(t, name).where(~old), expectations, (rules or {}).get(name, ()))
        for name, old in earlier.items()))
